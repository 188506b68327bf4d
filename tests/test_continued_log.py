"""A rate log that several calls continue, with calls that fail half-way."""

import json

import pytest
from pyspark.sql import functions as F

from lendlens.plans import rates
from lendlens.sources import rate_log
from lendlens.sources.landed_runs import read_landed_runs
from lendlens.streaming import continued_log as log


def _land(folder, name, runs):
    """Made-up provider responses; a rate of None stands for a failed request."""
    folder.mkdir(parents=True, exist_ok=True)
    lines = []
    for number, rate in runs:
        quotes = {"from": "USD", "to": [{"quotecurrency": "KES", "mid": rate}]}
        forward = json.dumps(quotes if rate else {"code": 500, "message": "no answer"})
        at = f"2024-0{number // 10 + 1}-0{number % 10 + 1}T01:00:00Z"
        lines.append(json.dumps({"run_id": str(number), "collector": "c", "fetched_at": at, "landed_at": at, "forward": forward, "inverse": []}))
    (folder / f"{name}.json").write_text("\n".join(lines))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _calls(spark, path):
    return [tuple(r)[:4] for r in log.log_calls(spark, path).orderBy("call").collect()]


@pytest.fixture
def old(spark):
    rows = [("2023-12-31 23:00:00", "USD", 150.0, None, "KES"), ("2023-12-31 23:00:00", "", None, None, "KES")]
    return spark.createDataFrame(rows, rate_log.schemas.RATE_RECORD)


def test_each_call_appends_only_new_files(spark, tmp_path, old):
    landing, path = tmp_path / "landing", str(tmp_path / "log")
    log.start_log(old, path)
    _land(landing / "2024-01", "a", [(0, 160.0), (1, None)])
    log.continue_log(spark, str(landing), ["KES"], path)
    first = {f: f.read_bytes() for f in (tmp_path / "log").glob("part-*/*.csv")}
    _land(landing / "2024-02", "b", [(10, 161.0), (10, 161.0)])
    _land(landing / "2024-01", "late", [(2, 162.0)])
    log.continue_log(spark, str(landing), ["KES"], path, files_per_batch=1)
    log.continue_log(spark, str(landing), ["KES"], path)
    assert _calls(spark, path) == [(1, 2, 1, 3), (2, 3, 3, 6), (3, 0, 0, 6)]
    runs = read_landed_runs(spark, str(landing))
    assert _rows(log.read_log(spark, path)) == _rows(old.union(rates.exchange_rate_records(runs, ["KES"])))
    assert all(f.read_bytes() == data for f, data in first.items())  # earlier rows never change


@pytest.mark.parametrize("stop", ["before the records count", "after the records count", "before the account"])
def test_a_failed_call_can_be_repeated(spark, tmp_path, old, monkeypatch, stop):
    landing, path = tmp_path / "landing", str(tmp_path / "log")
    log.start_log(old, path)
    for n in range(3):
        _land(landing, f"f{n}", [(n, 160.0 + n)])
    real, calls = log.replace_state, []

    def failing(session, file, state):
        calls.append(1)
        if stop == "before the account" and len(calls) == 4 or stop.startswith("before the rec") and len(calls) == 2:
            raise RuntimeError("stopped")
        real(session, file, state)
        if stop.startswith("after") and len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(log, "replace_state", failing)
    with pytest.raises(Exception, match="stopped"):
        log.continue_log(spark, str(landing), ["KES"], path, files_per_batch=1)
    monkeypatch.setattr(log, "replace_state", real)
    _land(landing, "new", [(5, 165.0)])
    log.continue_log(spark, str(landing), ["KES"], path, files_per_batch=1)
    assert _calls(spark, path) == [(1, 4, 4, 6)]
    assert log.read_log(spark, path).where(F.col("USD_to_currency_rate") >= 160).count() == 4


def test_a_log_without_landings(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    log.continue_log(spark, str(tmp_path / "landing"), ["KES"], str(tmp_path / "log"))
    assert _calls(spark, str(tmp_path / "log")) == [(1, 0, 0, 0)]
    assert log.read_log(spark, str(tmp_path / "log")).count() == 0
