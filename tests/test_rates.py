import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lendlens import schemas
from lendlens.plans import rate_history as rh
from lendlens.plans import rates

from compare import assert_same_rows

CODES = ["KES", "UGX"]
FETCHED = dt.datetime(2024, 1, 2, 1, 0, 3)


def body(frm, quotes, ts="2024-01-02T00:00:00Z", **extra):
    d = {"from": frm, "timestamp": ts, "to": [{"quotecurrency": c, "mid": m} for c, m in quotes]}
    d.update(extra)
    return json.dumps(d)


def run_row(run_id, forward, inverse, fetched=FETCHED, landed=None):
    return (run_id, "cap-1", fetched, landed or fetched + dt.timedelta(seconds=30), forward, inverse)


# Provider responses below are made up for the test; the inverse rates differ
# from 1 / forward on purpose.
GOOD_FORWARD = body("USD", [("KES", 160.0), ("UGX", 4000.0)])
GOOD_INVERSE = [body("UGX", [("USD", 0.00026)]), body("KES", [("USD", 0.0062)])]


def runs_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RATE_RUNS)


def test_hand_fixture_records(spark):
    rows = rates.exchange_rate_records(runs_df(spark, [run_row("r1", GOOD_FORWARD, GOOD_INVERSE)]), CODES).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [
        ("2024-01-02 01:00:03", "USD", 160.0, 0.0062, "KES"),
        ("2024-01-02 01:00:03", "USD", 4000.0, 0.00026, "UGX"),
    ]


@pytest.mark.parametrize(
    "forward, inverse, status, n_rows",
    [
        (GOOD_FORWARD, GOOD_INVERSE, "ok", 2),
        ('{"from":"USD","to":[{"quotecurrency":"KES","mid":1', GOOD_INVERSE, "malformed_forward", 0),
        ('{"code":401,"message":"bad key"}', [], "error_body", 0),
        ('{"from":"USD","timestamp":"2024-01-02T00:00:00Z"}', [], "missing_to", 0),
        (body("USD", []), [], "empty_to", 0),
        (body("USD", [("KES", 160.0)], ts="2024-02-30T00:00:00Z"), GOOD_INVERSE, "bad_provider_timestamp", 1),
        (body("USD", [("EUR", 0.9)]), [], "no_tracked_quote", 0),
        (body("USD", [("KES", "n/a")]), GOOD_INVERSE, "missing_rate", 1),
        (body("USD", [("KES", "160.5")]), [body("UGX", [("USD", 0.1)])], "missing_inverse", 1),
        (body("USD", [("KES", 160.0)]), ["{broken", body("KES", [])], "missing_inverse", 1),
    ],
)
def test_validation_and_records(spark, forward, inverse, status, n_rows):
    df = runs_df(spark, [run_row("r1", forward, inverse)])
    assert [r.status for r in rates.rate_run_validation(df, CODES).collect()] == [status]
    assert rates.exchange_rate_records(df, CODES).count() == n_rows
    accepted, rejected = rates.exchange_rate_records_strict(df, CODES)
    assert accepted.count() == (n_rows if status == "ok" else 0)
    assert rejected.count() == (0 if status == "ok" else 1)


def test_missing_from_and_numeric_text(spark):
    forward = json.dumps({"timestamp": "2024-01-02T00:00:00Z", "to": [{"quotecurrency": "KES", "mid": "1.5e2"}]})
    rows = rates.exchange_rate_records(runs_df(spark, [run_row("r1", forward, GOOD_INVERSE)]), CODES).collect()
    assert [(r.currency_from, r.USD_to_currency_rate, r.currency_to_USD_rate) for r in rows] == [("", 150.0, 0.0062)]


def test_cross_rates_pairs(spark):
    df = runs_df(spark, [run_row("r1", GOOD_FORWARD, GOOD_INVERSE)] * 2)
    got = {(r.from_currency, r.to_currency): r.cross_rate for r in rates.cross_rates(df, CODES).collect()}
    assert got == {("KES", "UGX"): 4000.0 / 160.0, ("UGX", "KES"): 160.0 / 4000.0}


def test_quote_coverage(spark):
    forward = body("USD", [("KES", 1.0), ("EUR", 2.0), ("EUR", 3.0)])
    rows = rates.quote_coverage(runs_df(spark, [run_row("r1", forward, [])]), CODES).collect()
    assert [(r.missing, r.extra) for r in rows] == [(["UGX"], ["EUR"])]


def test_missed_capture_slots(spark):
    day = dt.datetime(2024, 1, 2)
    rows = [
        run_row("a", GOOD_FORWARD, GOOD_INVERSE, fetched=day.replace(hour=1)),
        run_row("b", body("USD", []), [], fetched=day.replace(hour=23)),
        run_row("c", GOOD_FORWARD, GOOD_INVERSE, fetched=day + dt.timedelta(days=1, hours=23)),
    ]
    got = sorted((r.slot_start, r.attempts) for r in rates.missed_capture_slots(runs_df(spark, rows), CODES).collect())
    assert got == [(day.replace(hour=23), 1), (day + dt.timedelta(days=1, hours=1), 0)]


def test_rate_log_round_trip_and_append(spark, tmp_path):
    from lendlens.sources import rate_log

    recs = spark.createDataFrame(
        [("2024-01-02 01:00:03", "", 2.6e-4, None, "UGX"), ("2024-01-02 01:00:03", "USD", 160.0, 0.0062, "KES")],
        schemas.RATE_RECORD,
    )
    path = str(tmp_path / "log")
    rate_log.append_records(recs, path)
    rate_log.append_records(recs, path)
    back = sorted(tuple(r) for r in rate_log.read_records(spark, path).collect())
    assert back == sorted([tuple(r) for r in recs.collect()] * 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (rates.run_exchange_rate_records, rates.EXCHANGE_RATE_RECORDS_SQL),
        (rates.run_rate_pair_consistency, rates.RATE_PAIR_CONSISTENCY_SQL),
        (rates.run_late_landed_runs, rates.LATE_LANDED_RUNS_SQL),
        (rates.run_daily_rate_revisions, rates.DAILY_RATE_REVISIONS_SQL),
        (rates.run_collector_disagreement, rates.COLLECTOR_DISAGREEMENT_SQL),
        (rh.run_rate_log_read, rh.RATE_LOG_READ_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_strict_records_have_no_nulls(spark, medium_dir):
    df = rates.run_exchange_rate_records_strict(spark, medium_dir)
    assert df.count() > 0
    assert df.where(F.col("USD_to_currency_rate").isNull() | F.col("currency_to_USD_rate").isNull()).count() == 0


def test_history_jobs_run(spark, medium_dir):
    for job in [rh.run_rate_log_append, rh.run_rate_log_compaction, rh.run_daily_rate_summary,
                rh.run_daily_rate_fill, rh.run_rolling_rate_volatility, rh.run_rate_forecast_next_slot,
                rates.run_rate_run_validation, rates.run_cross_rates, rates.run_rate_change_alerts,
                rates.run_quote_coverage, rates.run_missed_capture_slots]:
        assert job(spark, medium_dir).count() >= 0


def test_forecast_next_slot_is_sane(spark, medium_dir):
    rows = rh.run_rate_forecast_next_slot(spark, medium_dir).collect()
    assert rows and len({r.currency_to for r in rows}) == len(rows)
    for r in rows:
        assert r.next_slot > r.last_captured_at
        assert r.next_slot.hour in (1, 23)
        assert (r.next_slot - r.last_captured_at).total_seconds() <= 2 * 86400
        assert r.forecast_rate > 0 and abs(r.forecast_rate / r.last_rate - 1) < 0.1


def test_capture_outages_group_consecutive_slots(spark, medium_dir):
    day = dt.datetime(2024, 3, 1)
    slots = [day.replace(hour=1), day.replace(hour=23), day + dt.timedelta(days=1, hours=1),
             day + dt.timedelta(days=3, hours=23), day + dt.timedelta(days=5, hours=1)]
    missed = spark.createDataFrame([("cap-1", s, 0) for s in slots], "collector string, slot_start timestamp, attempts bigint")
    got = [(r.first_missed, r.last_missed, r.missed_slots) for r in rates.capture_outages(missed, min_slots=1).collect()]
    assert sorted(got) == [
        (slots[0], slots[2], 3),
        (slots[3], slots[3], 1),
        (slots[4], slots[4], 1),
    ]
    assert rates.capture_outages(missed).count() == 1
    outages = rates.run_capture_outages(spark, medium_dir)
    assert outages.where("missed_slots < 3").count() == 0
