import datetime as dt
import json

from pyspark.sql import functions as F

from lendlens import schemas
from lendlens.functions import payload
from lendlens.plans import rates
from lendlens.sources import csv_io, landed_runs


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_headerless_csv_load_with_unpadded_dates(spark, tmp_path):
    # A small made-up export: no header, unpadded M/d/yyyy dates.
    write_text(tmp_path / "loans" / "part.csv", "L1,b1,1/5/2024,12,1.05,1200,120,100,1/31/2025\nL2,b1,11/15/2023,6,1.05,600,60,100,5/31/2024\n")
    df = csv_io.csv_load(spark, str(tmp_path / "loans"), schemas.LOAN)
    rows = sorted(df.collect())
    assert [(r.loan_id, r.date_of_release, r.term, r.loan_amount) for r in rows] == [
        ("L1", dt.date(2024, 1, 5), 12, 1200),
        ("L2", dt.date(2023, 11, 15), 6, 600),
    ]


def test_landed_runs_json_lines(spark, tmp_path):
    # Made-up provider responses for one capture run.
    fwd = json.dumps({"from": "USD", "timestamp": "2024-01-02T00:00:00Z",
                      "to": [{"quotecurrency": "KES", "mid": 160.0}]})
    inv = [json.dumps({"from": "KES", "to": [{"quotecurrency": "USD", "mid": 0.0062}]})]
    line = json.dumps({"run_id": "cap-1-2024010201-a1", "collector": "cap-1",
                       "fetched_at": "2024-01-02T01:00:03Z", "landed_at": "2024-01-02T01:00:40Z",
                       "forward": fwd, "inverse": inv})
    write_text(tmp_path / "landing" / "runs.json", line + "\n")
    runs = landed_runs.read_landed_runs(spark, str(tmp_path / "landing"))
    got = [tuple(r) for r in rates.exchange_rate_records(runs, ["KES"]).collect()]
    assert got == [("2024-01-02 01:00:03", "USD", 160.0, 0.0062, "KES")]


def test_a_body_is_exactly_one_json_value(spark):
    # Deliberately broken bodies.
    bodies = ['{"from":"USD"}', ' {"from":"USD"} ', '{"from":"USD"}]junk', '{"from":"USD"}}', '{"from":"USD"},"end":1}', '{"from":"USD"} x', '{"from":"USD"', ""]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(payload.is_malformed(payload.parse_body(F.col("body"))))
    assert [not r[0] for r in rows.collect()] == [True, True] + [False] * 6
