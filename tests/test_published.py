"""Replacing published tables and reading awkward text."""

import json

import pytest
from pyspark.sql import functions as F

from lendlens import session
from lendlens.functions import payload
from lendlens.plans import deliveries
from lendlens.sources import delivery
from lendlens.sources.published import publish, read_published
from lendlens.sources.tables import read_loan_book, read_table


def test_second_version_replaces_the_first(spark):
    path = session.new_work_dir(spark, "published")
    assert publish(spark.range(3), path).count() == 3
    spark.range(5).write.parquet(f"{path}/version-stopped")  # what a run stopped half-way leaves
    assert read_published(spark, path).count() == 3
    assert publish(spark.range(100), path).count() == 100
    assert read_published(spark, path).count() == 100


def test_nightly_run_into_the_same_folder_takes_the_new_delivery(spark, small_dir):
    book, lines = read_loan_book(spark, small_dir), read_table(spark, small_dir, "loan_file_lines")
    out = session.new_work_dir(spark, "nightly")
    run = lambda rows: {r.artefact: r.rows for r in deliveries.nightly_loan_reporting(spark, book, rows, out).collect()}
    empty, full = run(lines.where("false")), run(lines)
    assert empty["quarantine"] == 0 and full["quarantine"] > 0
    assert full["borrower_table"] > empty["borrower_table"]
    assert run(lines) == full


@pytest.mark.parametrize(
    "text, value", [("12.5", 12.5), ("-3e2", -300.0), ("12.5f", None), ("12.5d", None), ("NaN", None), ("Infinity", None), ("", None)]
)
def test_only_decimal_numbers_are_rates(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(payload.numeric(F.col("t"))).first()
    assert row[0] == value


def test_text_after_a_json_body_makes_it_malformed(spark):
    body = json.dumps({"from": "USD"})
    rows = [(body,), (f" {body} ",), (f"{body} tail",), (f"{body},{body}",), ("",), (None,)]
    bad = spark.createDataFrame(rows, "t string").select(payload.is_malformed(payload.parse_body(F.col("t")))).collect()
    assert [r[0] for r in bad] == [False, False, True, True, True, True]


@pytest.mark.parametrize(
    "line, fields",
    [
        ('P"1,L1,5,1/5/2026', ["P1,L1,5,1/5/2026"]),
        ('P1,L1,5,1/5/2026"', ["P1", "L1", "5", "1/5/2026"]),
        ('a,"b,c",,d', ["a", "b,c", None, "d"]),
        ("", [None]),
    ],
)
def test_commas_split_outside_quotes_from_the_left(spark, line, fields):
    lines = spark.createDataFrame([("loan_repayment_x.csv", 1, line)], "file_name string, line_number int, line_text string")
    assert delivery.distinct_lines(lines).first()["_fields"] == fields
