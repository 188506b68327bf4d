import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lendlens.plans import deliveries as dl
from lendlens.sources import delivery
from lendlens.sources.tables import read_loan_book, read_table

from compare import duckdb_rows

COLS = {
    "borrower_table": [("borrower_id", "s"), ("state", "s"), ("city", "s"), ("zip_code", "s"),
                       ("borrower_credit_score", "s")],
    "loan_table": [("loan_id", "s"), ("borrower_id", "s"), ("date_of_release", "d"), ("term", "i"),
                   ("interest_rate", "f"), ("loan_amount", "l"), ("down_payment", "l"),
                   ("payment_frequency", "f"), ("maturity_date", "d")],
    "payment_schedule": [("schedule_id", "s"), ("loan_id", "s"), ("expected_payment_amount", "f"),
                         ("expected_payment_date", "d")],
    "loan_repayment": [("payment_id", "s"), ("loan_id", "s"), ("amount_paid", "f"), ("date_paid", "d")],
}


def split_fields(text):
    """Straightforward character walk: commas outside double quotes separate fields."""
    if text.startswith("﻿"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        f = f.replace('"', "").strip(" ")
        out.append(f or None)
    return out


def fits(v, t):
    if v is None or t == "s":
        return True
    if t in "il":
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return False
        n = int(v)
        return -(2**31) <= n < 2**31 if t == "i" else -(2**63) <= n < 2**63
    if t == "f":
        return re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) is not None
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", v):
        return False
    m, d, y = map(int, v.split("/"))
    try:
        dt.date(y, m, d)
        return True
    except ValueError:
        return False


def classify_line(file_name, text):
    table = next((t for t in COLS if file_name.startswith(t + "_")), None)
    if table is None:
        return None, "rejected", "unknown_file"
    cols = COLS[table]
    f = split_fields(text)
    if f == [c for c, _ in cols]:
        return table, "header", None
    if len(f) != len(cols):
        return table, "rejected", "field_count"
    if table in ("borrower_table", "loan_table") and f[0] is None:
        return table, "rejected", "missing_key"
    for v, (c, t) in zip(f, cols):
        if not fits(v, t):
            return table, "rejected", f"bad_value:{c}"
    return table, "loaded", None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classification_matches_line_walk(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, lines = duckdb_rows(data_dir, "SELECT DISTINCT file_name, line_number, line_text FROM loan_file_lines")
    want = {(f, n, t): classify_line(f, t) for f, n, t in lines}
    got = {
        (r.file_name, r.line_number, r.line_text): (r.target_table, r.status, r.reason)
        for r in delivery.classify(dl.read_table(spark, data_dir, "loan_file_lines")).collect()
    }
    assert got == want
    quarantine = dl.run_file_line_quarantine(spark, data_dir).collect()
    assert len(quarantine) == sum(1 for v in want.values() if v[1] == "rejected")
    for table, job in [("borrower_table", dl.run_borrower_file_load), ("loan_table", dl.run_loan_file_load),
                       ("payment_schedule", dl.run_schedule_file_load), ("loan_repayment", dl.run_repayment_file_load)]:
        assert job(spark, data_dir).count() == sum(1 for v in want.values() if v == (table, "loaded", None))


def test_hand_lines(spark):
    # Made-up delivery lines with deliberate defects.
    rows = [
        (1, "loan_table_20260101.csv", 1, "﻿loan_id,borrower_id,date_of_release,term,interest_rate,loan_amount,down_payment,payment_frequency,maturity_date"),
        (2, "loan_table_20260101.csv", 2, 'L1,b1,1/5/2024,12,1.05,"1200",0,100,1/31/2025\r'),
        (3, "loan_table_20260101.csv", 3, "L2,b1,2/30/2024,12,1.05,1200,0,100,1/31/2025"),
        (4, "loan_table_20260101.csv", 4, "L3,b1,1/5/2024,1.5,1.05,1200,0,100,1/31/2025"),
        (5, "loan_table_20260101.csv", 5, ",b1,1/5/2024,12,1.05,1200,0,100,1/31/2025"),
        (6, "loan_table_20260101.csv", 6, ""),
        (7, "loan_repayment_20260101.csv", 1, 'P1,L1,"1,234.50",1/5/2026'),
        (8, "notes_20260101.csv", 1, "hello"),
        (9, "loan_table_20260101.csv", 2, 'L1,b1,1/5/2024,12,1.05,"1200",0,100,1/31/2025\r'),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_number int, line_text string")
    lines = lines.withColumn("landed_at", F.current_timestamp())
    c = delivery.classify(lines)
    got = {(r.file_name.split("_2")[0], r.line_number): (r.status, r.reason) for r in c.collect()}
    assert got[("loan_table", 1)] == ("header", None)
    assert got[("loan_table", 2)] == ("loaded", None)
    assert got[("loan_table", 3)] == ("rejected", "bad_value:date_of_release")
    assert got[("loan_table", 4)] == ("rejected", "bad_value:term")
    assert got[("loan_table", 5)] == ("rejected", "missing_key")
    assert got[("loan_table", 6)] == ("rejected", "field_count")
    assert got[("notes", 1)] == ("rejected", "unknown_file")
    loaded = delivery.load_table(c, "loan_table").collect()
    assert [(r.loan_id, r.loan_amount, r.date_of_release) for r in loaded] == [("L1", 1200, dt.date(2024, 1, 5))]
    violations = {(r.file_name.split("_2")[0], r.line_number, r.column_name) for r in delivery.type_violations(c).collect()}
    assert violations == {("loan_repayment", 1, "amount_paid"), ("loan_table", 3, "date_of_release"), ("loan_table", 4, "term")}


def test_merges_are_idempotent(spark, medium_dir):
    from lendlens.sources.tables import read_loan_book, read_table

    book = read_loan_book(spark, medium_dir)
    lines = read_table(spark, medium_dir, "loan_file_lines")
    once, _ = dl.merge_delivery(book, lines)
    twice, _ = dl.merge_delivery(once, lines)
    for a, b in zip(once.__dict__.values(), twice.__dict__.values()):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Each delivered borrower id appears once after the merge.
    delivered = dl.run_borrower_file_load(spark, medium_dir).select("borrower_id").distinct()
    dup = once.borrowers.join(delivered, "borrower_id").groupBy("borrower_id").count().where("count > 1")
    assert dup.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (dl.run_borrower_file_load, dl.BORROWER_FILE_LOAD_SQL),
        (dl.run_loan_file_load, dl.LOAN_FILE_LOAD_SQL),
        (dl.run_schedule_file_load, dl.SCHEDULE_FILE_LOAD_SQL),
        (dl.run_repayment_file_load, dl.REPAYMENT_FILE_LOAD_SQL),
        (dl.run_file_line_quarantine, dl.FILE_LINE_QUARANTINE_SQL),
        (dl.run_file_type_violations, dl.FILE_TYPE_VIOLATIONS_SQL),
        (dl.run_borrower_delivery_upsert, dl.BORROWER_DELIVERY_UPSERT_SQL),
        (dl.run_loan_delivery_upsert, dl.LOAN_DELIVERY_UPSERT_SQL),
        (dl.run_schedule_delivery_append, dl.SCHEDULE_DELIVERY_APPEND_SQL),
        (dl.run_repayment_delivery_append, dl.REPAYMENT_DELIVERY_APPEND_SQL),
        (dl.run_nightly_loan_reporting, dl.NIGHTLY_LOAN_REPORTING_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_file_loads_match_reference_sql(spark, data_root, folder, job, sql):
    from compare import assert_same_rows

    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_accounts_for_every_line(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    book, lines = read_loan_book(spark, data_dir), read_table(spark, data_dir, "loan_file_lines")
    files = {r["file_name"]: r for r in dl.run_delivery_reconciliation(spark, data_dir).collect()}
    received = {r["file_name"]: r["count"] for r in lines.groupBy("file_name").count().collect()}
    assert {name: r["lines_received"] for name, r in files.items()} == received
    assert all(r["lines_received"] == r["resent"] + r["headers"] + r["loaded"] + r["quarantined"] for r in files.values())
    merged, reports = dl.merge_delivery(book, lines)
    assert sum(r["quarantined"] for r in files.values()) == reports["quarantine"].count()
    for table, before, after in [
        ("payment_schedule", book.schedule, merged.schedule),
        ("loan_repayment", book.repayments, merged.repayments),
    ]:
        appended = sum(r["appended"] for name, r in files.items() if name.startswith(f"{table}_"))
        assert appended == after.count() - before.count()
    delivered = merged.borrowers.exceptAll(book.borrowers).count()
    assert sum(r["appended"] for name, r in files.items() if name.startswith("borrower_table_")) >= delivered
