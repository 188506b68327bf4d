"""Deliveries applied day by day, against a plain walk over the same lines."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from lendlens.plans import catchup
from lendlens.sources import stored_book
from lendlens.sources.tables import read_loan_book, read_table
from test_deliveries import classify_line, split_fields

KEYS = {"borrower_table": "borrower_id", "loan_table": "loan_id", "payment_schedule": "schedule_id", "loan_repayment": "payment_id"}


def _walk(data_dir):
    """(accounts, ids of each table at the end), one line after the other."""
    ids = {t: Counter(r[0] for r in duckdb_rows(data_dir, f"SELECT {k} FROM {t}")[1]) for t, k in KEYS.items()}
    days = {}
    for day, *line in duckdb_rows(data_dir, "SELECT DISTINCT CAST(landed_at AT TIME ZONE 'UTC' AS DATE), file_name, line_number, line_text FROM loan_file_lines")[1]:
        days.setdefault(day, []).append(line)
    accounts = []
    for day in sorted(days):
        rows = {t: {} for t in KEYS}
        delivered_loans = set()
        for file, _, text in sorted(days[day]):  # later lines replace earlier ones
            table, status, _ = classify_line(file, text)
            if status == "loaded":
                fields = split_fields(text)
                if table == "loan_table":
                    delivered_loans.add(fields[0])
                if fields[0] is not None:
                    rows[table][fields[0]] = fields
        written = {"borrower_table": rows["borrower_table"]}
        ids["borrower_table"].update({b: 1 - ids["borrower_table"][b] for b in rows["borrower_table"]})
        written["loan_table"] = [k for k, f in rows["loan_table"].items() if f[1] is None or ids["borrower_table"][f[1]]]
        known = delivered_loans | {loan for loan, n in ids["loan_table"].items() if n}
        ids["loan_table"].update({k: 1 - ids["loan_table"][k] for k in written["loan_table"]})
        for table in ("payment_schedule", "loan_repayment"):
            written[table] = [k for k, f in rows[table].items() if not ids[table][k] and (f[1] is None or f[1] in known)]
            ids[table].update(written[table])
        accounts += [(day, t, len(written[t]), ids[t].total()) for t in KEYS]
    return accounts, {t: +counts for t, counts in ids.items()}


def _tables(spark, root):
    book = stored_book.read_book(spark, root)
    return [Counter(map(tuple, df.collect())) for df in (book.borrowers, book.loans, book.schedule, book.repayments)]


def _start(spark, data_dir, root):
    catchup.start_book(read_loan_book(spark, data_dir), root)
    return read_table(spark, data_dir, "loan_file_lines")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_continue_from_each_other(spark, data_root, tmp_path, folder):
    data_dir, root = f"{data_root}/{folder}", str(tmp_path / "book")
    catchup.catch_up(spark, _start(spark, data_dir, root), root)
    accounts, ids = _walk(data_dir)
    assert sorted(map(tuple, catchup.applied_deliveries(spark, root).collect())) == sorted(accounts)
    for table, rows in zip(KEYS, _tables(spark, root)):
        counts = Counter()
        for row, n in rows.items():
            counts[row[0]] += n
        assert counts == ids[table]
    rejected = sum(classify_line(f, t)[1] == "rejected" for f, _, t, _ in duckdb_rows(data_dir, "SELECT DISTINCT file_name, line_number, line_text, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) FROM loan_file_lines")[1])
    assert catchup.quarantined_lines(spark, root).count() == rejected


def test_a_stopped_run_goes_on_with_the_unfinished_day(spark, small_dir, tmp_path, monkeypatch):
    whole, root = str(tmp_path / "whole"), str(tmp_path / "stopped")
    # Two deliveries with two tables each.
    every_other = F.timestamp_seconds(F.floor(F.unix_seconds("landed_at") / 172_800) * 172_800)
    lines = _start(spark, small_dir, whole).withColumn("landed_at", every_other)
    catchup.catch_up(spark, lines, whole)
    _start(spark, small_dir, root)
    real, parts = stored_book.write_part, []

    def failing(*args):
        parts.append(real(*args))
        if len(parts) == 4:  # in the middle of the second day
            raise RuntimeError("stopped")
        return parts[-1]

    monkeypatch.setattr(stored_book, "write_part", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        catchup.catch_up(spark, lines, root)
    monkeypatch.setattr(stored_book, "write_part", real)
    done = catchup.applied_deliveries(spark, root).select("delivery_day").distinct().count()
    assert done == 1
    catchup.catch_up(spark, lines, root)
    assert _tables(spark, root) == _tables(spark, whole)
    assert Counter(catchup.applied_deliveries(spark, root).collect()) == Counter(catchup.applied_deliveries(spark, whole).collect())


def test_a_day_applied_twice_changes_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "book")
    lines = _start(spark, small_dir, root)
    catchup.catch_up(spark, lines, root)
    before = _tables(spark, root)
    catchup.catch_up(spark, lines, root)  # nothing is waiting
    last = max(r.delivery_day for r in catchup.applied_deliveries(spark, root).collect())
    catchup.apply_delivery(spark, lines, last, root)
    assert _tables(spark, root) == before


def test_refused_rows_keep_their_reason(spark, medium_dir, tmp_path):
    root = str(tmp_path / "book")
    catchup.catch_up(spark, _start(spark, medium_dir, root), root)
    reasons = {r.outcome for r in stored_book.refused_rows(spark, root, "loan_repayment").select("outcome").distinct().collect()}
    assert reasons <= {"already_present", "unknown_loan"}
