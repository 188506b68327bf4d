"""Export files with awkward texts and broken keys, loaded into an empty loan book."""

import datetime as dt

import pytest

from lendlens.plans.bulk_load import load_exports
from lendlens.sources import csv_io, stored_book
from lendlens.sources.csv_io import csv_export

#: Made-up values that a careless text format would change.
TEXTS = [None, "", " ", " a ", 'say "hi"', '"', "a,b", "a\nb", "a\r\nb", "\r", "\n", "\\", '\\"', "München", "null", "#1", "'", "\t", "é", "é,\n\"", "1/2/2024"]
DAY = dt.date(2024, 2, 29)


def _export(spark, folder, **tables):
    for name, schema in stored_book.TABLES.items():
        rows = spark.createDataFrame(tables.get(name, []), schema)
        csv_export(rows.repartition(3), f"{folder}/{name}")


def _loan(loan, borrower):
    return (loan, borrower, DAY, 12, 1.05, 900, None, 75.1, None)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_values_survive(spark, tmp_path):
    rows = [(f"b{i}", a, b, a, b) for i, (a, b) in enumerate(zip(TEXTS, reversed(TEXTS)))]
    rows += [(t, "x", None, "", t) for t in TEXTS if t is not None]
    _export(spark, tmp_path / "in", borrower_table=rows)
    counts = load_exports(spark, str(tmp_path / "in"), str(tmp_path / "book")).first()
    assert tuple(counts) == ("borrower_table", len(rows), 0, 0, 0, len(rows))
    assert _rows(stored_book.read_book(spark, str(tmp_path / "book")).borrowers) == sorted(rows, key=repr)


def test_keys_refuse_rows(spark, tmp_path):
    """Conflicting and equal copies, parents that are refused themselves, and rows that name no parent."""
    borrowers = [("b1", "x", "y", "1", "2")] * 3 + [("b1", "other", "y", "1", "2"), ("b2", None, None, None, None), (None, "x", "y", "1", "2")]
    loans = [_loan("l1", "b1"), _loan("l1", "b2"), _loan("l1", "gone"), _loan("l2", "gone"), _loan("l3", None), _loan("L3", "b1"), _loan(None, "b1")]
    due = [("s1", "l1", 75.1, DAY)] * 2 + [("s2", "l2", 75.1, DAY), ("s3", None, 75.1, None), ("s4", "l3 ", 75.1, DAY)]
    paid = [("p1", "l3", 0.1, DAY), ("p2", "?", 0.1, DAY)]
    root = str(tmp_path / "book")
    _export(spark, tmp_path / "in", borrower_table=borrowers, loan_table=loans, payment_schedule=due, loan_repayment=paid)
    counts = load_exports(spark, str(tmp_path / "in"), root)
    assert [tuple(r) for r in counts.collect()] == [
        ("borrower_table", 6, 0, 3, 1, 2),
        ("loan_table", 7, 2, 1, 1, 3),
        ("payment_schedule", 5, 2, 0, 0, 3),
        ("loan_repayment", 2, 1, 0, 0, 1),
    ]
    book = stored_book.read_book(spark, root)
    assert sorted(r.loan_id for r in book.loans.collect()) == ["L3", "l1", "l3"]
    assert _rows(stored_book.refused_rows(spark, root, "payment_schedule").select("schedule_id", "outcome")) == [("s2", "orphan"), ("s4", "orphan")]
    refused = stored_book.refused_rows(spark, root, "loan_table").select("loan_id", "outcome")
    assert _rows(refused) == [("l1", "duplicate"), ("l1", "orphan"), ("l2", "orphan"), (None, "missing_id")]
    with pytest.raises(FileExistsError):
        load_exports(spark, str(tmp_path / "in"), root)


def test_a_line_that_does_not_fit_leaves_the_book_empty(spark, tmp_path):
    _export(spark, tmp_path / "in", borrower_table=[("b1", "x", "y", "1", "2")])
    (tmp_path / "in" / "loan_table-extra.csv").write_text("l1,b1,2/30/2024,12,1,1,1,1,1/1/2025\n")
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        load_exports(spark, str(tmp_path / "in"), str(tmp_path / "book"))
    assert stored_book.load_state(spark, str(tmp_path / "book")) is None


def test_a_large_table_is_exported_as_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    rows = spark.range(100).coalesce(1)
    csv_io.csv_export(rows, f"{tmp_path}/export")
    assert len(list(tmp_path.glob("export/part-*"))) == 10
    assert _rows(csv_io.csv_load(spark, f"{tmp_path}/export", rows.schema)) == _rows(rows)
