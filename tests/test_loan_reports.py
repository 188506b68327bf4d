import datetime as dt
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendlens import schemas
from lendlens.sources.tables import LoanBook

D = dt.date


def hand_book(spark) -> LoanBook:
    """A small loan book whose expected reports were worked out by hand."""
    borrowers = [
        ("b1", "north", "lakeside", "00420", "7"),
        ("b2", "south", "hillview", "98001", "x"),
        ("b3", "east", "portside", "55555", "3"),
    ]
    loans = [
        ("L1", "b1", D(2024, 1, 10), 3, 1.1, 300, 30, 100.0, D(2024, 4, 30)),
        ("L2", "b1", D(2024, 1, 15), 2, 1.1, 400, 40, 200.0, D(2024, 3, 31)),
        ("L3", "b2", D(2024, 2, 1), 1, 1.1, 50, 5, 50.0, D(2024, 3, 31)),
        ("L4", "b2", D(2024, 1, 5), 3, 1.1, 240, 24, 80.0, D(2024, 4, 30)),
        ("L5", "b2", D(2024, 1, 20), 1, 1.1, 60, 6, 60.0, D(2024, 2, 29)),
    ]
    schedule = [
        ("s11", "L1", 100.0, D(2024, 2, 10)),
        ("s12", "L1", 100.0, D(2024, 3, 10)),
        ("s13", "L1", 100.0, D(2024, 4, 10)),
        ("s21", "L2", 200.0, D(2024, 2, 15)),
        ("s22", "L2", 200.0, D(2024, 3, 15)),
        ("s41", "L4", 80.0, D(2024, 2, 5)),
        ("s42", "L4", 80.0, D(2024, 3, 5)),
        ("s43", "L4", 80.0, D(2024, 4, 5)),
        ("s51", "L5", 60.0, D(2024, 2, 20)),
    ]
    repayments = [
        ("p11", "L1", 100.0, D(2024, 2, 10)),
        ("p13", "L1", 75.5, D(2024, 4, 17)),
        ("p12", "L1", 100.0, D(2024, 3, 12)),
        ("p31", "L3", 50.0, D(2024, 3, 1)),
        ("p41", "L4", 80.0, D(2024, 3, 5)),
        ("p42", "L4", 90.0, D(2024, 3, 5)),
        ("p51", "L5", 40.0, D(2024, 2, 20)),
        ("p52", "L5", 20.0, None),
    ]
    return LoanBook(
        spark.createDataFrame(borrowers, schemas.BORROWER),
        spark.createDataFrame(loans, schemas.LOAN),
        spark.createDataFrame(schedule, schemas.SCHEDULE),
        spark.createDataFrame(repayments, schemas.REPAYMENT),
    )


def by_loan(rows, key, value):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append(r[value])
    return out


def _tables(data_dir):
    names = ["borrower_table", "loan_table", "payment_schedule", "loan_repayment"]
    return [pq.read_table(f"{data_dir}/{n}.parquet").to_pylist() for n in names]


def _last(rows, date, amount, key):
    """Per loan the row with the latest date (none counts as latest), then the greatest id and amount."""
    last = {}
    for r in rows:
        order = (r[date] is None, r[date] or dt.date.min, r[key] or "", r[amount] is not None, r[amount] or 0)
        if r["loan_id"] is not None and (r["loan_id"] not in last or order > last[r["loan_id"]][0]):
            last[r["loan_id"]] = (order, r[date], r[amount])
    return {k: v[1:] for k, v in last.items()}


def _owned(borrowers, loans):
    """Each loan with each row of its borrower."""
    of_id = defaultdict(list)
    for b in borrowers:
        of_id[b["borrower_id"]].append(b)
    return [(b, l) for l in loans for b in of_id[l["borrower_id"]]]


def test_hot_key_is_split_by_its_own_size(spark):
    """The number of parts of a key follows from its rows, whatever else the table holds."""
    from lendlens.operators import skew

    hot = spark.range(1000).select(F.lit("hot").alias("k"), "id")
    small = spark.createDataFrame([("hot", 1), ("hot", 2)], "k string, v int")
    for others in (10, 50_000):
        big = hot.unionByName(spark.range(others).select(F.concat(F.lit("cold"), "id").alias("k"), "id"))
        assert [tuple(r) for r in skew.salt_buckets(big, small, "k", rows_per_task=100).collect()] == [("hot", 20)]


def repeated_book(spark) -> LoanBook:
    """The hand-made book with every row twice, missing values, and a loan with many repayments."""
    book = hand_book(spark)
    nulls = LoanBook(
        spark.createDataFrame([("b4", None, None, None, None)], schemas.BORROWER),
        spark.createDataFrame([("L6", "b4", *[None] * 7), (None, "b4", *[None] * 7)], schemas.LOAN),
        spark.createDataFrame([("s61", "L6", None, None), ("s62", "L6", 5.0, D(2024, 5, 1)), ("s0", None, 1.0, None)], schemas.SCHEDULE),
        spark.createDataFrame(
            [("p60", "L6", None, None), ("p0", None, 1.0, D(2024, 5, 1))]
            + [(f"q{i}", "L6", float(i % 7), D(2024, 5, 1) + dt.timedelta(days=i % 90)) for i in range(400)],
            schemas.REPAYMENT,
        ),
    )
    tables = {name: getattr(book, name).unionByName(getattr(nulls, name)) for name in vars(book)}
    return LoanBook(**{name: t.unionByName(t) for name, t in tables.items()})
