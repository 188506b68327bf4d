"""Hard negatives against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from lendlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score int"


def _all_pairs(rows, positives=5, negatives=10):
    rows = [(i, lab, v) for i, lab, v, *_ in rows if None not in (i, lab, v)]

    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    found = []
    for i, label, v in rows:
        if i % 5:
            continue
        scored = sorted((-score(v, w), j, other == label) for j, other, w in rows if j != i)
        for p, pid, _ in [s for s in scored if s[2]][:positives]:
            inside = [s for s in scored if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found += [(i, pid, rank, n, -p, -s) for rank, (s, n, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("anchors", [7, hn.ANCHORS])
def test_equals_all_pairs(spark, monkeypatch, anchors):
    """With ties, equal vectors, other lengths, missing values, and one and several passes."""
    monkeypatch.setattr(hn, "ANCHORS", anchors)
    monkeypatch.setattr(hn, "ROWS", 50)
    rng = random.Random(4)
    rows = []
    for i in range(300):
        vector = [float(rng.randint(-3, 6)) for _ in range(rng.choice([20, 20, 20, 3, 0]))]
        rows.append((i, rng.choice([1, 1, 2, 3]), vector, "x", 1))
    rows += [(i, 2, rows[20][2], "x", 1) for i in range(300, 330)]
    rows += [(330, None, [1.0], "x", 1), (335, 1, None, "x", 1), (None, 1, [1.0], "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = hn.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == _all_pairs(rows)


def test_whole_numbers(spark):
    values = [[0.5, -0.001], [None, 1.0], [float("nan")], [float("-inf")], [], None]
    rows = spark.createDataFrame([(v,) for v in values], "v array<float>").select(hn.whole_numbers(F.col("v")))
    assert [r[0] for r in rows.collect()] == [[128, -1], None, None, None, [], None]


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "x", 1)], SCHEMA)
    assert hn.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hn.hard_negatives(table, F.lit(False)).count() == 0
    assert hn.hard_negatives(table, F.lit(True)).count() == 0
