"""Skew handling for joins whose key can be very hot.

One loan (a dealer floor-plan facility) can hold a large share of all
repayment rows. A plain shuffle join sends every row of that key to one
task. The join here splits each key by the size of its own output, so what
one task makes does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
#: Output rows of one key that a single join task may make.
ROWS_PER_TASK = 200_000
#: Packs that such a number of rows is split into, so that a sort can deal them out evenly.
PACKS_PER_TASK = 64


def salt_buckets(big: DataFrame, small: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows (key, _buckets) of the keys whose join output exceeds ``rows_per_task``.

    Both sides are counted with partial aggregates, so a hot key does not
    overload a task here either.
    """
    output = big.groupBy(key).agg(F.count("*").alias("_big")).join(small.groupBy(key).agg(F.count("*").alias("_small")), key)
    buckets = F.ceil(F.col("_big") * F.col("_small") / rows_per_task)
    return output.select(key, F.least(buckets, F.col("_big")).cast("int").alias("_buckets")).where("_buckets > 1")


def packed(columns: list[str]) -> list[Column]:
    """Aggregates that put each column's values, nulls included, into an array; all in the same order."""
    rows = F.collect_list(F.struct(*columns))
    return [rows.getField(c).alias(c) for c in columns]


def unpacked(packs: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each value in the packed columns; a missing pack gives one row of nulls."""
    others = [c for c in packs.columns if c not in columns]
    first, *rest = columns
    rows = packs.select(*others, *rest, F.posexplode_outer(first).alias("_at", first))
    return rows.select(*others, first, *[F.get(c, F.col("_at")).alias(c) for c in rest])


def join_packs(
    small: DataFrame, big: DataFrame, key: str, columns: list[str], spread_by: list[str], buckets: DataFrame
) -> DataFrame:
    """Left join of ``small`` with ``columns`` of ``big``, whose matches come packed.

    Keys in ``buckets`` (see :func:`salt_buckets`) are hot: their rows of
    ``big`` get a salt from a hash of ``spread_by`` and make one pack for each
    salt; their rows of ``small`` are repeated once per salt. Other keys have
    one pack. Unpacking gives the rows of ``small.join(big, key, "left")``.
    """
    # Each hot key stands for very many output rows, so there are few of them.
    hot = F.broadcast(buckets.select(key, (F.col("_buckets") * PACKS_PER_TASK).alias("_packs")))
    count = F.coalesce("_packs", F.lit(1))
    packs = (
        big.join(hot, key, "left")
        .withColumn(SALT, F.pmod(F.xxhash64(*spread_by), count).cast("int"))
        .groupBy(key, SALT)
        .agg(*packed(columns))
        .withColumn("_matched", F.lit(True))
    )
    spread = small.join(hot, key, "left").withColumn(SALT, F.explode(F.sequence(F.lit(0), count - 1)))
    # A salt of a hot key that no row got is no missing match.
    return spread.join(packs, [key, SALT], "left").where("_matched or _packs is null").drop("_matched", "_packs", key)
