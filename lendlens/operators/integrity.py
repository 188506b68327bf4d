"""Data-quality checks for tables that have no enforced keys.

Stored files enforce no primary or foreign keys, so each constraint is a job
that returns the offending rows. Every check aggregates before it joins:
exact repeated rows are collapsed with a partial (map-side) aggregate, so a
table full of repeats or one very hot key never reaches a single task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_multiplicity(df: DataFrame) -> DataFrame:
    """Distinct full rows (nulls equal) with how often each occurs, as ``_n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values on two or more rows, plus the null key if present.

    row_count counts every row; distinct_rows the distinct full rows among
    them (1 means exact repeats only, more means conflicting copies).
    """
    return (
        row_multiplicity(df)
        .groupBy(key)
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where((F.col("row_count") > 1) | F.col(key).isNull())
    )


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null ``key`` matches no parent key value.

    Parent keys are reduced to distinct values first; the anti join keeps
    every child row, repeats included. Tasks hold parent keys only: child rows
    are looked up as they come, never sorted, so one key may have any number.
    """
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(
        keys.hint("shuffle_hash"), F.col(key) == F.col("_pk"), "left_anti"
    )


def duplicate_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows and repeated groups."""
    parts = []
    for name, df in tables.items():
        counts = row_multiplicity(df).agg(
            F.sum("_n").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
        )
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                F.col("distinct_rows").cast("bigint"),
                (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                F.col("repeated_groups").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def conflicting_copies(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table, id, column) where an id's distinct rows disagree on a column."""
    distinct_rows = df.distinct()
    versions = (
        distinct_rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )
    others = [c for c in df.columns if c != key]
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in others
            ]
        )
    ).alias("_cell")
    long = distinct_rows.join(versions, key).select(key, "versions", cells)
    return (
        long.select(key, "versions", "_cell.column_name", "_cell.value")
        .distinct()
        .groupBy(key, "versions", "column_name")
        .agg(F.count(F.lit(1)).alias("values"))
        .where(F.col("values") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("id"),
            "column_name",
            F.col("versions").cast("bigint"),
            F.col("values").cast("bigint"),
        )
    )


def type_violations(raw: DataFrame, schema: T.StructType, row_key: list[str]) -> DataFrame:
    """(row key, column, value) for every text field that does not fit its type.

    ``raw`` holds the columns of ``schema`` as text (as loaded from a file);
    a field fails when it is present and does not parse as its declared type
    under the delivery rules (signed integers in range, decimal or exponent
    numbers, ``M/d/yyyy`` dates naming a real day).
    """
    from lendlens.sources.delivery import fits

    checks = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f.name).cast("string").alias("value"),
                (~fits(F.col(f.name).cast("string"), f.dataType)).alias("bad"),
            )
            for f in schema.fields
        ]
    )
    return raw.select(*row_key, F.explode(F.filter(checks, lambda c: c["bad"])).alias("_c")).select(
        *row_key, "_c.column_name", "_c.value"
    )
