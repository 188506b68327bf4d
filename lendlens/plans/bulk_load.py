"""Loading a folder of export files into an empty loan book.

Files have no header line and are named after their table. Tables are loaded
parents first, so that each row can be checked against the loaded keys:

* a loan of an unknown borrower, and an instalment or repayment of an unknown
  loan, is an ``orphan``; a row that names no parent at all is not;
* ``borrower_table`` and ``loan_table`` take one row for each id. Others with
  that id, exact repeats included, are ``duplicate`` and rows without an id
  ``missing_id``.

Refused rows are written beside the loaded ones, under their reason. A line
that does not fit its table's types stops the load, and the book stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import session
from lendlens.sources import stored_book as book
from lendlens.sources.csv_io import csv_load

#: For each table with a unique key, that key.
UNIQUE = {"borrower_table": "borrower_id", "loan_table": "loan_id"}
#: For each table with a parent, the parent and the column that both have.
PARENT = {
    "loan_table": ("borrower_table", "borrower_id"),
    "payment_schedule": ("loan_table", "loan_id"),
    "loan_repayment": ("loan_table", "loan_id"),
}


def flag_orphans(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Adds ``outcome``: "orphan" for rows whose key no parent has, else null. Parents have one row per key."""
    known = parents.select(key, F.lit(True).alias("_known"))
    orphan = F.col(key).isNotNull() & F.col("_known").isNull()
    return rows.join(known, key, "left").withColumn("outcome", F.when(orphan, "orphan")).drop("_known")


def flag_duplicates(stored: DataFrame, key: str) -> DataFrame:
    """Gives every stored row without an outcome one: the first row of each key is added, others are refused.

    A row is told from its exact repeats by its place in the stored files. Only
    one place for each key is shuffled, so a key that very many rows share
    fills no task.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = stored.select("*", place.alias("_place"))
    first = rows.where("outcome is null").groupBy(key).agg(F.min("_place").alias("_first"))
    outcome = (
        F.when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(F.col(key).isNull(), "missing_id")
        .when(F.col("_place") == F.col("_first"), book.ADDED)
        .otherwise("duplicate")
    )
    return rows.join(first, key, "left").withColumn("outcome", outcome)


def load_exports(spark: SparkSession, exports: str, root: str) -> DataFrame:
    """Load all export files of a folder into a new loan book under ``root``.

    Returns one row per table: table_name, rows_read, orphans, duplicates,
    missing_ids and loaded.
    """
    if book.load_state(spark, root) is not None:
        raise FileExistsError(f"there is a loan book under {root} already")
    parts, counts = {}, []
    for table, schema in book.TABLES.items():
        rows = csv_load(spark, f"{exports}/{table}*", schema)
        if table in PARENT:
            parent, key = PARENT[table]
            rows = flag_orphans(rows, book.read_stored(spark, root, parent, parts[parent]), key)
        else:
            rows = rows.withColumn("outcome", F.lit(None).cast("string"))
        if table in UNIQUE:
            staged = session.new_work_dir(spark, f"{table}-staged")
            rows.write.parquet(staged)
            rows = flag_duplicates(spark.read.schema(rows.schema).parquet(staged), UNIQUE[table])
        parts[table] = [book.write_part(rows.fillna(book.ADDED, "outcome"), root, table)]
        found = book.outcomes(spark, root, table, parts[table][0])
        reasons = [found.get(o, 0) for o in ("orphan", "duplicate", "missing_id", book.ADDED)]
        counts.append((table, sum(found.values()), *reasons))
    book.switch_state(spark, root, {"tables": parts})
    columns = ("rows_read", "orphans", "duplicates", "missing_ids", "loaded")
    return spark.createDataFrame(counts, "table_name string, " + ", ".join(f"{c} long" for c in columns))
