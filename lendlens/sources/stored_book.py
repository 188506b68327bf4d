"""A stored loan book: four tables in one folder that change together.

Each table is a list of parts, and one small file names the parts of all four.
A job writes new parts first and then replaces that file, so readers see every
table either before or after a change, and a job that stops half-way leaves the
book as it was. Parts that were replaced stay until their owner removes them.

A part holds its rows by what became of them. ``kept`` and ``added`` rows make
up the table; a refused row lies beside them under the reason for refusing it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens import schemas
from lendlens.sources.atomic_file import read_state, replace_state
from lendlens.sources.tables import LoanBook

TABLES = {
    "borrower_table": schemas.BORROWER,
    "loan_table": schemas.LOAN,
    "payment_schedule": schemas.SCHEDULE,
    "loan_repayment": schemas.REPAYMENT,
}
KEPT, ADDED = "kept", "added"
_STATE = "_STATE"


def load_state(spark: SparkSession, root: str) -> dict | None:
    """What the book consists of: part names by table, and whatever its jobs note; None without a book."""
    return read_state(spark, f"{root}/{_STATE}")


def switch_state(spark: SparkSession, root: str, state: dict) -> None:
    replace_state(spark, f"{root}/{_STATE}", state)


def write_part(rows: DataFrame, root: str, table: str) -> str:
    """Write rows with an ``outcome`` column as a new part, which belongs to no table yet; returns its name."""
    part = f"p{uuid.uuid4().hex}"
    columns = TABLES[table].fieldNames()
    rows.select(*columns, "outcome").write.partitionBy("outcome").parquet(f"{root}/{table}/part={part}")
    return part


def read_parts(spark: SparkSession, root: str, table: str, parts: list[str]) -> DataFrame:
    """All rows of some parts, refused ones included, with their part and outcome."""
    schema = T.StructType([*TABLES[table].fields, T.StructField("part", T.StringType()), T.StructField("outcome", T.StringType())])
    if not parts:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{table}/part={part}" for part in parts]
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*paths)


def read_stored(spark: SparkSession, root: str, table: str, parts: list[str]) -> DataFrame:
    """The rows that make up a table with these parts."""
    rows = read_parts(spark, root, table, parts)
    return rows.where(F.col("outcome").isin(KEPT, ADDED)).select(*TABLES[table].fieldNames())


def read_book(spark: SparkSession, root: str) -> LoanBook:
    """The four tables as they are now."""
    state = load_state(spark, root)
    if state is None:
        raise FileNotFoundError(f"there is no loan book under {root}")
    return LoanBook(*(read_stored(spark, root, table, state["tables"][table]) for table in TABLES))


def refused_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows that were refused when the table's present parts were written, with the reason as ``outcome``."""
    rows = read_parts(spark, root, table, load_state(spark, root)["tables"][table])
    return rows.where(~F.col("outcome").isin(KEPT, ADDED)).drop("part")


def outcomes(spark: SparkSession, root: str, table: str, part: str) -> dict[str, int]:
    """How many rows of a part had each outcome."""
    return {r["outcome"]: r["count"] for r in read_parts(spark, root, table, [part]).groupBy("outcome").count().collect()}
