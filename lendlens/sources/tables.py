"""Typed scans of the stored tables.

Each table is read with its declared schema, so no file footers are sampled
for inference and every later projection is pruned down to the Parquet read
schema by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named table with its declared column types."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class LoanBook:
    """The four loan tables as typed DataFrames."""

    borrowers: DataFrame
    loans: DataFrame
    schedule: DataFrame
    repayments: DataFrame


def read_loan_book(spark: SparkSession, data_dir: str) -> LoanBook:
    return LoanBook(
        borrowers=read_table(spark, data_dir, "borrower_table"),
        loans=read_table(spark, data_dir, "loan_table"),
        schedule=read_table(spark, data_dir, "payment_schedule"),
        repayments=read_table(spark, data_dir, "loan_repayment"),
    )
