"""Scans of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.session import new_work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/benchmark.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the session's shared checkpoint folder and read back.

    Steps that follow neither repeat the work nor lose it with an executor, and
    Spark plans them with the table's real size.
    """
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
