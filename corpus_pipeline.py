"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and returns those it
keeps, with the same columns; the last returns the packed pieces. ``run``
writes every stage's result as Parquet before the next one reads it, so a
stage neither repeats earlier work nor loses it with an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.contamination import drop_contaminated
from lendlens.llm.languages import confident, fit_on
from lendlens.llm.near_duplicates import drop_near_duplicates
from lendlens.llm.packing import pack_documents
from lendlens.llm.repeated_lines import delete_repeated_runs
from lendlens.llm.tables import benchmark, documents, stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as those without letters."""
    return docs.where(confident(F.col("text"), fit_on(docs)))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete later copies of repeated passages, and documents of which nothing is left."""
    kept = delete_repeated_runs(docs)
    kept = kept.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", size).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages for a twentieth or more."""
    return drop_contaminated(docs, benchmark(spark, tables_dir))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1,024."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language", known_language),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
