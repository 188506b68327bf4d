"""Tables that are replaced as a whole, without readers seeing half a table.

A published table is a folder with one sub-folder per version and a small file
that names the current one. A new version is written in full before that file
is switched in one atomic rename, so a run that stops leaves the old version in
place and can be repeated. Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendlens.sources.atomic_file import read_text, replace_text

CURRENT = "_CURRENT"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Make the rows the table's current version and read them back."""
    return publish_written(df.sparkSession, path, df.write.parquet).select(*df.columns)


def publish_written(spark: SparkSession, path: str, write: Callable[[str], None]) -> DataFrame:
    """Make what ``write`` puts into the folder it is given the current version, and read it back."""
    version = f"version-{uuid.uuid4().hex}"
    write(f"{path}/{version}")
    replace_text(spark, f"{path}/{CURRENT}", version)
    return read_published(spark, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a published table."""
    version = read_text(spark, f"{path}/{CURRENT}")
    if version is None:
        raise FileNotFoundError(f"no table was published under {path}")
    return spark.read.parquet(f"{path}/{version}")
