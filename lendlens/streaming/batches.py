"""Building blocks for exactly-once stream jobs.

Streams read the stored tables as file sources and run with the
``availableNow`` trigger: each call processes everything landed and not yet
processed, then stops. Progress lives in the checkpoint, so a stopped or
failed call resumes where the last committed batch ended.

Jobs whose output is not a plain append use ``foreachBatch`` with
:class:`BatchParts`: every micro-batch writes its partial result to a folder
named by its batch id. A retried batch overwrites exactly its own folder, so
each input row is counted once however often a batch is retried, and the
final table is an aggregate over the (much smaller) partial results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens import schemas
from lendlens.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table as a file stream with its declared schema.

    A table stored as one file is addressed by a one-file glob, which the file
    source lists like a folder; a table stored as a folder of files streams
    every file landed in it.
    """
    path = table_path(data_dir, name)
    return spark.readStream.schema(schemas.TABLES[name]).parquet(path[:-1] + f"[{path[-1]}]")


def run_available_now(
    stream: DataFrame,
    checkpoint: str,
    process: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all available input through ``process`` in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class BatchParts:
    """Per-batch partial results under ``root/<name>/batch_id=<n>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def read(self, spark: SparkSession, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All committed parts of ``name`` (only batches before ``before`` if given)."""
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        path = f"{self.root}/{name}"
        if not _exists(spark, path):
            return spark.createDataFrame([], full)
        df = spark.read.schema(full).parquet(path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df
