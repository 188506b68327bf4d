"""Landed capture runs stored as JSON lines.

Whatever fetches the provider's responses lands one JSON object per run:
``run_id``, ``collector``, ``fetched_at``, ``landed_at``, the raw ``forward``
body and the raw ``inverse`` bodies. The bodies stay text here; they are
parsed against the payload schema by the rate jobs. Files may lie in
sub-folders, for example one for each month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens import schemas

_JSON = {
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "recursiveFileLookup": True,
}
#: The file stream forgets, and then skips, files older than this; landings may come late.
REMEMBERED = "36500d"


def read_landed_runs(spark: SparkSession, path: str) -> DataFrame:
    """Scan JSON-lines landings with the run schema (no inference pass)."""
    return spark.read.schema(schemas.RATE_RUNS).options(**_JSON).json(path)


def stream_landed_runs(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """The same landings as a file stream, for incremental ingest."""
    return (
        spark.readStream.schema(schemas.RATE_RUNS)
        .options(**_JSON)
        .option("maxFileAge", REMEMBERED)
        .option("maxFilesPerTrigger", files_per_batch)
        .json(path)
    )
