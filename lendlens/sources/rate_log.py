"""The comma-separated rate log.

The log is a folder of CSV part files, each starting with one header line in
record field order. Appends add new part files and never touch earlier
ones; readers skip each file's header, so header lines never come back as
data. Rates are written as the doubles they are and read back unchanged.

``read_log_table`` types the older log that was kept as raw text fields
(where whole runs were sometimes appended twice and header lines were read
back as data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import schemas
from lendlens.functions import dates
from lendlens.functions.payload import numeric
from lendlens.sources.csv_io import NULL_MARKER

_CSV = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RECORD_COLUMNS = [f.name for f in schemas.RATE_RECORD.fields]


def append_records(records: DataFrame, path: str) -> None:
    """Append rate records to the log folder, creating it when absent."""
    (
        records.select(*RECORD_COLUMNS)
        .write.mode("append")
        .options(**_CSV)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a log folder, or several, as typed rate records ('' for a missing base currency)."""
    df = (
        spark.read.schema(schemas.RATE_RECORD)
        .options(**_CSV)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .csv(path)
    )
    return df.withColumn("currency_from", F.coalesce("currency_from", F.lit("")))


def stream_records(spark: SparkSession, path: str) -> DataFrame:
    """The log folder as a stream of typed records (for downstream jobs)."""
    return (
        spark.readStream.schema(schemas.RATE_RECORD)
        .options(**_CSV)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )


def _blank_to_null(c: str):
    return F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c))


def clean_log_text(rate_log_text: DataFrame) -> DataFrame:
    """Drop header lines read back as data and normalise empty fields.

    A header line is one whose timestamp field is the word 'timestamp'.
    Empty rate fields become null, an empty or null base currency ''.
    """
    return rate_log_text.where(~F.col("timestamp").eqNullSafe("timestamp")).select(
        "source_file",
        "timestamp",
        F.coalesce(_blank_to_null("currency_from"), F.lit("")).alias("currency_from"),
        _blank_to_null("USD_to_currency_rate").alias("USD_to_currency_rate"),
        _blank_to_null("currency_to_USD_rate").alias("currency_to_USD_rate"),
        "currency_to",
    )


def read_log_table(rate_log_text: DataFrame) -> DataFrame:
    """Typed records of the text log: capture instant and numeric rates."""
    clean = clean_log_text(rate_log_text)
    return clean.select(
        "source_file",
        dates.parse_utc_text(F.col("timestamp")).alias("captured_at"),
        "currency_from",
        numeric(F.col("USD_to_currency_rate")).alias("usd_to_currency_rate"),
        numeric(F.col("currency_to_USD_rate")).alias("currency_to_usd_rate"),
        "currency_to",
    )


def log_text_as_records(rate_log_text: DataFrame) -> DataFrame:
    """The text log's rows as rate records, ready to be written to a log folder."""
    clean = clean_log_text(rate_log_text)
    return clean.select(
        "timestamp",
        "currency_from",
        numeric(F.col("USD_to_currency_rate")).alias("USD_to_currency_rate"),
        numeric(F.col("currency_to_USD_rate")).alias("currency_to_USD_rate"),
        "currency_to",
    )
