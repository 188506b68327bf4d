"""Streaming jobs over the landed capture runs.

* ``incremental_rate_ingest``: each call appends the records of newly landed
  runs to the rate log. The CSV file sink commits each micro-batch in its
  metadata log, so a rerun with no new input appends nothing, a failed call
  is retried from the checkpoint, and readers only ever see whole batches.
* ``streaming_run_dedup``: each run id is passed downstream once.
* ``streaming_daily_rate_window``: daily per-currency statistics by capture
  time, with a seven-day watermark for late-landing runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens import session
from lendlens.functions import dates
from lendlens.plans import rates
from lendlens.sources import rate_log
from lendlens.sources.tables import read_table
from lendlens.streaming.batches import BatchParts, run_available_now, stream_table

_CSV = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def incremental_rate_ingest(runs_stream: DataFrame, codes: list[str], log_dir: str, checkpoint: str) -> None:
    """Append the records of every run landed since the last call, then stop."""
    records = rates.exchange_rate_records(runs_stream, codes).select(*rate_log.RECORD_COLUMNS)
    query = (
        records.writeStream.format("csv")
        .options(**_CSV)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(log_dir)
    )
    query.awaitTermination()


DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("collector", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def streaming_run_dedup(runs_stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Emit each run id once, from its earliest-landed row.

    The stream's state remembers in which batch an id first came. A batch
    emits the ids that are new in it, at the same cost however long the history.
    """
    columns = ["landed_at", "fetched_at", "collector"]
    seen = (
        runs_stream.where(F.col("run_id").isNotNull())
        .withColumn("now", F.current_timestamp())  # the same for a whole batch, also when it is repeated
        .groupBy("run_id")
        .agg(F.min(F.struct(*columns)).alias("first"), F.min("now").alias("came"), F.max("now").alias("batch"))
    )
    parts = BatchParts(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("came = batch").select("run_id", "first.*").select(*DEDUP_SCHEMA.fieldNames())
        parts.write(fresh, "runs", batch_id)

    run_available_now(seen, checkpoint, process, output_mode="update")


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("currency_to", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("mean_rate", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
    ]
)


def streaming_daily_rate_window(
    runs_stream: DataFrame, codes: list[str], out_dir: str, checkpoint: str, lateness: str = "7 days"
) -> None:
    """Daily statistics per currency by capture time, accepting late runs.

    A day is written once, when the stream's capture time has passed its end by
    ``lateness``. Until then it lives in the stream's state: see :func:`open_days`.
    """
    quotes = rates.quote_rows(rates.parse_runs(runs_stream), codes).where(F.col("usd_rate").isNotNull())
    days = (
        quotes.select("_event_at", "currency_to", "usd_rate")
        .withWatermark("_event_at", lateness)
        .groupBy(F.window("_event_at", "1 day"), "currency_to")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("usd_rate").alias("total"), F.min("usd_rate").alias("low"), F.max("usd_rate").alias("high"))
    )
    parts = BatchParts(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        parts.write(_day_rows(batch), "days", batch_id)

    run_available_now(days, checkpoint, process)


def _day_rows(windows: DataFrame) -> DataFrame:
    mean = (F.col("total") / F.col("records")).alias("mean_rate")
    return windows.select(dates.utc_date(F.col("window.start")).alias("day"), "currency_to", "records", mean, "low", "high")


def closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final rows of all days that have closed."""
    return BatchParts(out_dir).read(spark, "days", WINDOW_SCHEMA).select(*WINDOW_SCHEMA.fieldNames())


def open_days(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The days that have not closed yet, with the values of all runs read so far, from the stream's state."""
    state = spark.read.format("statestore").load(checkpoint)
    counts = ["records", "total", "low", "high"]
    values = [F.col(f"value.`{field}`").alias(name) for field, name in zip(state.schema["value"].dataType.fieldNames(), counts)]
    return _day_rows(state.select(F.col("key").getField(state.schema["key"].dataType.fieldNames()[0]).alias("window"), "key.currency_to", *values))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _codes(spark: SparkSession, data_dir: str) -> list[str]:
    return rates.tracked_codes(read_table(spark, data_dir, "tracked_currencies"))


def run_incremental_rate_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed run into a fresh rate log and return the log."""
    work = session.new_work_dir(spark, "rate_ingest")
    incremental_rate_ingest(
        stream_table(spark, data_dir, "rate_runs"), _codes(spark, data_dir), f"{work}/log", f"{work}/checkpoint"
    )
    return rate_log.read_records(spark, f"{work}/log")


def run_restartable_rate_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then call again on the same checkpoint: the rerun adds nothing."""
    work = session.new_work_dir(spark, "rate_ingest")
    codes = _codes(spark, data_dir)
    for _ in range(2):
        incremental_rate_ingest(stream_table(spark, data_dir, "rate_runs"), codes, f"{work}/log", f"{work}/checkpoint")
    return rate_log.read_records(spark, f"{work}/log")


def run_streaming_run_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    work = session.new_work_dir(spark, "run_dedup")
    streaming_run_dedup(stream_table(spark, data_dir, "rate_runs"), f"{work}/out", f"{work}/checkpoint")
    return BatchParts(f"{work}/out").read(spark, "runs", DEDUP_SCHEMA).drop("batch_id")


def run_streaming_daily_rate_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed days and, as the input ends here, those still open."""
    work = session.new_work_dir(spark, "daily_rate_window")
    streaming_daily_rate_window(
        stream_table(spark, data_dir, "rate_runs"), _codes(spark, data_dir), f"{work}/out", f"{work}/checkpoint"
    )
    return closed_days(spark, f"{work}/out").unionByName(open_days(spark, f"{work}/checkpoint"))


STREAMING_RUN_DEDUP_SQL = """
SELECT run_id, collector, fetched_at, landed_at FROM rate_runs WHERE run_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY landed_at, fetched_at, collector) = 1
"""

STREAMING_DAILY_RATE_WINDOW_SQL = (
    rates._QUOTES_SQL
    + """
SELECT CAST(COALESCE(fetched_at, landed_at) AT TIME ZONE 'UTC' AS DATE) AS day, currency_to,
       COUNT(*) AS records, AVG(usd_rate) AS mean_rate, MIN(usd_rate) AS low, MAX(usd_rate) AS high
FROM rated WHERE usd_rate IS NOT NULL
GROUP BY 1, 2
"""
)
