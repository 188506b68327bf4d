"""The rate history: the old text log plus newly captured records.

* ``rate_log_append``: seed a log folder with the old log and append new
  records, then read the whole log back;
* ``rate_log_compaction``: one row per distinct record with its number of
  copies, written to a fresh folder and published with an atomic rename;
* ``daily_rate_summary``, ``daily_rate_fill``, ``rolling_rate_volatility``
  and ``rate_forecast_next_slot``: daily views of the USD rates.

Daily views aggregate to (currency, day) before any window, so every window
partition holds one row per calendar day and stays small at any volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens import session
from lendlens.functions import dates
from lendlens.plans import rates
from lendlens.sources import rate_log
from lendlens.sources.published import publish
from lendlens.sources.tables import read_table

HISTORY_KEY = ["captured_at", "currency_from", "usd_to_currency_rate", "currency_to_usd_rate", "currency_to"]


def records_as_history(records: DataFrame) -> DataFrame:
    """Rate records (text timestamp) in the typed history layout."""
    return records.select(
        dates.parse_utc_text(F.col("timestamp")).alias("captured_at"),
        "currency_from",
        F.col("USD_to_currency_rate").alias("usd_to_currency_rate"),
        F.col("currency_to_USD_rate").alias("currency_to_usd_rate"),
        "currency_to",
    )


def rate_log_compaction(old_log: DataFrame, records: DataFrame) -> DataFrame:
    """One row per distinct history record (nulls equal) with its copy count."""
    history = rate_log.read_log_table(old_log).drop("source_file").unionByName(records_as_history(records))
    return history.groupBy(*HISTORY_KEY).agg(F.count(F.lit(1)).alias("copies"))


def usd_history(compacted: DataFrame) -> DataFrame:
    return compacted.where(F.col("captured_at").isNotNull() & (F.col("currency_from") == "USD"))


def daily_rate_summary(compacted: DataFrame) -> DataFrame:
    """Per UTC day and currency: count, low, high, mean, open and close."""
    h = usd_history(compacted).where(F.col("usd_to_currency_rate").isNotNull())
    point = F.struct(F.col("captured_at"), F.col("usd_to_currency_rate").alias("rate"))
    return h.groupBy(dates.utc_date(F.col("captured_at")).alias("day"), "currency_to").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("usd_to_currency_rate").alias("low"),
        F.max("usd_to_currency_rate").alias("high"),
        F.avg("usd_to_currency_rate").alias("mean"),
        F.min(point)["rate"].alias("open"),
        F.max(point)["rate"].alias("close"),
    )


def daily_rate_fill(compacted: DataFrame, codes: list[str]) -> DataFrame:
    """A rate for every day and enabled currency, carrying the last known rate."""
    h = usd_history(compacted)
    span = h.agg(
        F.min(dates.utc_date(F.col("captured_at"))).alias("lo"),
        F.max(dates.utc_date(F.col("captured_at"))).alias("hi"),
    ).first()
    if span is None or span["hi"] is None:
        return h.sparkSession.createDataFrame(
            [], "day date, currency_to string, rate double, observed_at timestamp, days_stale int"
        )
    last_day = span["hi"]
    point = F.struct(F.col("captured_at"), F.col("usd_to_currency_rate").alias("rate"))
    daily = (
        h.where(F.col("usd_to_currency_rate").isNotNull() & F.col("currency_to").isin(codes or [""]))
        .groupBy("currency_to", dates.utc_date(F.col("captured_at")).alias("day"))
        .agg(F.max(point).alias("_last"))
    )
    first_days = daily.groupBy("currency_to").agg(F.min("day").alias("_first"))
    grid = first_days.select(
        "currency_to",
        F.explode(F.sequence(F.col("_first"), F.lit(last_day))).alias("day"),
        F.lit(None).cast(daily.schema["_last"].dataType).alias("_last"),
        F.lit(1).alias("_is_grid"),
    )
    both = daily.withColumn("_is_grid", F.lit(0)).unionByName(grid)
    w = (
        Window.partitionBy("currency_to")
        .orderBy("day", "_is_grid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = both.withColumn("_seen", F.last("_last", ignorenulls=True).over(w)).where("_is_grid = 1")
    return filled.select(
        "day",
        "currency_to",
        F.col("_seen.rate").alias("rate"),
        F.col("_seen.captured_at").alias("observed_at"),
        F.datediff("day", dates.utc_date(F.col("_seen.captured_at"))).alias("days_stale"),
    )


def rolling_rate_volatility(summary: DataFrame, window_days: int = 30, min_returns: int = 10) -> DataFrame:
    """Sample standard deviation of daily log returns over 30 calendar days."""
    by_day = Window.partitionBy("currency_to").orderBy("day")
    closes = summary.select("day", "currency_to", "close").withColumn(
        "_ret", F.ln(F.col("close") / F.lag("close").over(by_day))
    )
    rolling = (
        Window.partitionBy("currency_to")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(window_days - 1), 0)
    )
    n = F.count("_ret").over(rolling)
    return closes.select(
        "day",
        "currency_to",
        n.alias("returns"),
        F.when(n >= min_returns, F.stddev_samp("_ret").over(rolling)).alias("volatility"),
    )


def rate_forecast_next_slot(compacted: DataFrame, slot_hours=(1, 23), lookback_days: int = 30) -> DataFrame:
    """Forecast each currency's USD rate at its next capture slot.

    The forecast is the last captured rate moved by the mean per-slot log
    drift of the last ``lookback_days`` daily closes (half a daily return per
    slot, as there are two slots a day), with the recent per-slot volatility
    as its spread.
    """
    summary = daily_rate_summary(compacted)
    vol = rolling_rate_volatility(summary, lookback_days, 2)
    by_day = Window.partitionBy("currency_to").orderBy("day")
    recent = (
        summary.withColumn("_ret", F.ln(F.col("close") / F.lag("close").over(by_day)))
        .withColumn("_last_day", F.max("day").over(Window.partitionBy("currency_to")))
        .where(F.col("day") > F.date_sub("_last_day", lookback_days))
        .groupBy("currency_to")
        .agg(F.avg("_ret").alias("_daily_drift"), F.max("day").alias("day"))
    )
    latest = (
        usd_history(compacted)
        .where(F.col("usd_to_currency_rate") > 0)
        .groupBy("currency_to")
        .agg(F.max(F.struct("captured_at", "usd_to_currency_rate")).alias("_p"))
    )
    slots = sorted(slot_hours)
    last_at = F.col("_p.captured_at")
    day_start = F.unix_date(dates.utc_date(last_at)).cast("bigint") * 86400
    candidates = F.array(
        *[F.timestamp_seconds(day_start + h * 3600) for h in slots],
        F.timestamp_seconds(day_start + 86400 + slots[0] * 3600),
    )
    next_slot = F.get(F.filter(candidates, lambda s: s > last_at), 0)
    drift = F.coalesce(F.col("_daily_drift"), F.lit(0.0)) / len(slots)
    return (
        latest.join(recent, "currency_to", "left")
        .join(vol.select("currency_to", "day", "volatility"), ["currency_to", "day"], "left")
        .select(
            "currency_to",
            last_at.alias("last_captured_at"),
            F.col("_p.usd_to_currency_rate").alias("last_rate"),
            next_slot.alias("next_slot"),
            (F.col("_p.usd_to_currency_rate") * F.exp(drift)).alias("forecast_rate"),
            (F.col("volatility") / F.sqrt(F.lit(float(len(slots))))).alias("slot_volatility"),
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "rate_runs")
    codes = rates.tracked_codes(read_table(spark, data_dir, "tracked_currencies"))
    return rates.exchange_rate_records(runs, codes)


def run_rate_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_log.read_log_table(read_table(spark, data_dir, "rate_log"))


def run_rate_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a log folder with the old log, append new records, read it all back."""
    log_dir = session.new_work_dir(spark, "rate_log")
    rate_log.append_records(rate_log.log_text_as_records(read_table(spark, data_dir, "rate_log")), log_dir)
    rate_log.append_records(_new_records(spark, data_dir), log_dir)
    return rate_log.read_records(spark, log_dir)


def run_rate_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact old log plus new records; publish the result atomically."""
    return publish(_compacted(spark, data_dir), f"{session.new_work_dir(spark, 'rate_history')}/compacted")


def _compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_log_compaction(read_table(spark, data_dir, "rate_log"), _new_records(spark, data_dir))


def run_daily_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rate_summary(_compacted(spark, data_dir))


def run_daily_rate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = rates.tracked_codes(read_table(spark, data_dir, "tracked_currencies"))
    return daily_rate_fill(_compacted(spark, data_dir), codes)


def run_rolling_rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_rate_volatility(daily_rate_summary(_compacted(spark, data_dir)))


def run_rate_forecast_next_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_forecast_next_slot(_compacted(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

RATE_LOG_READ_SQL = """
SELECT source_file,
       CAST(TRY_STRPTIME("timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS captured_at,
       COALESCE(currency_from, '') AS currency_from,
       TRY_CAST(NULLIF(USD_to_currency_rate, '') AS DOUBLE) AS usd_to_currency_rate,
       TRY_CAST(NULLIF(currency_to_USD_rate, '') AS DOUBLE) AS currency_to_usd_rate,
       currency_to
FROM rate_log
WHERE "timestamp" IS DISTINCT FROM 'timestamp'
"""

RATE_LOG_COMPACTION_SQL = f"""
WITH hist AS (
  SELECT captured_at, currency_from, usd_to_currency_rate, currency_to_usd_rate, currency_to
  FROM ({RATE_LOG_READ_SQL}) old
  UNION ALL
  SELECT CAST(TRY_STRPTIME("timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP), currency_from,
         USD_to_currency_rate, currency_to_USD_rate, currency_to
  FROM ({rates.EXCHANGE_RATE_RECORDS_SQL}) new
)
SELECT captured_at, currency_from, usd_to_currency_rate, currency_to_usd_rate, currency_to, COUNT(*) AS copies
FROM hist GROUP BY ALL
"""

DAILY_RATE_SUMMARY_SQL = f"""
WITH h AS (
  SELECT captured_at, currency_to, usd_to_currency_rate AS r FROM ({RATE_LOG_COMPACTION_SQL}) c
  WHERE captured_at IS NOT NULL AND currency_from = 'USD' AND usd_to_currency_rate IS NOT NULL
)
SELECT CAST(captured_at AS DATE) AS day, currency_to, COUNT(*) AS records, MIN(r) AS low, MAX(r) AS high,
       AVG(r) AS mean, min({{'t': captured_at, 'r': r}}).r AS open, max({{'t': captured_at, 'r': r}}).r AS close
FROM h GROUP BY 1, 2
"""

RATE_LOG_APPEND_SQL = f"""
SELECT "timestamp", COALESCE(NULLIF(currency_from, ''), '') AS currency_from,
       TRY_CAST(NULLIF(USD_to_currency_rate, '') AS DOUBLE) AS USD_to_currency_rate,
       TRY_CAST(NULLIF(currency_to_USD_rate, '') AS DOUBLE) AS currency_to_USD_rate, currency_to
FROM rate_log WHERE "timestamp" IS DISTINCT FROM 'timestamp'
UNION ALL
SELECT * FROM ({rates.EXCHANGE_RATE_RECORDS_SQL}) new
"""

ROLLING_RATE_VOLATILITY_SQL = f"""
WITH s AS ({DAILY_RATE_SUMMARY_SQL}),
r AS (SELECT day, currency_to, ln(close / LAG(close) OVER (PARTITION BY currency_to ORDER BY day)) AS ret FROM s)
SELECT day, currency_to, COUNT(ret) OVER w AS returns,
       CASE WHEN COUNT(ret) OVER w >= 10 THEN stddev_samp(ret) OVER w END AS volatility
FROM r WINDOW w AS (PARTITION BY currency_to ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

DAILY_RATE_FILL_SQL = f"""
WITH h AS (
  SELECT * FROM ({RATE_LOG_COMPACTION_SQL}) c WHERE captured_at IS NOT NULL AND currency_from = 'USD'
), span AS (
  SELECT MAX(CAST(captured_at AS DATE)) AS hi FROM h
), daily AS (
  SELECT currency_to, CAST(captured_at AS DATE) AS day,
         max({{'t': captured_at, 'r': usd_to_currency_rate}}) AS p
  FROM h
  WHERE usd_to_currency_rate IS NOT NULL
    AND currency_to IN (SELECT currency_code FROM tracked_currencies WHERE enabled)
  GROUP BY 1, 2
), grid AS (
  SELECT f.currency_to, CAST(d AS DATE) AS day
  FROM (SELECT currency_to, MIN(day) AS first_day FROM daily GROUP BY 1) f, span,
       generate_series(f.first_day, span.hi, INTERVAL 1 DAY) t(d)
)
SELECT g.day, g.currency_to, d.p.r AS rate, d.p.t AS observed_at,
       CAST(g.day - CAST(d.p.t AS DATE) AS INTEGER) AS days_stale
FROM grid g ASOF JOIN daily d ON g.currency_to = d.currency_to AND g.day >= d.day
"""
