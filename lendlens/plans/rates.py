"""Exchange-rate capture: landed provider responses to two-way rate records.

A landed run holds the forward response (USD quotes for the tracked
currencies) and one inverse response per currency, each quoting that
currency's own rate back to USD. Every job here is row-local on the run:
bodies are parsed once per run, quotes are unnested with their position, and
the inverse rate is looked up inside the run's own array, so turning runs
into records needs no shuffle at all.

Defects are handled two ways: ``exchange_rate_records`` skips what cannot be
read, ``exchange_rate_records_strict`` drops every run that
``rate_run_validation`` does not pass as ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens import session
from lendlens.functions import dates, payload
from lendlens.sources import rate_log
from lendlens.sources.tables import read_table

def tracked_codes(tracked: DataFrame) -> list[str]:
    """Enabled currency codes, sorted.

    The list has one code per currency and does not grow with the captured
    runs, so it is inlined into plans.
    """
    rows = (
        tracked.where(F.col("enabled") & F.col("currency_code").isNotNull())
        .select("currency_code")
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in rows)


def parse_runs(runs: DataFrame) -> DataFrame:
    """Add the parsed forward body, parsed inverse bodies and capture time."""
    return runs.withColumns(
        {
            "_fwd": payload.parse_body(F.col("forward")),
            "_inv": payload.parse_bodies(F.col("inverse")),
            "_event_at": F.coalesce("fetched_at", "landed_at"),
        }
    )


def _is_tracked(code: Column, codes: list[str]) -> Column:
    return code.isin(codes) if codes else F.lit(False)


def quote_rows(parsed: DataFrame, codes: list[str]) -> DataFrame:
    """One row per forward quote of a tracked currency, with both rates."""
    q = parsed.select("*", F.posexplode(F.col("_fwd")["to"]).alias("_pos", "_q"))
    q = q.where(_is_tracked(F.col("_q")["quotecurrency"], codes))
    return q.withColumns(
        {
            "currency_to": F.col("_q")["quotecurrency"],
            "usd_rate": payload.numeric(F.col("_q")["mid"]),
            "inverse_rate": payload.inverse_rate(F.col("_inv"), F.col("_q")["quotecurrency"]),
        }
    )


def _records(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        dates.utc_text(F.col("_event_at")).alias("timestamp"),
        F.coalesce(F.col("_fwd")["from"], F.lit("")).alias("currency_from"),
        F.col("usd_rate").alias("USD_to_currency_rate"),
        F.col("inverse_rate").alias("currency_to_USD_rate"),
        "currency_to",
    )


def exchange_rate_records(runs: DataFrame, codes: list[str]) -> DataFrame:
    """Two-way USD rate records, one per run and tracked quote.

    Unreadable bodies, missing or empty quote lists give no rows; a
    non-numeric rate or a missing inverse gives a null rate.
    """
    return _records(quote_rows(parse_runs(runs), codes))


def run_status(codes: list[str]) -> Column:
    """The first failing check of a parsed run, or 'ok'."""
    fwd = F.col("_fwd")
    quotes = fwd["to"]
    tracked = F.filter(quotes, lambda q: _is_tracked(q["quotecurrency"], codes))
    return (
        F.when(payload.is_malformed(fwd), "malformed_forward")
        .when((fwd["code"].isNotNull() | fwd["message"].isNotNull()) & quotes.isNull(), "error_body")
        .when(quotes.isNull(), "missing_to")
        .when(F.size(quotes) == 0, "empty_to")
        .when(~payload.provider_timestamp_ok(fwd), "bad_provider_timestamp")
        .when(F.size(tracked) == 0, "no_tracked_quote")
        .when(F.exists(tracked, lambda q: payload.numeric(q["mid"]).isNull()), "missing_rate")
        .when(
            F.exists(
                tracked,
                lambda q: payload.inverse_rate(F.col("_inv"), q["quotecurrency"]).isNull(),
            ),
            "missing_inverse",
        )
        .otherwise("ok")
    )


def rate_run_validation(runs: DataFrame, codes: list[str]) -> DataFrame:
    """Each distinct landed run with 'ok' or its first defect."""
    return (
        parse_runs(runs.distinct())
        .withColumn("status", run_status(codes))
        .select("run_id", "collector", "fetched_at", "landed_at", "status")
    )


def exchange_rate_records_strict(runs: DataFrame, codes: list[str]) -> tuple[DataFrame, DataFrame]:
    """(records of runs that pass every check, rejected runs with their reason)."""
    checked = parse_runs(runs).withColumn("status", run_status(codes))
    accepted = _records(quote_rows(checked.where(F.col("status") == "ok"), codes))
    rejected = checked.where(F.col("status") != "ok").select(
        "run_id", "collector", "fetched_at", "landed_at", F.col("status").alias("reason")
    )
    return accepted, rejected


def _first_positive_quotes(codes: list[str]) -> Column:
    """The run's tracked quotes with a positive rate, first quote per currency."""
    valid = F.filter(
        F.col("_fwd")["to"],
        lambda q: _is_tracked(q["quotecurrency"], codes) & (payload.numeric(q["mid"]) > 0),
    )
    first = F.filter(
        valid,
        lambda q, i: ~F.exists(F.slice(valid, 1, i), lambda p: p["quotecurrency"] == q["quotecurrency"]),
    )
    return F.transform(
        first, lambda q: F.struct(q["quotecurrency"].alias("code"), payload.numeric(q["mid"]).alias("rate"))
    )


def cross_rates(runs: DataFrame, codes: list[str]) -> DataFrame:
    """Per distinct run, the rate between every two tracked currencies via USD.

    Pairs are formed inside the run's own quote array, which holds at most
    one entry per tracked currency, so no join or shuffle is involved.
    """
    parsed = parse_runs(runs.distinct()).withColumn("_rates", _first_positive_quotes(codes))
    pairs = F.flatten(
        F.transform(
            F.col("_rates"),
            lambda a: F.transform(
                F.filter(F.col("_rates"), lambda b: b["code"] != a["code"]),
                lambda b: F.struct(
                    a["code"].alias("from_currency"),
                    b["code"].alias("to_currency"),
                    (b["rate"] / a["rate"]).alias("cross_rate"),
                ),
            ),
        )
    )
    return parsed.select(
        "run_id", dates.utc_text(F.col("_event_at")).alias("timestamp"), F.explode(pairs).alias("_p")
    ).select("run_id", "timestamp", "_p.from_currency", "_p.to_currency", "_p.cross_rate")


def rate_pair_consistency(records: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Records whose forward and separately quoted inverse rates disagree."""
    usd, inv = F.col("USD_to_currency_rate"), F.col("currency_to_USD_rate")
    dev = usd * inv - F.lit(1.0)
    return (
        records.where((usd > 0) & (inv > 0))
        .withColumn("deviation", dev)
        .where(F.abs("deviation") > threshold)
        .select("timestamp", "currency_to", "USD_to_currency_rate", "currency_to_USD_rate", "deviation")
    )


def _first_rates_per_run(runs: DataFrame, codes: list[str]) -> DataFrame:
    """One row per distinct run and currency with a usable (positive) rate."""
    parsed = parse_runs(runs.distinct()).withColumn("_rates", _first_positive_quotes(codes))
    return parsed.select(
        "run_id", "collector", "_event_at", F.explode("_rates").alias("_r")
    ).select("run_id", "collector", "_event_at", F.col("_r.code").alias("currency_to"), F.col("_r.rate").alias("rate"))


def rate_change_alerts(runs: DataFrame, codes: list[str], threshold: float = 0.02) -> DataFrame:
    """Moves above ``threshold`` between consecutive usable captures of one agent.

    The window is keyed by (collector, currency): its size is bounded by the
    number of capture slots in the history, not by the data volume.
    """
    w = Window.partitionBy("collector", "currency_to").orderBy("_event_at", "run_id")
    rates = _first_rates_per_run(runs, codes).withColumns(
        {"previous_rate": F.lag("rate").over(w), "previous_at": F.lag("_event_at").over(w)}
    )
    change = F.col("rate") / F.col("previous_rate") - F.lit(1.0)
    return (
        rates.where(F.col("previous_rate").isNotNull())
        .withColumn("change", change)
        .where(F.abs("change") > threshold)
        .select(
            "collector",
            "currency_to",
            "previous_at",
            F.col("_event_at").alias("current_at"),
            "previous_rate",
            F.col("rate").alias("current_rate"),
            "change",
        )
    )


def late_landed_runs(runs: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Distinct runs that reached storage more than an hour after fetching."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return (
        runs.select("run_id", "collector", "fetched_at", "landed_at", "forward", "inverse")
        .distinct()
        .where(F.col("fetched_at").isNotNull() & (delay_us > max_delay_seconds * 1_000_000))
        .select(
            "run_id",
            "collector",
            "fetched_at",
            "landed_at",
            F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"),
        )
    )


def daily_rate_revisions(runs: DataFrame, codes: list[str]) -> DataFrame:
    """Days whose closing USD rate changed because a capture landed after the day's end.

    A day's rate is that of its latest capture or, without one, of the latest
    before it. Amounts booked at ``published_rate``, known at the day's end, can
    then be corrected to ``final_rate``.
    """
    quotes = quote_rows(parse_runs(runs), codes).where((F.col("_fwd")["from"] == "USD") & F.col("usd_rate").isNotNull())
    captured = F.date_trunc("second", "_event_at").alias("captured_at")
    records = quotes.groupBy("currency_to", captured, F.col("usd_rate").alias("rate")).agg(F.min("landed_at").alias("landed_at"))
    records = records.withColumn("day", dates.utc_date(F.col("captured_at")))
    final = records.groupBy("currency_to", "day").agg(F.max(F.struct("captured_at", "rate", "landed_at")).alias("final"))
    # A record counts as published from the day on which it had been captured and had landed.
    known = records.where("landed_at is not null").withColumn("day", F.greatest("day", dates.utc_date(F.col("landed_at"))))
    published = known.groupBy("currency_to", "day").agg(F.max(F.struct("captured_at", "rate")).alias("published"))

    spans = final.groupBy("currency_to").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    latest = F.max("last").over(Window.partitionBy())  # one row per currency
    days = spans.withColumn("last", latest).select("currency_to", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("currency_to").orderBy("day")
    rates = days.join(final, ["currency_to", "day"], "left").join(published, ["currency_to", "day"], "left")
    rates = rates.select("day", "currency_to", F.max("published").over(so_far).alias("published"), F.max("final").over(so_far).alias("final"))
    return rates.select(
        "day",
        "currency_to",
        F.col("published.rate").alias("published_rate"),
        F.col("final.rate").alias("final_rate"),
        F.col("final.landed_at").alias("revised_at"),
    ).where(~F.col("published_rate").eqNullSafe(F.col("final_rate")))


def quote_coverage(runs: DataFrame, codes: list[str]) -> DataFrame:
    """Per distinct readable run: tracked codes left out and untracked ones added."""
    parsed = parse_runs(runs.distinct())
    quoted = F.col("_fwd")["to"]["quotecurrency"]
    code_array = F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<string>")
    return parsed.where(
        ~payload.is_malformed(F.col("_fwd")) & (F.size(F.col("_fwd")["to"]) > 0)
    ).select(
        "run_id",
        "collector",
        F.array_sort(F.array_except(code_array, quoted)).alias("missing"),
        F.array_sort(
            F.array_distinct(F.filter(quoted, lambda c: c.isNotNull() & ~_is_tracked(c, codes)))
        ).alias("extra"),
    )


def _slot_stats(runs: DataFrame, codes: list[str]) -> DataFrame:
    """Per (collector, hour slot): whether any run gave records, and attempts."""
    parsed = parse_runs(runs)
    gives_rows = F.coalesce(
        F.exists(F.col("_fwd")["to"], lambda q: _is_tracked(q["quotecurrency"], codes)), F.lit(False)
    )
    return (
        parsed.select(
            "collector",
            "run_id",
            dates.utc_hour_start(F.col("_event_at")).alias("slot_start"),
            gives_rows.alias("_served"),
        )
        .groupBy("collector", "slot_start")
        .agg(F.max("_served").alias("served"), F.countDistinct("run_id").alias("attempts"))
    )


def missed_capture_slots(runs: DataFrame, codes: list[str], slot_hours=(1, 23)) -> DataFrame:
    """Scheduled slots between a collector's first and last served slot that
    it did not serve, with how many runs it attempted there."""
    stats = _slot_stats(runs, codes)
    served = stats.where("served")
    span = served.groupBy("collector").agg(
        F.min("slot_start").alias("_first"), F.max("slot_start").alias("_last")
    )
    day = F.explode(
        F.sequence(dates.utc_date(F.col("_first")), dates.utc_date(F.col("_last")))
    ).alias("_day")
    days = span.select("collector", "_first", "_last", day)
    hour = F.explode(F.array(*[F.lit(h) for h in slot_hours])).alias("_hour")
    expected = days.select("collector", "_first", "_last", "_day", hour).select(
        "collector",
        "_first",
        "_last",
        F.timestamp_seconds(
            F.unix_date("_day").cast("bigint") * 86400 + F.col("_hour").cast("bigint") * 3600
        ).alias("slot_start"),
    )
    expected = expected.where(
        (F.col("slot_start") >= F.col("_first")) & (F.col("slot_start") <= F.col("_last"))
    )
    return (
        expected.join(stats, ["collector", "slot_start"], "left")
        .where(~F.coalesce(F.col("served"), F.lit(False)))
        .select("collector", "slot_start", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
    )


def collector_disagreement(runs: DataFrame, codes: list[str], threshold: float = 0.005) -> DataFrame:
    """Hour slots where agents quoting the same currency disagree beyond ``threshold``."""
    q = quote_rows(parse_runs(runs), codes).where(F.col("usd_rate") > 0)
    return (
        q.groupBy(dates.utc_hour_start(F.col("_event_at")).alias("slot_start"), "currency_to")
        .agg(
            F.countDistinct("collector").alias("collectors"),
            F.min("usd_rate").alias("low"),
            F.max("usd_rate").alias("high"),
        )
        .where((F.col("collectors") >= 2) & ((F.col("high") - F.col("low")) / F.col("low") > threshold))
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _runs_and_codes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    return read_table(spark, data_dir, "rate_runs"), tracked_codes(
        read_table(spark, data_dir, "tracked_currencies")
    )


def run_exchange_rate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed runs, append their records to a rate log, return the log."""
    runs, codes = _runs_and_codes(spark, data_dir)
    log_dir = session.new_work_dir(spark, "rate_log")
    rate_log.append_records(exchange_rate_records(runs, codes), log_dir)
    return rate_log.read_records(spark, log_dir)


def run_exchange_rate_records_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only fully valid runs to a rate log; quarantine the rest."""
    runs, codes = _runs_and_codes(spark, data_dir)
    accepted, rejected = exchange_rate_records_strict(runs, codes)
    work = session.new_work_dir(spark, "rate_log_strict")
    rejected.write.mode("append").parquet(f"{work}/rejected_runs")
    rate_log.append_records(accepted, f"{work}/log")
    return rate_log.read_records(spark, f"{work}/log")


def run_rate_run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every landed run; those that fail are also written, with their reason."""
    runs, codes = _runs_and_codes(spark, data_dir)
    _, rejected = exchange_rate_records_strict(runs, codes)
    rejected.write.parquet(f"{session.new_work_dir(spark, 'rate_run_validation')}/rejected_runs")
    return rate_run_validation(runs, codes)


def run_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, codes = _runs_and_codes(spark, data_dir)
    return cross_rates(runs, codes)


def run_rate_pair_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, codes = _runs_and_codes(spark, data_dir)
    return rate_pair_consistency(exchange_rate_records(runs, codes))


def run_rate_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, codes = _runs_and_codes(spark, data_dir)
    return rate_change_alerts(runs, codes)


def run_late_landed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_landed_runs(read_table(spark, data_dir, "rate_runs"))


def run_daily_rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rate_revisions(*_runs_and_codes(spark, data_dir))


def run_quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, codes = _runs_and_codes(spark, data_dir)
    return quote_coverage(runs, codes)


def run_missed_capture_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, codes = _runs_and_codes(spark, data_dir)
    return missed_capture_slots(runs, codes)


def run_collector_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, codes = _runs_and_codes(spark, data_dir)
    return collector_disagreement(runs, codes)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_QUOTES_TEMPLATE = """
WITH codes AS (
  SELECT DISTINCT currency_code FROM tracked_currencies WHERE enabled
), runs AS MATERIALIZED (
  SELECT *, CASE WHEN json_valid(forward) AND json_type(forward) = 'OBJECT'
                 THEN forward END AS fwd,
         ROW_NUMBER() OVER () AS run_key
  FROM {source}
), quotes AS (
  SELECT r.*, q.quote, q.pos
  FROM runs r,
       LATERAL (SELECT UNNEST(CASE WHEN json_type(r.fwd, '$.to') = 'ARRAY'
                                   THEN json_extract(r.fwd, '$.to[*]') END) AS quote,
                       generate_subscripts(CASE WHEN json_type(r.fwd, '$.to') = 'ARRAY'
                                   THEN json_extract(r.fwd, '$.to[*]') END, 1) AS pos) q
  WHERE json_extract_string(q.quote, '$.quotecurrency') IN (SELECT currency_code FROM codes)
), rated AS (
  SELECT quotes.*,
         json_extract_string(quote, '$.quotecurrency') AS currency_to,
         TRY_CAST(json_extract_string(quote, '$.mid') AS DOUBLE) AS usd_rate,
         TRY_CAST(json_extract_string(
            list_filter(inverse, lambda b: json_valid(b) AND json_type(b) = 'OBJECT'
                        AND json_extract_string(b, '$.from') = json_extract_string(quote, '$.quotecurrency'))[1],
            '$.to[0].mid') AS DOUBLE) AS inverse_rate
  FROM quotes
)
"""

_QUOTES_SQL = _QUOTES_TEMPLATE.format(source="rate_runs")

EXCHANGE_RATE_RECORDS_SQL = (
    _QUOTES_SQL
    + """
SELECT strftime(CAST(COALESCE(fetched_at, landed_at) AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS timestamp,
       COALESCE(json_extract_string(fwd, '$.from'), '') AS currency_from,
       usd_rate AS USD_to_currency_rate,
       inverse_rate AS currency_to_USD_rate,
       currency_to
FROM rated
"""
)

RATE_PAIR_CONSISTENCY_SQL = f"""
SELECT timestamp, currency_to, USD_to_currency_rate, currency_to_USD_rate,
       USD_to_currency_rate * currency_to_USD_rate - 1 AS deviation
FROM ({EXCHANGE_RATE_RECORDS_SQL}) t
WHERE USD_to_currency_rate > 0 AND currency_to_USD_rate > 0
  AND abs(USD_to_currency_rate * currency_to_USD_rate - 1) > 0.005
"""

LATE_LANDED_RUNS_SQL = """
SELECT run_id, collector, fetched_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT * FROM rate_runs) r
WHERE fetched_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
"""

DAILY_RATE_REVISIONS_SQL = (
    _QUOTES_SQL
    + """
, records AS (
  SELECT currency_to, usd_rate AS rate, landed_at,
         date_trunc('second', CAST(COALESCE(fetched_at, landed_at) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS captured_at
  FROM rated
  WHERE json_extract_string(fwd, '$.from') = 'USD' AND usd_rate IS NOT NULL
), days AS (
  SELECT currency_to, UNNEST(generate_series(date_trunc('day', MIN(captured_at)),
           (SELECT MAX(captured_at) FROM records), INTERVAL 1 DAY)) AS day
  FROM records GROUP BY currency_to
), closing AS (
  SELECT d.day, d.currency_to,
         MAX({'at': captured_at, 'rate': rate}) AS final,
         MAX({'at': captured_at, 'rate': rate}) FILTER (
           CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) < d.day + INTERVAL 1 DAY) AS published
  FROM days d JOIN records r ON r.currency_to = d.currency_to AND r.captured_at < d.day + INTERVAL 1 DAY
  GROUP BY d.day, d.currency_to
)
SELECT CAST(c.day AS DATE) AS day, c.currency_to, c.published.rate AS published_rate, c.final.rate AS final_rate,
       MIN(r.landed_at) AS revised_at
FROM closing c
JOIN records r ON r.currency_to = c.currency_to AND r.captured_at = c.final.at AND r.rate = c.final.rate
WHERE c.published.rate IS DISTINCT FROM c.final.rate
GROUP BY ALL
"""
)

COLLECTOR_DISAGREEMENT_SQL = (
    _QUOTES_SQL
    + """
SELECT time_bucket(INTERVAL 1 HOUR, COALESCE(fetched_at, landed_at)) AS slot_start, currency_to,
       COUNT(DISTINCT collector) AS collectors, MIN(usd_rate) AS low, MAX(usd_rate) AS high
FROM rated WHERE usd_rate > 0
GROUP BY 1, 2
HAVING COUNT(DISTINCT collector) >= 2 AND (MAX(usd_rate) - MIN(usd_rate)) / MIN(usd_rate) > 0.005
"""
)

_DISTINCT_QUOTES_SQL = _QUOTES_TEMPLATE.format(source="(SELECT DISTINCT * FROM rate_runs)")

CROSS_RATES_SQL = (
    _DISTINCT_QUOTES_SQL
    + """
, firsts AS (
  SELECT run_key, run_id, fetched_at, landed_at, currency_to, usd_rate FROM rated
  WHERE usd_rate > 0
  QUALIFY ROW_NUMBER() OVER (PARTITION BY run_key, currency_to ORDER BY pos) = 1
)
SELECT a.run_id,
       strftime(CAST(COALESCE(a.fetched_at, a.landed_at) AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS timestamp,
       a.currency_to AS from_currency, b.currency_to AS to_currency, b.usd_rate / a.usd_rate AS cross_rate
FROM firsts a JOIN firsts b ON a.run_key = b.run_key AND a.currency_to <> b.currency_to
"""
)

QUOTE_COVERAGE_SQL = """
WITH codes AS (
  SELECT list(DISTINCT currency_code ORDER BY currency_code) AS c FROM tracked_currencies WHERE enabled
), runs AS (
  SELECT run_id, collector, json_extract_string(forward, '$.to[*].quotecurrency') AS q
  FROM (SELECT DISTINCT * FROM rate_runs) r
  WHERE json_valid(forward) AND json_type(forward) = 'OBJECT' AND json_type(forward, '$.to') = 'ARRAY'
    AND json_array_length(forward, '$.to') > 0
)
SELECT run_id, collector,
       list_sort(list_filter(codes.c, lambda x: NOT list_contains(q, x))) AS missing,
       list_sort(list_distinct(list_filter(q, lambda x: x IS NOT NULL AND NOT list_contains(codes.c, x)))) AS extra
FROM runs, codes
"""

RATE_CHANGE_ALERTS_SQL = (
    _DISTINCT_QUOTES_SQL
    + """
, firsts AS (
  SELECT run_key, run_id, collector, COALESCE(fetched_at, landed_at) AS cap_at, currency_to, usd_rate FROM rated
  WHERE usd_rate > 0
  QUALIFY ROW_NUMBER() OVER (PARTITION BY run_key, currency_to ORDER BY pos) = 1
), seq AS (
  SELECT *, LAG(usd_rate) OVER w AS prev_rate, LAG(cap_at) OVER w AS prev_at
  FROM firsts WINDOW w AS (PARTITION BY collector, currency_to ORDER BY cap_at, run_id)
)
SELECT collector, currency_to, prev_at AS previous_at, cap_at AS current_at, prev_rate AS previous_rate,
       usd_rate AS current_rate, usd_rate / prev_rate - 1 AS change
FROM seq WHERE prev_rate IS NOT NULL AND abs(usd_rate / prev_rate - 1) > 0.02
"""
)

MISSED_CAPTURE_SLOTS_SQL = (
    _QUOTES_SQL
    + """
, slots AS (
  SELECT collector, run_id, to_timestamp(floor(epoch(COALESCE(fetched_at, landed_at)) / 3600) * 3600) AS slot_start,
         run_key IN (SELECT run_key FROM quotes) AS served
  FROM runs
), stats AS (
  SELECT collector, slot_start, bool_or(served) AS served, COUNT(DISTINCT run_id) AS attempts
  FROM slots GROUP BY 1, 2
), span AS (
  SELECT collector, MIN(slot_start) AS first_slot, MAX(slot_start) AS last_slot FROM stats WHERE served GROUP BY 1
), expected AS (
  SELECT s.collector, to_timestamp(epoch(CAST(d AS DATE)) + h * 3600) AS slot_start, s.first_slot, s.last_slot
  FROM span s,
       generate_series(CAST(s.first_slot AT TIME ZONE 'UTC' AS DATE), CAST(s.last_slot AT TIME ZONE 'UTC' AS DATE), INTERVAL 1 DAY) t(d),
       (VALUES (1), (23)) hrs(h)
)
SELECT e.collector, e.slot_start, COALESCE(st.attempts, 0) AS attempts
FROM expected e LEFT JOIN stats st ON st.collector = e.collector AND st.slot_start = e.slot_start
WHERE e.slot_start BETWEEN e.first_slot AND e.last_slot AND NOT COALESCE(st.served, false)
"""
)

# Run validation stated directly: the first failing check of each run, in
# the order malformed body, error body, missing quotes, empty quotes,
# provider timestamp, no tracked quote, rate, inverse rate.
_VALIDATION_CTES = """
WITH codes AS (
  SELECT DISTINCT currency_code FROM tracked_currencies WHERE enabled
), runs AS MATERIALIZED (
  SELECT *, CASE WHEN json_valid(forward) THEN json_type(forward) = 'OBJECT' ELSE false END AS ok_json,
         CASE WHEN json_valid(forward) AND json_type(forward) = 'OBJECT' THEN forward END AS fwd,
         ROW_NUMBER() OVER () AS run_key
  FROM {source} r
), quotes AS (
  SELECT run_key, inverse, q.quote,
         json_extract_string(q.quote, '$.quotecurrency') AS currency_to,
         TRY_CAST(json_extract_string(q.quote, '$.mid') AS DOUBLE) AS usd_rate,
         TRY_CAST(json_extract_string(
            list_filter(inverse, lambda b: json_valid(b) AND json_type(b) = 'OBJECT'
                        AND json_extract_string(b, '$.from') = json_extract_string(q.quote, '$.quotecurrency'))[1],
            '$.to[0].mid') AS DOUBLE) AS inverse_rate
  FROM runs, LATERAL (SELECT UNNEST(CASE WHEN json_type(fwd, '$.to') = 'ARRAY'
                                          THEN json_extract(fwd, '$.to[*]') END) AS quote) q
  WHERE json_type(fwd, '$.to') = 'ARRAY'
    AND json_extract_string(q.quote, '$.quotecurrency') IN (SELECT currency_code FROM codes)
), checked AS (
  SELECT run_key, bool_or(usd_rate IS NULL) AS bad_rate, bool_or(inverse_rate IS NULL) AS bad_inverse
  FROM quotes GROUP BY run_key
), status AS (
  SELECT r.run_key, r.run_id, r.collector, r.fetched_at, r.landed_at, r.fwd,
    CASE
      WHEN NOT r.ok_json THEN 'malformed_forward'
      WHEN (json_extract_string(r.fwd, '$.code') IS NOT NULL OR json_extract_string(r.fwd, '$.message') IS NOT NULL)
           AND COALESCE(json_type(r.fwd, '$.to'), 'NULL') = 'NULL' THEN 'error_body'
      WHEN COALESCE(json_type(r.fwd, '$.to'), 'NULL') = 'NULL' THEN 'missing_to'
      WHEN json_array_length(r.fwd, '$.to') = 0 THEN 'empty_to'
      WHEN NOT COALESCE(regexp_full_match(json_extract_string(r.fwd, '$.timestamp'),
                                          '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
                        AND TRY_STRPTIME(json_extract_string(r.fwd, '$.timestamp'), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL,
                        false) THEN 'bad_provider_timestamp'
      WHEN c.run_key IS NULL THEN 'no_tracked_quote'
      WHEN c.bad_rate THEN 'missing_rate'
      WHEN c.bad_inverse THEN 'missing_inverse'
      ELSE 'ok'
    END AS status
  FROM runs r LEFT JOIN checked c ON r.run_key = c.run_key
)
"""

RATE_RUN_VALIDATION_SQL = _VALIDATION_CTES.format(source="(SELECT DISTINCT * FROM rate_runs)") + """
SELECT run_id, collector, fetched_at, landed_at, status FROM status
"""

EXCHANGE_RATE_RECORDS_STRICT_SQL = _VALIDATION_CTES.format(source="rate_runs") + """
SELECT strftime(CAST(COALESCE(s.fetched_at, s.landed_at) AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS timestamp,
       COALESCE(json_extract_string(s.fwd, '$.from'), '') AS currency_from,
       q.usd_rate AS USD_to_currency_rate, q.inverse_rate AS currency_to_USD_rate, q.currency_to
FROM quotes q JOIN status s ON q.run_key = s.run_key
WHERE s.status = 'ok'
"""


def capture_outages(missed: DataFrame, slot_hours=(1, 23), min_slots: int = 3) -> DataFrame:
    """Runs of consecutive missed capture slots per collector.

    Each scheduled slot gets a running number (two per day); consecutive
    missed slots have consecutive numbers, so number minus rank is constant
    within a run. The window per collector holds only its missed slots.
    """
    slots = sorted(slot_hours)
    hour = F.hour(F.to_utc_timestamp("slot_start", F.current_timezone()))
    index = F.unix_date(F.to_date(F.to_utc_timestamp("slot_start", F.current_timezone()))).cast("bigint") * len(
        slots
    )
    for i, h in enumerate(slots):
        index = index + F.when(hour == h, F.lit(i)).otherwise(F.lit(0))
    w = Window.partitionBy("collector").orderBy("slot_start")
    numbered = missed.withColumn("_n", index).withColumn("_run", F.col("_n") - F.row_number().over(w))
    return (
        numbered.groupBy("collector", "_run")
        .agg(
            F.min("slot_start").alias("first_missed"),
            F.max("slot_start").alias("last_missed"),
            F.count(F.lit(1)).alias("missed_slots"),
            F.sum("attempts").alias("attempts"),
        )
        .where(F.col("missed_slots") >= min_slots)
        .drop("_run")
    )


def run_capture_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, codes = _runs_and_codes(spark, data_dir)
    return capture_outages(missed_capture_slots(runs, codes))
