import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendlens import schemas
from lendlens.plans import deliveries, rates
from lendlens.sources import rate_log
from lendlens.sources.tables import read_table
from lendlens.streaming import loan_streams as ls
from lendlens.streaming import rate_streams as rs
from lendlens.streaming.batches import BatchParts


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_ingest_over_landing_folder(spark, medium_dir, tmp_path):
    runs = read_table(spark, medium_dir, "rate_runs")
    codes = rates.tracked_codes(read_table(spark, medium_dir, "tracked_currencies"))
    landing, log, ck = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "ck")
    cut = runs.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    early = runs.where(F.unix_micros("landed_at") <= cut)
    late = runs.where(F.unix_micros("landed_at") > cut)
    early.write.parquet(f"{landing}/part=1")

    def call():
        rs.incremental_rate_ingest(spark.readStream.schema(schemas.RATE_RUNS).parquet(landing), codes, log, ck)

    call()
    first = rate_log.read_records(spark, log)
    assert same_rows(first, rates.exchange_rate_records(early, codes))
    call()  # nothing new landed: nothing appended
    assert rate_log.read_records(spark, log).count() == first.count()
    late.write.parquet(f"{landing}/part=2")
    call()
    assert same_rows(rate_log.read_records(spark, log), rates.exchange_rate_records(runs, codes))


def test_rate_stream_jobs(spark, medium_dir):
    runs = read_table(spark, medium_dir, "rate_runs")
    codes = rates.tracked_codes(read_table(spark, medium_dir, "tracked_currencies"))
    batch = rates.exchange_rate_records(runs, codes)
    assert same_rows(rs.run_restartable_rate_ingest(spark, medium_dir), batch)
    dedup = rs.run_streaming_run_dedup(spark, medium_dir)
    assert dedup.count() == runs.select("run_id").distinct().count()
    window = rs.run_streaming_daily_rate_window(spark, medium_dir)
    q = rates.quote_rows(rates.parse_runs(runs), codes).where(F.col("usd_rate").isNotNull())
    want = q.groupBy(F.to_date("_event_at").alias("day"), "currency_to").agg(
        F.count(F.lit(1)).alias("records"), F.min("usd_rate").alias("low"), F.max("usd_rate").alias("high")
    )
    assert same_rows(window.select("day", "currency_to", "records", "low", "high"), want)


def test_file_ingest_stream_matches_batch(spark, medium_dir):
    got = ls.run_streaming_loan_file_ingest(spark, medium_dir)
    assert got.count() == got.select("file_name", "line_number", "status").distinct().count()
    rejected = got.where("status = 'rejected'").select("file_name", "line_number", "reason")
    assert same_rows(
        rejected, deliveries.run_file_line_quarantine(spark, medium_dir).select("file_name", "line_number", "reason")
    )
    loaded = got.where("status = 'loaded' and target_table = 'loan_repayment'").count()
    assert loaded == deliveries.run_repayment_file_load(spark, medium_dir).count()


@pytest.fixture
def landed(spark, small_dir, tmp_path):
    """Repayments in five files, as a stream of one file per batch and as a table."""
    repayments = read_table(spark, small_dir, "loan_repayment")
    part = F.pmod(F.xxhash64("payment_id"), F.lit(5))
    for n in range(5):
        repayments.where(part == n).coalesce(1).write.parquet(f"{tmp_path}/landing/{n}")

    def stream():
        return spark.readStream.schema(schemas.REPAYMENT).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/landing/*")

    return stream, repayments


def test_storage_stays_bounded_over_many_batches(spark, tmp_path, landed):
    """Replaced buckets go one batch later, so at most two versions of each are stored."""
    stream, repayments = landed
    ls.stream_latest_repayment(stream(), f"{tmp_path}/latest", f"{tmp_path}/ck")
    loans = repayments.where("loan_id is not null").select("loan_id").distinct().count()
    assert ls.latest_repayment_table(spark, f"{tmp_path}/latest").read().count() == loans
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/latest").count() <= 2 * loans


def _runs(spark, folder, rows):
    """Made-up runs, landed in the order of files."""
    for n, batch in enumerate(rows):
        made = [(i, "c", at, at, '{"from":"USD","to":[{"quotecurrency":"KES","mid":%s}]}' % rate, []) for i, at, rate in batch]
        spark.createDataFrame(made, schemas.RATE_RUNS).coalesce(1).write.parquet(f"{folder}/{n}")
    return lambda upto: spark.readStream.schema(schemas.RATE_RUNS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/[0-{upto}]")


def _at(day, hour=1):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def test_a_run_passes_once_whenever_it_lands_again(spark, tmp_path):
    stream = _runs(spark, f"{tmp_path}/in", [[("a", _at(2), 1), ("a", _at(1), 1), ("b", _at(1), 1)], [("a", _at(3), 1), ("c", _at(3), 1)], [("b", _at(9), 1), ("c", _at(9), 1)]])
    for upto in (1, 1, 2):
        rs.streaming_run_dedup(stream(upto), f"{tmp_path}/out", f"{tmp_path}/ck")
    rows = BatchParts(f"{tmp_path}/out").read(spark, "runs", rs.DEDUP_SCHEMA).select("run_id", F.dayofmonth("landed_at")).collect()
    assert sorted(map(tuple, rows)) == [("a", 1), ("b", 1), ("c", 3)]


def test_each_closed_day_is_written_once(spark, tmp_path):
    """Also when runs land late, in several calls; open days come from the stream's state."""
    days = [[("a", _at(1), 1.0)], [("b", _at(5), 5.0), ("c", _at(1, 9), 3.0)], [("d", _at(12), 4.0)], [("e", _at(14), 6.0), ("f", _at(12, 2), 8.0)]]
    stream = _runs(spark, f"{tmp_path}/in", days)

    def closed():
        return sorted((r.day.day, r.records, r.mean_rate, r.low, r.high) for r in rs.closed_days(spark, f"{tmp_path}/out").collect())

    def call(upto):
        rs.streaming_daily_rate_window(stream(upto), ["KES"], f"{tmp_path}/out", f"{tmp_path}/ck")

    call(1)
    assert closed() == []
    call(2)
    assert closed() == [(1, 2, 2.0, 1.0, 3.0)]
    call(3)
    call(3)
    assert closed() == [(1, 2, 2.0, 1.0, 3.0), (5, 1, 5.0, 5.0, 5.0)]
    still_open = rs.open_days(spark, f"{tmp_path}/ck").collect()
    assert sorted((r.day.day, r.records, r.mean_rate) for r in still_open) == [(12, 2, 6.0), (14, 1, 6.0)]
