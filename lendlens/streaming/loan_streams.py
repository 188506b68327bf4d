"""Streaming jobs fed by repayments and delivered file lines.

Missed payments and latest repayments are stored tables that every batch
updates (see ``bucketed_table``). Daily collections and file lines are written
as one partial result per batch, under its id: the current table is their
aggregate. Neither depends on arrival order or on how rows were split into
batches, and a retried batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens import session
from lendlens.operators import ranking
from lendlens.sources import delivery
from lendlens.sources.tables import LoanBook, read_loan_book
from lendlens.streaming.batches import BatchParts, run_available_now, stream_table
from lendlens.streaming.bucketed_table import BucketedTable

MISSED = T.StructType(
    [
        T.StructField("borrower_id", T.StringType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("scheduled", T.LongType()),
        T.StructField("paid", T.LongType()),
        T.StructField("missed_payments", T.LongType()),
    ]
)


def missed_payments_table(spark: SparkSession, path: str) -> BucketedTable:
    return BucketedTable(spark, path, "loan_id", MISSED)


def stream_missed_payments(book: LoanBook, repayments_stream: DataFrame, path: str, checkpoint: str) -> None:
    """Keep a table of missed payments current: each batch updates the loans that it holds payments of.

    The table starts with every loan unpaid. The stream's own state counts the
    repayments of each loan, so a batch costs the same however long the history.
    """
    spark = book.loans.sparkSession
    table = missed_payments_table(spark, path)
    scheduled = book.schedule.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(F.count(F.lit(1)).alias("scheduled"))
    unpaid = F.lit(None).cast("long")
    loans = (
        book.borrowers.select("borrower_id")
        .join(book.loans.select("borrower_id", "loan_id"), "borrower_id")
        .join(scheduled, "loan_id")
        .select("borrower_id", "loan_id", "scheduled", unpaid.alias("paid"), unpaid.alias("missed_payments"))
    )
    table.change(loans, -1, lambda _, started: started)
    paid = repayments_stream.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(F.count(F.lit(1)).alias("now"))

    def recounted(rows: DataFrame, counts: DataFrame) -> DataFrame:
        known = rows.join(counts, "loan_id", "left").withColumn("paid", F.coalesce("now", "paid"))
        return known.withColumn("missed_payments", F.col("scheduled") - F.col("paid"))

    run_available_now(paid, checkpoint, lambda batch, number: table.change(batch, number, recounted), output_mode="update")


LATEST = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("payment_id", T.StringType()),
        T.StructField("amount_paid", T.FloatType()),
        T.StructField("date_paid", T.DateType()),
    ]
)


def latest_repayment_table(spark: SparkSession, path: str) -> BucketedTable:
    return BucketedTable(spark, path, "loan_id", LATEST)


def stream_latest_repayment(repayments_stream: DataFrame, path: str, checkpoint: str) -> None:
    """Keep a table with the newest repayment of each loan: one row per loan, however many batches."""
    table = latest_repayment_table(repayments_stream.sparkSession, path)

    def newest(rows: DataFrame) -> DataFrame:
        return ranking.first_per_key(rows, ["loan_id"], ranking.latest_repayment_order()).select(*LATEST.fieldNames())

    def process(batch: DataFrame, number: int) -> None:
        fresh = newest(batch.where(F.col("loan_id").isNotNull()))
        table.change(fresh, number, lambda rows, new: newest(rows.unionByName(new)))

    run_available_now(repayments_stream, checkpoint, process)


DAY_TOTALS = T.StructType(
    [
        T.StructField("date_paid", T.DateType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("payments", T.LongType()),
        T.StructField("received", T.DoubleType()),
    ]
)


def stream_daily_collections(repayments_stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Per batch: payments and money received per (payment day, loan)."""
    parts = BatchParts(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        totals = (
            batch.where(F.col("date_paid").isNotNull() & F.col("amount_paid").isNotNull())
            .groupBy("date_paid", "loan_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount_paid").cast("double")).alias("received"))
        )
        parts.write(totals, "day_totals", batch_id)

    run_available_now(repayments_stream, checkpoint, process)


def current_daily_collections(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = BatchParts(out_dir).read(spark, "day_totals", DAY_TOTALS)
    return parts.groupBy("date_paid").agg(
        F.sum("payments").alias("payments"),
        F.sum("received").alias("received"),
        F.countDistinct("loan_id").alias("loans"),
    )


LINE_STATUS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line_text", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def stream_loan_file_ingest(lines_stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Load each newly landed line into its typed table or the quarantine, once.

    Lines already handled in earlier batches (resent copies) are skipped by an
    anti join against the recorded line status.
    """
    parts = BatchParts(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = parts.read(spark, "status", LINE_STATUS, before=batch_id).select(
            "file_name", "line_number", "line_text"
        )
        classified = delivery.classify(batch).join(
            seen, ["file_name", "line_number", "line_text"], "left_anti"
        ).cache()
        parts.write(classified.select(*LINE_STATUS.fieldNames()), "status", batch_id)
        for table in delivery.TABLE_SCHEMAS:
            parts.write(delivery.load_table(classified, table), table, batch_id)
        parts.write(delivery.quarantine(classified), "quarantine", batch_id)
        classified.unpersist()

    run_available_now(lines_stream, checkpoint, process)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def run_streaming_missed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    work = session.new_work_dir(spark, "stream_missed")
    repayments = stream_table(spark, data_dir, "loan_repayment")
    stream_missed_payments(read_loan_book(spark, data_dir), repayments, f"{work}/table", f"{work}/checkpoint")
    return missed_payments_table(spark, f"{work}/table").read().select("borrower_id", "loan_id", "missed_payments")


def run_streaming_latest_repayment(spark: SparkSession, data_dir: str) -> DataFrame:
    work = session.new_work_dir(spark, "stream_latest")
    stream_latest_repayment(stream_table(spark, data_dir, "loan_repayment"), f"{work}/table", f"{work}/checkpoint")
    return latest_repayment_table(spark, f"{work}/table").read().select("loan_id", "amount_paid", "date_paid")


def run_streaming_daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    work = session.new_work_dir(spark, "stream_collections")
    stream_daily_collections(stream_table(spark, data_dir, "loan_repayment"), f"{work}/out", f"{work}/checkpoint")
    return current_daily_collections(spark, f"{work}/out")


def run_streaming_loan_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    work = session.new_work_dir(spark, "stream_file_ingest")
    stream_loan_file_ingest(stream_table(spark, data_dir, "loan_file_lines"), f"{work}/out", f"{work}/checkpoint")
    return BatchParts(f"{work}/out").read(spark, "status", LINE_STATUS).select(
        "file_name", "line_number", "target_table", "status", "reason"
    )



STREAMING_DAILY_COLLECTIONS_SQL = """
SELECT date_paid, COUNT(*) AS payments, SUM(CAST(amount_paid AS DOUBLE)) AS received,
       COUNT(DISTINCT loan_id) AS loans
FROM loan_repayment WHERE date_paid IS NOT NULL AND amount_paid IS NOT NULL
GROUP BY date_paid
"""


def _line_status_sql() -> str:
    from lendlens.plans import deliveries
    from lendlens.sources.delivery import TABLE_SCHEMAS

    parts = []
    for table in TABLE_SCHEMAS:
        header, reason = deliveries.header_sql(table), deliveries.reason_case_sql(table)
        parts.append(
            f"SELECT file_name, line_number, '{table}' AS target_table,\n"
            f"  CASE WHEN f = {header} THEN 'header' WHEN ({reason}) IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS status,\n"
            f"  CASE WHEN f = {header} THEN NULL ELSE ({reason}) END AS reason\n"
            f"FROM parsed WHERE starts_with(file_name, '{table}_')"
        )
    known = " OR ".join(f"starts_with(file_name, '{t}_')" for t in TABLE_SCHEMAS)
    parts.append(
        "SELECT file_name, line_number, CAST(NULL AS VARCHAR), 'rejected', 'unknown_file' "
        f"FROM parsed WHERE NOT ({known})"
    )
    return deliveries.LINES_SQL + "\nUNION ALL\n".join(parts)


# One status row per distinct delivered line, stated directly over the lines.
STREAMING_LOAN_FILE_INGEST_SQL = _line_status_sql()
