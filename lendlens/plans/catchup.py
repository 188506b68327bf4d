"""Applying deliveries to one stored loan book, day after day.

A delivery is everything that landed on one UTC day. Each is merged into the
tables that the day before left: delivered borrowers and loans replace those
with their id, new instalments and repayments are appended. The book's state
notes each applied day together with the tables it left, in one step. A run that
stops in the middle of a day therefore leaves the book as the day before left
it, and the next run goes on with that day.

The large tables are never rewritten: a day adds a part with its new rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import session
from lendlens.functions.dates import utc_date
from lendlens.plans import deliveries
from lendlens.sources import delivery
from lendlens.sources import stored_book as book
from lendlens.sources.tables import LoanBook, read_loan_book, read_table

DAYS = "delivery_day date, table_name string, written long, table_rows long"


def landed_on(day: dt.date) -> Column:
    """Whether a line landed on a UTC day; the scan can skip files by it."""
    start = int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp())
    begin, end = (F.timestamp_seconds(F.lit(s)) for s in (start, start + 86_400))
    return (F.col("landed_at") >= begin) & (F.col("landed_at") < end)


def start_book(tables: LoanBook, root: str) -> None:
    """Store four tables as a loan book to which no delivery was applied yet."""
    spark = tables.loans.sparkSession
    if book.load_state(spark, root) is not None:
        raise FileExistsError(f"there is a loan book under {root} already")
    given = dict(zip(book.TABLES, (tables.borrowers, tables.loans, tables.schedule, tables.repayments)))
    parts = {name: [book.write_part(rows.withColumn("outcome", F.lit(book.KEPT)), root, name)] for name, rows in given.items()}
    book.switch_state(spark, root, {"tables": parts, "days": []})


def delivered_rows(stored: LoanBook, classified: DataFrame) -> dict[str, DataFrame]:
    """Per table, the delivered rows with what becomes of each: "added" or the reason to refuse it."""
    borrowers, loans = (delivery.load_table(classified, t) for t in ("borrower_table", "loan_table"))
    admitted, refused = deliveries.admitted_loans(loans, stored.borrowers, borrowers)
    added, unknown = F.lit(book.ADDED).alias("outcome"), F.lit("unknown_borrower").alias("outcome")
    known_loans = stored.loans.select("loan_id").unionByName(loans.select("loan_id"))

    def appended(table: str, existing: DataFrame, key: str) -> DataFrame:
        rows = deliveries.checked_rows(existing, delivery.load_table(classified, table), key, known_loans)
        return rows.withColumn("outcome", F.coalesce("reason", F.lit(book.ADDED)))

    names = deliveries.COLUMNS["loan_table"]
    return {
        "borrower_table": delivery.latest_delivered(borrowers, "borrower_id").select("*", added),
        "loan_table": admitted.select(*names, added).unionByName(refused.select(*names, unknown)),
        "payment_schedule": appended("payment_schedule", stored.schedule, "schedule_id"),
        "loan_repayment": appended("loan_repayment", stored.repayments, "payment_id"),
    }


def _with_kept_rows(delivered: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """The delivered rows and all existing ones that none of them replaces."""
    replaced = delivered.where(F.col("outcome") == book.ADDED).select(key)
    kept = existing.join(replaced, key, "left_anti").withColumn("outcome", F.lit(book.KEPT))
    return kept.unionByName(delivered.select(*existing.columns, "outcome"))


def apply_delivery(spark: SparkSession, lines: DataFrame, day: dt.date, root: str) -> None:
    """Merge one day's lines into the book; see :func:`quarantined_lines` for those that were rejected.

    Applying a day again right after itself leaves the tables as they are.
    """
    state, stored = book.load_state(spark, root), book.read_book(spark, root)
    before = state["days"][-1]["tables"] if state["days"] else {}
    classified = session.cut_lineage(delivery.classify(lines.where(landed_on(day))))
    rejected = f"quarantine-{uuid.uuid4().hex}"
    delivery.quarantine(classified).write.parquet(f"{root}/{rejected}")
    accepted = {r.target_table for r in classified.where("status = 'loaded'").select("target_table").distinct().collect()}
    parts, account = dict(state["tables"]), {}
    for table, rows in delivered_rows(stored, classified).items():
        written, rows_before = 0, before.get(table, {}).get("rows")
        if table in accepted:
            upserted = {"borrower_table": (stored.borrowers, "borrower_id"), "loan_table": (stored.loans, "loan_id")}
            replaces = table in upserted
            new = book.write_part(_with_kept_rows(rows, *upserted[table]) if replaces else rows, root, table)
            found = book.outcomes(spark, root, table, new)
            written = found.get(book.ADDED, 0)
            parts[table] = [new] if replaces else [*parts[table], new]
            if replaces:
                rows_before = found.get(book.KEPT, 0)
        if rows_before is None:
            rows_before = book.read_stored(spark, root, table, state["tables"][table]).count()
        account[table] = {"written": written, "rows": rows_before + written}
    days = [*state["days"], {"day": str(day), "tables": account, "quarantine": rejected}]
    book.switch_state(spark, root, state | {"tables": parts, "days": days})


def catch_up(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Apply every delivery that landed after the last one applied, in the order of days."""
    days = book.load_state(spark, root)["days"]
    landed = utc_date(F.col("landed_at"))
    waiting = lines.select(landed.alias("day")).where(F.col("day").isNotNull()).distinct()
    if days:
        waiting = waiting.where(F.col("day") > F.lit(days[-1]["day"]).cast("date"))
    for row in waiting.orderBy("day").collect():
        apply_delivery(spark, lines, row.day, root)


def applied_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per applied day and table: rows that the day put into the table, and the table's rows afterwards."""
    rows = [
        (dt.date.fromisoformat(entry["day"]), table, n["written"], n["rows"])
        for entry in book.load_state(spark, root)["days"]
        for table, n in entry["tables"].items()
    ]
    return spark.createDataFrame(rows, DAYS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rejected lines of all applied deliveries, with the reason."""
    folders = [f"{root}/{entry['quarantine']}" for entry in book.load_state(spark, root)["days"]]
    schema = "file_name string, line_number int, line_text string, reason string"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def run_delivery_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all landed deliveries to a stored copy of the tables and account for every day."""
    root = f"{session.new_work_dir(spark, 'catchup')}/book"
    start_book(read_loan_book(spark, data_dir), root)
    catch_up(spark, read_table(spark, data_dir, "loan_file_lines"), root)
    return applied_deliveries(spark, root)
