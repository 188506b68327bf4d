"""Portfolio views: cities, borrowers, months.

City spellings are merged through one comparison key (NFC, trimmed, white
space collapsed, case-folded), computed once per distinct spelling. Money is
summed in double precision after collapsing exact repeated rows. All
aggregates here are partial (map-side) aggregates over bounded keys (city,
borrower, loan, month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions import text
from lendlens.sources.tables import LoanBook, read_loan_book, read_table

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def city_name_normalization(borrowers: DataFrame) -> DataFrame:
    """Every distinct raw city spelling with its comparison key and row count."""
    counts = (
        borrowers.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("borrower_rows"))
    )
    return counts.select("city", text.comparison_key_udf(F.col("city")).alias("city_key"), "borrower_rows")


def _borrower_city_keys(borrowers: DataFrame) -> DataFrame:
    pairs = borrowers.select("borrower_id", "city").where(F.col("borrower_id").isNotNull()).distinct()
    return text.with_city_key(pairs).select("city_key", "borrower_id").distinct()


def portfolio_by_city(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Borrowers, loans and amount lent per merged city key (null included)."""
    members = _borrower_city_keys(borrowers)
    loan_rows = loans.distinct().select("borrower_id", "loan_id", "loan_amount")
    per_city_loans = (
        members.join(loan_rows, "borrower_id")
        .groupBy(F.col("city_key").alias("_ck"))
        .agg(F.countDistinct("loan_id").alias("loans"), F.sum("loan_amount").alias("loan_amount"))
    )
    per_city = members.groupBy("city_key").agg(F.count(F.lit(1)).alias("borrowers"))
    return per_city.join(per_city_loans, F.col("city_key").eqNullSafe(F.col("_ck")), "left").select(
        "city_key",
        "borrowers",
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("loan_amount", F.lit(0)).cast("bigint").alias("loan_amount"),
    )


def approx_distinct_borrowers_by_city(borrowers: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrowers per merged city key."""
    keyed = text.with_city_key(borrowers.select("borrower_id", "city"))
    return keyed.groupBy("city_key").agg(
        F.approx_count_distinct("borrower_id", rsd=relative_sd).alias("borrowers_estimate")
    )


def approx_payment_amount_quantiles(repayments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact payment count and approximate p50, p90, p99 amounts."""
    r = repayments.where(F.col("date_paid").isNotNull() & F.col("amount_paid").isNotNull()).distinct()
    q = F.percentile_approx(F.col("amount_paid").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        r.groupBy(F.trunc("date_paid", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
        .select("month", "payments", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def monthly_collections(schedule: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per calendar month: amount falling due against amount received."""
    due = (
        schedule.distinct()
        .where(
            F.col("loan_id").isNotNull()
            & F.col("expected_payment_date").isNotNull()
            & F.col("expected_payment_amount").isNotNull()
        )
        .groupBy(F.trunc("expected_payment_date", "month").alias("month"))
        .agg(
            F.sum(F.col("expected_payment_amount").cast("double")).alias("expected"),
            F.count(F.lit(1)).alias("instalments"),
        )
    )
    got = (
        repayments.distinct()
        .where(F.col("loan_id").isNotNull() & F.col("date_paid").isNotNull() & F.col("amount_paid").isNotNull())
        .groupBy(F.trunc("date_paid", "month").alias("month"))
        .agg(F.sum(F.col("amount_paid").cast("double")).alias("received"), F.count(F.lit(1)).alias("payments"))
    )
    expected = F.coalesce("expected", F.lit(0.0))
    received = F.coalesce("received", F.lit(0.0))
    return due.join(got, "month", "full").select(
        "month",
        expected.alias("expected"),
        received.alias("received"),
        F.coalesce("instalments", F.lit(0)).cast("bigint").alias("instalments"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.when(expected != 0, received / expected).alias("collection_rate"),
    )


def cash_flow_projection(schedule: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Expected instalment inflows per month after ``as_of``."""
    return (
        schedule.distinct()
        .where(
            F.col("loan_id").isNotNull()
            & F.col("expected_payment_amount").isNotNull()
            & (F.col("expected_payment_date") > F.lit(as_of))
        )
        .groupBy(F.trunc("expected_payment_date", "month").alias("month"))
        .agg(
            F.sum(F.col("expected_payment_amount").cast("double")).alias("expected"),
            F.count(F.lit(1)).alias("instalments"),
            F.countDistinct("loan_id").alias("loans"),
        )
    )


def borrower_exposure(book: LoanBook) -> DataFrame:
    """Per borrower of loan_table: loans, amount lent, scheduled and repaid."""
    loan_rows = book.loans.where(F.col("borrower_id").isNotNull()).distinct()
    lent = loan_rows.groupBy("borrower_id").agg(
        F.countDistinct("loan_id").alias("loans"), F.sum("loan_amount").alias("loan_amount")
    )
    scheduled = (
        book.schedule.distinct()
        .where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.sum(F.col("expected_payment_amount").cast("double")).alias("_scheduled"))
    )
    repaid = (
        book.repayments.distinct()
        .where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.sum(F.col("amount_paid").cast("double")).alias("_repaid"))
    )
    owned = loan_rows.select("borrower_id", "loan_id").distinct()
    money = (
        owned.join(scheduled, "loan_id", "left")
        .join(repaid, "loan_id", "left")
        .groupBy("borrower_id")
        .agg(F.sum("_scheduled").alias("scheduled"), F.sum("_repaid").alias("repaid"))
    )
    return lent.join(money, "borrower_id").select(
        "borrower_id",
        "loans",
        "loan_amount",
        F.coalesce("scheduled", F.lit(0.0)).alias("scheduled"),
        F.coalesce("repaid", F.lit(0.0)).alias("repaid"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def run_city_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_name_normalization(read_table(spark, data_dir, "borrower_table"))


def run_portfolio_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_by_city(read_table(spark, data_dir, "borrower_table"), read_table(spark, data_dir, "loan_table"))


def run_approx_distinct_borrowers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_borrowers_by_city(read_table(spark, data_dir, "borrower_table"))


def run_approx_payment_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_payment_amount_quantiles(read_table(spark, data_dir, "loan_repayment"))


def run_monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_collections(
        read_table(spark, data_dir, "payment_schedule"), read_table(spark, data_dir, "loan_repayment")
    )


def run_cash_flow_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return cash_flow_projection(read_table(spark, data_dir, "payment_schedule"))


def run_borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return borrower_exposure(read_loan_book(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

MONTHLY_COLLECTIONS_SQL = """
WITH due AS (
  SELECT date_trunc('month', expected_payment_date)::DATE AS month,
         SUM(CAST(expected_payment_amount AS DOUBLE)) AS expected, COUNT(*) AS instalments
  FROM (SELECT DISTINCT * FROM payment_schedule) s
  WHERE loan_id IS NOT NULL AND expected_payment_date IS NOT NULL AND expected_payment_amount IS NOT NULL
  GROUP BY 1
), got AS (
  SELECT date_trunc('month', date_paid)::DATE AS month,
         SUM(CAST(amount_paid AS DOUBLE)) AS received, COUNT(*) AS payments
  FROM (SELECT DISTINCT * FROM loan_repayment) r
  WHERE loan_id IS NOT NULL AND date_paid IS NOT NULL AND amount_paid IS NOT NULL
  GROUP BY 1
)
SELECT COALESCE(d.month, g.month) AS month, COALESCE(expected, 0) AS expected,
       COALESCE(received, 0) AS received, COALESCE(instalments, 0) AS instalments,
       COALESCE(payments, 0) AS payments,
       CASE WHEN COALESCE(expected, 0) <> 0 THEN COALESCE(received, 0) / expected END AS collection_rate
FROM due d FULL JOIN got g ON d.month = g.month
"""

CASH_FLOW_PROJECTION_SQL = """
SELECT date_trunc('month', expected_payment_date)::DATE AS month,
       SUM(CAST(expected_payment_amount AS DOUBLE)) AS expected, COUNT(*) AS instalments,
       COUNT(DISTINCT loan_id) AS loans
FROM (SELECT DISTINCT * FROM payment_schedule) s
WHERE loan_id IS NOT NULL AND expected_payment_amount IS NOT NULL
  AND expected_payment_date > DATE '2025-12-31'
GROUP BY 1
"""

BORROWER_EXPOSURE_SQL = """
WITH loan_rows AS (SELECT DISTINCT * FROM loan_table WHERE borrower_id IS NOT NULL),
lent AS (SELECT borrower_id, COUNT(DISTINCT loan_id) AS loans, SUM(loan_amount) AS loan_amount
         FROM loan_rows GROUP BY borrower_id),
sched AS (SELECT loan_id, SUM(CAST(expected_payment_amount AS DOUBLE)) AS s
          FROM (SELECT DISTINCT * FROM payment_schedule) x WHERE loan_id IS NOT NULL GROUP BY loan_id),
paid AS (SELECT loan_id, SUM(CAST(amount_paid AS DOUBLE)) AS p
         FROM (SELECT DISTINCT * FROM loan_repayment) x WHERE loan_id IS NOT NULL GROUP BY loan_id),
owned AS (SELECT DISTINCT borrower_id, loan_id FROM loan_rows),
money AS (SELECT o.borrower_id, SUM(s) AS scheduled, SUM(p) AS repaid
          FROM owned o LEFT JOIN sched ON o.loan_id = sched.loan_id
          LEFT JOIN paid ON o.loan_id = paid.loan_id GROUP BY o.borrower_id)
SELECT l.borrower_id, l.loans, l.loan_amount, COALESCE(m.scheduled, 0) AS scheduled,
       COALESCE(m.repaid, 0) AS repaid
FROM lent l JOIN money m ON l.borrower_id = m.borrower_id
"""
