"""Integrity and consistency checks over the four loan tables.

Key and foreign-key checks replace the constraints a database would enforce
on load; the remaining checks compare what the tables say about a loan
(term, instalment amount, maturity date, schedule) and look for repayments
that were posted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.operators import integrity
from lendlens.sources.tables import LoanBook, read_loan_book, read_table


def duplicate_row_summary(book: LoanBook) -> DataFrame:
    return integrity.duplicate_summary(
        {
            "borrower_table": book.borrowers,
            "loan_table": book.loans,
            "payment_schedule": book.schedule,
            "loan_repayment": book.repayments,
        }
    )


def conflicting_key_copies(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    return integrity.conflicting_copies(borrowers, "borrower_id", "borrower_table").unionByName(
        integrity.conflicting_copies(loans, "loan_id", "loan_table")
    )


def schedule_term_mismatch(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Loans whose schedule length differs from the term, or whose last
    instalment falls in another month than the maturity date."""
    per_loan = (
        schedule.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.countDistinct("schedule_id").alias("instalments"),
            F.max("expected_payment_date").alias("last_due_date"),
        )
    )
    rows = loans.where(F.col("term").isNotNull()).distinct().join(per_loan, "loan_id", "left")
    instalments = F.coalesce("instalments", F.lit(0)).cast("bigint")
    other_month = F.trunc("last_due_date", "month") != F.trunc("maturity_date", "month")
    return rows.where(
        (instalments != F.col("term")) | F.coalesce(other_month, F.lit(False))
    ).select("loan_id", "term", "maturity_date", instalments.alias("instalments"), "last_due_date")


def loan_terms_consistency(loans: DataFrame) -> DataFrame:
    """Loans whose stored instalment amount or maturity date disagrees with
    amount / term and the month-end ``term`` months after release."""
    d = loans.distinct()
    per_month = F.col("loan_amount") / F.col("term")
    instalment = d.where(
        F.col("term").isNotNull()
        & F.col("payment_frequency").isNotNull()
        & (F.col("term") > 0)
        & (F.abs(F.col("payment_frequency").cast("double") - per_month) > 1)
    ).select(
        "loan_id",
        F.lit("instalment").alias("check_name"),
        F.format_string("%.2f", per_month).alias("expected"),
        F.col("payment_frequency").cast("string").alias("actual"),
    )
    expected_maturity = F.last_day(F.add_months(F.trunc("date_of_release", "month"), F.col("term")))
    maturity = d.where(
        F.col("date_of_release").isNotNull()
        & F.col("term").isNotNull()
        & F.col("maturity_date").isNotNull()
        & (F.col("maturity_date") != expected_maturity)
    ).select(
        "loan_id",
        F.lit("maturity").alias("check_name"),
        F.date_format(expected_maturity, "yyyy-MM-dd").alias("expected"),
        F.date_format("maturity_date", "yyyy-MM-dd").alias("actual"),
    )
    return instalment.unionByName(maturity)


def double_posting_suspects(repayments: DataFrame) -> DataFrame:
    """Same loan, day and amount under two or more payment ids."""
    return (
        repayments.where(
            F.col("loan_id").isNotNull() & F.col("date_paid").isNotNull() & F.col("amount_paid").isNotNull()
        )
        .select("loan_id", "date_paid", "amount_paid", "payment_id")
        .distinct()
        .groupBy("loan_id", "date_paid", "amount_paid")
        .agg(
            F.countDistinct("payment_id").alias("payments"),
            F.min("payment_id").alias("first_payment_id"),
            F.max("payment_id").alias("last_payment_id"),
        )
        .where(F.col("payments") >= 2)
    )


def repayment_key_skew(repayments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` loans with the most repayment rows and their share.

    Counts are partial aggregates; the top ``k`` is a bounded take-ordered,
    so only ``k`` rows ever reach one task.
    """
    counts = repayments.groupBy("loan_id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    top = counts.orderBy(F.col("rows").desc(), F.col("loan_id").asc_nulls_first()).limit(k)
    order = Window.orderBy(F.col("rows").desc(), F.col("loan_id").asc_nulls_first())
    return top.select(
        F.row_number().over(order).alias("rank"),
        "loan_id",
        "rows",
        (F.col("rows") / F.lit(float(total) if total else None)).alias("share"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def run_borrower_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.key_violations(read_table(spark, data_dir, "borrower_table"), "borrower_id")


def run_loan_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.key_violations(read_table(spark, data_dir, "loan_table"), "loan_id")


def run_loan_borrower_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.orphans(
        read_table(spark, data_dir, "loan_table"), read_table(spark, data_dir, "borrower_table"), "borrower_id"
    )


def run_schedule_loan_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.orphans(
        read_table(spark, data_dir, "payment_schedule"), read_table(spark, data_dir, "loan_table"), "loan_id"
    )


def run_repayment_loan_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.orphans(
        read_table(spark, data_dir, "loan_repayment"), read_table(spark, data_dir, "loan_table"), "loan_id"
    )


def run_duplicate_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_row_summary(read_loan_book(spark, data_dir))


def run_conflicting_key_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_key_copies(
        read_table(spark, data_dir, "borrower_table"), read_table(spark, data_dir, "loan_table")
    )


def run_schedule_term_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_term_mismatch(
        read_table(spark, data_dir, "loan_table"), read_table(spark, data_dir, "payment_schedule")
    )


def run_loan_terms_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_terms_consistency(read_table(spark, data_dir, "loan_table"))


def run_double_posting_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_posting_suspects(read_table(spark, data_dir, "loan_repayment"))


def run_repayment_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment_key_skew(read_table(spark, data_dir, "loan_repayment"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

BORROWER_KEY_VIOLATIONS_SQL = """
SELECT borrower_id, SUM(n) AS row_count, COUNT(*) AS distinct_rows
FROM (SELECT borrower_id, state, city, zip_code, borrower_credit_score, COUNT(*) AS n
      FROM borrower_table GROUP BY ALL) t
GROUP BY borrower_id
HAVING SUM(n) > 1 OR borrower_id IS NULL
"""

LOAN_KEY_VIOLATIONS_SQL = """
SELECT loan_id, SUM(n) AS row_count, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS n FROM loan_table GROUP BY ALL) t
GROUP BY loan_id
HAVING SUM(n) > 1 OR loan_id IS NULL
"""

LOAN_BORROWER_ORPHANS_SQL = """
SELECT * FROM loan_table l
WHERE l.borrower_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM borrower_table b WHERE b.borrower_id = l.borrower_id)
"""

SCHEDULE_LOAN_ORPHANS_SQL = """
SELECT * FROM payment_schedule s
WHERE s.loan_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM loan_table l WHERE l.loan_id = s.loan_id)
"""

REPAYMENT_LOAN_ORPHANS_SQL = """
SELECT * FROM loan_repayment r
WHERE r.loan_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM loan_table l WHERE l.loan_id = r.loan_id)
"""

_DUP_PART = """
SELECT '{t}' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total_rows,
       COUNT(*) AS distinct_rows, CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS repeated_rows,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL) x
"""

DUPLICATE_ROW_SUMMARY_SQL = " UNION ALL ".join(
    _DUP_PART.format(t=t) for t in ["borrower_table", "loan_table", "payment_schedule", "loan_repayment"]
)

SCHEDULE_TERM_MISMATCH_SQL = """
WITH per_loan AS (
  SELECT loan_id, COUNT(DISTINCT schedule_id) AS instalments, MAX(expected_payment_date) AS last_due_date
  FROM payment_schedule WHERE loan_id IS NOT NULL GROUP BY loan_id
)
SELECT l.loan_id, l.term, l.maturity_date, COALESCE(p.instalments, 0) AS instalments, p.last_due_date
FROM (SELECT DISTINCT * FROM loan_table WHERE term IS NOT NULL) l
LEFT JOIN per_loan p ON l.loan_id = p.loan_id
WHERE COALESCE(p.instalments, 0) <> l.term
   OR COALESCE(date_trunc('month', p.last_due_date) <> date_trunc('month', l.maturity_date), false)
"""

DOUBLE_POSTING_SUSPECTS_SQL = """
SELECT loan_id, date_paid, amount_paid, COUNT(DISTINCT payment_id) AS payments,
       MIN(payment_id) AS first_payment_id, MAX(payment_id) AS last_payment_id
FROM (SELECT DISTINCT * FROM loan_repayment) r
WHERE loan_id IS NOT NULL AND date_paid IS NOT NULL AND amount_paid IS NOT NULL
GROUP BY loan_id, date_paid, amount_paid
HAVING COUNT(DISTINCT payment_id) >= 2
"""

REPAYMENT_KEY_SKEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, loan_id ASC NULLS FIRST) AS INTEGER) AS rank,
       loan_id, rows, rows / SUM(rows) OVER () AS share
FROM (SELECT loan_id, COUNT(*) AS rows FROM loan_repayment GROUP BY loan_id) c
QUALIFY ROW_NUMBER() OVER (ORDER BY rows DESC, loan_id ASC NULLS FIRST) <= 20
"""

CONFLICTING_KEY_COPIES_SQL = """
WITH b AS (SELECT DISTINCT * FROM borrower_table WHERE borrower_id IS NOT NULL),
bv AS (SELECT borrower_id, COUNT(*) AS versions FROM b GROUP BY 1 HAVING COUNT(*) >= 2),
bc AS (
  SELECT b.borrower_id AS id, bv.versions, c.column_name, c.value
  FROM b JOIN bv ON b.borrower_id = bv.borrower_id,
  LATERAL (VALUES ('state', b.state), ('city', b.city), ('zip_code', b.zip_code),
                  ('borrower_credit_score', b.borrower_credit_score)) c(column_name, value)
),
l AS (SELECT DISTINCT * FROM loan_table WHERE loan_id IS NOT NULL),
lv AS (SELECT loan_id, COUNT(*) AS versions FROM l GROUP BY 1 HAVING COUNT(*) >= 2),
lc AS (
  SELECT l.loan_id AS id, lv.versions, c.column_name, c.value
  FROM l JOIN lv ON l.loan_id = lv.loan_id,
  LATERAL (VALUES ('borrower_id', l.borrower_id), ('date_of_release', CAST(l.date_of_release AS VARCHAR)),
                  ('term', CAST(l.term AS VARCHAR)), ('interest_rate', CAST(l.interest_rate AS VARCHAR)),
                  ('loan_amount', CAST(l.loan_amount AS VARCHAR)), ('down_payment', CAST(l.down_payment AS VARCHAR)),
                  ('payment_frequency', CAST(l.payment_frequency AS VARCHAR)),
                  ('maturity_date', CAST(l.maturity_date AS VARCHAR))) c(column_name, value)
),
cells AS (
  SELECT 'borrower_table' AS table_name, * FROM bc UNION ALL SELECT 'loan_table', * FROM lc
)
SELECT table_name, id, column_name, versions,
       COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS "values"
FROM cells GROUP BY table_name, id, column_name, versions
HAVING COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
"""

LOAN_TERMS_CONSISTENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM loan_table)
SELECT loan_id, 'instalment' AS check_name, printf('%.2f', loan_amount / term) AS expected,
       CAST(payment_frequency AS VARCHAR) AS actual
FROM d
WHERE term IS NOT NULL AND payment_frequency IS NOT NULL AND term > 0
  AND abs(CAST(payment_frequency AS DOUBLE) - loan_amount / term) > 1
UNION ALL
SELECT loan_id, 'maturity', strftime(last_day(date_trunc('month', date_of_release) + to_months(term)), '%Y-%m-%d'),
       strftime(maturity_date, '%Y-%m-%d')
FROM d
WHERE date_of_release IS NOT NULL AND term IS NOT NULL AND maturity_date IS NOT NULL
  AND maturity_date <> last_day(date_trunc('month', date_of_release) + to_months(term))
"""
