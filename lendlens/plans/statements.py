"""Monthly loan statements.

For every loan and month-end from its first due month: what fell due and what
was received in the month, the running totals, the scheduled amount still
unpaid, and the arrears position at the month-end. Built on the month-end
arrears history, so the monthly amounts are differences of cumulative sums
taken over a per-loan window of one row per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.operators import allocation as alloc
from lendlens.plans import arrears
from lendlens.sources.tables import read_table


def loan_statement(history: DataFrame) -> DataFrame:
    """One row per loan and month-end with monthly and running amounts.

    Payments made before a loan's first due month count in its first month.
    """
    by_month = Window.partitionBy("loan_id").orderBy("month_end")
    return history.select(
        "month_end",
        "loan_id",
        (F.col("due_to_date") - F.coalesce(F.lag("due_to_date").over(by_month), F.lit(0.0))).alias("due_in_month"),
        (F.col("paid_to_date") - F.coalesce(F.lag("paid_to_date").over(by_month), F.lit(0.0))).alias(
            "paid_in_month"
        ),
        "due_to_date",
        "paid_to_date",
        F.greatest(F.lit(0.0), F.col("scheduled_total") - F.col("paid_to_date")).alias("remaining_scheduled"),
        "arrears_amount",
        "days_past_due",
    )


def run_loan_statement(spark: SparkSession, data_dir: str, last: dt.date = arrears.DEFAULT_AS_OF) -> DataFrame:
    ledger = alloc.loan_ledger(
        read_table(spark, data_dir, "payment_schedule"), read_table(spark, data_dir, "loan_repayment")
    )
    return loan_statement(alloc.ledger_history(ledger, arrears.HISTORY_START, last))


# Reference SQL (DuckDB dialect): monthly differences of the month-end history.
LOAN_STATEMENT_SQL = f"""
WITH s AS ({arrears.ARREARS_SNAPSHOT_HISTORY_SQL}),
a AS ({arrears.INSTALMENT_ALLOCATION_SQL}),
t AS (SELECT loan_id, SUM(CAST(expected_payment_amount AS DOUBLE)) AS total FROM a GROUP BY loan_id)
SELECT s.month_end, s.loan_id,
       s.due_to_date - COALESCE(LAG(s.due_to_date) OVER w, 0) AS due_in_month,
       s.paid_to_date - COALESCE(LAG(s.paid_to_date) OVER w, 0) AS paid_in_month,
       s.due_to_date, s.paid_to_date, greatest(0, t.total - s.paid_to_date) AS remaining_scheduled,
       s.arrears_amount, s.days_past_due
FROM s JOIN t ON s.loan_id = t.loan_id
WINDOW w AS (PARTITION BY s.loan_id ORDER BY s.month_end)
"""
