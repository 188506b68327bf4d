import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendlens.plans import statements

from compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statement_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(statements.run_loan_statement(spark, data_dir), data_dir, statements.LOAN_STATEMENT_SQL)


def test_monthly_amounts_add_up(spark, medium_dir):
    s = statements.run_loan_statement(spark, medium_dir)
    w = Window.partitionBy("loan_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    checked = s.withColumns(
        {"_due": F.sum("due_in_month").over(w), "_paid": F.sum("paid_in_month").over(w)}
    ).where(
        (F.abs(F.col("_due") - F.col("due_to_date")) > 1e-6)
        | (F.abs(F.col("_paid") - F.col("paid_to_date")) > 1e-6)
        | (F.col("remaining_scheduled") < 0)
        | (F.col("due_in_month") < 0)
    )
    assert checked.count() == 0


def test_statement_shuffles_payments_and_ledger_once(spark, small_dir):
    plan = statements.run_loan_statement(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
