"""Physical plan checks: the properties the jobs rely on to scale."""
from lendlens.plans import portfolio, rates
from lendlens.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_records_need_no_shuffle(spark, medium_dir):
    df = rates.exchange_rate_records(read_table(spark, medium_dir, "rate_runs"), ["KES", "UGX"])
    plan = plan_text(df)
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_city_key_udf_runs_on_distinct_spellings_only(spark, medium_dir):
    df = portfolio.city_name_normalization(read_table(spark, medium_dir, "borrower_table"))
    plan = plan_text(df)
    assert "ArrowEvalPython" in plan
    before_udf = plan.split("ArrowEvalPython")[1]
    assert "HashAggregate" in before_udf
