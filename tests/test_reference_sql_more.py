"""Further reports compared with their reference SQL at sf0.01 and on the odd tables."""

import pytest
from lendlens.plans import data_quality as dq
from lendlens.plans import rates

from compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (dq.run_loan_terms_consistency, dq.LOAN_TERMS_CONSISTENCY_SQL),
        (rates.run_rate_run_validation, rates.RATE_RUN_VALIDATION_SQL),
        (rates.run_exchange_rate_records_strict, rates.EXCHANGE_RATE_RECORDS_STRICT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_checks_match_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)
