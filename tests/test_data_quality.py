import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from lendlens import schemas
from lendlens.functions.text import comparison_key
from lendlens.operators import integrity
from lendlens.plans import data_quality as dq
from lendlens.plans import portfolio as pf

from compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (dq.run_borrower_key_violations, dq.BORROWER_KEY_VIOLATIONS_SQL),
        (dq.run_loan_key_violations, dq.LOAN_KEY_VIOLATIONS_SQL),
        (dq.run_loan_borrower_orphans, dq.LOAN_BORROWER_ORPHANS_SQL),
        (dq.run_schedule_loan_orphans, dq.SCHEDULE_LOAN_ORPHANS_SQL),
        (dq.run_repayment_loan_orphans, dq.REPAYMENT_LOAN_ORPHANS_SQL),
        (dq.run_duplicate_row_summary, dq.DUPLICATE_ROW_SUMMARY_SQL),
        (dq.run_schedule_term_mismatch, dq.SCHEDULE_TERM_MISMATCH_SQL),
        (dq.run_double_posting_suspects, dq.DOUBLE_POSTING_SUSPECTS_SQL),
        (dq.run_repayment_key_skew, dq.REPAYMENT_KEY_SKEW_SQL),
        (pf.run_monthly_collections, pf.MONTHLY_COLLECTIONS_SQL),
        (pf.run_cash_flow_projection, pf.CASH_FLOW_PROJECTION_SQL),
        (pf.run_borrower_exposure, pf.BORROWER_EXPOSURE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_planted_key_and_orphan_violations(spark):
    b = spark.createDataFrame(
        [("b1", "s", "c", "1", "7"), ("b1", "s", "c", "1", "7"), ("b2", "s", "c", "1", "7"),
         ("b2", "s", "other", "1", "7"), (None, "s", "c", "1", "7"), ("b3", "s", "c", "1", "7")],
        schemas.BORROWER,
    )
    got = {r.borrower_id: (r.row_count, r.distinct_rows) for r in integrity.key_violations(b, "borrower_id").collect()}
    assert got == {"b1": (2, 1), "b2": (2, 2), None: (1, 1)}
    loans = spark.createDataFrame(
        [("L1", "b1", None, 1, None, 1, 1, None, None), ("L9", "b9", None, 1, None, 1, 1, None, None),
         ("L0", None, None, 1, None, 1, 1, None, None)],
        schemas.LOAN,
    )
    assert [r.loan_id for r in integrity.orphans(loans, b, "borrower_id").collect()] == ["L9"]


def test_conflicting_copies(spark):
    b = spark.createDataFrame(
        [("b1", "s", "c", "1", "7"), ("b1", "s", "c", "1", "7"), ("b2", "s", "x", "1", None),
         ("b2", "s", "y", "1", "3")],
        schemas.BORROWER,
    )
    got = sorted(tuple(r) for r in integrity.conflicting_copies(b, "borrower_id", "borrower_table").collect())
    assert got == [("borrower_table", "b2", "borrower_credit_score", 2, 2), ("borrower_table", "b2", "city", 2, 2)]


def test_loan_terms_consistency(spark):
    loans = spark.createDataFrame(
        [("L1", "b", dt.date(2024, 1, 15), 12, 1.05, 1200, 0, 100.0, dt.date(2025, 1, 31)),
         ("L2", "b", dt.date(2024, 1, 15), 12, 1.05, 1200, 0, 90.0, dt.date(2025, 1, 30))],
        schemas.LOAN,
    )
    got = sorted(tuple(r) for r in dq.loan_terms_consistency(loans).collect())
    assert got == [("L2", "instalment", "100.00", "90.0"), ("L2", "maturity", "2025-01-31", "2025-01-30")]


def test_city_key_laws():
    # Made-up city spellings that differ only in case, spacing and accent encoding.
    composed = "Kisumu Esté"
    decomposed = unicodedata.normalize("NFD", composed)
    variants = [composed, decomposed, "  KISUMU   ESTÉ ", "kisumu\testé"]
    keys = {comparison_key(v) for v in variants}
    assert keys == {"kisumu esté"}
    k = comparison_key(decomposed)
    assert comparison_key(k) == k
    assert comparison_key("Straße") == "strasse"


def test_city_jobs(spark, medium_dir):
    norm = pf.run_city_name_normalization(spark, medium_dir)
    rows = norm.collect()
    assert all(r.city_key == comparison_key(r.city) for r in rows)
    by_city = pf.run_portfolio_by_city(spark, medium_dir).collect()
    assert len({r.city_key for r in by_city}) == len(by_city)
    est = {r.city_key: r.borrowers_estimate for r in pf.run_approx_distinct_borrowers_by_city(spark, medium_dir).collect()}
    exact = {r.city_key: r.borrowers for r in by_city}
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v + 1


def test_payment_quantiles_within_rank_error(spark, medium_dir):
    got = pf.run_approx_payment_amount_quantiles(spark, medium_dir).collect()
    _, amounts = duckdb_rows(
        medium_dir,
        "SELECT date_trunc('month', date_paid)::DATE, list(CAST(amount_paid AS DOUBLE) ORDER BY amount_paid) "
        "FROM (SELECT DISTINCT * FROM loan_repayment) r WHERE date_paid IS NOT NULL AND amount_paid IS NOT NULL GROUP BY 1",
    )
    by_month = dict(amounts)
    assert len(got) == len(by_month)
    for r in got:
        xs = by_month[r.month]
        n = len(xs)
        assert r.payments == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert lo <= (q + 0.01) * n + 1 and hi >= (q - 0.01) * n - 1


def test_generic_type_violations(spark):
    # Made-up raw text rows with one bad date and one fractional term.
    raw = spark.createDataFrame(
        [("1", "L1", "b1", "2/30/2024", "12"), ("2", "L2", "b1", "1/5/2024", "1.5"), ("3", "L3", None, None, None)],
        "row string, loan_id string, borrower_id string, date_of_release string, term string",
    )
    schema = schemas.LOAN.__class__([f for f in schemas.LOAN.fields if f.name in ("loan_id", "borrower_id", "date_of_release", "term")])
    got = sorted(tuple(r) for r in integrity.type_violations(raw, schema, ["row"]).collect())
    assert got == [("1", "date_of_release", "2/30/2024"), ("2", "term", "1.5")]


def test_currency_list_string(spark):
    from lendlens.functions.payload import currency_list_string

    df = spark.createDataFrame([(["KES", "UGX", "NGN"],)], "codes array<string>")
    assert df.select(currency_list_string(F.col("codes"))).first()[0] == "KES, UGX, NGN"


def test_orphan_check_sorts_no_child_rows(spark):
    """One loan may have most of the payments; sorted, they would fill the memory of one task."""
    payments = spark.createDataFrame(
        [(f"p{i}", "A", 1.0, None) for i in range(50)] + [("q", "B", 1.0, None), ("q", "B", 1.0, None), ("r", None, 1.0, None)],
        schemas.REPAYMENT,
    )
    loans = spark.createDataFrame([("A", "b1", None, 1, None, 1, 1, None, None)], schemas.LOAN)
    found = integrity.orphans(payments, loans, "loan_id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert [r.payment_id for r in found.collect()] == ["q", "q"]
