"""Declared column types of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

BORROWER = T.StructType(
    [
        T.StructField("borrower_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("borrower_credit_score", T.StringType()),
    ]
)

LOAN = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("borrower_id", T.StringType()),
        T.StructField("date_of_release", T.DateType()),
        T.StructField("term", T.IntegerType()),
        T.StructField("interest_rate", T.FloatType()),
        T.StructField("loan_amount", T.LongType()),
        T.StructField("down_payment", T.LongType()),
        T.StructField("payment_frequency", T.FloatType()),
        T.StructField("maturity_date", T.DateType()),
    ]
)

SCHEDULE = T.StructType(
    [
        T.StructField("schedule_id", T.StringType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("expected_payment_amount", T.FloatType()),
        T.StructField("expected_payment_date", T.DateType()),
    ]
)

REPAYMENT = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("amount_paid", T.FloatType()),
        T.StructField("date_paid", T.DateType()),
    ]
)

FILE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line_text", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RATE_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("collector", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("forward", T.StringType()),
        T.StructField("inverse", T.ArrayType(T.StringType())),
    ]
)

RATE_LOG_TEXT = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("currency_from", T.StringType()),
        T.StructField("USD_to_currency_rate", T.StringType()),
        T.StructField("currency_to_USD_rate", T.StringType()),
        T.StructField("currency_to", T.StringType()),
    ]
)

TRACKED_CURRENCIES = T.StructType(
    [
        T.StructField("currency_code", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("added_on", T.DateType()),
    ]
)

# One rate record as appended to the rate log, in the log's field order.
RATE_RECORD = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("currency_from", T.StringType()),
        T.StructField("USD_to_currency_rate", T.DoubleType()),
        T.StructField("currency_to_USD_rate", T.DoubleType()),
        T.StructField("currency_to", T.StringType()),
    ]
)

# The provider's response body. `mid` is kept as text so that both JSON
# numbers and numeric strings can be read; it is cast afterwards.
QUOTE = T.StructType(
    [
        T.StructField("quotecurrency", T.StringType()),
        T.StructField("mid", T.StringType()),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("from", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("to", T.ArrayType(QUOTE)),
    ]
)

TABLES = {
    "borrower_table": BORROWER,
    "loan_table": LOAN,
    "payment_schedule": SCHEDULE,
    "loan_repayment": REPAYMENT,
    "loan_file_lines": FILE_LINES,
    "rate_runs": RATE_RUNS,
    "rate_log": RATE_LOG_TEXT,
    "tracked_currencies": TRACKED_CURRENCIES,
}
