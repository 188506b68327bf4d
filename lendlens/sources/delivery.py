"""Delivered export files, as raw lines, turned into typed table rows.

A delivery is a set of comma-separated files named ``<table>_YYYYMMDD.csv``
that arrive as lines (file name, line number, text). Each distinct line is
cleaned (byte-order mark and one trailing CR removed), split on commas
outside double quotes, unquoted and trimmed; an empty field is null. A line
whose fields are the column names is a header. Every non-null field must fit
its column's declared type:

* integers: optionally signed digits within range;
* numbers: decimal or exponent notation, no grouping commas;
* dates: ``M/d/yyyy`` naming a real calendar day.

A line is accepted with the right number of fields, a key in the borrower
and loan files, and every field fitting; otherwise it is quarantined with the
first reason that applies. All of this is column expressions, so lines are
checked in parallel with no Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens import schemas

TABLE_SCHEMAS = {
    "borrower_table": schemas.BORROWER,
    "loan_table": schemas.LOAN,
    "payment_schedule": schemas.SCHEDULE,
    "loan_repayment": schemas.REPAYMENT,
}
KEYED_TABLES = {"borrower_table", "loan_table"}

# A comma and the field after it, read from the left: plain characters and
# quoted stretches, of which the last may lack its closing quote.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'
_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_MDY = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def table_of(file_name: Column) -> Column:
    """The target table named by the file's prefix, or null."""
    expr = F.lit(None).cast("string")
    for name in TABLE_SCHEMAS:
        expr = F.when(file_name.startswith(name + "_"), F.lit(name)).otherwise(expr)
    return expr


def _fields(line_text: Column) -> Column:
    text = F.regexp_replace(line_text, r"\A\uFEFF", "")
    text = F.regexp_replace(text, r"\r\z", "")
    parts = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(
        parts,
        lambda p: F.when(F.trim(F.regexp_replace(p, '"', "")) == "", F.lit(None)).otherwise(
            F.trim(F.regexp_replace(p, '"', ""))
        ),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct (file, line number, text) once, with its table and fields."""
    return (
        lines.select("file_name", "line_number", "line_text")
        .distinct()
        .withColumn("target_table", table_of(F.col("file_name")))
        .withColumn("_fields", _fields(F.col("line_text")))
    )


def fits(value: Column, data_type: T.DataType) -> Column:
    """Whether non-null text fits the type (null text always fits)."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        ok = value.rlike(_INTEGER) & value.try_cast(data_type).isNotNull()
    elif isinstance(data_type, (T.FloatType, T.DoubleType)):
        ok = value.rlike(_NUMBER)
    elif isinstance(data_type, T.DateType):
        ok = value.rlike(_MDY) & F.try_to_date(value, "M/d/yyyy").isNotNull()
    else:
        ok = F.lit(True)
    return value.isNull() | ok


def typed(value: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.DateType):
        return F.try_to_date(value, "M/d/yyyy")
    if isinstance(data_type, T.StringType):
        return value
    return value.try_cast(data_type)


def _header(table: str) -> Column:
    names = [f.name for f in TABLE_SCHEMAS[table].fields]
    return F.col("_fields") == F.array(*[F.lit(n) for n in names])


def _reason(table: str) -> Column:
    fields = TABLE_SCHEMAS[table].fields
    reason = F.when(F.size("_fields") != len(fields), F.lit("field_count"))
    if table in KEYED_TABLES:
        reason = reason.when(F.get(F.col("_fields"), 0).isNull(), F.lit("missing_key"))
    for i, f in enumerate(fields):
        reason = reason.when(~fits(F.get(F.col("_fields"), i), f.dataType), F.lit(f"bad_value:{f.name}"))
    return reason


def classify(lines: DataFrame) -> DataFrame:
    """Per distinct line: target table, status (header, loaded, rejected), reason."""
    d = distinct_lines(lines)
    status_reason = F.lit(None).cast("struct<status:string,reason:string>")
    for table in TABLE_SCHEMAS:
        this = F.col("target_table") == table
        reason = _reason(table)
        per_table = (
            F.when(_header(table), F.struct(F.lit("header").alias("status"), F.lit(None).cast("string").alias("reason")))
            .when(reason.isNotNull(), F.struct(F.lit("rejected").alias("status"), reason.alias("reason")))
            .otherwise(F.struct(F.lit("loaded").alias("status"), F.lit(None).cast("string").alias("reason")))
        )
        status_reason = F.when(this, per_table).otherwise(status_reason)
    unknown = F.struct(F.lit("rejected").alias("status"), F.lit("unknown_file").alias("reason"))
    status_reason = F.when(F.col("target_table").isNull(), unknown).otherwise(status_reason)
    return d.withColumn("_sr", status_reason).select(
        "file_name",
        "line_number",
        "line_text",
        "target_table",
        "_fields",
        F.col("_sr.status").alias("status"),
        F.col("_sr.reason").alias("reason"),
    )


def load_table(classified: DataFrame, table: str) -> DataFrame:
    """Typed rows of the accepted lines for ``table``, with file position."""
    fields = TABLE_SCHEMAS[table].fields
    rows = classified.where((F.col("target_table") == table) & (F.col("status") == "loaded"))
    return rows.select(
        *[typed(F.get(F.col("_fields"), i), f.dataType).alias(f.name) for i, f in enumerate(fields)],
        "file_name",
        "line_number",
    )


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "rejected").select(
        "file_name", "line_number", "line_text", "reason"
    )


def type_violations(classified: DataFrame) -> DataFrame:
    """Every non-null field, on lines of the right width, that misfits its type."""
    parts = []
    for table, schema in TABLE_SCHEMAS.items():
        rows = classified.where(
            (F.col("target_table") == table)
            & (F.col("status") != "header")
            & (F.size("_fields") == len(schema.fields))
        )
        checks = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.get(F.col("_fields"), i).alias("value"),
                    (~fits(F.get(F.col("_fields"), i), f.dataType)).alias("bad"),
                )
                for i, f in enumerate(schema.fields)
            ]
        )
        parts.append(
            rows.select("file_name", "line_number", F.explode(F.filter(checks, lambda c: c["bad"])).alias("_c"))
            .select("file_name", "line_number", "_c.column_name", "_c.value")
        )
    return reduce(DataFrame.unionByName, parts)


def latest_delivered(rows: DataFrame, key: str) -> DataFrame:
    """One delivered row per key: the greatest file name, then line number."""
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct("file_name", "line_number", *[c for c in rows.columns if c not in (key, "file_name", "line_number")])).alias("_w"))
        .select(key, "_w.*")
    )
