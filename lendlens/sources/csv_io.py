"""Comma-separated text in and out.

* ``csv_export`` / ``csv_load``: headerless export files, read by position with
  a declared schema and ``M/d/yyyy`` dates. Whole tables come back as they were,
  line breaks in texts included;
* ``report_csv_export`` / ``report_csv_read``: write a report as CSV text
  with a header line and ISO dates, and read such a report back with its
  types. Text is written exactly: surrounding spaces are kept and empty
  strings stay distinguishable from nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Read-side marker for unquoted empty fields: nulls are written as nothing
# and empty strings as "", and this marker keeps the two apart on reading.
NULL_MARKER = "\u0000null\u0000"

_TEXT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


#: Keeps every text as it is: spaces, quotes, line breaks, and null apart from empty text.
_EXPORT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "M/d/yyyy",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

#: One task reads a whole export file, so files are kept short however large the table is.
ROWS_PER_FILE = 250_000


def csv_export(df: DataFrame, path: str) -> None:
    """Write a table as headerless export files: a null is an empty field, an empty text two quotes."""
    df.write.options(**_EXPORT_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).option("nullValue", "").option("emptyValue", '""').csv(path)


def csv_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless export files with all values as they were written.

    As a text may hold line breaks, a file is read by one task: export many
    files rather than one large one. A line that does not fit stops the job.
    """
    return (
        spark.read.schema(schema)
        .options(**_EXPORT_OPTIONS)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def report_csv_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as CSV text: header line, ISO dates, exact text."""
    (
        df.write.mode(mode)
        .options(**_TEXT_OPTIONS)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )


def report_csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`report_csv_export` with its types."""
    return (
        spark.read.schema(schema)
        .options(**_TEXT_OPTIONS)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .csv(path)
    )
