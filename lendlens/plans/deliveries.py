"""Loading a delivery of export files into the loan tables.

The nightly flow: classify every delivered line (header, loaded, rejected
with a reason), load accepted lines into typed rows, quarantine the rest,
then merge into the four tables:

* borrowers and loans are upserted: the delivered row (greatest file name,
  then line number) replaces every existing row with that id; a loan whose
  borrower is unknown is refused;
* instalments and repayments are appended once: ids already present, and
  rows of unknown loans, are skipped.

Merges are pure functions of (existing table, delivery), so rerunning the
same delivery on a merged table returns it unchanged. Every merged table is
written to a fresh folder and published with a single rename, so readers
never see a partial table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import session
from lendlens.plans import arrears, loan_reports
from lendlens.sources import delivery
from lendlens.sources.published import publish, publish_written
from lendlens.sources.tables import LoanBook, read_loan_book, read_table

COLUMNS = {name: [f.name for f in s.fields] for name, s in delivery.TABLE_SCHEMAS.items()}


def upsert_borrowers(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered borrowers replace existing rows with the same id; new ones are added."""
    winners = delivery.latest_delivered(delivered, "borrower_id").select(*COLUMNS["borrower_table"])
    kept = existing.join(winners.select("borrower_id"), "borrower_id", "left_anti")
    return kept.select(*COLUMNS["borrower_table"]).unionByName(winners)


def admitted_loans(
    delivered_loans: DataFrame, borrowers: DataFrame, delivered_borrowers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(admitted winner rows, refused winner rows) of a loan delivery."""
    winners = delivery.latest_delivered(delivered_loans, "loan_id")
    known = (
        borrowers.select("borrower_id")
        .unionByName(delivered_borrowers.select("borrower_id"))
        .where(F.col("borrower_id").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    flagged = winners.join(known, "borrower_id", "left")
    ok = F.col("borrower_id").isNull() | F.col("_known").isNotNull()
    admitted = flagged.where(ok).select(*COLUMNS["loan_table"], "file_name")
    refused = flagged.where(~ok).select(*COLUMNS["loan_table"], "file_name", "line_number")
    return admitted, refused


def upsert_loans(existing: DataFrame, admitted: DataFrame) -> DataFrame:
    kept = existing.join(admitted.select("loan_id"), "loan_id", "left_anti")
    return kept.select(*COLUMNS["loan_table"]).unionByName(admitted.select(*COLUMNS["loan_table"]))


def checked_rows(existing: DataFrame, delivered: DataFrame, key: str, known_loans: DataFrame) -> DataFrame:
    """One delivered row per id, with the reason not to append it.

    A row is appended (its reason is null) when its id is new and its loan is
    null or known; ids already present are never appended twice.
    """
    winners = delivery.latest_delivered(delivered, key)
    # The table keeps its place: only those of its ids that were delivered are shuffled.
    present = existing.select(key).join(winners.select(key), key, "left_semi").distinct().withColumn("_present", F.lit(True))
    loans = known_loans.where(F.col("loan_id").isNotNull()).distinct().withColumn("_loan_known", F.lit(True))
    reason = F.when(F.col("_present").isNotNull(), "already_present").when(
        F.col("loan_id").isNotNull() & F.col("_loan_known").isNull(), "unknown_loan"
    )
    flagged = winners.join(present, key, "left").join(loans, "loan_id", "left")
    return flagged.withColumn("reason", reason).drop("_present", "_loan_known")


def append_new(
    existing: DataFrame,
    delivered: DataFrame,
    key: str,
    known_loans: DataFrame,
    table: str,
) -> tuple[DataFrame, DataFrame]:
    """(table with new rows appended, delivered rows that were skipped, with the reason)."""
    checked = checked_rows(existing, delivered, key, known_loans)
    appended = checked.where(F.col("reason").isNull()).select(*COLUMNS[table])
    skipped = checked.where(F.col("reason").isNotNull()).select(*COLUMNS[table], "file_name", "line_number", "reason")
    return existing.select(*COLUMNS[table]).unionByName(appended), skipped


def merge_delivery(book: LoanBook, lines: DataFrame) -> tuple[LoanBook, dict[str, DataFrame]]:
    """Merge a delivery into the loan book; also returns the side reports."""
    # Every output needs the lines; a reliable checkpoint classifies them once.
    classified = session.cut_lineage(delivery.classify(lines))
    new_borrowers = delivery.load_table(classified, "borrower_table")
    new_loans = delivery.load_table(classified, "loan_table")
    admitted, refused = admitted_loans(new_loans, book.borrowers, new_borrowers)
    known_loans = book.loans.select("loan_id").unionByName(new_loans.select("loan_id"))
    schedule, skipped_schedule = append_new(
        book.schedule, delivery.load_table(classified, "payment_schedule"), "schedule_id", known_loans,
        "payment_schedule",
    )
    repayments, skipped_repayments = append_new(
        book.repayments, delivery.load_table(classified, "loan_repayment"), "payment_id", known_loans,
        "loan_repayment",
    )
    merged = LoanBook(
        borrowers=upsert_borrowers(book.borrowers, new_borrowers),
        loans=upsert_loans(book.loans, admitted),
        schedule=schedule,
        repayments=repayments,
    )
    reports = {
        "quarantine": delivery.quarantine(classified),
        "refused_loans": refused,
        "skipped_schedule": skipped_schedule,
        "skipped_repayments": skipped_repayments,
    }
    return merged, reports


def delivery_reconciliation(book: LoanBook, lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per delivered file, what became of every line received.

    Lines received are resent copies, headers, loaded and quarantined lines;
    ``appended`` counts the loaded rows that merging the delivery puts into
    their table, new or replacing.
    """
    status = F.col("status")
    distinct = classified.groupBy("file_name").agg(
        F.count("*").alias("_distinct"),
        F.count(F.when(status == "header", 1)).alias("headers"),
        F.count(F.when(status == "loaded", 1)).alias("loaded"),
        F.count(F.when(status == "rejected", 1)).alias("quarantined"),
    )
    loaded = {table: delivery.load_table(classified, table) for table in COLUMNS}
    borrowers, loans = loaded["borrower_table"], loaded["loan_table"]
    known_loans = book.loans.select("loan_id").unionByName(loans.select("loan_id"))
    merged = [
        delivery.latest_delivered(borrowers, "borrower_id"),
        admitted_loans(loans, book.borrowers, borrowers)[0],
        checked_rows(book.schedule, loaded["payment_schedule"], "schedule_id", known_loans).where("reason is null"),
        checked_rows(book.repayments, loaded["loan_repayment"], "payment_id", known_loans).where("reason is null"),
    ]
    appended = reduce(DataFrame.union, [rows.select("file_name") for rows in merged]).groupBy("file_name").agg(F.count("*").alias("appended"))
    return (
        lines.groupBy("file_name")
        .agg(F.count("*").alias("lines_received"))
        .join(distinct, "file_name")
        .join(appended, "file_name", "left")
        .select(
            "file_name",
            "lines_received",
            (F.col("lines_received") - F.col("_distinct")).alias("resent"),
            "headers",
            "loaded",
            "quarantined",
            F.coalesce("appended", F.lit(0).cast("bigint")).alias("appended"),
        )
    )


def restated_loan_arrears(existing: DataFrame, admitted: DataFrame, arrears: DataFrame) -> DataFrame:
    """Existing loans whose term, instalment or maturity a delivery changes, with their arrears.

    A longer term can make a loan that is behind look current. Conflicting
    copies of a loan give one row for each different set of old terms.
    """
    terms = {"term": "term", "instalment": "payment_frequency", "maturity_date": "maturity_date"}
    old = existing.select("loan_id", *[F.col(c).alias(f"old_{name}") for name, c in terms.items()]).distinct()
    new = admitted.select("loan_id", *[F.col(c).alias(f"new_{name}") for name, c in terms.items()])
    same = reduce(Column.__and__, [F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in terms])
    return (
        old.join(new, "loan_id")
        .where(~same)
        .join(arrears, "loan_id", "left")
        .select("loan_id", *[f"{age}_{name}" for name in terms for age in ("old", "new")], "arrears_amount", "days_past_due")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.classify(read_table(spark, data_dir, "loan_file_lines"))


def _file_load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Typed rows of a table's files; their rejected lines are written with the reason."""
    classified = _classified(spark, data_dir).where(F.col("target_table") == table)
    delivery.quarantine(classified).write.parquet(f"{session.new_work_dir(spark, f'{table}_load')}/quarantine")
    return delivery.load_table(classified, table)


def run_borrower_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _file_load(spark, data_dir, "borrower_table")


def run_loan_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _file_load(spark, data_dir, "loan_table")


def run_schedule_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _file_load(spark, data_dir, "payment_schedule")


def run_repayment_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _file_load(spark, data_dir, "loan_repayment")


def run_file_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.quarantine(_classified(spark, data_dir))


def run_file_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.type_violations(_classified(spark, data_dir))


def _merge(spark: SparkSession, data_dir: str):
    return merge_delivery(read_loan_book(spark, data_dir), read_table(spark, data_dir, "loan_file_lines"))


def run_borrower_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    merged, _ = _merge(spark, data_dir)
    return publish(merged.borrowers, session.new_work_dir(spark, "borrower_table"))


def run_loan_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    merged, reports = _merge(spark, data_dir)
    work = session.new_work_dir(spark, "loan_delivery")
    reports["refused_loans"].write.parquet(f"{work}/refused_loans")
    return publish(merged.loans, f"{work}/loan_table")


def run_schedule_delivery_append(spark: SparkSession, data_dir: str) -> DataFrame:
    merged, reports = _merge(spark, data_dir)
    work = session.new_work_dir(spark, "schedule_delivery")
    reports["skipped_schedule"].write.parquet(f"{work}/skipped")
    return publish(merged.schedule, f"{work}/payment_schedule")


def run_repayment_delivery_append(spark: SparkSession, data_dir: str) -> DataFrame:
    merged, reports = _merge(spark, data_dir)
    work = session.new_work_dir(spark, "repayment_delivery")
    reports["skipped_repayments"].write.parquet(f"{work}/skipped")
    return publish(merged.repayments, f"{work}/loan_repayment")


def nightly_loan_reporting(spark: SparkSession, book: LoanBook, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load and merge a delivery, write the merged tables and three reports.

    Returns one row per written artefact with its row count, read back from
    what was written.
    """
    merged, reports = merge_delivery(book, lines)
    outputs = {
        "borrower_table": merged.borrowers,
        "loan_table": merged.loans,
        "payment_schedule": merged.schedule,
        "loan_repayment": merged.repayments,
        "quarantine": reports["quarantine"],
    }
    written = {name: publish(df, f"{out_dir}/{name}") for name, df in outputs.items()}
    tables = LoanBook(
        written["borrower_table"], written["loan_table"], written["payment_schedule"], written["loan_repayment"]
    )
    written["loan_summary"] = publish_written(
        spark, f"{out_dir}/loan_summary", lambda folder: loan_reports.store_loan_summary(tables, folder)
    )
    report_dfs = {
        "missed_payments": loan_reports.missed_payments(tables),
        "loan_risk_report": loan_reports.loan_risk_report(tables),
    }
    for name, df in report_dfs.items():
        written[name] = publish(df, f"{out_dir}/{name}")
    counts = [(name, written[name].count()) for name in written]
    return spark.createDataFrame(counts, "artefact string, rows bigint")


def run_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "loan_file_lines")
    return delivery_reconciliation(read_loan_book(spark, data_dir), lines, session.cut_lineage(delivery.classify(lines)))


def run_restated_loan_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    book, classified = read_loan_book(spark, data_dir), session.cut_lineage(_classified(spark, data_dir))
    loans, borrowers = (delivery.load_table(classified, t) for t in ("loan_table", "borrower_table"))
    admitted, _ = admitted_loans(loans, book.borrowers, borrowers)
    return restated_loan_arrears(book.loans, admitted, arrears.run_arrears_as_of(spark, data_dir))


def run_nightly_loan_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly_loan_reporting(
        spark,
        read_loan_book(spark, data_dir),
        read_table(spark, data_dir, "loan_file_lines"),
        session.new_work_dir(spark, "nightly"),
    )




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), one statement per delivered table. Fields
# are tokenised as runs of non-comma characters or quoted segments, which
# agrees with splitting on commas outside quotes for balanced quotes.

LINES_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_number, line_text FROM loan_file_lines),
prep AS (
  SELECT *, CASE WHEN ends_with(t0, chr(13)) THEN left(t0, length(t0) - 1) ELSE t0 END AS t
  FROM (SELECT *, CASE WHEN starts_with(line_text, chr(65279)) THEN substr(line_text, 2) ELSE line_text END AS t0
        FROM lines) x
),
parsed AS (
  SELECT file_name, line_number, line_text,
         list_transform(regexp_extract_all(',' || t, ',((?:[^,"]|"[^"]*")*)', 1),
                        lambda x: nullif(trim(replace(x, '"', ''), ' '), '')) AS f
  FROM prep
)
"""


def _fits_sql(v: str, data_type) -> str:
    name = data_type.typeName()
    if name in ("integer", "long"):
        sql_type = "INTEGER" if name == "integer" else "BIGINT"
        return f"({v} IS NULL OR (regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS {sql_type}) IS NOT NULL))"
    if name in ("float", "double"):
        return f"({v} IS NULL OR regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))"
    if name == "date":
        return (
            f"({v} IS NULL OR (regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"AND TRY_STRPTIME({v}, '%m/%d/%Y') IS NOT NULL))"
        )
    return "true"


def _typed_sql(v: str, data_type) -> str:
    name = data_type.typeName()
    if name == "date":
        return f"CAST(TRY_STRPTIME({v}, '%m/%d/%Y') AS DATE)"
    if name == "string":
        return v
    sql_type = {"integer": "INTEGER", "long": "BIGINT", "float": "FLOAT", "double": "DOUBLE"}[name]
    return f"TRY_CAST({v} AS {sql_type})"


def _file_load_sql(table: str) -> str:
    fields = delivery.TABLE_SCHEMAS[table].fields
    header = ", ".join(f"'{f.name}'" for f in fields)
    checks = [f"len(f) = {len(fields)}"]
    if table in delivery.KEYED_TABLES:
        checks.append("f[1] IS NOT NULL")
    checks += [_fits_sql(f"f[{i + 1}]", f.dataType) for i, f in enumerate(fields)]
    cols = ", ".join(f"{_typed_sql(f'f[{i + 1}]', f.dataType)} AS {f.name}" for i, f in enumerate(fields))
    return (
        LINES_SQL
        + f"SELECT {cols}, file_name, line_number FROM parsed\n"
        + f"WHERE starts_with(file_name, '{table}_') AND f <> [{header}]\n  AND "
        + "\n  AND ".join(checks)
    )


BORROWER_FILE_LOAD_SQL = _file_load_sql("borrower_table")
LOAN_FILE_LOAD_SQL = _file_load_sql("loan_table")
SCHEDULE_FILE_LOAD_SQL = _file_load_sql("payment_schedule")
REPAYMENT_FILE_LOAD_SQL = _file_load_sql("loan_repayment")


def reason_case_sql(table: str) -> str:
    """The first failing rule of a parsed line ``f`` of ``table``, or null."""
    fields = delivery.TABLE_SCHEMAS[table].fields
    whens = [f"WHEN len(f) <> {len(fields)} THEN 'field_count'"]
    if table in delivery.KEYED_TABLES:
        whens.append("WHEN f[1] IS NULL THEN 'missing_key'")
    whens += [
        f"WHEN NOT {_fits_sql(f'f[{i + 1}]', f.dataType)} THEN 'bad_value:{f.name}'" for i, f in enumerate(fields)
    ]
    return f"CASE {' '.join(whens)} END"


def header_sql(table: str) -> str:
    return "[" + ", ".join(f"'{f.name}'" for f in delivery.TABLE_SCHEMAS[table].fields) + "]"


def _reason_sql(table: str) -> str:
    return (
        f"SELECT file_name, line_number, line_text, {reason_case_sql(table)} AS reason FROM parsed\n"
        f"WHERE starts_with(file_name, '{table}_') AND f <> {header_sql(table)}"
    )


_KNOWN_PREFIX_SQL = " OR ".join(f"starts_with(file_name, '{t}_')" for t in delivery.TABLE_SCHEMAS)

FILE_LINE_QUARANTINE_SQL = (
    LINES_SQL
    + "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(_reason_sql(t) for t in delivery.TABLE_SCHEMAS)
    + f"\nUNION ALL\nSELECT file_name, line_number, line_text, 'unknown_file' FROM parsed WHERE NOT ({_KNOWN_PREFIX_SQL})\n"
    + ") q WHERE reason IS NOT NULL"
)


def _violations_sql(table: str) -> str:
    fields = delivery.TABLE_SCHEMAS[table].fields
    header = ", ".join(f"'{f.name}'" for f in fields)
    cells = ", ".join(
        f"('{f.name}', f[{i + 1}], NOT {_fits_sql(f'f[{i + 1}]', f.dataType)})" for i, f in enumerate(fields)
    )
    return (
        "SELECT p.file_name, p.line_number, c.column_name, c.value FROM parsed p, "
        f"LATERAL (VALUES {cells.replace('f[', 'p.f[')}) c(column_name, value, bad)\n"
        f"WHERE starts_with(p.file_name, '{table}_') AND p.f <> [{header}] AND len(p.f) = {len(fields)} AND c.bad"
    )


FILE_TYPE_VIOLATIONS_SQL = LINES_SQL + "\nUNION ALL\n".join(_violations_sql(t) for t in delivery.TABLE_SCHEMAS)


def _winners_sql(load_sql: str, key: str) -> str:
    return (
        f"SELECT * FROM ({load_sql}) d WHERE {key} IS NOT NULL "
        f"QUALIFY ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY file_name DESC, line_number DESC) = 1"
    )


BORROWER_DELIVERY_UPSERT_SQL = f"""
WITH w AS ({_winners_sql(BORROWER_FILE_LOAD_SQL, "borrower_id")})
SELECT * FROM borrower_table b WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.borrower_id = b.borrower_id)
UNION ALL
SELECT borrower_id, state, city, zip_code, borrower_credit_score FROM w
"""

LOAN_DELIVERY_UPSERT_SQL = f"""
WITH w AS ({_winners_sql(LOAN_FILE_LOAD_SQL, "loan_id")}),
known AS (
  SELECT borrower_id FROM borrower_table
  UNION SELECT borrower_id FROM ({BORROWER_FILE_LOAD_SQL}) nb
),
admitted AS (
  SELECT * FROM w WHERE borrower_id IS NULL OR borrower_id IN (SELECT borrower_id FROM known WHERE borrower_id IS NOT NULL)
)
SELECT * FROM loan_table l WHERE NOT EXISTS (SELECT 1 FROM admitted a WHERE a.loan_id = l.loan_id)
UNION ALL
SELECT loan_id, borrower_id, date_of_release, term, interest_rate, loan_amount, down_payment,
       payment_frequency, maturity_date FROM admitted
"""


def _append_sql(table: str, load_sql: str, key: str) -> str:
    cols = ", ".join(f.name for f in delivery.TABLE_SCHEMAS[table].fields)
    return f"""
WITH w AS ({_winners_sql(load_sql, key)}),
known_loans AS (
  SELECT loan_id FROM loan_table WHERE loan_id IS NOT NULL
  UNION SELECT loan_id FROM ({LOAN_FILE_LOAD_SQL}) nl WHERE loan_id IS NOT NULL
)
SELECT {cols} FROM {table}
UNION ALL
SELECT {cols} FROM w
WHERE {key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)
  AND (loan_id IS NULL OR loan_id IN (SELECT loan_id FROM known_loans))
"""


SCHEDULE_DELIVERY_APPEND_SQL = _append_sql("payment_schedule", SCHEDULE_FILE_LOAD_SQL, "schedule_id")
REPAYMENT_DELIVERY_APPEND_SQL = _append_sql("loan_repayment", REPAYMENT_FILE_LOAD_SQL, "payment_id")

NIGHTLY_LOAN_REPORTING_SQL = f"""
WITH m_b AS (SELECT * FROM ({BORROWER_DELIVERY_UPSERT_SQL}) x),
m_l AS (SELECT * FROM ({LOAN_DELIVERY_UPSERT_SQL}) x),
m_s AS (SELECT * FROM ({SCHEDULE_DELIVERY_APPEND_SQL}) x),
m_r AS (SELECT * FROM ({REPAYMENT_DELIVERY_APPEND_SQL}) x),
pairs AS (SELECT m_l.loan_id FROM m_b JOIN m_l ON m_b.borrower_id = m_l.borrower_id)
SELECT 'borrower_table' AS artefact, (SELECT COUNT(*) FROM m_b) AS rows
UNION ALL SELECT 'loan_table', (SELECT COUNT(*) FROM m_l)
UNION ALL SELECT 'payment_schedule', (SELECT COUNT(*) FROM m_s)
UNION ALL SELECT 'loan_repayment', (SELECT COUNT(*) FROM m_r)
UNION ALL SELECT 'quarantine', (SELECT COUNT(*) FROM ({FILE_LINE_QUARANTINE_SQL}) q)
UNION ALL SELECT 'loan_summary', (
  SELECT COUNT(*) FROM pairs p LEFT JOIN m_s s ON p.loan_id = s.loan_id LEFT JOIN m_r r ON s.loan_id = r.loan_id)
UNION ALL SELECT 'missed_payments', (
  SELECT COUNT(*) FROM pairs p WHERE p.loan_id IN (SELECT loan_id FROM m_s WHERE loan_id IS NOT NULL))
UNION ALL SELECT 'loan_risk_report', (SELECT COUNT(*) FROM pairs)
"""

RESTATED_LOAN_ARREARS_SQL = f"""
WITH w AS ({_winners_sql(LOAN_FILE_LOAD_SQL, "loan_id")}),
known AS (SELECT borrower_id FROM borrower_table UNION SELECT borrower_id FROM ({BORROWER_FILE_LOAD_SQL}) nb)
SELECT DISTINCT l.loan_id, l.term AS old_term, w.term AS new_term, l.payment_frequency AS old_instalment,
       w.payment_frequency AS new_instalment, l.maturity_date AS old_maturity_date,
       w.maturity_date AS new_maturity_date, a.arrears_amount, a.days_past_due
FROM loan_table l JOIN w USING (loan_id) LEFT JOIN ({arrears.ARREARS_AS_OF_SQL}) a ON a.loan_id = l.loan_id
WHERE (w.borrower_id IS NULL OR w.borrower_id IN (SELECT borrower_id FROM known WHERE borrower_id IS NOT NULL))
  AND (l.term IS DISTINCT FROM w.term OR l.payment_frequency IS DISTINCT FROM w.payment_frequency
       OR l.maturity_date IS DISTINCT FROM w.maturity_date)
"""
