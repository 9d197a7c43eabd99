"""What the sources hold: which loans each of them knows, and how the columns of the servicer tables are filled.

Plan shape: every source is reduced to its distinct loans, or every column to its
distinct values, before anything is compared.  Both are grouped sums with a partial
step on each task, so a loan or value that fills a third of the rows is no hot spot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.plans.api import API_KEY_HARVEST_SQL, api_key_harvest_frame
from servicerlake.plans.controls import NON_PROD, PROD
from servicerlake.plans.ingest import SERVICER_CSV_INGEST_SQL, servicer_csv_ingest_frame
from servicerlake.sinks.delimited import write_delimited_file
from servicerlake.sources.tables import read_table

LOAN_SOURCES = ("warehouse", "payment_status", "activity", "production", "non_production", "servicer_files", "api", "counsel_docs")
LOAN_NUMBER_COLUMN = "Loan Number"
LOAN_ID_DIGITS = 10
NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
# Date forms that count as dates: the pattern that the text must have, and how it is read.
DATE_FORMS = ((r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"), (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"))


# ---------------------------------------------------------------- loans by source

def loan_source_coverage_frame(numbers: dict[str, DataFrame]) -> DataFrame:
    """One row per loan number with a flag ``in_<source>`` for each source and the number of sources that know it.

    ``numbers`` gives each source's loan numbers as a frame of one text column.  They
    match exactly once surrounding spaces are removed; null and empty ones are skipped.
    """
    marked = [df.select(F.trim(F.col(df.columns[0])).alias("loan_number"), F.lit(1 << i).alias("source"))
              for i, df in enumerate(numbers.values())]
    known = reduce(DataFrame.unionByName, marked).where(F.col("loan_number") != "").groupBy("loan_number").agg(F.bit_or("source").alias("sources"))
    flags = [(F.col("sources").bitwiseAND(F.lit(1 << i)) != 0).alias(f"in_{name}") for i, name in enumerate(numbers)]
    return known.select("loan_number", *flags, F.bit_count("sources").cast("int").alias("source_count"))


def padded_loan_id(loan_id: Column) -> Column:
    """A numeric loan id as a loan number: zeros in front up to ten characters; longer ids stay whole."""
    text = loan_id.cast("string")
    return F.when(F.length(text) < LOAN_ID_DIGITS, F.lpad(text, LOAN_ID_DIGITS, "0")).otherwise(text)


def source_combinations_frame(coverage: DataFrame) -> DataFrame:
    """The number of loans of every combination of sources."""
    return coverage.groupBy(*[c for c in coverage.columns if c.startswith("in_")], "source_count").agg(F.count("*").alias("loans"))


def write_source_combinations(coverage: DataFrame, path: str) -> None:
    """Write the loans per combination of sources as the one delimited file ``path``."""
    write_delimited_file(source_combinations_frame(coverage), path)


LOAN_SOURCE_COVERAGE_SQL = f"""
WITH n AS (SELECT loan_number, 1 AS s FROM loan_tape UNION ALL SELECT loan_number, 2 FROM payment_status
           UNION ALL SELECT loan_number, 3 FROM loan_activity
           UNION ALL SELECT repeat('0', greatest(0, 10 - length(loan_id::VARCHAR))) || loan_id::VARCHAR,
                            CASE environment WHEN 'prod' THEN 4 ELSE 5 END FROM env_loans WHERE environment IN ('prod', 'np')
           UNION ALL SELECT value, 6 FROM ({SERVICER_CSV_INGEST_SQL}) WHERE column_name = 'Loan Number'
           UNION ALL SELECT loan_account, 7 FROM ({API_KEY_HARVEST_SQL})
           UNION ALL SELECT matter.loan_number, 8 FROM counsel_docs)
SELECT trim(loan_number) AS loan_number, bool_or(s = 1) AS in_warehouse, bool_or(s = 2) AS in_payment_status, bool_or(s = 3) AS in_activity,
       bool_or(s = 4) AS in_production, bool_or(s = 5) AS in_non_production, bool_or(s = 6) AS in_servicer_files, bool_or(s = 7) AS in_api,
       bool_or(s = 8) AS in_counsel_docs, count(DISTINCT s)::INTEGER AS source_count
FROM n WHERE trim(loan_number) <> '' GROUP BY 1
"""


# ---------------------------------------------------------------- columns of the servicer tables

def value_type_rank(value: Column) -> Column:
    """0 for a number, 1 for a date, 2 for other text; null for null."""
    dated = [value.rlike(pattern) & F.try_to_date(value, form).isNotNull() for pattern, form in DATE_FORMS]
    return F.when(value.isNull(), None).when(value.rlike(NUMBER_PATTERN), 0).when(dated[0] | dated[1], 1).otherwise(2)


def column_profile_frame(cells: DataFrame) -> DataFrame:
    """Per table and column of ingested cells: its dates, files, rows, nulls, distinct values and the type that fits.

    ``cells`` has the columns of ``servicer_csv_ingest_frame``.  A number is no date, so
    a column with both is text.
    """
    column = ["table_name", "column_name"]
    kind = value_type_rank(F.col("value"))
    # One row per value, judged once however often it occurs; the null value has a row of its own.
    values = cells.groupBy(*column, "value").agg(F.count("*").alias("n")).withColumn("kind", kind).groupBy(*column).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), F.min("kind").alias("least"), F.max("kind").alias("most"))
    files = cells.groupBy(*column, "object_name").agg(F.min("ingestion_date").alias("date"))
    held = files.groupBy(*column).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("file_count"))
    tables = files.select("table_name", "object_name").distinct().groupBy("table_name").agg(F.count("*").alias("files"))
    fits = (F.when(F.col("most").isNull(), "empty").when(F.col("least") != F.col("most"), "text")
            .when(F.col("most") == 0, "number").when(F.col("most") == 1, "date").otherwise("text"))
    return held.join(values, column).join(tables, "table_name").select(
        *column, "first_date", "last_date", "file_count", (F.col("files") - F.col("file_count")).alias("missing_file_count"),
        "row_count", "null_count", "distinct_count", fits.alias("value_type"))


SERVICER_COLUMN_PROFILE_SQL = f"""
WITH c AS ({SERVICER_CSV_INGEST_SQL}),
k AS (SELECT *, regexp_full_match(value, '-?(0|[1-9][0-9]*)([.][0-9]+)?') AS is_number,
             (regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL)
             OR (regexp_full_match(value, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(value, '%m/%d/%Y') IS NOT NULL) AS is_date FROM c),
t AS (SELECT table_name, count(DISTINCT object_name) AS files FROM c GROUP BY 1)
SELECT table_name, column_name, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date, count(DISTINCT object_name) AS file_count,
       any_value(files) - count(DISTINCT object_name) AS missing_file_count, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN count(value) = 0 THEN 'empty' WHEN bool_and(is_number) THEN 'number'
            WHEN bool_and(is_date) FILTER (value IS NOT NULL) THEN 'date' ELSE 'text' END AS value_type
FROM k JOIN t USING (table_name) GROUP BY ALL
"""


# ---------------------------------------------------------------- runners

def loan_source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda name: read_table(spark, tables_dir, name)
    loans = t("env_loans")
    ids = lambda environment: loans.where(F.col("environment") == environment).select(padded_loan_id(F.col("loan_id")))
    cells = servicer_csv_ingest_frame(t("sheet_rows"))
    numbers = (t("loan_tape").select("loan_number"), t("payment_status").select("loan_number"), t("loan_activity").select("loan_number"),
               ids(PROD), ids(NON_PROD), cells.where(F.col("column_name") == LOAN_NUMBER_COLUMN).select("value"),
               api_key_harvest_frame(t("api_replies")).select("loan_account"), t("counsel_docs").select("matter.loan_number"))
    return loan_source_coverage_frame(dict(zip(LOAN_SOURCES, numbers, strict=True)))


def servicer_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile_frame(servicer_csv_ingest_frame(read_table(spark, tables_dir, "sheet_rows")))
