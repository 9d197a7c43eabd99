"""Access to the landing-zone tables stored as one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tables of the landing zone, by name.
LANDING_TABLES = (
    "landed_objects",
    "sheet_rows",
    "payment_status",
    "loan_tape",
    "loan_activity",
    "env_loans",
    "api_replies",
    "counsel_docs",
    "fx_pages",
    "freshness_rules",
    "run_log",
    "reconciliation_audit",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
