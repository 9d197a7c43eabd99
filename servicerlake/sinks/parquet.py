"""Writers for dated Parquet tables.

* ``append``                 - add rows (audit tables, run-dated extracts)
* ``overwrite_partitions``   - replace exactly the partitions present in the
                               new data (dynamic partition overwrite), so a
                               replay of the same input replaces, never duplicates
* ``write_batch``            - add the files of a run that no other run has stored
* ``write_if_absent``        - first writer wins: partitions that already
                               exist are left untouched
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.operators.materialize import materialize


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, partition_by: Sequence[str] = (), file_column: str = "object_name",
                batch: str | None = None) -> None:
    """Add a run's rows under a ``batch`` partition of their own.

    Rows of files that another batch already holds are left out, so later runs
    keep what earlier ones stored and a second run over the same files adds
    nothing.  A run that broke off is repeated under its own ``batch`` name, which
    replaces what it had written.
    """
    batch = batch or uuid.uuid4().hex
    if dataset_exists(df.sparkSession, path):
        stored = df.sparkSession.read.parquet(path)
        held = materialize(stored.where(F.col("batch").cast("string") != batch).select(file_column).distinct())
        df = df.join(held, file_column, "left_anti").select(*df.columns)
    overwrite_partitions(df.withColumn("batch", F.lit(batch)), path, ("batch", *partition_by))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file of exactly this name on any Hadoop file system, replacing it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable dataset (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and any(True for _ in fs.listStatus(hpath))


def write_if_absent(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append only rows whose partition does not exist yet; existing partitions are never replaced."""
    if dataset_exists(spark, path):
        existing = spark.read.parquet(path).select(*partition_by).distinct()
        keys = [df[c].cast("string").eqNullSafe(existing[c].cast("string")) for c in partition_by]
        df = df.join(existing, keys, "left_anti")
    append(df, path, partition_by)
