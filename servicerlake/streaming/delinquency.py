"""Month-end delinquency kept current as payment-status files and their landing events stream in.

Both inputs arrive as streams: storage events (which file is the last of its
month) and the files' rows.  They are projected to one shape and unioned into
a single stream, so one micro-batch sees both and one checkpoint covers both.
Each batch stages its input under its epoch (replay-safe), finds the months it
touched, recomputes those months from everything staged so far with the
batch plan, and overwrites their partitions of the result.  A later file of a
month, even one landing late, therefore replaces that month's rows, and
nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.functions.dates import ymd_date
from servicerlake.operators.listing import FINALIZE
from servicerlake.plans.portfolio import (
    DEFAULT_AS_OF, DEFAULT_YEAR_FLOOR, MONTHLY_DELINQUENCY_SQL, month_end_snapshots_frame, monthly_delinquency_frame,
)
from servicerlake.sources.tables import table_path
from servicerlake.streaming.common import read_or_empty, run_folder, run_until_idle, stream_table, write_epoch

EVENT_SCHEMA = "object_name string, event_type string, updated_at timestamp, event_id long, epoch long, month date"
ROW_SCHEMA = ("file_name string, row_idx long, mba_header string, loan_number string, product string, mba string, "
              "upb_actual_ending double, epoch long, month date")
RESULT_SCHEMA = ("mba string, upb_actual_ending double, pct_of_upb double, product string, date_ date, "
                 "file_date date")
UNION_COLUMNS = (("kind", "string"), ("object_name", "string"), ("event_type", "string"),
                 ("updated_at", "timestamp"), ("event_id", "long"), ("row_idx", "long"), ("mba_header", "string"),
                 ("loan_number", "string"), ("product", "string"), ("mba", "string"),
                 ("upb_actual_ending", "double"))


def _as_union(df: DataFrame, kind: str) -> DataFrame:
    have = set(df.columns)
    return df.select(F.lit(kind).alias("kind"), *[
        (F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in UNION_COLUMNS[1:]])


def folder_month(path) -> F.Column:
    parts = F.split(path, "/")
    return F.trunc(ymd_date(F.get(parts, 1), F.get(parts, 2), F.get(parts, 3)), "month")


def start_delinquency_stream(spark: SparkSession, events_path: str, rows_path: str, out_root: str,
                             checkpoint: str, as_of: dt.date = DEFAULT_AS_OF, year_floor: int = DEFAULT_YEAR_FLOOR,
                             max_files: int | None = None, available_now: bool = True):
    staged_events, staged_rows, result = (os.path.join(out_root, x) for x in ("events", "rows", "result"))
    events = stream_table(spark, events_path, max_files)
    events = events.where((F.col("event_type") == FINALIZE) & F.col("object_name").startswith("pst/"))
    rows = stream_table(spark, rows_path, max_files).withColumnRenamed("file_name", "object_name")
    both = _as_union(events, "event").unionByName(_as_union(rows, "row"))

    def process(batch: DataFrame, epoch: int) -> None:
        # Staged input is partitioned by folder month, so a batch re-reads only the months it touched.
        staged = batch.withColumn("month", folder_month(F.col("object_name")))
        write_epoch(staged.where(F.col("kind") == "event").select("object_name", "event_type", "updated_at",
                                                                  "event_id", "month"),
                    staged_events, epoch, ("month",))
        write_epoch(staged.where(F.col("kind") == "row").select(
            F.col("object_name").alias("file_name"), "row_idx", "mba_header", "loan_number", "product", "mba",
            "upb_actual_ending", "month"), staged_rows, epoch, ("month",))
        # At most one value per calendar month: a small list, used as a partition filter.
        months = [r["month"] for r in staged.select("month").distinct().collect() if r["month"] is not None]
        if not months:
            return
        landed = read_or_empty(spark, staged_events, EVENT_SCHEMA).where(F.col("month").isin(months))
        pst = read_or_empty(spark, staged_rows, ROW_SCHEMA).where(F.col("month").isin(months))
        chosen = month_end_snapshots_frame(landed.drop("month"), F.lit(as_of), year_floor) \
            .where(F.col("month").isin(months))
        out = monthly_delinquency_frame(chosen, pst.drop("month"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_")
         .parquet(result))

    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def delinquency_result(spark: SparkSession, out_root: str) -> DataFrame:
    res = read_or_empty(spark, os.path.join(out_root, "result"), RESULT_SCHEMA)
    return res.select("mba", "upb_actual_ending", "pct_of_upb", "product", "date_", "file_date")


def monthly_delinquency_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_folder(spark, "monthly-delinquency-stream")
    out = os.path.join(base, "out")
    run_until_idle(start_delinquency_stream(spark, table_path(tables_dir, "landed_objects"),
                                            table_path(tables_dir, "payment_status"), out,
                                            os.path.join(base, "checkpoint")))
    return delinquency_result(spark, out)


# The stream's final state equals the batch month-end delinquency, so it shares that reference SQL.
MONTHLY_DELINQUENCY_STREAM_SQL = MONTHLY_DELINQUENCY_SQL
