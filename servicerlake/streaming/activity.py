"""Weekly purchase, draw and payoff volumes kept current as loan activity streams in.

A row can post up to 90 days after its activity date, and a file can arrive
long after later ones; both must still update their own weeks, so the
aggregation is keyed by week (a calendar-bounded state: one entry per week)
without an event-time window.  Copies of a row (same ``activity_id``) count
once however late they arrive: every id seen is kept, in a RocksDB state store,
which holds it on disk and not in the executors' memory.  Each micro-batch emits the new totals of
the weeks it touched (update mode) and overwrites those weeks in the result
table, so a replayed batch rewrites the same values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.functions.dates import week_start
from servicerlake.operators.spine import week_spine
from servicerlake.plans.weekly import REPORTED_TYPES, WEEKLY_VOLUME_SQL
from servicerlake.sources.tables import table_path
from servicerlake.streaming.common import read_or_empty, run_folder, run_until_idle, stream_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def weekly_updates(activity_stream: DataFrame) -> DataFrame:
    """Streaming aggregate of per-week sums and counts, copies removed."""
    rows = (activity_stream.select("activity_id", "activity_type", "amount", "activity_date")
            .dropDuplicates(["activity_id"])
            .select(F.lower(F.trim("activity_type")).alias("type"), "amount",
                    week_start(F.col("activity_date")).alias("week_start")))
    aggs = [F.count("*").alias("rows")]
    for t, prefix in REPORTED_TYPES:
        is_t = F.col("type") == t
        aggs.append(F.sum(F.when(is_t, F.coalesce("amount", F.lit(0.0))).otherwise(0.0)).alias(f"{prefix}_amount"))
        aggs.append(F.count(F.when(is_t, F.lit(1))).alias(f"{prefix}_count"))
    return rows.groupBy("week_start").agg(*aggs)


def start_weekly_stream(spark: SparkSession, source: str, result: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True):
    """Start the stream from ``source`` into the week-partitioned table ``result``."""

    def upsert(batch: DataFrame, epoch: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week_start").parquet(result))

    writer = (weekly_updates(stream_table(spark, source, max_files)).writeStream
              .outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A stream copies the session's settings when it starts.
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, usual)


RESULT_SCHEMA = ("rows long, purchase_amount double, purchase_count long, draw_amount double, draw_count long, "
                 "payoff_amount double, payoff_count long, week_start date")


def weekly_result(spark: SparkSession, result: str) -> DataFrame:
    """The result table on a gap-free week spine, in the columns of the batch weekly volume."""
    weeks = read_or_empty(spark, result, RESULT_SCHEMA)
    spine = week_spine(weeks.select("week_start"))
    cols = []
    for _, prefix in REPORTED_TYPES:
        cols.append(F.coalesce(f"{prefix}_amount", F.lit(0.0)).alias(f"{prefix}_amount"))
        cols.append(F.coalesce(f"{prefix}_count", F.lit(0)).cast("long").alias(f"{prefix}_count"))
    return spine.join(weeks, "week_start", "left").select("week_start", *cols)


def activity_stream_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the activity table until idle and return the weekly result."""
    base = run_folder(spark, "activity-weekly")
    result, checkpoint = os.path.join(base, "result"), os.path.join(base, "checkpoint")
    run_until_idle(start_weekly_stream(spark, table_path(tables_dir, "loan_activity"), result, checkpoint))
    return weekly_result(spark, result)


# The stream's final state equals the batch weekly volume, so it shares that reference SQL.
ACTIVITY_STREAM_WEEKLY_SQL = WEEKLY_VOLUME_SQL
