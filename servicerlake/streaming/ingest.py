"""Servicer CSV files converted as their landing events and rows arrive, in either order.

Storage events and decoded rows are two streams of one query, so whichever comes last starts
the batch that loads a file: rows that land after their event need no other event.  A file
is complete once its event and its header have come.  Data rows of complete files are
converted at once; the others wait in a table of their own until their file completes.

A batch reads its own events and rows, one stored row per file, and the waiting rows only if
a file completes.  Everything is written under the batch's epoch and read back from earlier
epochs alone, so a repeated batch does the same again and a restart neither loses nor
repeats a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.functions.paths import under_prefix
from servicerlake.operators.grid import file_join
from servicerlake.operators.listing import FINALIZE
from servicerlake.operators.materialize import materialize
from servicerlake.plans.ingest import (
    SERVICER_CSV_INGEST_SQL, SERVICER_ROUTES, servicer_cells, servicer_header_facts, servicer_reject_reason,
)
from servicerlake.sources.tables import table_path
from servicerlake.streaming.common import read_or_empty, run_folder, run_until_idle, stream_table, write_epoch

INGEST_SCHEMA = ("object_name string, row_idx long, column_pos int, table_name string, ingestion_date date, "
                 "data_date string, column_name string, value string, epoch long")
# One row per event or header that was the first of its file.
ARRIVED_SCHEMA = "object_name string, header array<string>, epoch long"
WAITING_SCHEMA = "object_name string, row_idx long, cells array<string>, epoch long"
FILES_SCHEMA = "object_name string, table_name string, file_date date, reject_reason string, epoch long"
LOADED_SCHEMA = "object_name string, epoch long"


def _arrivals(events: DataFrame, rows: DataFrame) -> DataFrame:
    """(object_name, row_idx, cells) of servicer files; an event has no row_idx."""
    path = F.col("object_name")
    ours = under_prefix(path, *[p for p, _ in SERVICER_ROUTES])
    announced = events.where((F.col("event_type") == FINALIZE) & ours & ~path.endswith("/")).select(
        path, F.lit(None).cast("long").alias("row_idx"), F.lit(None).cast("array<string>").alias("cells"))
    return announced.unionByName(rows.where(ours).select(path, "row_idx", "cells"))


def start_ingest_stream(spark: SparkSession, events_path: str, rows_path: str, out_root: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True):
    """Start the stream over the landing events and the decoded rows, both read as they arrive."""
    tables, arrived, waiting, files, loaded = (os.path.join(out_root, x) for x in ("tables", "arrived", "waiting", "files", "loaded"))

    def process(batch: DataFrame, epoch: int) -> None:
        # Written once, as every table below is made from it.
        new = materialize(batch)
        # A null header stands for the event.
        signs = new.where(F.coalesce("row_idx", F.lit(0)) == 0).select("object_name", F.col("cells").alias("header"), F.lit(True).alias("new"))
        known = read_or_empty(spark, arrived, ARRIVED_SCHEMA).where(F.col("epoch") < epoch).select("object_name", "header", F.lit(False).alias("new"))
        announced, headed = F.col("header").isNull(), F.col("header").isNotNull()
        state = signs.unionByName(known).join(new.select("object_name").distinct(), "object_name", "left_semi").groupBy("object_name").agg(
            F.max("header").alias("header"), F.bool_or(announced).alias("announced"), F.bool_or(announced & ~F.col("new")).alias("was_announced"),
            F.bool_or(headed & ~F.col("new")).alias("was_headed"))
        complete = state.where(F.col("announced") & F.col("header").isNotNull())
        facts = servicer_header_facts(F.col("object_name"), F.col("header"))
        # One row per file of the batch.
        complete = materialize(complete.select("object_name", (~(F.col("was_announced") & F.col("was_headed"))).alias("completed"),
                                               *[value.alias(name) for name, value in facts.items()])
                               .withColumn("reject_reason", servicer_reject_reason(F.lit(True))))
        data = new.where("row_idx > 0")
        fresh = complete.where("completed")
        ready = file_join(data, complete, ("object_name",))
        if not fresh.isEmpty():
            held = read_or_empty(spark, waiting, WAITING_SCHEMA).where(F.col("epoch") < epoch).drop("epoch")
            ready = ready.unionByName(file_join(held, fresh, ("object_name",)))
        # The rows of a dated table are brought together before they become cells, so that few tasks write to each folder.
        accepted = ready.where("reject_reason is null").hint("rebalance", "table_name", "file_date")
        write_epoch(servicer_cells(accepted), tables, epoch, ("table_name", "ingestion_date"))
        write_epoch(ready.select("object_name").distinct(), loaded, epoch)
        write_epoch(data.join(complete, "object_name", "left_anti"), waiting, epoch)
        write_epoch(fresh.select("object_name", "table_name", "file_date", "reject_reason"), files, epoch)
        write_epoch(signs.select("object_name", "header").distinct(), arrived, epoch)

    both = _arrivals(stream_table(spark, events_path, max_files), stream_table(spark, rows_path, max_files))
    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested(spark: SparkSession, out_root: str) -> DataFrame:
    data = read_or_empty(spark, os.path.join(out_root, "tables"), INGEST_SCHEMA)
    return data.select("object_name", "row_idx", "column_pos", "table_name", "ingestion_date", "data_date",
                       "column_name", "value")


def rejected(spark: SparkSession, out_root: str) -> DataFrame:
    """Complete files that were left out, with the reason; one without data rows is listed until some land."""
    files = read_or_empty(spark, os.path.join(out_root, "files"), FILES_SCHEMA).drop("epoch")
    loaded = read_or_empty(spark, os.path.join(out_root, "loaded"), LOADED_SCHEMA).select("object_name", F.lit(True).alias("has_data")).distinct()
    empty = F.when(F.col("has_data").isNull(), F.lit("no_data_rows"))
    reason = F.when(F.col("reject_reason") == "bad_date", F.col("reject_reason")).otherwise(F.coalesce(empty, "reject_reason"))
    return files.join(loaded, "object_name", "left").withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull()).drop("has_data")


def ingest_on_arrival_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the arrival stream over the event and row tables until idle and return every converted cell."""
    base = run_folder(spark, "ingest-on-arrival")
    run_until_idle(start_ingest_stream(spark, table_path(tables_dir, "landed_objects"), table_path(tables_dir, "sheet_rows"),
                                       os.path.join(base, "out"), os.path.join(base, "checkpoint")))
    return ingested(spark, os.path.join(base, "out"))


# The stream's final state equals the batch servicer ingest, so it shares that reference SQL.
INGEST_ON_ARRIVAL_STREAM_SQL = SERVICER_CSV_INGEST_SQL
