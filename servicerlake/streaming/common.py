"""Shared pieces of the streaming jobs: paths, stream readers, idempotent batch writes."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.session import checkpoint_root
from servicerlake.sinks.parquet import dataset_exists


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex}")


def stream_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Read a Parquet dataset (a file or a folder of arriving files) as a stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        # A single-file table: watch its folder, admitting only that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch's rows under ``epoch=<id>``, replacing any earlier attempt of that batch."""
    out = df.withColumn("epoch", F.lit(epoch).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch", *partition_by).parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The dataset at ``path`` read with ``schema``, or an empty frame of it before the first write."""
    if dataset_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def run_until_idle(query) -> None:
    """Block until an ``availableNow`` query has consumed everything, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
