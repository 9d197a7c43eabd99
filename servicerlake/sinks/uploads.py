"""Tables of landed files in which the newest upload of a file replaces the older ones.

``root`` holds two Parquet tables:

* ``ledger`` - one row per upload that was ever loaded or passed over: its file, event and time, and the run
* ``rows``   - the rows of each file's newest upload, by upload date and a share of the files of one run

Every run has shares of its own, so new rows never touch the partitions of earlier runs.  Only
partitions that hold replaced rows are rewritten.  The ledger is written last: a run that broke
off is repeated as a whole, in the same shares, and changes nothing twice.
An upload that is older than what is held only enters the ledger, so the result does not depend
on the order in which uploads are loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.functions.dates import utc_date
from servicerlake.operators.listing import FINALIZE
from servicerlake.operators.materialize import materialize
from servicerlake.session import scratch_path
from servicerlake.sinks.parquet import append, dataset_exists, overwrite_partitions

FILE = ("object_name",)
# Into how many partitions a run deals the files of an upload date, so that replacing one rewrites few others.
SHARES = 16
_PLACE = ("upload_date", "share")
_UPLOAD = ("event_id", "uploaded_at")


def upload_events(events: DataFrame, file: Sequence[str] = FILE) -> DataFrame:
    """(file columns, event_id, uploaded_at) of every upload of an object."""
    return events.where((F.col("event_type") == FINALIZE) & ~F.col("object_name").endswith("/")).select(
        *file, "event_id", F.col("updated_at").alias("uploaded_at"))


def _newest(uploads: DataFrame, file: Sequence[str]) -> DataFrame:
    """The last upload of each file: the latest one, then the one with the greatest event id."""
    last = uploads.groupBy(*file).agg(F.max(F.struct("uploaded_at", "event_id")).alias("last"))
    return last.select(*file, "last.event_id", "last.uploaded_at")


def latest_uploads(events: DataFrame, file: Sequence[str] = FILE) -> DataFrame:
    return _newest(upload_events(events, file), file)


def read_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """Every upload the tables know, once each; None before the first run."""
    path = f"{root}/ledger"
    if not dataset_exists(spark, path):
        return None
    known = spark.read.option("mergeSchema", True).parquet(path).distinct()
    # A ledger can have been started before runs were numbered.
    return known.withColumn("run", F.coalesce("run", F.lit(0)) if "run" in known.columns else F.lit(0))


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every file's newest upload, with its event_id and uploaded_at."""
    return spark.read.parquet(f"{root}/rows").where(F.col("event_id").isNotNull())


def load_uploads(rows: DataFrame, uploads: DataFrame, root: str, file: Sequence[str] = FILE) -> None:
    """Load the uploads that the ledger does not know.

    ``uploads`` has (file columns, event_id, uploaded_at); ``rows`` has the file columns and the
    content.  If ``rows`` has an ``event_id``, it holds the rows of several uploads of a file; else
    its rows are those of each file's newest upload.  File columns are never null.
    """
    spark = rows.sparkSession
    known = read_ledger(spark, root)
    fresh = uploads.select(*file, *_UPLOAD).distinct()
    if known is not None:
        fresh = fresh.join(known.select("event_id"), "event_id", "left_anti").select(*file, *_UPLOAD)
    # One row per upload of this run, used below for the rows, their places and the ledger.
    fresh = materialize(fresh)
    if fresh.isEmpty():
        return
    newest = _newest(fresh, file)
    run = 0 if known is None else known.agg(F.max("run")).first()[0] + 1
    share = F.pmod(F.xxhash64(*file), F.lit(SHARES)).cast("int") + F.col("run") * SHARES
    placed = lambda df: df.withColumn("upload_date", utc_date(F.col("uploaded_at"))).withColumn("share", share).drop("run")
    if known is not None:
        held = _newest(known.join(newest.select(*file), list(file), "left_semi"), file)
        before = held.select(*file, F.struct("uploaded_at", "event_id").alias("before"))
        newest = newest.join(before, list(file), "left").where(F.col("before").isNull() | (F.struct("uploaded_at", "event_id") > F.col("before"))) \
            .select(*file, *_UPLOAD)
    newest = materialize(placed(newest.withColumn("run", F.lit(run))))
    keys = [*file, "event_id"] if "event_id" in rows.columns else list(file)
    content = [c for c in rows.columns if c not in (*file, *_UPLOAD)]
    columns = [*file, *content, *_UPLOAD, *_PLACE]
    loaded = rows.drop("uploaded_at").join(newest, keys).select(*columns)
    path = f"{root}/rows"
    if dataset_exists(spark, path):
        stored = spark.read.parquet(path)
        places = stored.where(F.col("share") >= run * SHARES).select(*_PLACE)  # left by a run that broke off
        if known is not None:
            replaced = known.join(held.join(newest, list(file), "left_semi"), [*file, *_UPLOAD], "left_semi")
            places = places.unionByName(placed(replaced).select(*_PLACE))
        places = materialize(places.distinct())
        # Only the partitions named by the places are read.
        kept = stored.where(F.col("event_id").isNotNull() & (F.col("share") < run * SHARES)).join(F.broadcast(places), list(_PLACE), "left_semi") \
            .join(newest.select(*file), list(file), "left_anti").select(*columns)
        # A row without an upload keeps a partition that has lost all its files from being left as it was.
        marks = places.select(*[(F.col(c) if c in _PLACE else F.lit(None).cast(loaded.schema[c].dataType)).alias(c) for c in columns])
        staged = scratch_path(spark, f"uploads-{uuid.uuid4().hex}")
        kept.unionByName(marks).write.parquet(staged)
        loaded = loaded.unionByName(spark.read.parquet(staged))
    # The rows of a partition are brought together, so that few tasks write to each folder.
    overwrite_partitions(loaded.hint("rebalance", *_PLACE), path, _PLACE)
    append(fresh.withColumn("run", F.lit(run)), f"{root}/ledger")


def held_files(spark: SparkSession, root: str, file: Sequence[str] = FILE) -> DataFrame:
    """(file columns, event_id, uploaded_at, loaded_rows, replaced_uploads) of every file that the tables hold."""
    uploads = read_ledger(spark, root).groupBy(*file).agg(F.count("*").alias("uploads"))
    rows = current_rows(spark, root).groupBy(*file, *_UPLOAD).agg(F.count("*").alias("loaded_rows"))
    return rows.join(uploads, list(file)).select(*file, *_UPLOAD, "loaded_rows", (F.col("uploads") - 1).alias("replaced_uploads"))
