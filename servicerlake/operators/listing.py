"""Storage listings rebuilt from object events.

A bucket listing at a point in time is the set of objects whose latest event up
to that time is not a delete; its modification time is that event's time.
Building it from the event table keeps monitoring jobs reproducible for any
``as_of`` and avoids listing live storage from the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINALIZE = "OBJECT_FINALIZE"
DELETE = "OBJECT_DELETE"


def listing_at(events: DataFrame, as_of: Column | None = None) -> DataFrame:
    """``(bucket, object_name, mtime)`` of objects present at ``as_of``.

    The latest event is chosen by time, then event id, with a partial
    aggregate per object.
    """
    if as_of is not None:
        events = events.where(F.col("updated_at") <= as_of)
    last = events.groupBy("bucket", "object_name").agg(
        F.max_by(F.struct("event_type", "updated_at"), F.struct("updated_at", "event_id")).alias("_last")
    )
    return last.where(F.col("_last.event_type") != DELETE).select(
        "bucket", "object_name", F.col("_last.updated_at").alias("mtime")
    )
