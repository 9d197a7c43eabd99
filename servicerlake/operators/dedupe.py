"""De-duplication of reloaded rows and latest-version selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_reloaded(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables where rows equal in ``keys`` are whole copies.

    Because a reloaded row is an exact copy, ``distinct`` over the projected
    columns removes it: a hash aggregate with a partial (map-side) step, so
    copies collapse before the shuffle.  ``dropDuplicates(keys)`` would plan a
    sort-based aggregate over every column instead.  ``keys`` must be among
    the projected columns.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not projected")
    return df.distinct()


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Expressed as ``max_by`` over a struct so that it aggregates partially on
    each partition instead of sorting every row of a group in one task.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])
