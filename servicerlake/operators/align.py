"""Side-by-side summaries and row totals of report matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def align_summaries(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Set summaries side by side on their shared key with full outer joins (null keys match null keys).

    Each frame's non-key columns keep their names, so they must differ
    between frames.  A key present in one summary only keeps nulls in the
    others' columns.
    """
    out = frames[0]
    for f in frames[1:]:
        right = f.withColumnRenamed(key, "_k")
        out = out.join(right, out[key].eqNullSafe(right["_k"]), "full_outer") \
            .withColumn(key, F.coalesce(out[key], right["_k"])).drop("_k")
    return out


def row_total(columns: Sequence[str]) -> Column:
    """Sum of text cells across columns: a null cell counts 0, a non-numeric text makes the total null."""
    total = None
    for c in columns:
        v = F.coalesce(F.col(c), F.lit("0")).try_cast("double")
        total = v if total is None else total + v
    return total
