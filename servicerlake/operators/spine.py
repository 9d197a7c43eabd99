"""Gap-free calendar spines.

A spine is generated from the minimum and maximum of the data (one partial
aggregate) with ``sequence`` + ``explode``; its size is bounded by the
calendar span, not by the number of rows, so joining it to aggregates is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def week_spine(weeks: DataFrame, col: str = "week_start") -> DataFrame:
    """Every Sunday from the earliest to the latest ``col`` of ``weeks``."""
    bounds = weeks.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias(col))
