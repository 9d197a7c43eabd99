"""As-of join: give each row the latest reference value on or before its date.

Spark has no as-of join.  Instead of a non-equi (nested-loop) join, each
reference row is turned into the run of days it is current for (from its date
up to the day before the next reference date, or up to the latest probe date
for the last one), the run is expanded into days, and the probe side joins on
the day with an ordinary equi-join.

The reference side is a daily series (exchange rates, calendars): one row per
date, so both the ordering window over it and its expansion are bounded by
the calendar span, not by the data volume.  That bound is what makes the
broadcast of the expanded side safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(probe: DataFrame, probe_date: str, ref: DataFrame, ref_date: str) -> DataFrame:
    """Left-join ``probe`` to the ``ref`` row with the latest ``ref_date`` on or before ``probe_date``.

    ``ref`` must hold one row per ``ref_date``; its columns are added to
    ``probe`` (null when no reference date is early enough).
    """
    horizon = probe.select(F.max(probe_date)).scalar()
    ordered = Window.orderBy(ref_date)
    days = (
        ref.withColumn(
            "_until",
            F.coalesce(F.date_sub(F.lead(ref_date).over(ordered), 1), F.greatest(horizon, F.col(ref_date))),
        )
        .withColumn("_day", F.explode(F.sequence(F.col(ref_date), F.col("_until"))))
        .drop("_until")
    )
    joined = probe.join(F.broadcast(days), probe[probe_date] == days["_day"], "left")
    return joined.drop("_day")
