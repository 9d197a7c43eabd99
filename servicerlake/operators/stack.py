"""Stacking report blocks into one long, ordered table.

Every block is reshaped to ``(section, line, period, value)`` and unioned by
name; a small layout table (configuration: one row per report line) gives the
order and labels.  The wide form pivots periods into columns with an explicit
value list, so Spark never has to discover the pivot values itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_COLUMNS = ("section", "line", "period", "value")


def block(df: DataFrame, section: str, period: Column, lines: Sequence[tuple[str, Column]]) -> DataFrame:
    """One report block: each ``(line, value)`` of each row of ``df`` becomes a long row."""
    entries = F.array(*[F.struct(F.lit(name).alias("line"), v.cast("double").alias("value")) for name, v in lines])
    return df.select(F.lit(section).alias("section"), period.cast("string").alias("period"),
                     F.explode(entries).alias("x")).select("section", "x.line", "period", "x.value")


def layout_table(spark: SparkSession, layout: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Layout rows ``(section, line, label)`` numbered in the order given."""
    rows = [(s, ln, label, i) for i, (s, ln, label) in enumerate(layout)]
    return spark.createDataFrame(rows, "section string, line string, label string, line_order int")


def stack_sections(blocks: Sequence[DataFrame], layout: DataFrame) -> DataFrame:
    """Union the blocks and order them by the layout; lines missing from the layout go last."""
    long = blocks[0]
    for b in blocks[1:]:
        long = long.unionByName(b)
    joined = long.join(F.broadcast(layout), ["section", "line"], "left")
    return joined.select(
        "section", "line", F.coalesce("label", "line").alias("label"), "period", "value",
        F.coalesce("line_order", F.lit(1 << 30)).alias("line_order"),
    ).orderBy("line_order", "section", "line", "period")


def wide_form(long: DataFrame, periods: Sequence[str]) -> DataFrame:
    """One row per report line, one column per period (explicit pivot values)."""
    return long.groupBy("line_order", "section", "line", "label").pivot("period", list(periods)) \
        .agg(F.first("value")).orderBy("line_order", "section", "line")
