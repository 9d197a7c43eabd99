"""Operators over the decoded cell grid ``(object_name, member, sheet, row_idx, cells)``.

A file (or archive member, or worksheet) is identified by ``object_name``,
``member`` and ``sheet``; the last two may be null.  Row order lives in
``row_idx``.  Per-file facts (header position, column emptiness) are computed
with partial aggregates, so one enormous file never has to sit in one task;
they are joined back to the rows with null-safe keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_KEYS = ("object_name", "member", "sheet")
# Over how many join keys the rows of one file are spread.
SPREAD = 16


def file_join(left: DataFrame, right: DataFrame, keys: Sequence[str] = FILE_KEYS, how: str = "inner") -> DataFrame:
    """Join on file keys, treating null member/sheet as equal to null.

    ``left`` is the detail side (grid rows or cells), ``right`` the per-file
    side.  The per-file side is hinted as the hash build side of a shuffled
    hash join: the detail rows are shuffled once and never broadcast (a static
    size estimate could otherwise pick them as the broadcast side), and no sort
    of the detail rows is needed.  Where the detail rows carry a ``row_idx``,
    the rows of each file are spread over ``SPREAD`` join keys and the per-file
    side is repeated for each, so a file with a third of all rows is shared out.
    """
    renamed = {k: f"_r_{k}" for k in keys}
    r = right
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    if "row_idx" in left.columns and "row_idx" not in keys:
        left = left.withColumn("_share", F.pmod(F.coalesce("row_idx", F.lit(0)), F.lit(SPREAD)).cast("int"))
        r = r.withColumn("_r__share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        renamed["_share"] = "_r__share"
    r = r.hint("shuffle_hash")
    cond = [left[k].eqNullSafe(r[v]) for k, v in renamed.items()]
    return left.join(r, cond, how).drop("_share", *renamed.values())


def rows_at(rows: DataFrame, index: DataFrame, column: str = "header_row",
            keys: Sequence[str] = FILE_KEYS) -> DataFrame:
    """The row of each file whose ``row_idx`` equals ``index[column]`` (e.g. its header row).

    The row index is part of the equi-join key, so a file with very many rows
    is spread over many partitions instead of landing in one.
    """
    idx = index.select(*keys, F.col(column).alias("row_idx"), F.col(column))
    return file_join(rows, idx, (*keys, "row_idx"))


def repeat_numbers(header: Column) -> Column:
    """For each header cell, how many earlier cells hold the same text (0 for the first)."""
    return F.transform(
        header,
        lambda h, i: F.when(h.isNull() | (h == ""), F.lit(0)).otherwise(
            F.size(F.filter(F.slice(header, 1, i), lambda x: x == h))
        ),
    )


def any_cell_contains(cells: Column, marker: str) -> Column:
    """True when some cell contains ``marker``, ignoring case."""
    m = marker.lower()
    return F.exists(cells, lambda c: F.coalesce(F.lower(c).contains(m), F.lit(False)))
