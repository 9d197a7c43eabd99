"""CSV files of any size, decoded by many tasks.

A quoted cell may hold line breaks, so where a record ends depends on all quotes
before it.  Spark still splits a large file into blocks of lines:

1. Every task numbers the lines of its blocks and counts their quotes, without
   knowing whether the block begins inside a quoted cell.  It therefore counts the
   records for both cases.  The lines are stored once.
2. The totals of the blocks, one small row each, are added up along the file.  They
   tell for each block whether it begins inside a cell, and how many records precede it.
3. With that, each line knows its record.  Records of one line are parsed where they
   are; only lines of longer records are brought together first.

Quotes must be balanced, as in every file that a CSV writer made: a cell with a quote
is quoted itself, with the quote doubled.  Records end with a line feed, or with a
carriage return before it.
"""

from __future__ import annotations

import csv
import os
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.session import scratch_path
from servicerlake.shipping import ship_package
from servicerlake.sources.files import decode_landed, grid_rows, name_below

_LINES = "object_name string, block long, line long, open int, closed int, outside long, inside long, text binary"
_ROWS = "object_name string, row_pos long, cells array<string>"


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (object_name, block, text) with their place in the block and the quotes so far.

    ``open`` and ``closed`` are 1 if an odd number of the block's quotes lies before the
    line's begin and end; ``outside`` and ``inside`` count the records that began up to
    the line, if the block begins outside or inside a quoted cell.
    """
    current, line, quotes, outside, inside = None, 0, 0, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        names, blocks = batch.column(0), batch.column(1).to_numpy()
        found = pc.count_substring(batch.column(2), b'"').to_numpy(zero_copy_only=False).astype(np.int64)
        codes = names.dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(blocks) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(blocks)], strict=True):
            key = (names[int(start)].as_py(), int(blocks[start]))
            if key != current:
                current, line, quotes, outside, inside = key, 0, 0, 0, 0
            after = quotes + np.cumsum(found[start:end])
            before = after - found[start:end]
            begun_outside = outside + np.cumsum(before % 2 == 0)
            begun_inside = inside + np.cumsum(before % 2 == 1)
            n = int(end - start)
            part = batch.slice(int(start), n)
            yield pa.RecordBatch.from_pydict({
                "object_name": part.column(0), "block": part.column(1), "line": np.arange(line, line + n),
                "open": (before % 2).astype(np.int32), "closed": (after % 2).astype(np.int32),
                "outside": begun_outside, "inside": begun_inside, "text": part.column(2)})
            line, quotes, outside, inside = line + n, int(after[-1]), int(begun_outside[-1]), int(begun_inside[-1])


def _cells(record: bytes, first: bool) -> list[str | None]:
    """The cells of one record; empty ones are null.  Text that is not UTF-8 is read as Latin-1."""
    try:
        text = record.decode("utf-8-sig" if first else "utf-8")
    except UnicodeDecodeError:
        text = record.decode("latin-1")
    text = text.removesuffix("\r")
    stand_in = None
    if "\r" in text:
        # The parser takes a carriage return outside quotes for the end of the record.
        stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
        text = text.replace("\r", stand_in)
    cells = next(csv.reader([text]), [])
    if stand_in:
        cells = [c.replace(stand_in, "\r") for c in cells]
    return [c or None for c in cells]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        places = batch.column(1).to_pylist()
        cells = [_cells(text, place == 0) for text, place in zip(batch.column(2).to_pylist(), places, strict=True)]
        yield pa.RecordBatch.from_pydict({"object_name": batch.column(0), "row_pos": batch.column(1),
                                          "cells": pa.array(cells, pa.list_(pa.string()))})


def decode_csv_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """``(object_name, row_pos, cells)``: every record of every CSV file under ``root``, blank ones included.

    ``row_pos`` counts from 0 within the file.  A record must fit into the memory of a
    task, a file need not.  Files without a line have no rows.  The lines are stored
    under ``spark.checkpoint.dir``, so that all steps see the same blocks.
    """
    ship_package(spark)
    # With a separator given, Spark splits at line feeds only.
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root).select(
        name_below(root, F.col("_metadata.file_path")).alias("object_name"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("text"))
    path = scratch_path(spark, os.path.join("csv-lines", uuid.uuid4().hex))
    lines.mapInArrow(_number_lines, _LINES).write.parquet(path)
    stored = spark.read.schema(_LINES).parquet(path)

    totals = stored.groupBy("object_name", "block").agg(F.max_by("closed", "line").alias("odd"), F.max("outside").alias("outside"),
                                                        F.max("inside").alias("inside"))
    earlier = Window.partitionBy("object_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    begun = lambda: F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside"))
    starts = (totals.withColumn("quoted", sum_before("odd") % 2).withColumn("records", begun())
              .select("object_name", "block", "quoted", sum_before("records").alias("records_before")))

    placed = stored.join(starts, ["object_name", "block"]).select(
        "object_name", (F.col("records_before") + begun() - 1).alias("row_pos"), "block", "line", "text",
        ((F.col("open") == F.col("quoted")) & (F.col("closed") == F.col("quoted"))).alias("whole"))
    whole = placed.where("whole").select("object_name", "row_pos", "text")
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", F.col("text").cast("string").alias("text"))))
    longer = placed.where("not whole").groupBy("object_name", "row_pos").agg(
        F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").cast("binary").alias("text"))
    return whole.unionByName(longer).mapInArrow(_parse, _ROWS)


def decode_folder(spark: SparkSession, root: str) -> DataFrame:
    """``(object_name, member, sheet, sheet_pos, row_pos, cells)`` of every CSV file, ZIP archive of CSVs and workbook under ``root``.

    One row per record or worksheet row that has a filled cell; the cells after the last
    filled one are cut off.  ``row_pos`` counts blank rows too.  Archives and workbooks
    are decoded by one task each, and left out if they are damaged (``decode_landed``
    names those).
    """
    no_text = F.lit(None).cast("string")
    files = decode_csv_files(spark, root).select(
        "object_name", no_text.alias("member"), no_text.alias("sheet"), F.lit(None).cast("int").alias("sheet_pos"), "row_pos", "cells")
    packed = grid_rows(decode_landed(spark, root, "*.{zip,xlsx}")).withColumnRenamed("row_idx", "row_pos")
    filled = F.array_max(F.transform("cells", lambda c, i: F.when(c.isNotNull(), i + 1)))
    rows = files.unionByName(packed).withColumn("filled", filled).where(F.col("filled").isNotNull())
    return rows.withColumn("cells", F.slice("cells", F.lit(1), F.col("filled"))).drop("filled")
