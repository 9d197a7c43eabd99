"""Delimited text files with a header, each one real file of an exact name.

The plan before the write keeps its parallelism: rows are shuffled by file only
for the write.  The task of a file passes its rows through in Arrow batches, so
memory stays bounded however long the file is.  A file gets its name when it is
complete, so a repeated task replaces it as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicerlake.functions.paths import file_stem
from servicerlake.shipping import ship_package
from servicerlake.sinks.parquet import write_text_file


def _write_by_name(df: DataFrame, root: str, key: Column, stem: str | None = None) -> int:
    """Write the rows of each ``key`` to ``root`` and return the number of files; ``stem`` names the only file."""
    root = root if "://" in root else os.path.abspath(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import csv
        from pyarrow import fs as pafs
        from pyspark import TaskContext

        filesystem, base = pafs.FileSystem.from_uri(root)
        filesystem.create_dir(base, recursive=True)
        attempt = TaskContext.get().taskAttemptId()
        current, writer, stream, target, unnamed = None, None, None, "", ""

        def close() -> pa.RecordBatch:
            writer.close()
            stream.close()
            filesystem.move(unnamed, target)
            return pa.RecordBatch.from_pydict({"path": [target]})

        for batch in batches:
            start = 0
            rows = batch.select(batch.schema.names[1:])
            for value, run in groupby(batch.column(0).to_pylist()):
                length = sum(1 for _ in run)
                if writer is None or value != current:
                    if writer is not None:
                        yield close()
                    name = stem or f"{file_stem(value)}.csv"
                    current, target, unnamed = value, f"{base}/{name}", f"{base}/.{name}.{attempt}"
                    stream = filesystem.open_output_stream(unnamed)
                    writer = csv.CSVWriter(stream, rows.schema)
                writer.write_batch(rows.slice(start, length))
                start += length
        if writer is not None:
            yield close()

    ship_package(df.sparkSession)
    named = df.select(key.cast("string").alias("_file"), *[F.col(c).cast("string") for c in df.columns])
    return named.repartition("_file").sortWithinPartitions("_file").mapInArrow(write, "path string").count()


def write_delimited_files(df: DataFrame, root: str, key: str) -> None:
    """One file per value of ``key``, ``root/<value>.csv``; values that differ never share a file."""
    _write_by_name(df, root, F.col(key))


def write_delimited_file(df: DataFrame, path: str) -> None:
    """All rows as the one file ``path``; without rows it holds the header alone."""
    root, stem = os.path.split(path)
    if not _write_by_name(df, root, F.lit(""), stem):
        write_text_file(df.sparkSession, path, ",".join(f'"{c}"' for c in df.columns) + "\n")
