"""Fixed-size tables of hashed counts, gathered over a whole dataset.

A table has ``width`` counters whatever the size of the data.  Each task adds up
its own table and sends it in slices; one task per group of slices adds those up
as a stream, so memory stays bounded, and the driver receives ``width`` numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICE = 1 << 16


def hashed_counts(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], width: int) -> np.ndarray:
    """How many of the unsigned 64-bit ``hashes`` of all rows fall on each of ``width`` counters."""
    step = min(width, _SLICE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(width, np.int64)
        for batch in batches:
            for values in hashes(batch):
                table += np.bincount((values % np.uint64(width)).astype(np.int64), minlength=width)
        for k in range(0, width, step):
            part = table[k:k + step]
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int64()), "counts": [part.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(part.as_buffer(), np.int64)
                totals[k] = totals[k] + part if k in totals else part.copy()
        for k, part in totals.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int64()), "counts": [part.tobytes()]})

    schema = "slice long, counts binary"
    table = np.zeros(width, np.int64)
    slices = rows.mapInArrow(count, schema).repartition(max(1, width // step), "slice").mapInArrow(add, schema)
    for row in slices.collect():
        table[row["slice"]:row["slice"] + step] = np.frombuffer(row["counts"], np.int64)
    return table
