"""Benchmark passages inside training documents: MinHash containment search.

A test item is a short text that may lie anywhere in a long document, so the two
sets of word shingles are compared by containment (the share of the item's
shingles that the document has), not by their similarity.

Items are partitioned by size, and each partition has its own signature length.
An item's signature holds its shingles with the least hash values.  A document
that contains enough of the item must have one of them:

- for items of up to 127 shingles the signature is longer than the number of
  shingles that may be absent, so none can be missed;
- for longer ones all 32 values would have to be among the absent quarter, which
  happens less than once in 10^19.

Candidates are then verified by counting the item's shingles in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.llm.sketch import hashed_counts
from servicerlake.llm.text import blocks, shingles
from servicerlake.operators.materialize import materialize
from servicerlake.shipping import ship_package
from servicerlake.sources.tables import read_table

FILTER_BITS = 1 << 20
LONGEST_SIGNATURE = 32


def _signature_length(size: int, percent: int) -> int:
    """Signature length of the partition (sizes from a power of two up to the next) that ``size`` is in."""
    largest = (1 << int(size).bit_length()) - 1
    return min(largest * (100 - percent) // 100 + 1, LONGEST_SIGNATURE)


def _probes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each shingle in the filter."""
    bits = np.uint64(FILTER_BITS)
    return (values % bits).astype(np.int64), ((values >> np.uint64(32)) % bits).astype(np.int64)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                      words: int = 5, percent: int = 75) -> DataFrame:
    """(id, item, n_item_shingles long, n_shared long): documents that hold at least ``percent`` of an item.

    Each pair occurs once, however often the document or the item is repeated.
    Words compare without the case of A-Z.  An item with fewer than ``words``
    words is one shingle of its own length and matches wherever these words follow
    each other.  Null and blank texts match nothing; further columns are ignored;
    empty tables give no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    tests = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("string").alias("text"))
    length = F.least(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(words))
    lengths = [row[0] for row in tests.select(length.alias("n")).where("n > 0").distinct().collect()]
    found = [_matches(texts, tests.where(length == n), n, percent) for n in sorted(lengths) or [words]]
    return (reduce(DataFrame.unionByName, found)
            .groupBy("id", "item").agg(F.max("n_item_shingles").alias("n_item_shingles"), F.max("n_shared").alias("n_shared"))
            .withColumnsRenamed({"id": id_column, "item": item_column}))


def _matches(texts: DataFrame, tests: DataFrame, words: int, percent: int) -> DataFrame:
    """The matches of items that have at least ``words`` words, with a row for each copy of a text."""
    spark = texts.sparkSession
    ship_package(spark)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch.column(1)):
                values, bounds = shingles(block, words)
                found = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                signatures = [x[:_signature_length(len(x), percent)].view(np.int64) for x in found]
                yield pa.RecordBatch.from_pydict({
                    "item": batch.column(0).slice(start, len(block)),
                    "shingles": pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
                    "signature": pa.array(signatures, pa.list_(pa.int64()))})

    item_type = tests.schema["item"].dataType.simpleString()
    items = materialize(tests.mapInArrow(sets, f"item {item_type}, shingles array<long>, signature array<long>")
                        .where(F.size("shingles") > 0).withColumn("test", F.monotonically_increasing_id()))

    def places(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        yield from (x.astype(np.uint64) for x in _probes(values))

    known = spark.sparkContext.broadcast(hashed_counts(items.select("shingles"), places, FILTER_BITS) > 0)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles of each document that an item may have; other documents end here."""
        for batch in batches:
            for start, block in blocks(batch.column(1)):
                values, bounds = shingles(block, words)
                first, second = _probes(values)
                hits = np.flatnonzero(known.value[first] & known.value[second])
                rows = np.searchsorted(bounds, hits, "right") - 1
                with_hits, cuts = np.unique(rows, return_index=True)
                parts = [np.unique(x).view(np.int64) for x in np.split(values[hits], cuts[1:])] if len(hits) else []
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).take(pa.array(with_hits + start, pa.int64())),
                    "marks": pa.array(parts, pa.list_(pa.int64()))})

    id_type = texts.schema["id"].dataType.simpleString()
    marked = materialize(texts.mapInArrow(marks, f"id {id_type}, marks array<long>")
                         .withColumn("row", F.monotonically_increasing_id()))

    signed = items.select("test", F.explode("signature").alias("shingle"))
    candidates = marked.select("row", F.explode("marks").alias("shingle")).join(signed, "shingle").select(
        "row", "test").distinct()
    shared = F.size(F.array_intersect("marks", "shingles"))
    return (candidates.join(marked, "row").join(items.drop("signature"), "test")
            .select("id", "item", F.size("shingles").cast("long").alias("n_item_shingles"),
                    shared.cast("long").alias("n_shared"))
            .where(100 * F.col("n_shared") >= percent * F.col("n_item_shingles")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, with all their columns.

    Each row is judged by its own text.  ``documents`` must be a stored table, so
    that its rows have the same order each time they are read.
    """
    numbered = documents.withColumn("_row", F.monotonically_increasing_id())
    found = materialize(benchmark_matches(numbered, benchmark, "_row", text_column, **options).select("_row").distinct())
    return numbered.join(found, "_row", "left_anti").select(*documents.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
