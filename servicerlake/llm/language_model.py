"""How ordinary a text reads: bigram scores with stupid backoff, computed by joins.

The corpus is its own model.  Two count tables, of word pairs and of words, are
aggregated over all texts.  A pair that occurs often enough scores
log(count(pair) / count(first word)), any other backs off to
log(0.4 * count(word) / count of all words).  Every text is exploded into its word
pairs, which are joined with their scores and summed per document.

The pairs are worked through one hash range after the other: the counts of a range
are aggregated, joined with the range's pairs of every text, and the sums are
stored.  Only one range of the exploded pairs exists at a time, and a lost executor
repeats part of one range at most.  Equal pairs of one document travel as one row
with their number, counts are pre-aggregated before each shuffle, and frequent pairs
are spread by Spark's handling of skewed joins.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.llm.text import blocks, mix, word_hashes
from servicerlake.session import scratch_path
from servicerlake.shipping import ship_package
from servicerlake.sources.tables import read_table

BACKOFF = 0.4
# The word before the first one of each text.
_START = 0
# Into how many hash ranges the word pairs are divided.
RANGES = 4
# Removes the shuffle files of a range once its sums are stored.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one of each group of equal rows, ordered by the keys (the first counts most), and the groups' sizes."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    first = np.flatnonzero(fresh)
    return order[first], np.diff(np.append(first, len(order)))


def _exploded(texts: DataFrame, rows_of: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], list], schema: str) -> DataFrame:
    """Rows made of the word pairs of blocks of texts (row, text): the rows' numbers, and per word its row, word and the one before."""
    names = [part.split()[0] for part in schema.split(", ")]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch.column(1)):
                words, bounds = word_hashes(block)
                before = np.concatenate((np.full(1, _START, np.uint64), words[:-1]))[:len(words)]
                before[bounds[:-1][np.diff(bounds) > 0]] = _START
                doc = np.repeat(np.arange(len(block)), np.diff(bounds))
                columns = rows_of(batch.column(0).slice(start, len(block)), doc, words, before)
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.view(np.int64)) for c in columns], names=names)

    return texts.mapInArrow(explode, schema)


def _word_counts(row: pa.Array, doc: np.ndarray, words: np.ndarray, before: np.ndarray) -> list:
    taken, n = _distinct(words)
    return [words[taken], n]


def _in_range(before: np.ndarray, words: np.ndarray, part: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the pairs of one range, and where they are."""
    pair = mix(before * np.uint64(3) + words)
    own = np.flatnonzero((pair >> np.uint64(32)) % np.uint64(ranges) == part)
    return pair[own], own


def backoff_scores(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_count: int = 2,
                   ranges: int = RANGES) -> DataFrame:
    """(id, n_words long, log_score double, mean_log_score double) for every row of ``documents``.

    A pair counts as seen from ``least_count`` occurrences in the corpus on, so that a
    text is no evidence for its own rare pairs.  A null text and one without words
    have 0 words, a log score of 0 and a null mean.  Repeated rows are scored and
    counted each.  ``documents`` is read several times and its rows are numbered by
    their place, so it must be a stored table.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(text_column).cast("string").alias("text"))
    path = scratch_path(spark, f"backoff-{uuid.uuid4().hex}")
    cleanup = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        starts = texts.agg(F.lit(_START).cast("long").alias("word"), F.count("*").alias("word_count"))
        (_exploded(texts, _word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("word_count"))
         .unionByName(starts).write.parquet(os.path.join(path, "words")))
        words = spark.read.parquet(os.path.join(path, "words"))
        for part in range(ranges):
            _range_sums(texts, words, least_count, part, ranges).write.parquet(os.path.join(path, "sums", f"part={part}"))
    finally:
        spark.conf.set(_CLEANUP, cleanup) if cleanup else spark.conf.unset(_CLEANUP)
    sums = spark.read.parquet(os.path.join(path, "sums")).groupBy("row").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    everyone = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("own_id"))
    return everyone.join(sums, "row", "left").select(
        F.col("own_id").alias(id_column), F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("log_score", F.lit(0.0)).alias("log_score"), (F.col("log_score") / F.col("n_words")).alias("mean_log_score"))


def _range_sums(texts: DataFrame, word_counts: DataFrame, least_count: int, part: int, ranges: int) -> DataFrame:
    """(row, n_words, log_score): the scores of each text's pairs of one hash range, added up."""
    def counted(row: pa.Array, doc: np.ndarray, words: np.ndarray, before: np.ndarray) -> list:
        pair, own = _in_range(before, words, part, ranges)
        taken, n = _distinct(pair)
        return [pair[taken], before[own][taken], words[own][taken], n]

    def of_texts(row: pa.Array, doc: np.ndarray, words: np.ndarray, before: np.ndarray) -> list:
        pair, own = _in_range(before, words, part, ranges)
        taken, n = _distinct(doc[own], pair)
        return [row.take(pa.array(doc[own][taken])), pair[taken], n]

    counts = _exploded(texts, counted, "pair long, before long, word long, n long").groupBy("pair").agg(
        F.sum("n").alias("pair_count"), F.min("before").alias("before"), F.min("word").alias("own"))
    seen = F.col("pair_count") >= least_count
    # What is left to look up: the first word's count to divide by, or the word's own to back off to.
    looked = counts.select("pair", "pair_count", F.when(seen, F.col("before")).otherwise(F.col("own")).alias("word"))
    total = word_counts.where(F.col("word") != _START).agg(F.sum("word_count").alias("total"))
    value = F.when(seen, F.log(F.col("pair_count") / F.col("word_count"))).otherwise(F.log(BACKOFF * F.col("word_count") / F.col("total")))
    # Spark takes the exploded rows to be as few as the texts, so it is told not to copy them to every executor.
    values = looked.hint("merge").join(word_counts.hint("merge"), "word").join(F.broadcast(total)).select("pair", value.alias("value"))
    pairs = _exploded(texts, of_texts, "row long, pair long, n long")
    # A pair has one score, so the scores of a partition fit in a hash table and the exploded rows need no sorting.
    return pairs.join(values.hint("shuffle_hash"), "pair").groupBy("row").agg(
        F.sum("n").alias("n_words"), F.sum(F.col("n") * F.col("value")).alias("log_score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backoff score of every document under the counts of the whole corpus."""
    return backoff_scores(read_table(spark, tables_dir, "documents"))
