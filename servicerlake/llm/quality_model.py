"""A quality classifier without hand-made labels.

Several heuristic labellers each vote good or bad on a text, or abstain.  None is
right all the time.  Expectation maximisation estimates how reliable each one is
from how they agree over the whole corpus, and gives every combination of votes a
probability of being good.  These probabilities are the labels for a linear model
on hashed character trigrams, which also judges what no labeller looks at.

The corpus only sends counts of vote combinations and weight vectors of fixed
size, whatever its own size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.llm.text import _SPACE, blocks, mix, shingles, utf8_block, word_hashes
from servicerlake.shipping import ship_package
from servicerlake.sources.tables import read_table

ABSTAIN, BAD, GOOD = 0, 1, 2
FEATURES = 4096
_BATCH = 128
# How often a task goes over each block of texts.
_TURNS = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\^~"))
_CAPITALS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_STOPS = np.isin(np.arange(256), list(b".,;:?!"))

# Each labeller: a measure, and the ranges in which it votes bad and good; it abstains elsewhere.
LABELLERS = {
    "symbols per word": ((0.30, np.inf), (0, 0.02)),
    "capital pairs per word": ((0.50, np.inf), (0, 0.05)),
    "share of repeated five-word runs": ((0.30, 1.1), (0, 0.05)),
    "distinct words per word": ((-1, 0.15), (0.40, 1.1)),
    "punctuation marks per word": ((1.2, np.inf), (0.02, 0.4)),
}
# No labeller votes bad on more than this share of the good texts.
FALSE_ALARMS = 0.0005


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(values[a:b])) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.int64)


def votes(texts: pa.Array) -> np.ndarray:
    """The votes of all labellers (columns) on each text (rows); a text without words is bad for all."""
    data, offsets = utf8_block(texts)
    words, word_offsets = word_hashes(texts)
    runs, run_offsets = shingles(texts, 5)
    n = np.maximum(np.diff(word_offsets), 1)
    n_runs = np.maximum(np.diff(run_offsets), 1)
    capitals = _CAPITALS[data]
    capitals[1:] &= capitals[:-1].copy()
    measures = [_sums(_SYMBOLS[data], offsets) / n, _sums(capitals, offsets) / n,
                1 - _distinct(runs, run_offsets) / n_runs, _distinct(words, word_offsets) / n,
                _sums(_STOPS[data], offsets) / n]
    cast = np.zeros((len(texts), len(measures)), np.int64)
    for k, (measure, (bad, good)) in enumerate(zip(measures, LABELLERS.values(), strict=True)):
        cast[(measure >= good[0]) & (measure < good[1]), k] = GOOD
        cast[(measure >= bad[0]) & (measure < bad[1]), k] = BAD
    cast[np.diff(word_offsets) == 0] = BAD
    return cast


def _code(cast: np.ndarray) -> np.ndarray:
    """One number for each combination of votes."""
    return cast @ 3 ** np.arange(cast.shape[1])


def label_model(counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of being good for every combination of votes.

    ``counts`` has the number of texts by combination.  The first guess takes every
    text with a vote for bad as bad; then the share of good texts and each
    labeller's votes given the truth are estimated in turns with the probabilities.
    False alarms are held below a bound; without it, any common habit of some texts
    could be taken for the difference between good and bad.
    """
    labellers = len(LABELLERS)
    combos = np.arange(3 ** labellers)[:, None] // 3 ** np.arange(labellers) % 3
    good = np.where((combos == BAD).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack((counts * (1 - good), counts * good))
        prior = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
        score = np.log(prior)[:, None] + np.zeros(len(combos))
        for k in range(labellers):
            chance = np.stack([(weight[:, combos[:, k] == v].sum(axis=1) + 0.1) for v in range(3)], axis=1)
            chance /= chance.sum(axis=1, keepdims=True)
            chance[1, BAD] = min(chance[1, BAD], FALSE_ALARMS)
            score += np.log(chance)[:, combos[:, k]]
        good = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
    return good


def _features(texts: pa.Array) -> np.ndarray:
    """Shares of hashed byte trigrams, scaled to unit length, and a constant."""
    data, offsets = utf8_block(texts)
    padded = np.concatenate((data, np.zeros(2, np.uint8))).astype(np.uint64)
    padded[:-2][_SPACE[data]] = 32
    trigram = mix(padded[:-2] | padded[1:-1] << np.uint64(8) | padded[2:] << np.uint64(16)) % np.uint64(FEATURES)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    table = np.sqrt(np.bincount(row * FEATURES + trigram.astype(np.int64), minlength=len(texts) * FEATURES).reshape(-1, FEATURES))
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    return np.hstack((table, np.ones((len(texts), 1))))


def _chance(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -50, 50)))


def train(documents: DataFrame, text_column: str = "text", rate: float = 0.5) -> np.ndarray:
    """The weights of the linear model, learnt from all texts.

    Each task descends over its own texts, and the tasks' weights are averaged by
    their numbers of texts.  Without any text all weights are 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(text_column).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for _, block in blocks(batch.column(0)):
                totals += np.bincount(_code(votes(block)), minlength=len(totals))
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"votes": pa.array(found, pa.int64()), "n": pa.array(totals[found], pa.int64())})

    counts = np.zeros(3 ** len(LABELLERS))
    for row in texts.mapInArrow(count, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect():
        counts[row["votes"]] = row["n"]
    labels = spark.sparkContext.broadcast(label_model(counts))

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, seen = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8), 0
        for batch in batches:
            for _, block in blocks(batch.column(0)):
                target = labels.value[_code(votes(block))]
                steps = [slice(k, k + _BATCH) for k in range(0, len(block), _BATCH)]
                features = [_features(block.slice(k.start, _BATCH)) for k in steps]
                for _ in range(_TURNS):
                    for own, step in zip(features, steps, strict=True):
                        slope = own.T @ (target[step] - _chance(own, weights)) / len(own)
                        squares += slope ** 2
                        weights += rate * slope / np.sqrt(squares)
                seen += len(block)
        yield pa.RecordBatch.from_pydict({"weights": [(weights * seen).tobytes()], "n": pa.array([seen], pa.int64())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = np.zeros(FEATURES + 1), 0
        for batch in batches:
            for part, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                weights, seen = weights + np.frombuffer(part), seen + n
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "n": pa.array([seen], pa.int64())})

    schema = "weights binary, n long"
    parts = texts.mapInArrow(descend, schema).repartition(16).mapInArrow(add, schema).collect()
    return sum((np.frombuffer(p["weights"]) for p in parts), np.zeros(FEATURES + 1)) / max(1, sum(p["n"] for p in parts))


def score(documents: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text",
          least: float = 0.35) -> DataFrame:
    """(id, quality double, kept boolean) for every row: the probability of a good text, and whether it reaches ``least``.

    A null text and one without words have quality 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch.column(1)):
                parts = [_chance(_features(block.slice(k, _BATCH)), shared.value) for k in range(0, len(block), _BATCH)]
                quality = np.where(np.diff(word_hashes(block)[1]) > 0, np.concatenate(parts), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(block)), pa.array(quality)], names=["id", "quality"])

    return rows.mapInArrow(judge, f"id {rows.schema['id'].dataType.simpleString()}, quality double").select(
        F.col("id").alias(id_column), "quality", (F.col("quality") >= least).alias("kept"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document under a model trained on all of them."""
    documents = read_table(spark, tables_dir, "documents")
    return score(documents, train(documents))
