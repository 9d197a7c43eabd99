"""Languages of documents: mixture inference over n-gram likelihoods.

The model counts the byte trigrams of words per language over all training
documents.  A document is taken as a mixture: each of its words comes from one of
the languages, and the likelihood of a word is that of its trigrams.  Expectation
maximisation estimates the proportions.  The set of languages is then chosen by
penalised likelihood: a language is added only while it raises the document's log
likelihood by more than a penalty that grows with the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from servicerlake.llm.text import _SPACE, blocks, utf8_block
from servicerlake.shipping import ship_package
from servicerlake.sources.tables import read_table

FEATURES = 1 << 15
UNKNOWN = "und"
_ROUNDS = 12
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[_SPACE] = 32
# Digits and ASCII punctuation say nothing about the language and count as a word's edge.
_LOWER[[*range(33, 65), *range(91, 97), *range(123, 127)]] = 32


class LanguageModel(NamedTuple):
    """Log probability of each hashed trigram (rows) in each language (columns)."""

    languages: list[str]
    weights: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams within words, the first trigram of each word, and the first word of each row."""
    data, offsets = utf8_block(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    low = _LOWER[data]
    letter = low != 32
    # Each letter byte stands for the trigram of itself and its neighbours; an edge reads as a space.
    before, after = np.empty_like(low), np.empty_like(low)
    before[0], before[1:], after[-1], after[:-1] = 32, low[:-1], 32, low[1:]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    before[firsts] = 32
    after[firsts[1:] - 1] = 32
    code = (before * np.uint32(0x9E3779B1)) ^ (low * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    place = np.flatnonzero(letter)
    words = np.flatnonzero(before[place] == 32)
    return ((code[place] >> np.uint32(12)) % np.uint32(FEATURES)).astype(np.int64), words, np.searchsorted(place[words], offsets)


def train(documents: DataFrame, language_column: str = "lang", text_column: str = "text") -> LanguageModel:
    """Count the trigrams of every text per language; rows with a null language or text are left out.

    Tasks send one table of fixed size per language they meet, and the tables are
    added up per language, so the driver receives one table for each language.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            for code, name in enumerate(names.dictionary.to_pylist()):
                own = batch.column(1).filter(pc.equal(names.indices, code))
                table = tables.setdefault(name, np.zeros(FEATURES, np.int64))
                for _, block in blocks(own):
                    table += np.bincount(_trigrams(block)[0], minlength=FEATURES)
        yield from _tables(tables)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tables[name] = tables.get(name, 0) + np.frombuffer(part, np.int64)
        yield from _tables(tables)

    def _tables(tables: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(tables), pa.string()),
                                          "counts": pa.array([t.tobytes() for t in tables.values()], pa.binary())})

    schema = "lang string, counts binary"
    rows = documents.select(F.col(language_column).cast("string"), F.col(text_column).cast("string")).dropna()
    found = rows.mapInArrow(count, schema).repartition("lang").mapInArrow(add, schema).orderBy("lang").collect()
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in found], float).reshape(len(found), FEATURES) + 0.5
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).T
    return LanguageModel([r["lang"] for r in found], np.ascontiguousarray(weights, np.float32))


def _mixture(likelihood: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per row that maximise the likelihood of its words, and that log likelihood."""
    sizes = np.diff(offsets)
    share = np.full((len(sizes), likelihood.shape[1]), 1 / likelihood.shape[1])
    total = np.ones(len(likelihood))
    for _ in range(_ROUNDS):
        joint = likelihood * np.repeat(share, sizes, axis=0)
        total = joint.sum(axis=1)
        share = np.add.reduceat(joint / total[:, None], offsets[:-1]) / sizes[:, None]
    return share, np.add.reduceat(np.log(total), offsets[:-1])


def _choose(words: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Proportions per row over its chosen set of languages; ``words`` has log likelihoods."""
    top = words.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(words - top, -50)).astype(float)
    single = np.add.reduceat(words - top, offsets[:-1])
    n_rows, n_languages = single.shape
    best = single.argmax(axis=1)
    chosen = np.zeros((n_rows, n_languages))
    chosen[np.arange(n_rows), best] = 1
    score = single[np.arange(n_rows), best].astype(float)
    cost = penalty * np.log(np.diff(offsets) + 1)
    # Zero is the most that any mixture can reach, so rows that close to it need no further language.
    active = np.flatnonzero(-score > cost)
    while len(active):
        sizes = np.diff(offsets)[active]
        rows = np.repeat(offsets[active] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        own, cuts = likelihood[rows], np.concatenate(([0], np.cumsum(sizes)))
        gain, share = np.full(len(active), -np.inf), np.zeros((len(active), n_languages))
        for k in range(n_languages):
            allowed = chosen[active] > 0
            fresh = ~allowed[:, k]
            allowed[:, k] = True
            trial, reached = _mixture(np.maximum(own * np.repeat(allowed, sizes, axis=0), 1e-30), cuts)
            better = fresh & (reached > gain)
            gain[better], share[better] = reached[better], trial[better]
        kept = gain - score[active] > cost[active]
        active, gain, share = active[kept], gain[kept], share[kept]
        chosen[active], score[active] = np.where(share > 1e-6, share, 0), gain
        active = active[(chosen[active] > 0).sum(axis=1) < n_languages]
    return chosen / chosen.sum(axis=1, keepdims=True)


def identify(documents: DataFrame, model: LanguageModel, text_column: str = "text", penalty: float = 3.0) -> DataFrame:
    """``documents`` with ``lang_pred`` (the main language), ``score`` (its share of the words) and
    ``lang_shares`` (map of the chosen languages to their shares).

    The whole text is used.  A null text and one without any letter get "und", score
    0 and an empty map, and so does every text if the model has no language.  A
    column of ``documents`` that has one of the three names is replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    added = ["lang_pred", "score", "lang_shares"]
    kept = documents.drop(*added)
    place = kept.columns.index(text_column)
    shared = spark.sparkContext.broadcast((list(model.languages), np.asarray(model.weights)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value
        for batch in batches:
            for start, block in blocks(batch.column(place)):
                shares = np.zeros((len(block), len(languages)))
                codes, words, bounds = _trigrams(block)
                rows = np.flatnonzero(np.diff(bounds))
                if len(rows) and languages:
                    sums = np.add.reduceat(weights[codes], words)
                    shares[rows] = _choose(sums, np.append(bounds[rows], bounds[-1]), penalty)
                lettered = pc.fill_null(pc.match_substring_regex(block, r"\p{L}"), False).to_numpy(False)
                shares[~lettered] = 0
                sure = shares.max(axis=1, initial=0)
                names = [languages[k] if s else UNKNOWN for k, s in zip(shares.argmax(axis=1), sure, strict=True)] if languages else [UNKNOWN] * len(block)
                maps = [[(languages[k], float(row[k])) for k in np.flatnonzero(row)] for row in shares]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, len(block)).columns, pa.array(names, pa.string()), pa.array(sure, pa.float64()),
                     pa.array(maps, pa.map_(pa.string(), pa.float64()))], names=[*batch.schema.names, *added])

    return kept.mapInArrow(judge, StructType([
        *kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
        StructField("lang_shares", MapType(StringType(), DoubleType()))]))


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from a model of the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents.where(~held_out()))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_shares")
