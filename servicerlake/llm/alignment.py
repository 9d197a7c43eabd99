"""Aligning the tokens of two vocabularies: which tokens cover the same stretches of a text.

A byte-level vocabulary (A) and one of text pieces (B) cut the same bytes in
different places.  Tokens that overlap belong together; a group ends where a token
of each ends.  The groups are the components of the overlap graph and are found by
pointer jumping:

1. every token points to the farthest-right token that overlaps it (of two that
   end together, the one of B; the last token of a group points to itself);
2. every pointer is replaced by the pointer it leads to, for all tokens at once,
   until nothing changes.  The reach doubles each time, so even one group of a
   million tokens takes some twenty turns;
3. the token that a pointer then leads to labels its group.

Both vocabularies begin a new token where a single space follows a word, so a text
is aligned word by word, and a worker aligns each different word once.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.llm.pieces import KEPT_WORDS, flat, spans
from servicerlake.llm.text import blocks
from servicerlake.session import scratch_path
from servicerlake.shipping import ship_package
from servicerlake.sources.tables import read_table

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# The counts of id pairs are copied to every executor up to this number of pairs (some 50 MB), and shuffled beyond.
COPIED_PAIRS = 1_000_000

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_SPACES_TOGETHER = re.compile(r"\s\s|\A\s|\s\Z")


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place (among B's tokens) of the last token of each token's group, for A's and for B's tokens.

    ``ends_a`` and ``ends_b`` are the ascending byte offsets at which the tokens of
    each vocabulary end; both finish at the same byte.
    """
    a = len(ends_a)
    # The token that covers the byte before a token's end reaches farthest to the right of all that overlap it.
    right_of_a = np.searchsorted(ends_b, ends_a)
    right_of_b = np.searchsorted(ends_a, ends_b)
    last = ends_a[right_of_b] == ends_b
    pointers = np.concatenate((a + right_of_a, np.where(last, a + np.arange(len(ends_b)), right_of_b)))
    while True:
        further = pointers[pointers]
        if np.array_equal(further, pointers):
            return pointers[:a] - a, pointers[a:] - a
        pointers = further


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of A's and B's tokens of every overlapping pair, in order of A."""
    starts = np.concatenate(([0], ends_a[:-1]))
    first = np.searchsorted(ends_b, starts, "right")
    counts = np.searchsorted(ends_b, ends_a) - first + 1
    return np.repeat(np.arange(len(ends_a)), counts), spans(first, counts)


def _byte_level_entries(tokenizer) -> list[bytes]:
    """The bytes of every entry of a byte-level vocabulary, whose characters stand for one byte each."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    # The other bytes have the characters from 256 on, in ascending order.
    others = (b for b in range(256) if b not in set(plain))
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(byte_of.get(c, 0) for c in token) for token in tokens]


def _piece_entries(pieces) -> list[bytes]:
    """The bytes of every piece: its text with U+2581 as a space, or the byte that it names."""
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


class WordAligner:
    """Aligns whole texts; each different word is encoded and aligned once per worker."""

    def __init__(self, byte_level_path: str, pieces_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level_path)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self._bytes_a, self._bytes_b = _byte_level_entries(self._a), _piece_entries(self._b)
        self.pair_base = len(self._bytes_b)
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._texts: list[str] = []
        # Per word: tokens of A, tokens of B, groups, links, and whether both vocabularies give its bytes back.
        self._facts = np.zeros((0, 5), np.int64)
        self._links = np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        ids_a = [e.ids for e in self._a.encode_batch([" " + word for word in words], add_special_tokens=False)]
        ids_b = self._b.encode(words, num_threads=1)  # adds the space itself
        exact = np.ones(len(words), bool)
        for k, word in enumerate(words):
            want = b" " + word.encode()
            if b"".join([self._bytes_a[i] for i in ids_a[k]]) != want or b"".join([self._bytes_b[i] for i in ids_b[k]]) != want:
                ids_a[k], ids_b[k], exact[k] = [], [], False
        (a, counts_a), (b, counts_b) = flat(ids_a), flat(ids_b)
        ends_a = np.cumsum(np.fromiter((len(self._bytes_a[i]) for i in a.tolist()), np.int64, len(a)))
        ends_b = np.cumsum(np.fromiter((len(self._bytes_b[i]) for i in b.tolist()), np.int64, len(b)))
        groups_a, groups_b = group_ends(ends_a, ends_b)
        link_a, link_b = overlaps(ends_a, ends_b)
        word_a = np.repeat(np.arange(len(words)), counts_a)
        word_b = np.repeat(np.arange(len(words)), counts_b)
        lasts = np.unique(groups_b)
        self._texts += self._written(a, groups_a, b, groups_b, lasts, np.bincount(word_b[lasts], minlength=len(words)))
        facts = np.column_stack((counts_a, counts_b, np.bincount(word_b[lasts], minlength=len(words)),
                                 np.bincount(word_a[link_a], minlength=len(words)), exact))
        self._links = np.append(self._links, a[link_a].astype(np.int64) * self.pair_base + b[link_b])
        self._facts = np.vstack((self._facts, facts))
        self._places.update(zip(words, range(len(self._places), len(self._places) + len(words)), strict=True))

    @staticmethod
    def _written(a: np.ndarray, groups_a: np.ndarray, b: np.ndarray, groups_b: np.ndarray, lasts: np.ndarray,
                 counts: np.ndarray) -> list[str]:
        """The groups of each word as text: ``a1,a2|b1;a3|b2,b3``."""
        text_a, text_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        cut_a, cut_b = np.searchsorted(groups_a, lasts, "right").tolist(), np.searchsorted(groups_b, lasts, "right").tolist()
        groups = [f"{','.join(text_a[i:j])}|{','.join(text_b[k:m])}"
                  for i, j, k, m in zip([0, *cut_a], cut_a, [0, *cut_b], cut_b, strict=False)]
        ends = np.cumsum(counts).tolist()
        return [";".join(groups[i:j]) for i, j in zip([0, *ends], ends, strict=False)]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: tokens of A, tokens of B, groups and links (one row each); its groups as text; its different
        id pairs (A's id times ``pair_base`` plus B's id) with their numbers, and the offsets of each text's pairs.
        """
        if len(self._places) > KEPT_WORDS:
            self._forget()
        words: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            if text:
                own = _BETWEEN_WORDS.split(text) if _SPACES_TOGETHER.search(text) else text.split(" ")
                counts[row] = len(own)
                words += own
        if new := [word for word in dict.fromkeys(words) if word not in self._places]:
            self._learn(new)
        found = np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))
        row_of = np.repeat(np.arange(len(texts)), counts)
        inexact = np.bincount(row_of[self._facts[found, 4] == 0], minlength=len(texts)) > 0
        kept = ~inexact[row_of]
        found, row_of = found[kept], row_of[kept]
        bounds = np.searchsorted(row_of, np.arange(len(texts) + 1))
        facts = self._facts[found, :4]
        totals = np.diff(np.vstack((np.zeros((1, 4), np.int64), np.cumsum(facts, axis=0)))[bounds], axis=0)
        order = found.tolist()
        written = [";".join([self._texts[k] for k in order[i:j]]) for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        starts = np.cumsum(self._facts[:, 3]) - self._facts[:, 3]
        room = len(self._bytes_a) * self.pair_base
        keys, times = np.unique(np.repeat(row_of, facts[:, 3]) * room + self._links[spans(starts[found], facts[:, 3])], return_counts=True)
        return totals, written, keys % room, times, np.searchsorted(keys, np.arange(len(texts) + 1) * room)


def align(documents: DataFrame, byte_level_path: str, pieces_path: str, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """(row, id, n_a, n_b, n_groups, n_links, groups, pairs, times) for every row of ``documents``.

    ``groups`` lists the ids of each group, A's before B's: ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` holds the different linked id pairs of the text, as A's id times the
    size of B's vocabulary plus B's id, and ``times`` how often each is linked.
    Strings of special tokens are ordinary text.  A null or empty text, and one
    whose bytes either vocabulary does not give back, has no tokens: zeros, an empty
    string and empty arrays.  Repeated rows are aligned each.
    """
    spark = documents.sparkSession
    ship_package(spark)
    for path in (byte_level_path, pieces_path):
        spark.sparkContext.addFile(path)
    names = os.path.basename(byte_level_path), os.path.basename(pieces_path)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                            F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = WordAligner(*map(SparkFiles.get, names))
        for batch in batches:
            for start, texts in blocks(batch.column(2)):
                totals, written, pairs, times, offsets = aligner.align(texts.to_pylist())
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
                         for values, kind in ((pairs, pa.int64()), (times, pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), batch.column(1).slice(start, len(texts)),
                     *(pa.array(np.ascontiguousarray(column)) for column in totals.T), pa.array(written, pa.string()), *lists],
                    names=["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return rows.mapInArrow(run, f"row long, id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                "n_links long, groups string, pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame, pair_base: int) -> DataFrame:
    """(pair, documents, best): how many texts link each id pair, and whether no pair of its A id is in more texts."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = counts.withColumn("a", F.expr(f"pair div {pair_base}"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` (stored, with a unique ``row``) with n_best and count_sum, and without its pairs.

    n_best is the number of links whose pair is the most frequent of its A id, and
    count_sum adds up the counts of all links.  The pair counts are copied to the
    executors if there are few enough of them.
    """
    if counts.count() <= COPIED_PAIRS:
        counts = F.broadcast(counts)
    others = [c for c in aligned.columns if c not in ("row", "pairs", "times")]
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(counts, F.col("pairs") == F.col("pair"))
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return aligned.select("row", *others).join(sums, "row", "left").select(
        *others, F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"))


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of all documents under both vocabularies and describe each document's links.

    ``tokenizer_dir`` holds the vocabulary files; it defaults to the environment variable TOKENIZER_DIR.
    """
    import sentencepiece

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, PIECES)
    found = align(read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_LEVEL), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit("")).alias("groups_sha256")
    path = scratch_path(spark, f"alignment-{uuid.uuid4().hex}")
    found.select("row", F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times").write.parquet(path)
    stored = spark.read.parquet(path)
    size = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    # The counts are used twice: for their number and in the join.
    counts_path = scratch_path(spark, f"alignment-counts-{uuid.uuid4().hex}")
    pair_counts(stored, size).write.parquet(counts_path)
    return with_link_counts(stored, spark.read.parquet(counts_path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
