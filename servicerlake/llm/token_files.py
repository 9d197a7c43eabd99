"""Token ids of a corpus as compressed binary blocks.

Documents are tokenised in ascending order of their ids and stored as frames.  A
frame is one row of a Parquet dataset: whole documents, cut into blocks of equal
length.  Each block is coded by a range coder whose probabilities mix three
predictions of the next id:

- order 2: the id that last followed the same two ids,
- order 1: the id that last followed the same id,
- order 0: the frame's frequencies of ids, which are stored once in the frame.

How much the first two count depends on how often they have been right in this
block.  A block starts from a reset state and has a checksum of its own, so it can
be read and verified without any other block.  All blocks of a frame advance in
step, one id each at a time, so the coder works on whole arrays.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.llm.pieces import WordEncoder, flat, spans
from servicerlake.llm.text import blocks, utf8_block
from servicerlake.session import checkpoint_root
from servicerlake.shipping import ship_package
from servicerlake.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 2048
FRAME_IDS = 4_000_000
# Texts are tokenised so many bytes at a time: each different word among them is looked up once.
_TEXT_BYTES = 1 << 22
# A space or line feed, then no white space at all; so many such words are encoded as one text.
_SPACED_WORD = r"^[ \n][^\s\x0b\x1c-\x1f\x{85}\p{Z}]+$"
_JOINED_WORDS = 50

# Interval widths: all probabilities add up to 2^28, the frequencies of order 0 to 2^16.
_TOTAL, _ORDER_0 = 28, 16
_SLOTS = 2048
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
# The chance, out of 2^12, that a prediction is right: none yet, new, then after 1, 2, ... hits in a row.
_CHANCE = np.array([0, 250, 1500, 2600, 3200, 3500, 3750, 3900], np.int64)
# By 8 times the trust in order 1 plus that in order 2: the width for order 2, for both, and for a unit of order 0.
_WIDE_2 = np.tile(_CHANCE << _TOTAL - 12, 8)
_KNOWN = _WIDE_2 + np.repeat(_CHANCE, 8) * ((1 << _TOTAL) - _WIDE_2 >> 12)
_UNIT = (1 << _TOTAL) - _KNOWN >> _ORDER_0
# An interval's start (upper 32 bits) and width (lower 32 bits) are those of the id in order 0 times the first number
# plus the second.  The place is the one above, plus 64 if order 1 was right and 128 if order 2 was.
_TIMES = np.concatenate((_UNIT, np.zeros(192, np.int64)))
_PLUS = np.concatenate((_KNOWN << 32, (_WIDE_2 << 32) + _KNOWN - _WIDE_2, _WIDE_2, _WIDE_2))
# A context's slot comes from the last id (order 1), or from the last id and the one before it (order 2).
_SPREAD = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)
# An entry is the predicted id plus 1, with the trust in it from bit 17 on.
_ID, _TRUST = np.int32(0x1FFFF), 17
# Lookups clip their places because that is faster than checking them.


class _Predictions:
    """What order 1 and 2 expect next in each block, and how often that was right of late.

    Arrays with two rows hold order 1 in the first and order 2 in the second.
    """

    def __init__(self, lanes: int) -> None:
        self.base = np.arange(2 * lanes).reshape(2, lanes) * _SLOTS
        self.entries = np.zeros(2 * lanes * _SLOTS, np.int32)
        self.last, self.before = np.zeros(lanes, np.uint32), np.zeros(lanes, np.uint32)

    def look(self, n: int) -> None:
        """Predictions for the first ``n`` blocks and the trust in them."""
        spread = self.last[:n] * _SPREAD
        spread[1] += self.before[:n]
        self.before = spread[2]
        self.slot = (spread[:2] >> 12 & _SLOTS - 1) + self.base[:, :n]
        self.entry = self.entries.take(self.slot, mode="clip")
        self.guess = self.entry & _ID
        trust = (self.entry >> _TRUST).astype(np.uint8)
        # Order 1 has no interval of its own where it expects the same id as order 2.
        self.trust = (trust[0] * (self.guess[0] != self.guess[1]) << 3) + trust[1]

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Take in the ids that came next; returns the places of their intervals in the tables of widths."""
        new = ids.astype(np.int32) + 1
        right = self.guess == new
        new += 1 << _TRUST
        # A prediction that was right often survives a miss, with its trust reduced.
        missed = np.where(self.entry >= 4 << _TRUST, self.entry - (2 << _TRUST), new)
        self.entries[self.slot] = np.where(right, np.minimum(self.entry + (1 << _TRUST), new + (6 << _TRUST)), missed)
        self.last = ids.astype(np.uint32)
        right = right.view(np.uint8)
        return self.trust + (right[0] << 6) + (right[1] << 7)


def _frequencies(ids: np.ndarray) -> np.ndarray:
    """How often each id occurs, scaled to add up to 2^16 with at least 1 for every id that occurs."""
    counts = np.bincount(ids)
    present = counts > 0
    room = (1 << _ORDER_0) - int(present.sum())
    scaled = np.where(present, 1 + counts * room // len(ids), 0)
    scaled[scaled.argmax()] += (1 << _ORDER_0) - int(scaled.sum())
    return scaled


def _steps(length: int, block: int) -> Iterator[tuple[int, int]]:
    """Each place within the blocks, with how many blocks reach that far (only the last can be short)."""
    lanes = -(-length // block)
    for k in range(min(block, length)):
        yield k, lanes if (lanes - 1) * block + k < length else lanes - 1


def _narrow(low: np.ndarray, width: np.ndarray, part: np.ndarray, chosen: np.ndarray, order_0: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Narrow each interval to that of its next id: the one for order 2, for order 1, or the id's own.

    Returns the blocks whose intervals became so narrow that their first 32 bits are
    settled, and these bits.  Such an interval ends at the next boundary at the latest.
    """
    interval = (order_0 * _TIMES.take(chosen, mode="clip") + _PLUS.take(chosen, mode="clip")).view(np.uint64)
    low += part * (interval >> _WORD)
    np.multiply(part, interval & _LOW, out=width)
    out = np.flatnonzero(width <= _LOW)
    settled = low[out]
    low[out] = settled << _WORD
    width[out] = np.minimum(width[out], (_LOW - (settled & _LOW)) + np.uint64(1)) << _WORD
    return out, settled >> _WORD


def compress(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[bytes, list[bytes], list[int]]:
    """The stored frequencies, the coded blocks and the blocks' checksums of an array of ids below 65,536."""
    ids = np.ascontiguousarray(ids, np.uint32)
    if not len(ids):
        return b"", [], []
    share = _frequencies(ids)
    order_0 = (np.cumsum(share) - share << 32) + share
    lanes = -(-len(ids) // block)
    table = np.zeros(lanes * block, np.uint16)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, block).T)
    guesses = _Predictions(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    # The coded words of all blocks in the order in which they are settled, and whose they are.
    owners, words = [], []
    lane = np.min_scalar_type(lanes)
    for k, n in _steps(len(ids), block):
        now = table[k, :n].astype(np.intp)
        guesses.look(n)
        out, settled = _narrow(low[:n], width[:n], width[:n] >> np.uint64(_TOTAL), guesses.learn(now), order_0.take(now, mode="clip"))
        owners.append(out.astype(lane))
        words.append(settled.astype("<u4"))
    for rest in (low >> _WORD, low & _LOW):
        owners.append(np.arange(lanes, dtype=lane))
        words.append(rest.astype("<u4"))
    owner = np.concatenate(owners)
    data = np.concatenate(words)[np.argsort(owner, kind="stable")].tobytes()
    ends = np.cumsum(np.bincount(owner)).tolist()
    coded = [data[4 * a:4 * b] for a, b in pairwise([0, *ends])]
    sums = [zlib.crc32(ids[i:i + block].astype("<u4").tobytes()) for i in range(0, len(ids), block)]
    return zlib.compress(share.astype("<u4").tobytes()), coded, sums


def decompress(frequencies: bytes, coded: list[bytes], sums: list[int], length: int, block: int = BLOCK_IDS) -> np.ndarray:
    """The ids of ``compress``; raises ValueError if a block does not match its checksum."""
    if not length:
        return np.zeros(0, np.uint32)
    share = np.frombuffer(zlib.decompress(frequencies), "<u4").astype(np.int64)
    order_0 = (np.cumsum(share) - share << 32) + share
    # For each unit of the order-0 interval, the id that it belongs to.
    owner = np.repeat(np.arange(len(share), dtype=np.uint16), share)
    lanes = len(coded)
    words = np.frombuffer(b"".join(coded), "<u4").astype(np.uint64)
    # Where each block's next word is.  A damaged block may ask for words beyond its own; its checksum tells.
    place = np.cumsum([0, *map(len, coded[:-1])]) // 4 + 2
    value = words.take(place - 2, mode="clip") << _WORD | words.take(place - 1, mode="clip")
    guesses = _Predictions(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    table = np.zeros((block, lanes), np.uint16)
    for k, n in _steps(length, block):
        guesses.look(n)
        part = width[:n] >> np.uint64(_TOTAL)
        at = np.minimum((value[:n] - low[:n]) // part, np.uint64((1 << _TOTAL) - 1)).view(np.int64)
        wide_2, known, unit = (sizes.take(guesses.trust, mode="clip") for sizes in (_WIDE_2, _KNOWN, _UNIT))
        # Both numbers are below 2^28, so the quotient of floats is exact enough, and faster.
        now = owner.take(((at - known) / unit).astype(np.intp), mode="clip")
        now = np.where(at < known, guesses.guess[0] - 1, now)
        now = np.where(at < wide_2, guesses.guess[1] - 1, now)
        out, _ = _narrow(low[:n], width[:n], part, guesses.learn(now), order_0.take(now, mode="clip"))
        value[out] = value[out] << _WORD | words.take(place[out], mode="clip")
        place[out] += 1
        table[k, :n] = now
    ids = table.T.reshape(-1)[:length].astype(np.uint32)
    for i, expected in enumerate(sums):
        if zlib.crc32(ids[i * block:(i + 1) * block].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {i} does not match its checksum")
    return ids


def piece_encoder(tokenizer) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encode many words with few calls of a tokenizer.

    A word of one space or line feed and other characters after it always starts a new
    piece, so some such words are encoded as one text.  They are told apart by their
    first ids, as only these stand for bytes that start with white space.
    """
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, bool)
    opens[[number for token, number in vocabulary.items() if token[0] in "\u0120\u010a"]] = True

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        spaced = pc.match_substring_regex(words, _SPACED_WORD)
        first, rest = np.flatnonzero(spaced), np.flatnonzero(pc.invert(spaced))
        others = words.take(pa.array(rest)).to_numpy(zero_copy_only=False).tolist()
        ids, lengths = flat([e.ids for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)])
        data, offsets = utf8_block(words.filter(spaced))
        bounds = [*offsets[:-1:_JOINED_WORDS].tolist(), len(data)]
        joined = [data[a:b].tobytes().decode() for a, b in pairwise(bounds)]
        more, _ = flat([e.ids for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        starts = np.flatnonzero(opens[more])
        if len(starts) != len(first):
            raise ValueError("the tokenizer splits texts in another way than the byte-level vocabularies")
        ids, lengths = np.concatenate((ids, more)), np.concatenate((lengths, np.diff(starts, append=len(more))))
        back = np.argsort(np.concatenate((rest, first)))
        return ids[spans((np.cumsum(lengths) - lengths)[back], lengths[back])], lengths[back]

    return encode


@lru_cache(maxsize=1)
def _tokenizer(path: str, changed: int) -> WordEncoder:
    """An encoder that a worker keeps from task to task, with the words it has met, until the file has ``changed``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return WordEncoder(piece_encoder(tokenizer))


_FRAMES = ("part int, frame int, doc_ids array<{id}>, lengths array<int>, n_ids long, frequencies binary, "
           "blocks array<binary>, checksums array<long>")


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Tokenise every whole text and store the ids in ascending order of ``id_column``.

    A null text is empty.  Each document ends with id 0, so an empty one has that
    id alone.  Rows with a null id come first; rows with equal ids are ordered by
    text.  Strings that look like special tokens are ordinary text.
    """
    spark = documents.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shipped = SparkFiles.get(name)
        encoder, part, number = _tokenizer(shipped, os.stat(shipped).st_mtime_ns), TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        names: list = []
        lengths: list[int] = []

        def frame() -> pa.RecordBatch:
            ids = np.concatenate(held)
            frequencies, coded, sums = compress(ids)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "frame": pa.array([number], pa.int32()),
                "doc_ids": pa.array([names], pa.list_(id_arrow)), "lengths": pa.array([lengths], pa.list_(pa.int32())),
                "n_ids": pa.array([len(ids)], pa.int64()), "frequencies": pa.array([frequencies], pa.binary()),
                "blocks": pa.array([coded], pa.list_(pa.binary())), "checksums": pa.array([sums], pa.list_(pa.int64()))})

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for start, texts in blocks(batch.column(1), _TEXT_BYTES):
                ids, offsets = encoder.encode(texts)
                held.append(np.insert(ids, offsets[1:], END_ID))
                lengths += (np.diff(offsets) + 1).tolist()
                names += batch.column(0).slice(start, len(texts)).to_pylist()
                if sum(map(len, held)) >= FRAME_IDS:
                    yield frame()
                    held, names, lengths, number = [], [], [], number + 1
        if held:
            yield frame()

    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(frames, _FRAMES.format(id=id_type)).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """(id, start long, token_ids array<int>) for every stored document, in any row order.

    ``start`` is the number of ids of all documents before it.  Every block is
    verified against its checksum.  The starts follow from the sizes of the
    frames, which are read without their blocks.
    """
    ship_package(spark)
    stored = spark.read.parquet(path)
    id_type = stored.schema["doc_ids"].dataType.elementType.simpleString()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = stored.select("part", "frame", F.coalesce(
        F.sum("n_ids").over(before.partitionBy("part").orderBy("frame")), F.lit(0)).alias("frame_start")).join(parts, "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(i)[k] for i, name in enumerate(batch.schema.names)}
                ids = decompress(row["frequencies"].as_py(), row["blocks"].as_py(), row["checksums"].as_py(), row["n_ids"].as_py())
                offsets = np.concatenate(([0], np.cumsum(row["lengths"].values.to_numpy())))
                n = len(offsets) - 1
                # Some documents at a time, so that the batches stay small.
                for a in range(0, n, 1000):
                    b = min(a + 1000, n)
                    lists = pa.ListArray.from_arrays(pa.array(offsets[a:b + 1] - offsets[a], pa.int32()),
                                                     pa.array(ids[offsets[a]:offsets[b]].view(np.int32)))
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array(np.full(b - a, row["part"].as_py()), pa.int32()),
                        "frame": pa.array(np.full(b - a, row["frame"].as_py()), pa.int32()),
                        "id": row["doc_ids"].values.slice(a, b - a), "offset": pa.array(offsets[a:b], pa.int64()),
                        "token_ids": lists})

    found = stored.mapInArrow(documents, f"part int, frame int, id {id_type}, offset long, token_ids array<int>")
    # A few numbers per frame of some million ids; without the hint, all ids would be shuffled.
    return found.join(F.broadcast(starts), ["part", "frame"]).select(
        F.col("id").alias(id_column), (F.col("part_start") + F.col("frame_start") + F.col("offset")).alias("start"), "token_ids")


def _checksums(rows: DataFrame) -> DataFrame:
    """``token_ids`` replaced by their number and the checksum of their 32-bit little-endian form."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ids, bounds = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(bounds), pa.int64()),
                 pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(sums, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and store all documents, then describe each one from the stored files.

    ``tokenizer_dir`` holds the vocabulary files; it defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    path = os.path.join(checkpoint_root(spark), f"tokens-{uuid.uuid4().hex}")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer)
    return _checksums(read_token_files(spark, path))
