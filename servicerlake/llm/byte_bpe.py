"""Byte-level BPE through a sentencepiece model that is written from the vocabulary.

A rank file lists byte strings in the order in which BPE merges them.  A
sentencepiece BPE model merges the pair with the highest score first, so a model
whose pieces are those byte strings, scored by their negative ranks, makes the
same merges.  Sentencepiece works on characters; each byte is therefore written
as one printable character, and normalisation is switched off.  The model is
built in memory from the rank file; nothing is trained.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from servicerlake.llm.pieces import WordEncoder, by_pieces, flat, spans
from servicerlake.llm.text import blocks
from servicerlake.shipping import ship_package
from servicerlake.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# One character per byte value: U+0100 to U+01FF have no meaning to sentencepiece.
_CHARACTERS = {byte: 0x100 + byte for byte in range(256)}


def _written(piece: bytes) -> str:
    return piece.decode("latin-1").translate(_CHARACTERS)


def _number(value: int) -> bytes:
    """A protocol buffer varint."""
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    out.append(value)
    return bytes(out)


def _field(number: int, value: int | float | bytes) -> bytes:
    """A protocol buffer field: bytes, a 32-bit float or an integer."""
    if isinstance(value, bytes):
        return _number(number << 3 | 2) + _number(len(value)) + value
    if isinstance(value, float):
        return _number(number << 3 | 5) + struct.pack("<f", value)
    return _number(number << 3) + _number(value)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the positions in ``vocabulary``.

    The unknown piece that the format asks for takes the id after the last one.
    """
    pieces = b"".join(_field(1, _field(1, _written(piece).encode()) + _field(2, float(-rank)))
                      for rank, piece in enumerate(vocabulary))
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, len(vocabulary) + 1) + _field(40, len(vocabulary)))
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return pieces + unknown + trainer + normalizer


def read_ranks(data: bytes) -> list[bytes]:
    """The byte strings of a rank file (lines of base64 text and rank), by rank."""
    entries = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, data.splitlines()))
    if [rank for rank, _ in entries] != list(range(len(entries))):
        raise ValueError("the ranks are not the numbers from 0 on, each once")
    return [piece for _, piece in entries]


def encoder(vocabulary: list[bytes]) -> WordEncoder:
    """Encodes texts by one vocabulary: a piece that is in it is one id, the merges give the ids of the others."""
    import sentencepiece

    whole = {piece: rank for rank, piece in enumerate(vocabulary)}
    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))

    def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [piece.encode() for piece in pieces]
        rest = [_written(piece) for piece in raw if piece not in whole]
        merged = iter(model.encode(rest, num_threads=1) if rest else [])
        return flat([[whole[piece]] if piece in whole else next(merged) for piece in raw])

    return WordEncoder(by_pieces(encode_pieces))


class Decoder:
    """Bytes of ids for one vocabulary."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        self._bytes = np.frombuffer(b"".join(vocabulary), np.uint8)
        self._lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
        self._starts = np.cumsum(self._lengths) - self._lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all rows of ids, and the offsets of each row's bytes."""
        lengths = self._lengths[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return self._bytes[spans(self._starts[ids], lengths)], ends[offsets]


def _vocabulary(file_name: str) -> list[bytes]:
    with open(SparkFiles.get(file_name), "rb") as ranks:
        return read_ranks(ranks.read())


def _ship(spark: SparkSession, ranks_path: str) -> str:
    """Send the rank file to the executors, which may not share the driver's folders."""
    ship_package(spark)
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def encode(documents: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``documents`` with the ids of each whole text as ``ids_column`` (array of int).

    The ids are those of the vocabulary's own library, without special tokens;
    strings that look like special tokens are ordinary text.  A null text is
    encoded like an empty one, as no ids.  An existing ``ids_column`` is replaced.
    """
    name = _ship(documents.sparkSession, ranks_path)
    kept = documents.drop(ids_column)
    place = kept.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(_vocabulary(name))
        for batch in batches:
            for start, block in blocks(batch.column(place)):
                ids, offsets = codec.encode(block)
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(block)).columns, column],
                                                 names=[*batch.schema.names, ids_column])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(ids_column, ArrayType(IntegerType()))]))


def decode(rows: DataFrame, ranks_path: str, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that each row's ids stand for as ``bytes_column``; null ids give no bytes."""
    name = _ship(rows.sparkSession, ranks_path)
    kept = rows.drop(bytes_column)
    place = kept.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Decoder(_vocabulary(name))
        for batch in batches:
            # A few hundred rows at a time, so that the positions of their bytes stay small.
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                lists = part.column(place)
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                data, offsets = codec.decode(ids, np.concatenate(([0], np.cumsum(counts))))
                column = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, bytes_column])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(bytes_column, BinaryType())]))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of ids, and digests of the ids and of the text decoded from them.

    ``tokenizer_dir`` holds the vocabulary files; it defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode(documents, ranks).drop("text")
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
