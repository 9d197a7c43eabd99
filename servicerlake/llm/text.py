"""Hashing the words and word shingles of whole Arrow columns with numpy.

Words are maximal runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z compare as a-z.  Every function takes
whole texts; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Texts are hashed in blocks of about this many bytes, which keeps the arrays small; a longer text is one block.
_BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values (the finalizer of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, length: int) -> np.ndarray:
    """The first ``length`` powers of the base ("up") or of its inverse ("down")."""
    if len(_powers[kind]) < length:
        steps = np.full(max(length, _BLOCK_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:length]


def utf8_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them (nulls are empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds.astype(np.int64) - int(bounds[0])


def blocks(texts: pa.Array, size: int = _BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a string column of about ``size`` bytes, each with the position of its first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets = utf8_block(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end
    # Workers live on after their task; what Arrow keeps in reserve would add up.
    pa.default_memory_pool().release_unused()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the offsets of each row's words."""
    data, offsets = utf8_block(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    opens[firsts] = inside[firsts]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    ends = np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power("up", len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power("down", len(data))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of ``words`` words, and the offsets of each row's runs.

    A row with fewer words, but at least one, has its whole sequence as its only run.
    """
    hashes, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    runs = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    out = np.zeros(bounds[-1], np.uint64)
    if not len(out):
        return out, bounds
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i in range(words):
        rolled = rolled * _BASE + hashes[i:i + len(rolled)]
    long_rows = np.repeat(counts >= words, runs)
    place = np.arange(len(out)) + np.repeat(offsets[:-1] - bounds[:-1], runs)
    out[long_rows] = rolled[place[long_rows]]
    for row in np.flatnonzero((counts > 0) & (counts < words)):
        value = int(counts[row])
        for h in hashes[offsets[row]:offsets[row + 1]].tolist():
            value = (value * int(_BASE) + h) % (1 << 64)
        out[bounds[row]] = value
    return mix(out), bounds
