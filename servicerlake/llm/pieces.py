"""Encoding whole texts by encoding each different piece once.

Byte-level BPE splits a text into pieces by a pattern and encodes each piece on
its own, so the ids of a text follow from those of its pieces.  Natural text
repeats its words; a worker therefore keeps the ids of the words it has met and
hands only new ones to the tokenizer.  Words are found, told apart and looked up as
whole Arrow columns; only new ones may become Python strings.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from servicerlake.llm.text import utf8_block

# How the public byte-level vocabularies split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A worker forgets its words beyond this number; they are then encoded again.
KEPT_WORDS = 250_000
# The same for words that are kept as an Arrow column, which takes a fraction of the memory of Python strings.
_KEPT_IN_COLUMN = 750_000

_SPLIT = regex.compile(SPLIT_PATTERN)

# Kinds of bytes: control characters, letters, digits, other ASCII, parts of longer characters, white space.
_KIND = np.repeat(np.array([0, 3, 4], np.uint8), [33, 95, 128])
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[0x30:0x3A] = 2
_KIND[[0x09, 0x0A, 0x0D, 0x20]] = 5
# Whether a piece always ends between two kinds: letters and digits end before any other ASCII, the rest before white space.
_ENDS = np.zeros((6, 6), bool)
_ENDS[1, [0, 2, 3, 5]] = _ENDS[2, [0, 1, 3, 5]] = _ENDS[[3, 4], 5] = True


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows in one array, and how many each row has."""
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.int32, int(lengths.sum())), lengths


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start in the UTF-8 bytes of some texts; a word is one piece or a few."""
    kinds = _KIND[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = _ENDS.ravel()[kinds[:-1] * np.uint8(6) + kinds[1:]]
    # White space outside ASCII belongs to the white space after it.  Its first byte is C2 or E1 to E3.
    after = np.flatnonzero(starts[1:] & (kinds[:-1] == 4)) + 1
    lead = data[after - 3]
    starts[after[(data[after - 2] == 0xC2) | (lead >= 0xE1) & (lead <= 0xE3)]] = False
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


def by_pieces(encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encode words by an encoder of pieces that does not split texts itself; each different piece is encoded once."""
    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces: dict[str, int] = {}
        parts: list[int] = []
        counts = np.ones(len(words), np.int64)
        for k, word in enumerate(words.to_numpy(zero_copy_only=False)):
            if word[1:].isalpha() and word[0] == " ":
                parts.append(pieces.setdefault(word, len(pieces)))
            else:
                own = _SPLIT.findall(word)
                counts[k] = len(own)
                parts += [pieces.setdefault(piece, len(pieces)) for piece in own]
        ids, sizes = encode_pieces(list(pieces))
        order = np.array(parts, np.int64)
        ends = np.concatenate(([0], np.cumsum(sizes[order])))[np.concatenate(([0], np.cumsum(counts)))]
        return ids[spans((np.cumsum(sizes) - sizes)[order], sizes[order])], np.diff(ends)

    return encode


class WordEncoder:
    """Ids of whole texts from ``encode_words``, which encodes a string column of words.

    It returns the ids of all words in one array, and how many each word has.
    """

    def __init__(self, encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> None:
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.int32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = self._encode_words(words)
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(lengths) - lengths)
        self._lengths = np.append(self._lengths, lengths)
        self._ids = np.append(self._ids, ids)
        self._words = pa.concat_arrays([self._words, words])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the offsets of each text's ids; a null text is empty."""
        if len(self._words) > _KEPT_IN_COLUMN:
            self._forget()
        data, offsets = utf8_block(texts)
        starts = _word_starts(data, offsets)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        known = pc.index_in(words.dictionary, value_set=self._words)
        places = known.fill_null(-1).to_numpy().astype(np.int64)
        if known.null_count:
            places[places < 0] = len(self._words) + np.arange(known.null_count)
            self._learn(words.dictionary.filter(known.is_null()))
        found = places[words.indices.to_numpy()]
        lengths = self._lengths[found]
        ids = self._ids[spans(self._starts[found], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return ids, ends[np.searchsorted(starts, offsets)]
