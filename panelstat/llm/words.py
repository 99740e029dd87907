"""Vectorised word hashing over Arrow string columns.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
read as a-z. Hashes are 64 bits wide and the same on every machine, so words
of different tasks and tables can be compared without their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; bounds the scratch arrays of a task.
SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
#: Bytes that words are made of: 0-9, a-z and A-Z, and all of UTF-8 beyond ASCII.
IS_WORD = ((_LOWER >= 48) & (_LOWER <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTES >= 128)
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    return x * np.uint64(0xD6E8FEB86659FD93)


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    if pa.types.is_binary(column.type):
        column = column.cast(pa.large_binary())
    elif not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets


@dataclass
class Words:
    """The words of consecutive rows: row ``first + i`` has words ``starts[i]`` to ``starts[i + 1]``."""

    first: int
    hashes: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self), dtype=np.int64), np.diff(self.starts))


def _hash_rows(raw: np.ndarray, offsets: np.ndarray, first: int) -> Words:
    text = raw[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    if not len(text):
        return Words(first, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    word = IS_WORD[text]
    opens = np.empty(len(text), bool)
    opens[0] = word[0]
    np.greater(word[1:], word[:-1], out=opens[1:])
    inner = bounds[:-1][bounds[:-1] < len(text)]
    opens[inner] = word[inner]
    begins = np.flatnonzero(opens)
    if not len(begins):
        return Words(first, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    place = np.arange(len(text), dtype=np.int64)
    place -= np.repeat(np.append(0, begins), np.diff(np.concatenate([[0], begins, [len(text)]])))
    powers = np.full(int(place.max()) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    codes = _CODES[text]
    codes *= powers[place]
    codes *= word
    hashes = mix(np.add.reduceat(codes, begins))
    return Words(first, hashes, np.searchsorted(begins, bounds))


def hashed_words(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Hash the words of every row, in slices of whole rows of about ``slice_bytes``
    (a longer row is a slice by itself)."""
    raw, offsets = utf8_column(column)
    at, n = 0, len(column)
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + slice_bytes, side="right")) - 1
        end = min(max(end, at + 1), n)
        yield _hash_rows(raw, offsets[at : end + 1], at)
        at = end


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the starts of each row's runs.
    A row of fewer words has one run of all of them, a row without words none."""
    counts = np.diff(words.starts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(words), dtype=np.int64), runs)
    at = np.arange(starts[-1], dtype=np.int64) - starts[row] + words.starts[row]
    last = words.starts[row + 1]
    out = np.zeros(len(at), np.uint64)
    padded = np.append(words.hashes, np.uint64(0))
    short = bool((counts < size).any())
    for k in range(size):
        part = padded[np.minimum(at + k, len(words.hashes))]
        if short:
            part = np.where(at + k < last, part, np.uint64(0))
        out *= _BASE
        out += part
    return mix(out), starts
