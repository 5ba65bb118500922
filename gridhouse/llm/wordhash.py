"""Vectorised word splitting and hashing over Arrow string columns.

Words are runs of bytes other than space and the ASCII controls 9 to 13, with A-Z lower-cased. All
functions work on the column's byte buffer at once, so the cost per text is that of a few numpy passes
and memory is bounded by ``CHUNK_BYTES`` whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 250_000
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 2**64)

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_CODES = np.random.Generator(np.random.PCG64(20260301)).integers(0, 2**64, 256, dtype=np.uint64)
_CODES[_SPACE] = 0
_LOWER_CODES = _CODES[_LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, factor: int, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        table = np.full(max(size, 2 * len(_powers[kind])), factor, np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts, in order."""

    first_row: int  # of these texts in the Arrow array
    data: np.ndarray  # bytes of the texts
    offsets: np.ndarray  # where each text begins in data, and the end
    starts: np.ndarray  # where each word begins in data
    ends: np.ndarray  # just after each word's last byte
    hashes: np.ndarray  # of each word, lower-cased
    bounds: np.ndarray  # index of each text's first word, and the number of words

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The text (from 0) that each word belongs to."""
        return np.repeat(np.arange(self.n_texts), self.counts())


def split_words(texts: pa.Array) -> Iterator[Words]:
    """Words of a string column, in chunks of whole texts; null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        own = data[offsets[row] : offsets[end]]
        yield _split(row, own, offsets[row : end + 1] - offsets[row])
        row = end


def _split(first_row: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(first_row, data, offsets, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = offsets[:-1][offsets[:-1] < n]
    begins[cut] = inside[cut]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cut = offsets[1:][offsets[1:] > 0] - 1
    closes[cut] = inside[cut]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(first_row, data, offsets, starts, ends, np.zeros(0, np.uint64), bounds)
    codes = _LOWER_CODES[data] * _power_table("up", _MULTIPLIER, n)
    sums = np.add.reduceat(codes, starts) * _power_table("down", _INVERSE, n)[starts]
    return Words(first_row, data, offsets, starts, ends, mix(sums), bounds)


def has_digit(words: Words) -> np.ndarray:
    """Whether each word holds an ASCII digit."""
    if not len(words.starts):
        return np.zeros(0, bool)
    return np.logical_or.reduceat(_DIGIT[words.data], words.starts)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``size``-word shingles of each text, sorted within it, and their texts.

    A text with fewer words gives its whole sequence as one shingle; one without words gives none.
    """
    n, counts = len(words.hashes), words.counts()
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.zeros(n, np.uint64)
    for k in range(size):
        sums[: n - k if k else n] += words.hashes[k:] * factors[k]
    owner = words.owner()
    place = np.arange(n) - words.bounds[owner] if n else np.zeros(0, np.int64)
    whole = place + size <= counts[owner]
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        extra[has] += words.hashes[words.bounds[short[has]] + k] * factors[k]
    extra += mix(counts[short].astype(np.uint64) + np.uint64(1000))
    owners = np.concatenate([owner[whole], short])
    hashes = mix(np.concatenate([sums[whole], extra]))
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[first], owners[first]
