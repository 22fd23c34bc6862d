"""Vectorised word splitting and hashing of whole columns of texts.

Texts arrive as Arrow arrays.  Their bytes are handled in blocks of about a
megabyte, many documents at once, so no Python code runs per word.  Words are
identified by 64-bit hashes of their lower-cased bytes; only A-Z change case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Runs of anything but the six ASCII white-space bytes.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Runs of a-z, 0-9 and non-ASCII characters, for texts already in lower case.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[48:58] = LETTERS[97:123] = LETTERS[128:] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(2 * BLOCK_BYTES, n)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers[0], _powers[1]


@dataclass
class Block:
    """Some consecutive documents of a batch, with their words.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``first + i``;
    ``starts`` and ``ends`` are byte positions of words in ``data``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def documents(self) -> int:
        return len(self.offsets) - 1

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and the offsets of a string array; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def raw_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first document, bytes, offsets) of whole documents, about a megabyte at a time."""
    data, offsets = text_buffers(texts)
    n, first = len(offsets) - 1, 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def blocks(texts: pa.Array, alphabet: np.ndarray) -> Iterator[Block]:
    """Lower-case all texts and split them into words, block by block."""
    for first, data, offsets in raw_blocks(texts):
        yield _split(first, LOWER[data], offsets, alphabet)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range of ``data``."""
    size = len(data)
    power, inverse = _power_tables(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _split(first: int, data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> Block:
    inside = alphabet[data]
    size = len(data)
    edges = offsets[offsets < size]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = offsets[offsets > 0] - 1
    closes[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = range_hashes(data, starts, ends)
    return Block(first, data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n consecutive words, in order."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = (total + words[k:k + count]) * np.uint64(_BASE)
        total ^= total >> np.uint64(32)
    return mix(total)


def hash_words(words: list[bytes]) -> np.ndarray:
    """The hashes that ``blocks`` gives to these words."""
    if not words:
        return np.zeros(0, np.uint64)
    joined = pa.array([w.decode("utf-8", "surrogateescape") for w in words], pa.large_string())
    whole = np.ones(256, dtype=bool)
    return np.concatenate([b.hashes for b in blocks(joined, whole)])
