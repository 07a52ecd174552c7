"""Vectorised word scanning of Arrow string columns.

Words are maximal runs of bytes outside ``[\\x20\\x09-\\x0D]``.  Every word gets a 64-bit
fingerprint computed with whole-column numpy operations, so no Python object is made per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Words are found in spans of about this many bytes.
SCAN_BYTES = 1 << 20

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xA24BAED4963EE407)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that close inputs give unrelated outputs (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.lru_cache(maxsize=8)
def _byte_codes(fold_case: bool, breaks: bytes) -> np.ndarray:
    codes = mix64((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _SPREAD)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[np.frombuffer(breaks, dtype=bool)] = 0
    return codes


_powers = np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base, grown when a longer word turns up; those of very long words are not kept."""
    global _powers
    if len(_powers) >= n:
        return _powers
    steps = np.full(max(n, 1024), _BASE, dtype=np.uint64)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    if n <= SCAN_BYTES:
        _powers = powers
    return powers


@dataclass
class Words:
    """Words of several texts: fingerprints, byte spans in ``data``, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def one_array(column) -> pa.Array:
    """An Arrow column as one array of large strings with nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    return column.cast(pa.large_string()).fill_null("")


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets of each text in them."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of texts of at most ``max_bytes`` (or one longer text), with their first row."""
    _, offsets = raw_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def _pieces(data: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about ``SCAN_BYTES`` that end after a break, so that no word is cut."""
    start, size = 0, SCAN_BYTES
    while start < len(data):
        end = min(start + size, len(data))
        if end < len(data):
            last = np.flatnonzero(breaks[data[start:end]])[-1:]
            if not len(last):  # inside a word that is longer than the span
                size *= 2
                continue
            end = start + int(last[0]) + 1
        yield start, end
        start, size = end, SCAN_BYTES


def _scan_piece(data: np.ndarray, begins: np.ndarray, codes: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints, starts and ends of the words in ``data``, where a text begins at each of ``begins``."""
    space = breaks[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[[0, -1]] = True
    edge[1:-1] = space[:-1]
    edge[begins] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    edge[1:-1] = space[1:]
    edge[begins] = True
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    lead = starts[0]
    place = np.arange(lead, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    terms = _powers_to(int(place.max()) + 1)[place]
    terms *= codes[data[lead:]]
    return mix64(np.add.reduceat(terms, starts - lead)), starts, ends


def scan_words(texts: pa.Array, fold_case: bool = False, breaks: np.ndarray = SPACES) -> Words:
    """Find and fingerprint all words between the bytes marked in ``breaks``; ``fold_case`` makes A-Z equal to a-z.

    Long texts are scanned piece by piece: beside the words themselves, memory doesn't grow with a text.
    """
    data, offsets = raw_bytes(texts)
    codes = _byte_codes(fold_case, breaks.tobytes())
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in _pieces(data, breaks):
        first, last = np.searchsorted(offsets, (a, b))
        found = _scan_piece(data[a:b], offsets[first:last] - a, codes, breaks)
        hashes.append(found[0])
        starts.append(found[1] + a)
        ends.append(found[2] + a)
    starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, offsets), data, offsets)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of every ``n`` consecutive entries (also across texts; see ``inside``)."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        out *= _STEP
        out += hashes[i : i + size]
    return mix64(out)


def inside(words: Words, n: int) -> np.ndarray:
    """Whether the ``n`` words from each start lie in one text; as long as ``ngram_hashes``."""
    size = max(0, len(words.hashes) - n + 1)
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))
    return left[:size] >= n
