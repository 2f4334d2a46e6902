"""Hashes of words, shingles and byte windows for many texts at once.

All functions work on the UTF-8 bytes of an Arrow string column, in blocks of
a quarter megabyte, so memory stays bounded whatever the batch holds (a single
longer text forms a block of its own).  Hashes are 64-bit and depend only on
the bytes hashed, so every task and every run computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from filingscope.tasks import ship_by_value

BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters; all other characters count as letters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
# Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PAD = np.uint64(0x5851F42D4C957F2D)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = _BYTE.copy()
_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row offsets, bytes) for runs of rows; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, offsets[row:stop + 1] - offsets[row], data[offsets[row]:offsets[stop]]
        row = stop


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial sums, from which `span_hashes` takes any span's hash."""
    table = _LOWER if lower else _BYTE
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _power_table(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each span starts[i]:stops[i]; equal bytes give equal hashes."""
    inverse = _power_table(len(sums))[1]
    return mix((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each row's first word.

    ``between`` says for each byte value whether it separates words.
    """
    inside = ~between[data]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    after[edges[edges > 0] - 1] = False
    stops = np.flatnonzero(inside & ~after) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z taken as a-z if `lower`, and each row's first word."""
    starts, stops, rows = word_spans(data, offsets)
    return span_hashes(prefix_sums(data, lower), starts, stops), rows


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and each row's first one.

    A row with fewer words has one shingle, a row without words none.
    """
    words, rows = word_hashes(data, offsets)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate((words, np.full(size, _PAD, np.uint64)))
    sums = np.zeros(len(words), np.uint64)
    for j in range(size):
        sums += padded[j:j + len(words)] * factors[j]
    counts = np.diff(rows)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        short = np.full(size, _PAD, np.uint64)
        short[:counts[row]] = words[rows[row]:rows[row + 1]]
        sums[rows[row]] = (short * factors).sum()
    held = np.maximum(counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate(([0], np.cumsum(held)))
    places = np.arange(firsts[-1]) + np.repeat(rows[:-1] - firsts[:-1], held)
    return mix(sums[places]), firsts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles."""
    for _, offsets, data in blocks(texts):
        hashes, firsts = shingles(data, offsets, size)
        for first, stop in zip(firsts[:-1], firsts[1:], strict=True):
            yield np.unique(hashes[first:stop])


ship_by_value(__name__)
