"""Numpy views of Arrow text columns: bytes, words and polynomial hashes of any substring.

All functions work on a *chunk*: the UTF-8 bytes of some texts back to back, with the texts' offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
CHUNK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * U(2) + U(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: list[np.ndarray] = [np.ones(1, U), np.ones(1, U)]


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for runs of whole texts of about ``size`` bytes; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2))
        for k, x in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, x, U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix: element ``i`` covers the first ``i`` codes."""
    out = np.zeros(len(codes) + 1, U)
    np.cumsum(codes * powers(len(codes))[0], out=out[1:])
    return out


def byte_prefix_hashes(data: np.ndarray) -> np.ndarray:
    return prefix_hashes(_CODES[data])


def span_hashes(prefix: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hash of the substrings [start, end), the same wherever the substring stands.

    Places that follow each other may be given as slices, which are read faster.
    """
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def words(data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes that are no separators) and each text's first word index.

    The third array has one element more than there are texts.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(is_space[data], out=inside[:-1])
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | border[1:]
    end = np.zeros(len(data) + 1, bool)
    end[1:] = inside[:-1] & (~inside[1:] | border[1:])
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    return start, end, np.searchsorted(start, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return data | (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words in lower case, and the texts' offsets into them.

    A text of fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    data = lower_ascii(data)
    start, end, first = words(data, offsets)
    word = span_hashes(byte_prefix_hashes(data), start, end)
    n = np.diff(first)
    length = np.minimum(n, size)
    count = np.where(n, n - length + 1, 0)
    out = np.concatenate([[0], np.cumsum(count)])
    begin = np.arange(out[-1]) + np.repeat(first[:-1] - out[:-1], count)
    return span_hashes(prefix_hashes(word), begin, begin + np.repeat(length, count)), out
