"""Hashed tokens of many texts at once, straight from Arrow's string buffers.

A text is cut into words (letters, digits and every non-ASCII character) and
runs of punctuation. The 64-bit hash of each token comes from one running sum
over the bytes, so no Python object is made per word. Work goes in blocks of
about a megabyte of whole texts, so memory does not grow with the batch; a text
longer than that is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_KIND = np.full(256, 2, np.uint8)  # 0 white space or control, 1 word, 2 punctuation
_KIND[:33] = 0
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _KIND[_low:_high] = 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets into the bytes); null reads as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width, n + 1, texts.offset * np.dtype(width).itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hashed_tokens(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
                  stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(hash of each token, first token of each row and the end, hashes of each token's first bytes).

    The last has one array for each number of bytes in ``stems``; tokens no longer than it have hash 0 there.
    """
    n = len(data)
    rows = len(offsets) - 1
    if not n:
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64), [np.zeros(0, np.uint64) for _ in stems]
    kind = _KIND[data]
    cut = np.empty(n, bool)
    cut[0] = True
    np.not_equal(kind[1:], kind[:-1], out=cut[1:])
    cut[offsets[offsets < n]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], n)
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    values = (_LOWER[data] if lower else data).astype(np.uint64)
    values += np.uint64(1)
    values *= power[:n]
    np.cumsum(values, out=sums[1:])
    tokens = mix((sums[ends] - sums[starts]) * inverse[starts])
    beginnings = []
    for length in stems:
        beginning = mix((sums[np.minimum(starts + length, ends)] - sums[starts]) * inverse[starts] + np.uint64(1))
        beginning[ends - starts <= length] = 0
        beginnings.append(beginning)
    return tokens, np.searchsorted(starts, offsets), beginnings
