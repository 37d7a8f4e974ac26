"""Word positions and hashes of whole text columns, computed over their bytes.

Arrow hands a text column over as one run of UTF-8 bytes. Words are the
longest runs of characters other than space and the five ASCII controls
from tab to carriage return, so they can be found and hashed on the bytes
for many texts at once. Work goes in groups of rows of about 256 KB, so
memory follows the group and the longest single text, not the batch. Arrays
made on the way take up to eight bytes for each byte of text, and a Python
worker seldom hands such memory back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 18

#: True for the six bytes that separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Every byte as it is, but A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SEED = 20240229
_random = np.random.default_rng(_SEED)
#: One random 64-bit value per byte, so similar words get unrelated hashes.
BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PLACES = [np.uint64(x | 1) for x in _random.integers(0, 2**63, 8).tolist()]


class TextRows(NamedTuple):
    """Some rows of a text column: their bytes, and where each row starts and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte ranges of words and the row of each, in text order."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray


def text_rows(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[TextRows]:
    """Split a text column into groups of whole rows; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + group_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextRows(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(rows: TextRows) -> Words:
    """Find the words of every row."""
    inside = ~SPACE[rows.data]
    edges = np.zeros(len(inside) + 1, dtype=bool)
    edges[rows.offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edges[:-1]))
    ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
    return Words(starts, ends, np.searchsorted(rows.offsets, starts, side="right") - 1)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_powers_up = _powers(_BASE, GROUP_BYTES + 1)
_powers_down = _powers(_BASE_INVERSE, GROUP_BYTES + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, whose starts and ends must each be in order."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = int(starts[first])
        last = max(int(np.searchsorted(ends, origin + GROUP_BYTES, side="right")), first + 1)
        size = int(ends[last - 1]) - origin
        up, down = _powers_up, _powers_down
        if size >= len(up):
            up, down = _powers(_BASE, size + 1), _powers(_BASE_INVERSE, size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data[origin : origin + size]] * up[:size], out=sums[1:])
        begin, end = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
        first = last
    return hashes


def word_windows(word_hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of one row, and the index of each run's first word."""
    count = max(len(row) - width + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for i, place in enumerate(_PLACES[:width]):
        total += word_hashes[i : i + count] * place
    first = np.flatnonzero(row[:count] == row[width - 1 :][:count])
    return mix(total[first]), first


def hash_shingles(word_hashes: np.ndarray, row: np.ndarray, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words and the row of each run.

    A row with fewer words, but at least one, has its whole sequence as its
    only run.
    """
    hashes, first = word_windows(word_hashes, row, width)
    of_row = row[first]
    sizes = np.bincount(row, minlength=rows)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    if len(short):
        first = np.searchsorted(row, short)
        total = sizes[short].astype(np.uint64)
        for i, place in enumerate(_PLACES[: width - 1]):
            there = sizes[short] > i
            total[there] += word_hashes[first[there] + i] * place
        hashes, of_row = np.concatenate((hashes, mix(total))), np.concatenate((of_row, short))
    return hashes, of_row


def sum_by_row(rows: TextRows, values: np.ndarray) -> np.ndarray:
    """Sum of a value per byte over the bytes of each row."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[rows.offsets[1:]] - sums[rows.offsets[:-1]]


def count_repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes of parts of rows: which occur twice or more in their row, and which occurred before."""
    keys = mix(hashes + row.astype(np.uint64) * _MIX)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, earlier = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order[1:][same]] = True
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated, earlier
