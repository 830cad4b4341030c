"""Word hashes of whole Arrow text columns, computed with numpy on the raw bytes.

A word is a run of bytes that are not breaks; A-Z count as a-z. The value of a
word is a polynomial over its bytes modulo 2**64, taken as a difference of two
running sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

_byte_values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_byte_values[65:91] = _byte_values[97:123]
_powers: dict[int, np.ndarray] = {}


@dataclass
class WordBlock:
    """Words of the rows ``first_row`` to ``first_row + len(bounds) - 1`` of a column.

    ``hashes`` holds a value per word and ``bounds`` where each row's words
    begin in it, with the end of the last row as the final entry.
    """

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> Iterator[tuple[int, np.ndarray]]:
        for k in range(len(self.bounds) - 1):
            yield self.first_row + k, self.hashes[self.bounds[k] : self.bounds[k + 1]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Values spread over all 64 bits; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: int, count: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < count:
        size = max(count, BLOCK_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        held = np.multiply.accumulate(factors)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = held
    return held[:count]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string or binary column; a null has no bytes."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def word_blocks(column: pa.Array, breaks: bytes = SPACES) -> Iterator[WordBlock]:
    """The words of every row, in blocks of about a megabyte of whole rows."""
    if not len(column):
        return
    offsets, data = text_buffers(column)
    is_break = np.zeros(256, bool)
    is_break[list(breaks)] = True
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        block = data[offsets[first] : offsets[last]]
        row_starts = offsets[first : last + 1] - offsets[first]
        hashes, starts = _block_words(block, row_starts, is_break)
        yield WordBlock(first, hashes, np.searchsorted(starts, row_starts))
        first = last


def _block_words(block: np.ndarray, row_starts: np.ndarray, is_break: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(block):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~is_break[block]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = row_starts[row_starts < len(block)]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    ends = np.flatnonzero(closes) + 1
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_byte_values[block] * _power(BASE, len(block)), out=sums[1:])
    values = (sums[ends] - sums[starts]) * _power(INVERSE, len(block))[starts]
    return mixed(values + (ends - starts).astype(np.uint64)), starts
