"""Whole Arrow text columns as flat byte arrays, for numpy work on many documents at once.

Every character class used here consists of ASCII characters or of everything beyond
ASCII, so UTF-8 bytes can be classified one by one without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18


def byte_class(test: Callable[[int], bool]) -> np.ndarray:
    """A lookup table over the 256 byte values."""
    return np.array([test(b) for b in range(256)])


# Words between white space, and runs of letters, digits and everything beyond ASCII.
SPACED_WORD = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
ALPHANUMERIC_WORD = byte_class(lambda b: b > 0x7F or chr(b).isalnum())

_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_LETTER_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets) of runs of whole texts.

    A run holds about max_bytes, or a single longer text.  A null text has no bytes.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word starts, word ends, first word of each row and their total); no word spans two rows."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class WordHasher:
    """64-bit hashes of words with A-Z lower-cased, from running sums over the bytes."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._powers) < len(data) + 1:
            size = max(len(data) + 1, SLICE_BYTES + 1)
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTER_CODES[data] * self._powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self._inverses[starts])
