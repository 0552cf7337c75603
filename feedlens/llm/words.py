"""Words of whole Arrow text columns as numpy arrays.

A text column is cut into slices of about a megabyte. Within a slice, word
boundaries and 64-bit word hashes come from a few array operations over its
bytes, so no Python runs per word. Both word definitions treat every byte
above 0x7F as part of a word, which makes them exact on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
# Words are runs of anything but space and the control characters 0x09-0x0D.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Words are runs of letters, digits and everything outside ASCII.
ALPHANUMERIC = np.array([b > 0x7F or chr(b).isalnum() for b in _BYTES])

_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Words of one slice: owning row, byte range within the slice, lower-case hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


class Slice(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column and their bytes."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole rows of about ``size`` bytes; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Slice(row, offsets[row:stop + 1] - offsets[row], data[offsets[row]:offsets[stop]])
        row = stop


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that every input bit affects all output bits."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(29)
    codes *= np.uint64(0xA0761D6478BD642F)
    return codes ^ (codes >> np.uint64(32))


_powers = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES), base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:count]


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """64-bit hash of each run of bytes from ``start`` to before ``end``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(data))[start])


def split_words(part: Slice, inside: np.ndarray = SPACED) -> Words:
    """Words of a slice by the given byte class; words never cross rows."""
    data, offsets = part.data, part.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    is_word = np.zeros(len(data) + 1, bool)
    np.take(inside, data, out=is_word[:-1])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(is_word[:-1] & (np.concatenate(([True], ~is_word[:-2])) | first[:-1]))
    ends = np.flatnonzero(is_word[:-1] & (~is_word[1:] | first[1:])) + 1
    codes = hash_runs(data, starts, ends, _VALUES[_LOWER])
    return Words(np.searchsorted(offsets, starts, "right") - 1, starts, ends, codes)


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words; all words as one run if there are fewer."""
    if not len(codes):
        return codes
    size = min(size, len(codes))
    total = codes[:len(codes) - size + 1].copy()
    for k in range(1, size):
        total = total * np.uint64(0x9FB21C651E98DF25) + codes[k:len(codes) - size + 1 + k]
    return mix(total)


def row_bounds(words: Words, part: Slice) -> np.ndarray:
    """Position of each row's first word in ``words``, and the total at the end."""
    return np.searchsorted(words.row, np.arange(len(part.offsets)))
