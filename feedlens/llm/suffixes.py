"""Suffix arrays by two-stage sorting, up to a limited depth."""

from __future__ import annotations

import numpy as np

# Symbols are 0 (end of a text) to 256, so seven of them fit into 64 bits.
PACKED = 7
_BITS = 9


def pack(symbols: np.ndarray) -> np.ndarray:
    """At every position, the next ``PACKED`` symbols as one number that sorts like them."""
    padded = np.concatenate((symbols, np.zeros(PACKED, symbols.dtype))).astype(np.uint64)
    total = np.zeros(len(symbols), np.uint64)
    for k in range(PACKED):
        total = (total << np.uint64(_BITS)) | padded[k:k + len(symbols)]
    return total


def _sorted_directly(places: np.ndarray, packed: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` symbols; only tied ones are looked at further."""
    def key(these: np.ndarray, at: int) -> np.ndarray:
        inside = these + at < len(packed)
        return np.where(inside, packed[np.minimum(these + at, len(packed) - 1)], 0)

    places = places[np.argsort(key(places, 0), kind="stable")]
    value = key(places, 0)
    group = np.cumsum(np.concatenate(([True], value[1:] != value[:-1]))) if len(places) else value
    open_places = np.arange(len(places))
    for at in range(PACKED, depth, PACKED):
        first = np.concatenate(([True], group[1:] != group[:-1])) if len(group) else np.zeros(0, bool)
        alone = first & np.concatenate((first[1:], [True])) if len(group) else first
        open_places, group = open_places[~alone], group[~alone]
        if not len(group):
            break
        these = places[open_places]
        value = key(these, at)
        order = np.lexsort((value, group))
        places[open_places] = these[order]
        value, group = value[order], group[order]
        group = np.cumsum(np.concatenate(([True], (group[1:] != group[:-1]) | (value[1:] != value[:-1]))))
    return places


def suffix_order(symbols: np.ndarray, packed: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in order of their first ``depth`` symbols.

    Only suffixes that are smaller than their successor are sorted. The others
    follow from one scan over the buckets of first symbols: whatever suffix
    comes next in order, the one before it in the text is next in its bucket.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    # A run of equal symbols is as small or large as what comes after it.
    after = np.append(symbols[1:], 0)
    differs = np.where(symbols != after, np.arange(n), n)
    decided = np.minimum.accumulate(differs[::-1])[::-1]
    decided = np.minimum(decided, n - 1)
    smaller = symbols[decided] < after[decided]
    direct = _sorted_directly(np.flatnonzero(smaller), packed, depth)
    starts = np.searchsorted(symbols[direct], np.arange(int(symbols.max()) + 2))
    waiting: list[list[np.ndarray]] = [[] for _ in range(int(symbols.max()) + 1)]
    if not smaller[-1]:
        waiting[symbols[-1]].append(np.array([n - 1]))
    found = []
    for symbol, induced in enumerate(waiting):
        wave = np.concatenate(induced) if induced else np.zeros(0, np.int64)
        rest = direct[starts[symbol]:starts[symbol + 1]]
        while len(wave) or rest is not None:
            if not len(wave):
                wave, rest = rest, None
            found.append(wave)
            before = wave[wave > 0] - 1
            before = before[~smaller[before]]
            bucket = symbols[before]
            same = bucket == symbol
            others, bucket = before[~same], bucket[~same]
            order = np.argsort(bucket, kind="stable")
            others, bucket = others[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            if len(others):
                for piece, start in zip(np.split(others, cuts), np.concatenate(([0], cuts))):
                    waiting[bucket[start]].append(piece)
            wave = before[same]
    return np.concatenate(found)


def common_prefixes(order: np.ndarray, symbols: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` and the one before, up to ``limit``."""
    length = np.zeros(len(order), np.int64)
    open_pairs = np.arange(1, len(order))
    padded = np.concatenate((symbols, np.zeros(limit, symbols.dtype)))
    for at in range(limit):
        equal = padded[order[open_pairs] + at] == padded[order[open_pairs - 1] + at]
        open_pairs = open_pairs[equal]
        length[open_pairs] += 1
    return length
