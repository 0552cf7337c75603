"""Benchmark passages in documents: a prefix-filtered join of item windows.

A window is a run of consecutive words of a benchmark item. It can only occur
in a document that has all of its shingles, so it is enough to look for one of
them. Shingles are ordered by how often the documents use them, and each
window is looked up by its rarest. Where that shingle occurs, its position
fixes where the window would lie; the window must fit into the document and
all of its words must agree there.

The benchmark is a set of queries that every task holds. It is taken in blocks
of a fixed number of words, with one pass over the documents for each block.
What a pass finds is written before the next one starts, so that neither the
driver nor a task holds more than one block's windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.columns import append_columns, named
from feedlens.llm.storage import saved
from feedlens.llm.words import ALPHANUMERIC, Words, row_bounds, shingles, slices, split_words
from feedlens.session import ship_package

SHINGLE = 3
BLOCK_WORDS = 2_000_000
_FILTER_BITS = 20


class Windows(NamedTuple):
    """Distinct windows of one block of items and the items they come from."""

    words: np.ndarray  # word codes of the block, items one after another
    start: np.ndarray  # first word of each window in ``words``
    length: np.ndarray
    item_start: np.ndarray  # range of each window in ``items``, and the end
    items: np.ndarray  # positions in ``names``
    names: list[str | None]


class Keys(NamedTuple):
    """Shingles to look up, sorted, with the windows that each one stands for."""

    size: int  # words per shingle
    present: np.ndarray  # whether any key has these low bits
    codes: np.ndarray
    first: np.ndarray  # range of each key in ``window`` and ``offset``, and the end
    window: np.ndarray
    offset: np.ndarray  # where in its window the shingle starts


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list, list]]:
    """Items in blocks of about ``BLOCK_WORDS`` words; one item is never divided."""
    names, texts, size = [], [], 0
    for row in benchmark.select(named(item).cast("string"), named(text)).toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") // 4 + 1
        if size >= BLOCK_WORDS:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def item_windows(names: list[str | None], texts: list[str | None], window: int) -> Windows:
    """Every run of ``window`` words of the items, equal ones once; a shorter item is one window."""
    codes, starts, lengths, owners, total = [], [], [], [], 0
    for part in slices(pa.array(texts, pa.string())):
        words = split_words(part, ALPHANUMERIC)
        bounds = row_bounds(words, part)
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b > a:
                length = min(window, b - a)
                runs = np.arange(a, b - length + 1)
                starts.append(runs + total)
                lengths.append(np.full(len(runs), length))
                owners.append(np.full(len(runs), part.first + row))
        codes.append(words.code)
        total += len(words.code)
    if not starts:
        none = np.zeros(0, np.int64)
        return Windows(none.astype(np.uint64), none, none, np.zeros(1, np.int64), none, names)
    codes, starts, lengths, owners = map(np.concatenate, (codes, starts, lengths, owners))
    whole = np.zeros(len(starts), np.uint64)
    for length in np.unique(lengths):
        these = lengths == length
        whole[these] = shingles(codes, int(length))[starts[these]] + np.uint64(length)
    _, first, same = np.unique(whole, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([same, owners], 1), axis=0)
    return Windows(codes, starts[first], lengths[first],
                   np.searchsorted(pairs[:, 0], np.arange(len(first) + 1)), pairs[:, 1], names)


def _positions(code: np.ndarray, keys: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``code`` that hold one of the sorted ``keys``, and which one."""
    at = np.flatnonzero(present[code & np.uint64(len(present) - 1)])
    key = np.minimum(np.searchsorted(keys, code[at]), len(keys) - 1)
    hit = keys[key] == code[at]
    return at[hit], key[hit]


def _present(keys: np.ndarray) -> np.ndarray:
    marks = np.zeros(1 << _FILTER_BITS, bool)
    marks[keys & np.uint64(len(marks) - 1)] = True
    return marks


def _document_counts(docs: DataFrame, text: str, shared: Broadcast) -> dict[tuple[int, int], int]:
    """How often the documents use each shingle of the block; at most one row per shingle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = shared.value
        sums = {size: np.zeros(len(keys), np.int64) for size, (keys, _) in sizes.items()}
        for batch in batches:
            for part in slices(batch.column(0)):
                code = split_words(part, ALPHANUMERIC).code
                for size, (keys, present) in sizes.items():
                    if len(code) >= size:
                        _, key = _positions(shingles(code, size), keys, present)
                        sums[size] += np.bincount(key, minlength=len(keys))
        for size, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"size": pa.array(np.full(len(used), size, np.int32)),
                                              "key": pa.array(used), "n": pa.array(total[used])})

    found = docs.select(named(text)).mapInArrow(count, "size int, key long, n long")
    return {(r[0], r[1]): r[2] for r in found.groupBy("size", "key").agg(F.sum("n")).collect()}


def rarest_keys(docs: DataFrame, text: str, windows: Windows) -> list[Keys]:
    """For every window its rarest shingle in the documents, grouped by shingle size."""
    if not len(windows.start):
        return []
    spark = docs.sparkSession
    sizes = {int(s): np.flatnonzero(np.minimum(windows.length, SHINGLE) == s)
             for s in np.unique(np.minimum(windows.length, SHINGLE))}
    runs = {size: shingles(windows.words, size) for size in sizes}
    distinct = {}
    for size, these in sizes.items():
        inside = [runs[size][windows.start[these[windows.length[these] - size >= k]] + k]
                  for k in range(int(windows.length[these].max()) - size + 1)]
        distinct[size] = np.unique(np.concatenate(inside))
    shared = spark.sparkContext.broadcast({s: (k, _present(k)) for s, k in distinct.items()})
    counts = _document_counts(docs, text, shared)
    shared.destroy()
    found = []
    for size, these in sizes.items():
        uses = np.zeros(len(distinct[size]), np.int64)
        for (s, key), n in counts.items():
            if s == size:
                uses[key] = n
        best = np.full(len(these), np.iinfo(np.int64).max)
        offset = np.zeros(len(these), np.int64)
        for k in range(int(windows.length[these].max()) - size + 1):
            fits = np.flatnonzero(windows.length[these] - size >= k)
            n = uses[np.searchsorted(distinct[size], runs[size][windows.start[these[fits]] + k])]
            better = n < best[fits]
            best[fits[better]] = n[better]
            offset[fits[better]] = k
        # A window whose rarest shingle no document has cannot occur.
        seen = best > 0
        these, offset = these[seen], offset[seen]
        code = runs[size][windows.start[these] + offset]
        order = np.argsort(code, kind="stable")
        keys, first = np.unique(code[order], return_index=True)
        if len(keys):
            found.append(Keys(size, _present(keys), keys, np.append(first, len(order)), these[order], offset[order]))
    return found


def _occurrences(words: Words, keys: list[Keys], windows: Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First word and window of each occurrence in a slice of documents."""
    for group in keys:
        if len(words.code) < group.size:
            continue
        at, key = _positions(shingles(words.code, group.size), group.codes, group.present)
        many = group.first[key + 1] - group.first[key]
        entry = np.repeat(group.first[key] - np.cumsum(many) + many, many) + np.arange(many.sum())
        window, start = group.window[entry], np.repeat(at, many) - group.offset[entry]
        length = windows.length[window]
        fits = (start >= 0) & (start + length <= len(words.code))
        window, start, length = window[fits], start[fits], length[fits]
        fits = words.row[start] == words.row[start + length - 1]
        window, start, length = window[fits], start[fits], length[fits]
        for k in range(int(length.max(initial=0))):
            equal = (k >= length) | (words.code[start + np.minimum(k, length - 1)]
                                     == windows.words[windows.start[window] + np.minimum(k, length - 1)])
            window, start, length = window[equal], start[equal], length[equal]
        yield start, window


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hits`` and ``items`` to every document.

    ``hits`` lists the word ranges (start, end, start, end, ...) covered by
    windows of benchmark items, ``n_hit`` counts their words, and ``items``
    names the items. Words are runs of letters, digits and characters outside
    ASCII, compared with A-Z lower-cased. A null or empty text has no words;
    an item without words has no window, and one without an id counts in
    ``hits`` but has no name. Repeated documents get equal results. Columns of
    ``docs`` that have the name of an added one are replaced.
    """
    ship_package(docs.sparkSession)
    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                          T.StructField("hits", T.ArrayType(T.LongType())),
                          T.StructField("items", T.ArrayType(T.StringType()))])
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    result = docs
    blocks = _blocks(benchmark, item, item_text)
    block, number = next(blocks, ([], [])), 0
    while block:
        windows, following = item_windows(*block, window), next(blocks, None)
        shared = docs.sparkSession.sparkContext.broadcast((rarest_keys(docs, text, windows), windows))

        def compute(column: pa.Array, *earlier: pa.Array, shared: Broadcast = shared) -> list[pa.Array]:
            keys, windows = shared.value
            n_words, n_hit, hits, items = [], [], [], []
            for part in slices(column):
                words = split_words(part, ALPHANUMERIC)
                bounds = row_bounds(words, part)
                change = np.zeros(len(words.code) + 1, np.int64)
                named_items = [set() for _ in part.offsets[1:]]
                for start, found in _occurrences(words, keys, windows):
                    np.add.at(change, start, 1)
                    np.add.at(change, start + windows.length[found], -1)
                    for row, w in set(zip(words.row[start].tolist(), found.tolist())):
                        named_items[row].update(windows.items[windows.item_start[w]:windows.item_start[w + 1]].tolist())
                covered = np.cumsum(change)[:-1] > 0
                for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    inside = np.zeros(b - a + 2, bool)
                    inside[1:-1] = covered[a:b]
                    names_here = {windows.names[i] for i in named_items[row]}
                    if earlier:
                        ranges, known = (e[part.first + row].as_py() for e in earlier)
                        names_here.update(known)
                        for first, end in zip(ranges[::2], ranges[1::2]):
                            inside[first + 1:end + 1] = True
                    ranges = np.flatnonzero(inside[1:] != inside[:-1])
                    n_words.append(b - a)
                    n_hit.append(int(inside.sum()))
                    hits.append(ranges)
                    items.append(sorted(n for n in names_here if n is not None))
            return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                    pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]

        result = append_columns(result, [text] + (["hits", "items"] if number else []), added, compute,
                                list(dict.fromkeys([*keep, text])) if following else keep)
        if following:
            result = saved(result, "passages")
            shared.destroy()
        block, number = following, number + 1
    return result
