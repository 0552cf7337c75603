"""Bytes that repeat an earlier string anywhere in the corpus.

A string of ``length`` bytes is repeated if the same bytes start earlier, in a
document with a lower key or before in the same one. To bring equal strings
together, each is filed under the smallest hash of its ``_GRAM``-byte parts,
which depends on nothing but the string. Successive strings with the same
smallest hash travel as one stretch of text.

Most repeated stretches are equal as a whole: all but the first are repeated.
They are told by their hashes, already within a task where possible, so a
passage that a third of all documents share is no burden. Only different
stretches under one hash, at the borders of a copied passage, are looked at
byte by byte: their suffixes are sorted, and suffixes that are neighbours with
a common prefix of ``length`` bytes are equal strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.columns import append_columns, named
from feedlens.llm.storage import saved
from feedlens.llm.suffixes import common_prefixes, pack, suffix_order
from feedlens.llm.words import hash_runs, mix, slices
from feedlens.session import ship_package

_GRAM = 32
# A stretch holds at most so many strings; periodic text would make endless ones.
_MOST_STARTS = 256


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` successive values."""
    done, best = 1, values
    while 2 * done <= width:
        best = np.minimum(best[:-done], best[done:])
        done *= 2
    rest = width - done
    return np.minimum(best[:-rest], best[rest:]) if rest else best


def stretches(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, start, end, filing hash and content hash of every stretch, and whether it may repeat itself."""
    gram = min(_GRAM, length)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    at = np.arange(len(data) - gram + 1)
    parts, width = hash_runs(data, at, at + gram), length - gram + 1
    filed = _smallest(parts, width)
    row = np.searchsorted(offsets, np.arange(len(filed)), "right") - 1
    whole = np.arange(len(filed)) + length <= offsets[row + 1]
    fresh = np.ones(len(filed), bool)
    fresh[1:] = (filed[1:] != filed[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(fresh)
    run = np.cumsum(fresh) - 1
    fresh |= (np.arange(len(filed)) - begin[run]) % _MOST_STARTS == 0
    fresh &= whole
    start = np.flatnonzero(fresh)
    # A stretch ends before the next one, or with the last whole string of its row.
    last = np.minimum(np.append(start[1:], len(filed)), offsets[row[start] + 1] - length + 1)
    end = last + length - 1
    # A string can only occur twice in a stretch if its smallest part does. Two such parts have no
    # other string's smallest part between them.
    around = np.concatenate((np.zeros(width - 1, np.uint64), filed, np.zeros(width - 1, np.uint64)))
    marks = np.flatnonzero(~_smallest(~around, width) == parts)
    twice = np.flatnonzero(parts[marks[1:]] == parts[marks[:-1]])
    one, two = np.append(marks[twice], len(data)), np.append(marks[twice + 1], len(data))
    periodic = two[np.searchsorted(one, start)] + gram <= end
    content = hash_runs(data, start, end) + (end - start).astype(np.uint64)
    return row[start], start, end, filed[start], content, periodic


def _first_of(group: np.ndarray, key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group, key and start, and whether each in that order is the first of its group.

    A repeated row has the same places again. They are no earlier strings, so each place is there once.
    """
    order = np.lexsort((start, key, group))
    first = np.ones(len(order), bool)
    first[1:] = group[order][1:] != group[order][:-1]
    fresh = first | np.append(True, (np.diff(key[order]) != 0) | (np.diff(start[order]) != 0))[:len(order)]
    return order[fresh], first[fresh]


def _whole_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no value of ``column`` is divided."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        values = table[column].to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def _file_stretches(rows: DataFrame, length: int) -> DataFrame:
    """Stretches by filing hash; those known to be repeated have no content hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            parts = []
            for part in slices(batch.column(1)):
                row, start, end, filed, content, periodic = stretches(part.offsets, part.data, length)
                parts.append((keys[part.first + row], start - part.offsets[row], end - start, filed, content, periodic))
            if not parts:
                continue
            key, start, size, filed, content, periodic = map(np.concatenate, zip(*parts))
            order, first = _first_of(content, key, start)
            key, start, size, filed, content, periodic = (
                x[order] for x in (key, start, size, filed, content, periodic))
            filed = np.where(first, filed, mix(key.astype(np.uint64)))
            for a in range(0, len(key), 500_000):
                b = slice(a, a + 500_000)
                yield pa.RecordBatch.from_pydict({
                    "filed": filed[b].view(np.int64), "content": pa.array(content[b].view(np.int64), mask=~first[b]),
                    "key": key[b], "start": start[b].astype(np.int32), "size": size[b].astype(np.int32),
                    "periodic": periodic[b]})

    return rows.mapInArrow(run, "filed long, content long, key long, start int, size int, periodic boolean")


def _repeated_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches, and with their filing hash those that must be compared by bytes."""
    for table in _whole_groups(batches, "filed"):
        known = table["content"].is_null().to_numpy()
        filed, key, start, size = (table[c].to_numpy() for c in ("filed", "key", "start", "size"))
        content = table["content"].fill_null(0).to_numpy()
        fresh = np.flatnonzero(~known)
        order, first = _first_of(content[fresh], key[fresh], start[fresh])
        order = fresh[order]
        again, firsts = order[~first], order[first]
        groups, which, members = np.unique(filed[firsts], return_inverse=True, return_counts=True)
        several = firsts[(members[which] > 1) | table["periodic"].to_numpy()[firsts]]
        known = np.flatnonzero(known)
        rows = np.concatenate((known, again, several))
        compare = np.arange(len(rows)) >= len(known) + len(again)
        yield pa.RecordBatch.from_pydict({"filed": pa.array(filed[rows], mask=~compare), "key": key[rows],
                                          "start": start[rows], "size": size[rows]})


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text, the starts of strings of ``length`` bytes that an earlier text or start has too."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    symbols = np.zeros(int(ends[-1]), np.uint16)
    begin = ends - [len(t) + 1 for t in texts]
    for text, first in zip(texts, begin):
        symbols[first:first + len(text)] = np.frombuffer(text, np.uint8).astype(np.uint16) + 1
    order = suffix_order(symbols, pack(symbols), length)
    order = order[order + length < ends[np.searchsorted(ends, order, "right")]]
    new = common_prefixes(order, symbols, length) < length
    group = np.cumsum(new) - 1
    lowest = np.minimum.reduceat(order, np.flatnonzero(new)) if len(order) else order
    again = np.sort(order[order != lowest[group]])
    return [again[a:b] - first for a, b, first in zip(np.searchsorted(again, begin), np.searchsorted(again, ends), begin)]


def _compare_bytes(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "filed"):
            table = table.sort_by([("key", "ascending"), ("start", "ascending"), ("text", "ascending")])
            place = np.stack([table["key"].to_numpy(), table["start"].to_numpy()])
            table = table.filter(pa.array(np.append(True, np.diff(place, axis=1).any(0))))
            found = repeated_starts(table["text"].to_pylist(), length)
            counts = [len(f) for f in found]
            starts = np.concatenate(found) + np.repeat(table["start"].to_numpy(), counts)
            key = np.repeat(table["key"].to_numpy(), counts)
            # Successive starts make one span.
            first = np.flatnonzero(np.concatenate(([True], (np.diff(starts) != 1) | (np.diff(key) != 0)))[:len(starts)])
            last = np.append(first[1:], len(starts))[:len(first)] - 1
            yield pa.RecordBatch.from_pydict({"key": key[first], "start": starts[first].astype(np.int32),
                                              "size": (starts[last] - starts[first] + length).astype(np.int32)})

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text",
                          keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes``, ``removed`` (start, end, ... of the removed runs) and ``kept`` (the bytes left).

    Texts count as UTF-8; a null text is empty. ``key`` is a whole number and
    orders the documents; rows without one are returned whole and nothing is
    compared with them. Rows with equal keys are one document: a repeated row
    loses what the single row would. Columns of
    ``docs`` that have the name of an added one are replaced.
    """
    ship_package(docs.sparkSession)
    added = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("removed", T.ArrayType(T.LongType())),
                          T.StructField("kept", T.BinaryType())])
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    rows = docs.where(named(key).isNotNull()).select(named(key).cast("long").alias("key"), named(text).alias("text"))
    filed = _file_stretches(rows, length).repartition("filed").sortWithinPartitions("filed")
    repeated = saved(filed.mapInArrow(_repeated_stretches, "filed long, key long, start int, size int"), "stretches")
    borders = rows.join(repeated.where("filed is not null"), "key").select(
        "filed", "key", "start", F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size")).alias("text"))
    compared = (borders.repartition("filed").sortWithinPartitions("filed")
                .mapInArrow(_compare_bytes(length), "key long, start int, size int"))
    spans = (repeated.where("filed is null").drop("filed").union(compared).groupBy(F.col("key").alias("its key"))
             .agg(F.collect_list("start").alias("repeat starts"), F.collect_list("size").alias("repeat sizes")))
    joined = docs.join(spans, named(key).cast("long") == F.col("its key"), "left").drop("its key")

    def compute(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> list[pa.Array]:
        total, removed, kept = [], [], []
        for part in slices(texts):
            for row, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:])):
                data = part.data[a:b]
                change = np.zeros(len(data) + 1, np.int32)
                first = starts[part.first + row].values
                if first is not None and len(first):
                    first = np.minimum(first.to_numpy(), len(data))
                    end = np.minimum(first + sizes[part.first + row].values.to_numpy(), len(data))
                    np.add.at(change, first, 1)
                    np.add.at(change, end, -1)
                gone = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
                total.append(len(data))
                removed.append(np.flatnonzero(gone[1:] != gone[:-1]))
                kept.append(data[~gone[1:-1]].tobytes())
        return [pa.array(total, pa.int64()), pa.array(removed, pa.list_(pa.int64())), pa.array(kept, pa.binary())]

    return append_columns(joined, [text, "repeat starts", "repeat sizes"], added, compute, keep)
