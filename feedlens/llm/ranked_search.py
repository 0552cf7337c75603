"""The best documents for each of many queries, by weighted common terms.

Documents are reduced to the terms that the queries use, rarest first. These
vectors share paths in a trie, whose nodes know how often each term occurs at
most, and how short the text is at least, in any document below. That bounds
the score of the whole subtree, so a query descends into the best subtree first
and leaves out all that cannot reach its best documents so far. The result is
exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.columns import named
from feedlens.llm.storage import saved
from feedlens.llm.words import ALPHANUMERIC, row_bounds, slices, split_words
from feedlens.session import ship_package

# Queries are taken in blocks of about so many words; each block reads the documents once.
BLOCK_WORDS = 500_000
# Nodes of the trie stand for the documents that share so many leading terms.
DEPTHS = (1, 3)
# A trie holds documents with so many terms in all.
TRIE_TERMS = 2_000_000
_NO_KEY = np.iinfo(np.int64).max


class Level(NamedTuple):
    """Nodes of one depth: their terms with the most uses of each, the least length, and their first child."""

    first: np.ndarray
    term: np.ndarray
    uses: np.ndarray
    length: np.ndarray
    child: np.ndarray


class Query(NamedTuple):
    """Terms of a query and their weights, repeats added up."""

    term: np.ndarray
    weight: np.ndarray


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions from each start on."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def build_trie(first: np.ndarray, term: np.ndarray, uses: np.ndarray, length: np.ndarray) -> tuple[list[Level], np.ndarray]:
    """Levels from the top down to single documents, and the order in which these are filed.

    ``first`` is where the terms of each document begin; terms are numbered from the rarest on.
    """
    size = np.diff(first)
    order = np.lexsort((term, np.repeat(np.arange(len(size)), size)))
    term, uses = term[order], uses[order]
    leading = np.stack([np.where(size > d, np.append(term, 0)[np.minimum(first[:-1] + d, len(term))], -1)
                        for d in range(max(DEPTHS))])
    filed = np.lexsort(leading[::-1])
    at = _ranges(first[:-1][filed], size[filed])
    levels = [Level(np.concatenate(([0], np.cumsum(size[filed]))), term[at], uses[at], length[filed], np.zeros(0, np.int64))]
    changes = np.diff(leading[:, filed], axis=1) != 0
    begins = np.arange(len(filed))  # the first document of every node on the level below
    for depth in reversed(DEPTHS):
        below = levels[0]
        fresh = np.concatenate(([True], changes[:depth].any(0)))[begins]
        child = np.flatnonzero(fresh)
        owner = np.repeat(np.cumsum(fresh) - 1, np.diff(below.first))
        order = np.lexsort((below.term, owner))
        owner, its = owner[order], below.term[order]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(its) != 0)))[:len(its)])
        most = np.maximum.reduceat(below.uses[order], new) if len(new) else its
        levels.insert(0, Level(np.searchsorted(owner[new], np.arange(len(child) + 1)), its[new], most,
                               np.minimum.reduceat(below.length, child), np.append(child, len(fresh))))
        begins = begins[child]
    return levels, filed


def scores(level: Level, nodes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Score of each node, which no document below exceeds; ``weight`` is 0 for terms that the query lacks."""
    size = level.first[nodes + 1] - level.first[nodes]
    at = _ranges(level.first[nodes], size) if len(nodes) < len(level.length) else np.arange(len(level.term))
    own = weight[level.term[at]]
    hit = np.flatnonzero(own)
    owner, uses = np.repeat(np.arange(len(nodes)), size)[hit], level.uses[at[hit]]
    total = np.zeros(len(nodes), np.int64)
    np.add.at(total, owner, own[hit] * (1_000_000_000 * uses // (1000 * uses + 12 * level.length[nodes[owner]])))
    return total


def search(levels: list[Level], keys: np.ndarray, weight: np.ndarray, best: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` best (score, key) of ``best`` and the trie's documents, by branch and bound."""

    def visit(depth: int, nodes: np.ndarray, best: np.ndarray) -> np.ndarray:
        bound = scores(levels[depth], nodes, weight)
        enough = lambda: max(1, best[0, -1] if best.shape[1] == top else 0)
        if depth == len(levels) - 1:
            good = np.flatnonzero(bound >= enough())
            best = np.concatenate([best, np.stack([bound[good], keys[nodes[good]]])], 1)
            return best[:, np.lexsort((best[1], -best[0]))[:top]]
        order, done, portion = np.argsort(-bound, kind="stable"), 0, 8
        while done < len(order) and bound[order[done]] >= enough():
            part = order[done:done + portion]
            part = nodes[part[bound[part] >= enough()]]
            child = levels[depth].child
            best = visit(depth + 1, _ranges(child[part], child[part + 1] - child[part]), best)
            done, portion = done + portion, portion * 4
        return best

    return visit(0, np.arange(len(levels[0].length)), best)


def _query_blocks(queries: DataFrame, query: str, text: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids of queries and their words, in blocks."""
    ids, words, size = [], [], 0
    for row in queries.select(named(query), named(text)).toLocalIterator():
        parts = [split_words(part, ALPHANUMERIC).code for part in slices(pa.array([row[1]], pa.string()))]
        ids.append(row[0])
        words.append(parts[0])
        size += len(parts[0])
        if size >= BLOCK_WORDS:
            yield ids, words
            ids, words, size = [], [], 0
    if ids:
        yield ids, words


def restrict(docs: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """Number of terms ``n`` of every document, and which terms of the vocabulary it uses how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch.column(1)):
                words = split_words(part, ALPHANUMERIC)
                rows = len(part.offsets) - 1
                place = np.minimum(np.searchsorted(known, words.code), len(known) - 1)
                hit = known[place] == words.code
                pair, uses = np.unique(words.row[hit] * len(known) + place[hit], return_counts=True)
                first = np.searchsorted(pair, np.arange(rows + 1) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column(0).slice(part.first, rows), "n": np.diff(row_bounds(words, part)),
                    "terms": pa.ListArray.from_arrays(first, (pair % len(known)).astype(np.int32)),
                    "uses": pa.ListArray.from_arrays(first, uses.astype(np.int32))})

    return docs.select(named(key).cast("long"), named(text)).mapInArrow(run, "key long, n long, terms array<int>, uses array<int>")


def _document_frequency(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents use each term of the vocabulary."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": used, "n": total[used]})

    found = vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(terms, np.int64)
    frequency[found["term"].to_numpy()] = found["n"].to_numpy()
    return frequency


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of a batch in runs whose terms fit in one trie."""
    ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
    row = 0
    while row < len(ends):
        stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + TRIE_TERMS, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def _best_documents(vectors: DataFrame, queries: list[Query], rarity: np.ndarray, count: int, words: int, top: int) -> DataFrame:
    """The best documents of every task, per query."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, rarity))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rarity = shared.value
        best = [np.zeros((2, 0), np.int64) for _ in queries]
        weight = np.zeros(len(rarity), np.int64)
        for part in (p for batch in batches for p in _portions(batch)):
            terms, uses = part.column("terms"), part.column("uses")
            length = 75 + 25 * part.column("n").to_numpy() * count // words
            levels, filed = build_trie(np.concatenate(([0], np.cumsum(terms.value_lengths().to_numpy()))),
                                       rarity[terms.flatten().to_numpy()], uses.flatten().to_numpy().astype(np.int64), length)
            keys = part.column("key").fill_null(_NO_KEY).to_numpy()[filed]
            for number, query in enumerate(queries):
                weight[query.term] = query.weight
                best[number] = search(levels, keys, weight, best[number], top)
                weight[query.term] = 0
        number = np.repeat(np.arange(len(best)), [b.shape[1] for b in best])
        score, key = np.concatenate(best, 1) if best else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_pydict({"query": number, "score": score, "key": pa.array(key, mask=key == _NO_KEY)})

    return vectors.where("size(terms) > 0").mapInArrow(run, "query long, score long, key long")


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query: str = "item_id",
                   query_text: str = "text", top: int = 20) -> DataFrame:
    """The ``top`` documents for each query: ``query``, ``rank`` (from 1), ``key`` and ``score``.

    Terms are runs of letters, digits and characters outside ASCII, compared with A-Z lower-cased. A term counts
    more the fewer documents have it, and a document less the longer it is (BM25 with k1 = 1.2 and b = 0.25, in whole
    numbers). Only scores above 0 are listed, equal ones by ascending key, null keys last.

    Null and empty texts have no terms: such documents are never found and don't count as documents, such queries find
    nothing. Rows of ``docs`` with equal keys and rows of ``queries`` with equal ids count separately.
    """
    ship_package(docs.sparkSession)
    spark, found = docs.sparkSession, []
    id_type, key_type = queries.schema[query].dataType, docs.schema[key].dataType
    for ids, words in _query_blocks(queries, query, query_text):
        vocabulary = np.unique(np.concatenate(words))
        if not len(vocabulary):
            continue
        vectors = saved(restrict(docs, key, text, vocabulary), "term-vectors")
        count, total = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        frequency = _document_frequency(vectors, len(vocabulary))
        weight = np.array([int(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in frequency.tolist()])
        rarity = np.empty(len(vocabulary), np.int64)
        rarity[np.argsort(frequency, kind="stable")] = np.arange(len(vocabulary))
        asked = []
        for own in words:
            term, repeats = np.unique(np.searchsorted(vocabulary, own), return_counts=True)
            asked.append(Query(rarity[term], weight[term] * repeats))
        best = _best_documents(vectors, asked, rarity, count, max(total, 1), top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
        names = spark.createDataFrame(list(enumerate(ids)), T.StructType([T.StructField("query", T.LongType()),
                                                                         T.StructField("id", id_type)]))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found.append(saved(ranked.join(F.broadcast(names), "query").select(
            F.col("id").alias(query), "rank", F.col("key").cast(key_type).alias(key), "score"), "ranked"))
    result = T.StructType([T.StructField(query, id_type), T.StructField("rank", T.IntegerType()),
                           T.StructField(key, key_type), T.StructField("score", T.LongType())])
    if not found:
        return spark.createDataFrame([], result)
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole
