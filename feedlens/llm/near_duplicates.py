"""Near duplicates by min-max hashing, confirmed on whole shingle sets.

Each permutation of the shingles gives two signature values, the smallest and
the largest, so a signature needs half as many hashes as values. Documents that
agree in all values of one band are candidates. Candidates are brought together
group by group, large groups in blocks of bounded size, and every pair within a
group is compared on its full sets; only confirmed links join documents.

Documents with equal shingle sets are one document in all of this, so a text
that is copied a million times costs as much as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.columns import append_columns, named
from feedlens.llm.components import connected_components
from feedlens.llm.storage import saved
from feedlens.llm.words import mix, row_bounds, shingles, slices, split_words

PERMUTATIONS = 64
# Largest chance that a pair at the similarity asked for shares no band.
MISSED = 1e-4
# A block of a group has about this many shingles and documents at most.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 1_024
# Columns of the shingle matrix that are multiplied at once.
_COLUMNS = 4_096

_FACTORS = np.random.default_rng(64).integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_rows(similarity: float, values: int = 2 * PERMUTATIONS) -> int:
    """The most signature values per band that still miss at most ``MISSED`` of the pairs."""
    fits = [r for r in range(1, values + 1) if (1 - similarity**r) ** (values // r) <= MISSED]
    return max(fits, default=1)


def signatures(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest and largest value under each permutation, for the runs of codes at ``starts``."""
    short = (codes >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(starts), 2 * PERMUTATIONS), np.uint32)
    for k, factor in enumerate(_FACTORS):
        placed = short * factor
        found[:, 2 * k] = np.minimum.reduceat(placed, starts)
        found[:, 2 * k + 1] = np.maximum.reduceat(placed, starts)
    return found


def sketch(docs: DataFrame, text: str, words: int, similarity: float, keep: list[str]) -> DataFrame:
    """Add ``n_shingles``, two hashes of the whole shingle set, and one hash per band."""
    rows = band_rows(similarity)
    bands = 2 * PERMUTATIONS // rows
    added = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_a", T.LongType()),
                          T.StructField("set_b", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def compute(texts: pa.Array) -> list[pa.Array]:
        sizes, sums, lists = [], [], []
        for part in slices(texts):
            found = split_words(part)
            bounds = row_bounds(found, part)
            sets = [np.unique(shingles(found.code[a:b], words)) for a, b in zip(bounds[:-1], bounds[1:])]
            size = np.array([len(s) for s in sets])
            total = np.zeros((len(sets), 2), np.uint64)
            hashes = np.zeros((len(sets), bands), np.uint64)
            full = np.flatnonzero(size)
            if len(full):
                codes = np.concatenate(sets)
                starts = (np.cumsum(size) - size)[full]
                total[full, 0] = np.add.reduceat(mix(codes), starts)
                total[full, 1] = np.add.reduceat(mix(codes ^ np.uint64(0x5851F42D4C957F2D)), starts)
                values = signatures(codes, starts).astype(np.uint64)
                for band in range(bands):
                    code = np.full(len(full), band, np.uint64)
                    for k in range(band * rows, (band + 1) * rows):
                        code = mix(code + values[:, k])
                    hashes[full, band] = code
            sizes.append(size)
            sums.append(total.view(np.int64))
            lists += [h if s else h[:0] for h, s in zip(hashes.view(np.int64), size)]
        sums = np.concatenate(sums) if sums else np.zeros((0, 2), np.int64)
        return [pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(sums[:, 0]),
                pa.array(sums[:, 1]), pa.array(lists, pa.list_(pa.int64()))]

    return append_columns(docs, [text], added, compute, keep)


def linked_groups(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For every set the first one that it is linked to directly or through others."""
    size = np.array([len(s) for s in sets])
    code, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), size)
    # A shingle of a single set is in no intersection.
    shared = np.bincount(column, minlength=len(code)) > 1
    place = np.cumsum(shared) - 1
    inside = shared[column]
    row, column = row[inside], place[column[inside]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        holds, short = np.unique(row[a:b], return_inverse=True)
        matrix = np.zeros((len(holds), _COLUMNS), np.float32)
        matrix[short, column[a:b] - first] = 1
        common[np.ix_(holds, holds)] += matrix @ matrix.T
    linked = common * (1 + similarity) >= similarity * (size[:, None] + size) - 1e-6 * size.max()
    near, far = np.nonzero(linked)
    exact = common[near, far].astype(np.int64)
    percent = round(similarity * 10_000)
    true = exact * 10_000 >= percent * (size[near] + size[far] - exact)
    near, far = near[true], far[true]
    group = np.arange(len(sets))
    while True:
        best = group.copy()
        np.minimum.at(best, near, group[far])
        best = best[best]
        if np.array_equal(best, group):
            return group
        group = best


def _confirmed(candidates: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (``one``, ``other``) within candidate groups; columns key, text, component, n_shingles."""
    sizes = candidates.groupBy("component").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("members"))
    blocks = F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("members") / BLOCK_DOCUMENTS)).cast("int")
    placed = (candidates.join(sizes.select(F.col("component"), blocks.alias("blocks")).hint("merge"), "component")
              .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")))
    # Every two blocks of a group meet in one task.
    pairs = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = pairs.select("component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                         "key", "text")
    kind = dealt.schema["key"].dataType

    def compare(group: pa.Table) -> pa.Table:
        text = group["text"].combine_chunks()
        sets = []
        for part in slices(text):
            found = split_words(part)
            bounds = row_bounds(found, part)
            sets += [np.unique(shingles(found.code[a:b], words)) for a, b in zip(bounds[:-1], bounds[1:])]
        first = linked_groups(sets, similarity)
        other = np.flatnonzero(first != np.arange(len(first)))
        keys = group["key"].combine_chunks()
        return pa.table({"one": keys.take(pa.array(other)), "other": keys.take(pa.array(first[other]))})

    schema = T.StructType([T.StructField("one", kind), T.StructField("other", kind)])
    return dealt.groupBy("component", "low", "high").applyInArrow(compare, schema)


def group_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` for every document.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``similarity`` or more; ``component_id`` is the
    smallest key reachable over links. A text with fewer words is one shingle;
    one without words, or null, is linked with nothing. Among documents with
    equal sets a null key is never the smallest; rows with equal keys share
    their component. Pairs at the exact similarity are missed with a
    probability of at most ``MISSED``.
    """
    docs = docs.select(named(key).alias("key"), named(text).alias("text"))
    sketched = saved(sketch(docs, "text", words, similarity, ["key"]), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("key").alias("first"))
    members = saved(sketched.join(firsts, same, "left").select("key", "n_shingles", "first", F.when(
        F.col("key") == F.col("first"), F.col("bands")).alias("bands")), "members")
    banded = members.where("bands is not null").select("key", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("key").alias("hub"), F.max("key").alias("last"))
            .where("hub != last").select("band", "hub"))
    # The hubs of a document belong together: it is linked with the smallest alone, and that one with the
    # others, which is the same link for all documents that have these hubs.
    met = banded.join(hubs.hint("merge"), "band").groupBy("key").agg(F.collect_set("hub").alias("hubs"))
    links = met.select(F.array_min("hubs").alias("hub"), F.explode(F.array_append("hubs", F.col("key"))).alias("other"))
    near = connected_components(links, "hub", "other")
    candidates = (members.where("bands is not null").select("key", "n_shingles")
                  .join(near.hint("merge"), F.col("key") == F.col("node")).drop("node").join(docs.hint("merge"), "key"))
    links = _confirmed(candidates, words, similarity)
    joined = connected_components(links, "one", "other")
    result = members.join(joined.hint("merge"), F.col("first") == F.col("node"), "left")
    return result.select(F.col("key").alias(key), "n_shingles",
                         F.coalesce("component", "first", "key").alias("component_id"))
