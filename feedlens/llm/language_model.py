"""Likelihood of documents under a recurrent language model.

Words are counted over all training documents. The most frequent ones have a
number of their own in a recurrent network; for any other word the network
gives the probability that a rare word comes, and the counts give which one.
So the model covers every word, and its counts grow with the corpus.

Counts of frequent words are held by every task. Those of all other words
stay distributed and meet the documents' rare words in a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm import recurrent
from feedlens.llm.columns import append_columns, drawn, named
from feedlens.llm.storage import saved
from feedlens.llm.words import slices, split_words
from feedlens.session import ship_package

# Words whose counts every task holds, at most.
HELD_WORDS = 500_000
_END_CODE = 0
# The network's weights are averaged in this many pieces.
_PIECES = 64


class Model(NamedTuple):
    """Word counts and the network."""

    counts: DataFrame  # code, n
    tokens: int
    distinct: int
    held: np.ndarray  # codes of frequent words, sorted
    held_counts: np.ndarray
    least: int  # every word counted this often is held
    numbers: np.ndarray  # word number in the network, by position in ``held``
    rare_tokens: int
    rare_distinct: int
    network: recurrent.Network


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``code`` and count ``n`` of every word, and of the end that each text has."""
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [split_words(part).code for part in slices(batch.column(0))]
            code, n = np.unique(np.concatenate([*codes, np.full(batch.num_rows, _END_CODE, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"code": code.view(np.int64), "n": n})

    return docs.select(named(text)).mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _numbers(code: np.ndarray, held: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each code among the held ones (-1: none) and its word number."""
    if not len(held):
        return np.full(len(code), -1), np.full(len(code), recurrent.RARE)
    place = np.minimum(np.searchsorted(held, code), len(held) - 1)
    place = np.where(held[place] == code, place, -1)
    return place, np.where(place < 0, recurrent.RARE, numbers[place])


def _stream(texts: pa.Array, held: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Word numbers of all texts one after the other, each with its end."""
    stream = [np.zeros(0, np.int64)]
    for part in slices(texts):
        found = split_words(part)
        ends_at = np.searchsorted(found.row, np.arange(1, len(part.offsets)))
        stream.append(np.insert(_numbers(found.code, held, numbers)[1], ends_at, recurrent.END))
    return np.concatenate(stream)


def _train_on_all(docs: DataFrame, text: str, start: recurrent.Network, held: np.ndarray,
                  numbers: np.ndarray) -> recurrent.Network:
    """Train with every text: each task goes on from ``start`` with its own, and the weights are averaged by words."""
    shared = docs.sparkSession.sparkContext.broadcast((start, held, numbers))

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, held, numbers = shared.value
        network, tokens = recurrent.train_on(start, (_stream(batch.column(0), held, numbers) for batch in batches))
        if tokens:
            weights = np.concatenate([w.ravel() for w in network])
            pieces = np.array_split(weights.astype(np.float64) * tokens, _PIECES)
            yield pa.RecordBatch.from_pydict({"piece": np.arange(_PIECES), "tokens": np.full(_PIECES, tokens),
                                              "weights": pa.array(list(pieces), pa.list_(pa.float64()))})

    def add(group: pa.Table) -> pa.Table:
        total = np.sum([w.values.to_numpy() for w in group["weights"]], axis=0) / group["tokens"].to_numpy().sum()
        return pa.table({"piece": group["piece"][:1], "weights": pa.array([total], pa.list_(pa.float64()))})

    fitted = docs.select(named(text)).mapInArrow(fit, "piece long, tokens long, weights array<double>")
    pieces = fitted.groupBy("piece").applyInArrow(add, "piece long, weights array<double>").toArrow().sort_by("piece")
    if not len(pieces):
        return start
    weights = np.concatenate([w.values.to_numpy() for w in pieces["weights"]]).astype(np.float32)
    cuts = np.cumsum([w.size for w in start])[:-1]
    return recurrent.Network(*(part.reshape(w.shape) for part, w in zip(np.split(weights, cuts), start)))


def train(docs: DataFrame, text: str = "text", sample_tokens: int = 1_000_000) -> Model:
    """Count all words, and train the network with all texts.

    Training starts on a sample of texts with about ``sample_tokens`` words and
    goes on with every text, on the tasks that read them. The sample follows from the texts' hashes. It has each text once and no
    null ones, so copies neither fill the driver nor crowd out other texts. All
    counts, and the probabilities of rare words with them, are those of the
    whole corpus.
    """
    counts = saved(count_words(docs, text), "word-counts")
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    tokens, distinct = sum(r["n"] for r in sizes), sum(r["words"] for r in sizes)
    least, words = 1 << 62, 0
    for row in sorted(sizes, key=lambda r: -r["size"]):
        words += row["words"]
        if words > HELD_WORDS:
            break
        least = 1 << row["size"]
    table = counts.where((F.col("n") >= least) & (F.col("code") != _END_CODE)).toArrow()
    held, held_counts = table["code"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(held)
    held, held_counts = held[order], held_counts[order]
    own = recurrent.CLASSES * recurrent.MEMBERS - 2
    top = np.lexsort((held, -held_counts))[:own]
    numbers = np.full(len(held), recurrent.RARE)
    numbers[top] = np.arange(len(top)) + 2
    ends = counts.where(F.col("code") == _END_CODE).agg(F.sum("n")).first()[0] or 0
    rare = tokens - ends - int(held_counts[top].sum())
    texts = docs.select(named(text).alias("text")).where(F.col("text").isNotNull())
    # Copies count in ``tokens``, but not in the sample.
    lengths = (texts.groupBy(F.xxhash64("text").alias("hash")).agg(F.count("*").alias("n"), F.max(F.length("text") + 1).alias("length"))
               .agg(F.sum("length"), F.sum(F.col("length") * F.col("n"))).first())
    distinct_tokens = tokens * (lengths[0] or 0) / (lengths[1] or 1)
    share = min(1.0, sample_tokens / max(distinct_tokens, 1))
    sample = texts.where(drawn(F.xxhash64("text"), share)).distinct().toArrow()
    pieces = _stream(pa.array(sorted(sample["text"].to_pylist()), pa.string()), held, numbers)
    # Texts sorted by content would put copies next to each other.
    texts = np.split(pieces, np.flatnonzero(pieces == recurrent.END)[:-1] + 1)
    mixed = np.concatenate([texts[i] for i in np.random.default_rng(5).permutation(len(texts))])
    start = recurrent.train(mixed, np.concatenate(([ends, rare], held_counts[top])))
    network = _train_on_all(docs, text, start, held, numbers)
    return Model(counts, tokens, distinct, held, held_counts, least, numbers, rare,
                 max(0, distinct - len(top) - 1), network)


_PARTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                       T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
                       T.StructField("other_words", T.ArrayType(T.LongType()))])


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every document.

    Tokens are the words and the end of the text, so a null or empty text has
    one. ``n_known`` counts those that the training documents have.
    ``base_score`` is the log10 probability by word counts alone with one added
    to each, ``score`` that of the network. Every row is scored by itself, also
    where rows or keys repeat or are null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(counts=None))
    base_total = model.tokens + model.distinct + 1
    rare_total = model.rare_tokens + model.rare_distinct + 1

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        numbers, bounds, others = [], [0], []
        n_known, base, rare_score = [], [], []
        for part in slices(texts):
            words = split_words(part)
            place, number = _numbers(words.code, known.held, known.numbers)
            rows = len(part.offsets) - 1
            found = place >= 0
            count = known.held_counts[place[found]] + 1.0
            n_known.append(np.bincount(words.row[found], minlength=rows))
            base.append(np.bincount(words.row[found], np.log10(count / base_total), rows))
            rare = number[found] == recurrent.RARE
            rare_score.append(np.bincount(words.row[found][rare], np.log10(count[rare] / rare_total), rows))
            at = np.searchsorted(words.row, np.arange(1, rows + 1))
            bounds += (at + bounds[-1]).tolist()
            numbers.append(number.astype(np.int16))
            others += np.split(words.code[~found].view(np.int64), np.searchsorted(words.row[~found], np.arange(1, rows)))
        if not numbers:
            return [pa.array([], f.type) for f in pa.schema([("a", pa.int64()), ("b", pa.int64()), ("c", pa.float64()),
                                                             ("d", pa.float64()), ("e", pa.list_(pa.int64()))])]
        bounds = np.array(bounds)
        likelihood = recurrent.score_texts(known.network, np.concatenate(numbers), bounds) / np.log(10)
        return [pa.array(np.diff(bounds) + 1), pa.array(np.concatenate(n_known)), pa.array(np.concatenate(base)),
                pa.array(likelihood + np.concatenate(rare_score)), pa.array(others, pa.list_(pa.int64()))]

    # Rare words find back to their row by its number, which stays the same once it is written.
    rows = docs.select(named(key), named(text), F.monotonically_increasing_id().alias("row number"))
    scored = saved(append_columns(rows, [text], _PARTS, compute, [key, "row number"]), "scores")
    other = scored.select("row number", F.explode("other_words").alias("code"))
    rest = model.counts.where((F.col("n") < model.least) & (F.col("code") != _END_CODE))
    log = lambda total: F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total))))
    looked_up = (other.groupBy("row number", "code").agg(F.count("*").alias("times")).join(rest, "code", "left")
                 .groupBy("row number")
                 .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                      log(base_total).alias("more_base"), log(rare_total).alias("more_score")))
    ends = model.counts.where(F.col("code") == _END_CODE).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    end_score = float(np.log10((ends + 1) / base_total))
    known = F.col("n_known") + F.coalesce("more_known", F.lit(0)) + F.lit(int(ends > 0))
    return scored.join(looked_up, "row number", "left").select(
        named(key), "n_tokens", known.cast("long").alias("n_known"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0)) + F.lit(end_score)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
