"""Toxicity by compression distance.

A zstandard dictionary makes text shorter that resembles the dictionary. One
is trained on ordinary text; the other also holds what toxic text says and
ordinary text does not. Every window of a document is compressed with both. A
window that only the second one shortens speaks like toxic text, and the
number of such windows, at several calibrated thresholds, gives the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.columns import append_columns, drawn, named
from feedlens.llm.storage import saved
from feedlens.llm.words import row_bounds, shingles, slices, split_words

# Words per window, and the most bytes of one; a longer window is cut in pieces.
WINDOW_WORDS = 8
WINDOW_BYTES = 128
# Bytes that the toxic dictionary must save in a window for it to count.
GAINS = np.array([2, 3, 4, 5, 6, 8])
# Words of ordinary text in the dictionaries.
ORDINARY_WORDS = 3000
# A toxic word occurs in this share of the toxic texts (five texts at least), and this many times as often as
# in ordinary ones.
LEAST_SHARE = 0.01
LEAST_RATIO = 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class Model(NamedTuple):
    """Two dictionaries and a logistic calibration of their difference."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def independent(texts: pa.Array) -> pa.Array:
    """Texts without near copies of earlier ones, whose words would count again and again.

    A near copy shares one of eight minimum hashes of three-word shingles.
    """
    factors = np.random.default_rng(8).integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    seen, kept = set(), []
    for part in slices(texts):
        words = split_words(part)
        bounds = row_bounds(words, part)
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b > a:
                codes = shingles(words.code[a:b], 3)
                sketch = {(k, int((codes * f).min())) for k, f in enumerate(factors)}
                if not sketch & seen:
                    kept.append(part.first + row)
                seen |= sketch
    return texts.take(pa.array(kept, pa.int64()))


def text_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code of every word, and in how many of the texts it occurs."""
    codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for part in slices(texts):
        words = split_words(part)
        bounds = row_bounds(words, part)
        once = [np.unique(words.code[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        more, n = np.unique(np.concatenate(once), return_counts=True)
        codes, place = np.unique(np.concatenate([codes, more]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(codes)).astype(np.int64)
    return codes, counts


def _spell(texts: pa.Array, codes: np.ndarray) -> list[bytes]:
    """The lower-case word behind each code, found in the texts."""
    known = {}
    for part in slices(texts):
        words = split_words(part)
        code, at = np.unique(words.code, return_index=True)
        wanted = np.isin(code, codes)
        for c, k in zip(code[wanted].tolist(), at[wanted].tolist()):
            known.setdefault(c, part.data[words.start[k]:words.end[k]].tobytes().translate(_LOWER))
    return [known[c] for c in codes.tolist()]


def train_dictionaries(toxic: pa.Array, ordinary: pa.Array) -> tuple[bytes, bytes]:
    """Content of the ordinary and of the toxic dictionary."""
    toxic, ordinary = independent(toxic), independent(ordinary)
    (marked, uses), (common, common_uses) = text_counts(toxic), text_counts(ordinary)
    other = np.zeros(len(marked))
    _, own, theirs = np.intersect1d(marked, common, assume_unique=True, return_indices=True)
    other[own] = common_uses[theirs]
    ratio = (len(ordinary) + 1) / (len(toxic) + 1)
    chosen = (uses >= max(5, LEAST_SHARE * len(toxic))) & (uses * ratio >= LEAST_RATIO * (other + 0.5))
    # Near the end of a dictionary distances are shorter, so frequent words go last.
    special = marked[chosen][np.lexsort((marked[chosen], uses[chosen]))]
    base = common[np.lexsort((common, common_uses))[-ORDINARY_WORDS:]]
    base = b" " + b" ".join(_spell(ordinary, base)) + b" "
    return base, b" " + b" ".join(_spell(toxic, special)) + base


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(compression_level=5, min_match=3, write_content_size=False,
                                                   write_checksum=False, write_dict_id=False)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


def measure(texts: pa.Array, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Per text and gain, how many windows reach it: their logarithm and their share."""
    plain, marked = _compressor(ordinary).compress, _compressor(toxic).compress
    found = []
    for part in slices(texts):
        words = split_words(part)
        bounds = row_bounds(words, part)
        place = np.arange(len(words.row)) - bounds[words.row]
        # Windows overlap by one word, so that every pair of neighbours is in one.
        first = np.flatnonzero(place % (WINDOW_WORDS - 1) == 0)
        last = np.minimum(first + WINDOW_WORDS, bounds[words.row[first] + 1]) - 1
        start, end = words.start[first], words.end[last]
        pieces = -(-(end - start) // WINDOW_BYTES)
        row = np.repeat(words.row[first], pieces)
        step = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(start, pieces) + step * WINDOW_BYTES
        end = np.minimum(start + WINDOW_BYTES, np.repeat(end, pieces))
        data = part.data.tobytes().translate(_LOWER)
        gain = np.fromiter((len(plain(data[a:b])) - len(marked(data[a:b]))
                            for a, b in zip(start.tolist(), end.tolist())), np.int64, len(start))
        rows = len(part.offsets) - 1
        count = np.stack([np.bincount(row, gain >= g, rows) for g in GAINS], 1)
        windows = np.maximum(np.bincount(row, minlength=rows), 1)
        found.append(np.hstack([np.log1p(count), count / windows[:, None]]))
    return np.vstack(found) if found else np.zeros((0, 2 * len(GAINS)))


def _logistic(model: Model, features: np.ndarray) -> np.ndarray:
    scaled = (features - model.mean) / model.spread
    return 1 / (1 + np.exp(-np.clip(scaled @ model.weights[:-1] + model.weights[-1], -30, 30)))


def calibrate(ordinary: bytes, toxic: bytes, features: np.ndarray, label: np.ndarray, weight: np.ndarray) -> Model:
    """Logistic regression of the labels on the gains, by Newton's method."""
    model = Model(ordinary, toxic, np.zeros(features.shape[1] + 1), features.mean(0), features.std(0) + 1e-6)
    scaled = np.column_stack([(features - model.mean) / model.spread, np.ones(len(features))])
    for _ in range(25):
        p = _logistic(model, features)
        slope = scaled.T @ (weight * (label - p)) - model.weights
        curve = (scaled * (weight * p * (1 - p))[:, None]).T @ scaled + np.eye(len(model.weights))
        model = model._replace(weights=model.weights + np.linalg.solve(curve, slope))
    return model


def _labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample_rows: int,
                     sample_chars: int) -> tuple[DataFrame, dict[int, int], dict[int, float]]:
    """A sample of distinct labelled texts, how many of each label there are, and the shares drawn.

    Texts are drawn by their hashes, so only those of the sample are moved.
    """
    hashed = docs.select(named(key).alias("key"), F.xxhash64(named(text)).alias("hash"), F.length(named(text)).alias("size"))
    marked = labels.select(named(key).alias("key"), named(label).cast("int").alias("label")).where("label in (0, 1)")
    known = saved(hashed.where("size is not null").join(marked, "key").groupBy("hash", "label")
                  .agg(F.min("key").alias("key"), F.max("size").alias("size")), "labelled-texts")
    sizes = {r["label"]: r for r in known.groupBy("label").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
    share = {k: min(1.0, sample_rows / r["n"], sample_chars / max(r["size"], 1)) for k, r in sizes.items()}
    chosen = known.where(drawn(F.col("hash"), F.when(F.col("label") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))))
    texts = docs.select(named(key).alias("key"), named(text).alias("text")).join(F.broadcast(chosen.drop("size")), "key")
    part = F.pmod(F.xxhash64("hash"), F.lit(3)).alias("part")
    texts = texts.where(F.xxhash64("text") == F.col("hash")).select("text", "label", part).distinct()
    return texts, {k: r["n"] for k, r in sizes.items()}, share


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_rows: int = 8_000, sample_chars: int = 30_000_000) -> Model:
    """Fit the model to a sample of the texts that ``labels`` marks by their ``key``.

    The sample has about ``sample_rows`` texts and ``sample_chars`` characters of either label at most. Rows
    without a text, or with a label other than 0 and 1, are left out. Equal texts count once, so neither repeated
    rows nor their order matter. Two thirds of the sample train the dictionaries, the rest the calibration. Without
    texts of both labels, every score is the share of toxic ones.
    """
    sample, counts, share = _labelled_sample(docs, labels, key, text, label, sample_rows, sample_chars)
    table = sample.toArrow()
    # Texts stay in Arrow's memory, which is smaller than Python strings and is given back.
    table = table.sort_by("text").combine_chunks()
    texts, y, part = table["text"].combine_chunks(), table["label"].to_numpy(), table["part"].to_numpy()
    held = part == 0
    pick = lambda chosen: texts.filter(pa.array(chosen))
    ordinary, toxic = train_dictionaries(pick((y == 1) & ~held), pick((y == 0) & ~held))
    features = measure(pick(held), ordinary, toxic)
    del table, texts
    pa.default_memory_pool().release_unused()
    if len(set(y[held].tolist())) < 2:
        prior = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        weights = np.append(np.zeros(2 * len(GAINS)), np.log(prior / (1 - prior)))
        return Model(ordinary, toxic, weights, np.zeros(2 * len(GAINS)), np.ones(2 * len(GAINS)))
    weight = np.array([1 / share[v] for v in y[held].tolist()])
    return calibrate(ordinary, toxic, features, y[held].astype(float), weight / weight.mean())


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", score: str = "score",
                   keep: list[str] | None = None) -> DataFrame:
    """Add the probability, from 0 to 1, that a text is toxic.

    Whole texts are scored, whatever their length. A null or empty text has no
    window and gets the score of a text without any sign of toxicity. Repeated
    rows get equal scores. A column that has the name of the score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        fitted = shared.value
        return [pa.array(_logistic(fitted, measure(texts, fitted.ordinary, fitted.toxic)))]

    return append_columns(docs, [text], T.StructType([T.StructField(score, T.DoubleType())]), compute, keep)
