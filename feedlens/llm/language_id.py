"""Languages of documents, as a mixture.

Every language has a model of how its words are spelled: the probability of each
byte after the two before it. A document's words are drawn from a mixture of
languages, whose shares expectation-maximisation estimates from the words'
likelihoods. A language stays in the mixture only if it explains the text so
much better that its additional parameter is paid for (Bayesian information
criterion), so a name or a loan word does not make a text multilingual.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.columns import append_columns, named
from feedlens.llm.storage import saved
from feedlens.llm.words import Slice, slices
from feedlens.session import ship_package

UNKNOWN = "und"
# Pairs of bytes share this many contexts.
CONTEXTS = 1 << 11
# Observations that the frequency of a byte counts as, when its probability in a context is estimated.
SMOOTHING = 4.0
ROUNDS = 12

_SPACE = 0x20
# Everything in ASCII but letters separates words.
_LETTERS = np.array([b if b > 0x7F or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8)


class Model(NamedTuple):
    """Languages, their shares of the training words, and per language the log probability of each byte in context."""

    languages: list[str]
    prior: np.ndarray
    spelling: np.ndarray


def _bytes_in_context(data: np.ndarray) -> np.ndarray:
    """Number of each byte together with the two before it; words don't see the one before them."""
    before, earlier = np.roll(data, 1).astype(np.uint32), np.roll(data, 2).astype(np.uint32)
    pair = (np.where(before == _SPACE, before, earlier) << np.uint32(8) | before) * np.uint32(0x9E3779B1)
    return ((pair >> np.uint32(33 - CONTEXTS.bit_length())) << np.uint32(8) | data).astype(np.int64)


def _spelled(texts: pa.Array) -> Iterator[tuple[Slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: its rows, the numbers of all bytes, and where words start and end.

    The space after a word belongs to it. Texts get a space at either end, so words never cross rows.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), " ", "")
    for part in slices(padded):
        data = _LETTERS[part.data]
        inside = data != _SPACE
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        ends = np.flatnonzero(~inside & np.concatenate(([False], inside[:-1]))) + 1
        yield part, _bytes_in_context(data), starts, ends


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", most_languages: int = 400) -> Model:
    """Learn how the words of each language are spelled, from all texts that name one.

    Rows without a text or a language are left out. The driver holds one table of
    byte frequencies per language, for the ``most_languages`` with the most text.
    """
    ship_package(labelled.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in pc.unique(batch.column(0)).to_pylist():
                own, total = batch.column(1).filter(pc.equal(batch.column(0), name)), np.zeros(CONTEXTS << 8, np.int64)
                for _, code, starts, ends in _spelled(own):
                    at = np.arange((ends - starts).sum()) + np.repeat(starts - np.cumsum(ends - starts), ends - starts)
                    total += np.bincount(code[at + np.repeat(ends - starts, ends - starts)], minlength=len(total))
                code = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"lang": [name] * len(code), "code": code, "n": total[code]})

    rows = labelled.select(named(lang).cast("string").alias("lang"), named(text).alias("text")).dropna()
    counts = saved(rows.mapInArrow(run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")),
                   "spelling-counts")
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("size")).orderBy(F.desc("size"), "lang").limit(most_languages)
    found = counts.join(F.broadcast(sizes), "lang").select("lang", "code", "n").toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    place = pc.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy()
    table = np.zeros((len(languages), CONTEXTS, 256))
    table.reshape(len(languages), CONTEXTS << 8)[place, found["code"].to_numpy()] = found["n"].to_numpy()
    common = table.sum(1, keepdims=True) + 0.1
    common /= common.sum(2, keepdims=True)
    spelling = np.log((table + SMOOTHING * common) / (table.sum(2, keepdims=True) + SMOOTHING))
    size = table.sum((1, 2))
    return Model(languages, size / max(size.sum(), 1), spelling.reshape(len(languages), CONTEXTS << 8).astype(np.float32))


def estimate(likelihood: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in every text, and the texts' log likelihoods.

    ``likelihood`` has a row per word and ``bounds`` the first word of every text, which has one at least. The
    prior counts as one more word.
    """
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = allowed * (prior + 1e-9)
    start /= start.sum(1, keepdims=True)
    shares, size = start, np.diff(bounds)[:, None] + 1
    mixed = lambda: np.einsum("wl,wl->w", shares[row], likelihood)
    for _ in range(ROUNDS):
        shares = (shares * np.add.reduceat(likelihood / mixed()[:, None], bounds[:-1]) + start) / size
    return shares, np.add.reduceat(np.log(mixed()), bounds[:-1])


def _words_of(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of some texts, and the bounds of these texts among them."""
    size = np.diff(bounds)[rows]
    own = np.concatenate(([0], np.cumsum(size)))
    return np.arange(own[-1]) + np.repeat(bounds[rows] - own[:-1], size), own


def choose_languages(likelihood: np.ndarray, bounds: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages that each text keeps, and the shares before any was dropped.

    The language with the least share is dropped as long as the penalised likelihood rises.
    """
    allowed = np.ones((len(bounds) - 1, len(prior)), bool)
    first, fit = estimate(likelihood, bounds, allowed, prior)
    shares, open_rows = first.copy(), np.arange(len(allowed))
    while len(open_rows := open_rows[allowed[open_rows].sum(1) > 1]):
        size = np.diff(bounds)[open_rows]
        own = np.where(allowed[open_rows], shares[open_rows], 2)
        # Languages without half a word go together, otherwise the least one goes.
        fewer = allowed[open_rows] & (own * size[:, None] >= 0.5)
        same = (fewer == allowed[open_rows]).all(1) | ~fewer.any(1)
        fewer[same] = allowed[open_rows][same]
        fewer[np.flatnonzero(same), own[same].argmin(1)] = False
        words, inner = _words_of(open_rows, bounds)
        fresh, less = estimate(likelihood[words], inner, fewer, prior)
        penalty = (allowed[open_rows].sum(1) - fewer.sum(1)) * np.log(size + 1) / 2
        better = fit[open_rows] - less <= penalty
        open_rows, kept = open_rows[better], fewer[better]
        allowed[open_rows], shares[open_rows], fit[open_rows] = kept, fresh[better], less[better]
    return shares, first


_ADDED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                       T.StructField("languages", T.ArrayType(T.StringType())),
                       T.StructField("shares", T.ArrayType(T.DoubleType()))])


def identify_languages(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the main language of every whole text, its score, and all languages with their shares of the words.

    ``score`` (0 to 1) is the main language's share before any language was dropped; it is low for texts that
    are short or mixed. Null texts and those without a letter are ``und`` with score 0 and no languages, and so is
    every text if the model was trained on nothing. Columns that have the name of an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        names = np.array(known.languages, object)
        spoken = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        main, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        languages, shares = [[] for _ in main], [[] for _ in main]
        for part, code, starts, ends in _spelled(texts) if len(names) else ():
            if not len(starts):
                continue
            # Every word ends before the next one starts, so sums from start to start would hold separators too.
            edges = np.stack([starts, np.minimum(ends, len(code) - 1)], 1).ravel()
            fit = np.stack([np.add.reduceat(np.append(table[code], 0), edges)[::2] for table in known.spelling], 1)
            likelihood = np.exp(np.maximum(fit - fit.max(1, keepdims=True), -60).astype(np.float64))
            row = np.searchsorted(part.offsets, starts, "right") - 1
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            chosen, every = choose_languages(likelihood, np.append(first, len(row)), known.prior)
            for at, own, before in zip((part.first + row[first]).tolist(), chosen, every):
                if spoken[at]:
                    order = np.argsort(-own, kind="stable")[:np.count_nonzero(own)]
                    main[at], score[at] = names[order[0]], min(1.0, before[order[0]])
                    languages[at], shares[at] = names[order].tolist(), own[order].tolist()
        return [pa.array(main, pa.string()), pa.array(score), pa.array(languages, pa.list_(pa.string())),
                pa.array(shares, pa.list_(pa.float64()))]

    return append_columns(docs, [text], _ADDED, compute, keep)
