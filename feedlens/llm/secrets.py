"""Secrets in text: exact patterns and a linear-chain conditional random field.

Three patterns find assigned passwords, access keys and long hexadecimal runs.
The random field learns from them what a secret looks like: it tags every word
as the begin of a secret, inside or outside of one, from the shapes of the word
and its neighbours and from features of the whole file. Viterbi decoding gives
the best tags, and runs of tagged words outside all patterns are added.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.columns import append_columns, drawn, named
from feedlens.llm.words import Slice, Words, row_bounds, slices, split_words

KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TERMS = (b"passw", b"secret", b"token", b"key", b"credential", b"auth", b"akia")

OUTSIDE, BEGIN, INSIDE = range(3)
# Number of values of each shape feature: length, digits, capitals, changes between
# letters and digits, an assignment sign, a telling term.
_SIZES = (8, 4, 4, 4, 2, 2)
_FILE_SIZES = (4, 4)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ORD = np.arange(256)
_DIGIT = (_ORD >= 48) & (_ORD <= 57)
_CAPITAL = (_ORD >= 65) & (_ORD <= 90)
_SIGN = (_ORD == 61) | (_ORD == 58)


class Field(NamedTuple):
    """Scores of tags by shape of the word before, the word and the word after, by file, and by tag before."""

    shape: np.ndarray  # (3, number of shapes, 3)
    file: np.ndarray  # (number of file kinds, 3)
    step: np.ndarray  # (tag before, tag)


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each pattern match, by start and then by kind."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _shares(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.where(count == 0, 0, 1 + np.minimum(2, 4 * count // np.maximum(length, 1)))


def word_shapes(part: Slice, words: Words) -> np.ndarray:
    """Shape number of every word of a slice."""
    def within(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int32)))
        return sums[words.end] - sums[words.start]

    length = words.end - words.start
    digit = _DIGIT[part.data]
    change = np.zeros(len(digit), bool)
    change[1:] = digit[1:] != digit[:-1]
    term = np.zeros(len(digit), bool)
    lower = part.data.tobytes().translate(_LOWER)
    for known in _TERMS:
        at = lower.find(known)
        while at >= 0:
            term[at] = True
            at = lower.find(known, at + 1)
    values = (np.searchsorted([4, 8, 12, 16, 20, 32, 64], length, "right"), _shares(within(digit), length),
              _shares(within(_CAPITAL[part.data]), length), np.searchsorted([1, 3, 6], within(change), "right"),
              within(_SIGN[part.data]) > 0, within(term) > 0)
    return np.ravel_multi_index([v.astype(np.int64) for v in values], _SIZES)


def file_kinds(words: Words, bounds: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Kind of every row's file, by its number of words and how many hold an assignment sign."""
    count = np.diff(bounds)
    signs = np.concatenate(([0], np.cumsum(np.unravel_index(shapes, _SIZES)[4])))
    signs = signs[bounds[1:]] - signs[bounds[:-1]]
    values = np.searchsorted([50, 500, 5000], count, "right"), _shares(signs * 8, count)
    return np.ravel_multi_index(values, _FILE_SIZES)


def scores(field: Field, words: Words, bounds: np.ndarray, shapes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Score of each tag for every word; rows do not see each other's words."""
    total = field.shape[1][shapes] + field.file[kinds[words.row]]
    same = words.row[1:] == words.row[:-1]
    total[1:][same] += field.shape[0][shapes[:-1][same]]
    total[:-1][same] += field.shape[2][shapes[1:][same]]
    return total


def viterbi(score: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Best tags of one run of words whose neighbours on both sides are outside."""
    best, back = score[0] + step[OUTSIDE], []
    for row in score[1:]:
        ways = best[:, None] + step
        back.append(ways.argmax(0))
        best = ways.max(0) + row
    tags = [int((best + step[:, OUTSIDE]).argmax())]
    for way in reversed(back):
        tags.append(int(way[tags[-1]]))
    return np.array(tags[::-1])


def decode(score: np.ndarray, row: np.ndarray, step: np.ndarray) -> list[tuple[int, int]]:
    """First and last word of every secret that the best tagging has.

    Where "outside" leads by more than any steps between tags can make up for,
    the best tagging has it. Only the runs of words in between need decoding.
    """
    lead = score[:, OUTSIDE] - score[:, 1:].max(1)
    most = 2 * (step.max() - step.min())
    open_words = np.flatnonzero(lead <= most)
    if not len(open_words):
        return []
    cut = np.flatnonzero((np.diff(open_words) > 1) | (np.diff(row[open_words]) > 0)) + 1
    found = []
    for run in np.split(open_words, cut):
        tags = viterbi(score[run], step)
        begins = np.flatnonzero((tags == BEGIN) | ((tags == INSIDE) & (np.append(OUTSIDE, tags[:-1]) == OUTSIDE)))
        for b in begins:
            e = b
            while e + 1 < len(tags) and tags[e + 1] == INSIDE:
                e += 1
            found.append((int(run[b]), int(run[e])))
    return found


def _pattern_tags(text: str, words: Words, part: Slice, row: int, bounds: np.ndarray) -> np.ndarray:
    """Tags of a row's words by the patterns that cover them."""
    a, b = bounds[row], bounds[row + 1]
    tags = np.zeros(b - a, np.int64)
    for _, start, end in find_patterns(text):
        first = part.offsets[row] + len(text[:start].encode())
        covered = np.flatnonzero((words.end[a:b] > first) & (words.start[a:b] < first + len(text[start:end].encode())))
        fresh = covered[tags[covered] == OUTSIDE]
        tags[fresh] = INSIDE
        if len(fresh) and (fresh[0] == 0 or len(fresh) == len(covered)):
            tags[fresh[0]] = BEGIN
    return tags


def fit(shapes: np.ndarray, kinds: np.ndarray, tags: np.ndarray, rounds: int = 80) -> Field:
    """Maximise the likelihood of equally long runs of words, by AdaGrad steps.

    ``shapes`` has two more words than ``tags``: the neighbours of each run.
    """
    runs, length = tags.shape
    values = np.stack(np.unravel_index(shapes, _SIZES), -1) + np.cumsum((0, *_SIZES[:-1]))
    files = np.stack(np.unravel_index(kinds, _FILE_SIZES), -1) + np.cumsum((0, *_FILE_SIZES[:-1]))
    weights = [np.zeros((3, sum(_SIZES), 3)), np.zeros((sum(_FILE_SIZES), 3)), np.zeros((3, 3))]
    squares = [np.full_like(w, 1e-6) for w in weights]
    truth = np.eye(3)[tags]
    for _ in range(rounds):
        shape, file, step = weights
        score = sum(shape[k][values[:, k:k + length]].sum(2) for k in range(3)) + file[files].sum(1)[:, None]
        forward, backward = np.zeros((length, runs, 3)), np.zeros((length, runs, 3))
        forward[0] = score[:, 0]
        for t in range(1, length):
            forward[t] = np.logaddexp.reduce(forward[t - 1][:, :, None] + step, 1) + score[:, t]
        for t in range(length - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(step + (score[:, t + 1] + backward[t + 1])[:, None], 2)
        whole = np.logaddexp.reduce(forward[-1], 1)
        wrong = truth - np.exp(forward + backward - whole[:, None]).transpose(1, 0, 2)
        slopes = [np.zeros_like(w) for w in weights]
        for tag in range(3):
            for k in range(3):
                for f in range(len(_SIZES)):
                    slopes[0][k, :, tag] += np.bincount(values[:, k:k + length, f].ravel(), wrong[..., tag].ravel(),
                                                        sum(_SIZES))
            for f in range(len(_FILE_SIZES)):
                slopes[1][:, tag] += np.bincount(files[:, f], wrong[..., tag].sum(1), sum(_FILE_SIZES))
        for t in range(1, length):
            pair = np.exp(forward[t - 1][:, :, None] + step + (score[:, t] + backward[t])[:, None] - whole[:, None, None])
            slopes[2] += truth[:, t - 1].T @ truth[:, t] - pair.sum(0)
        for w, g, s in zip(weights, slopes, squares):
            g -= 0.05 * w
            s += g * g
            w += 0.5 * g / np.sqrt(s)
    shape, file, step = weights
    every = np.stack(np.unravel_index(np.arange(np.prod(_SIZES)), _SIZES), -1) + np.cumsum((0, *_SIZES[:-1]))
    all_files = np.stack(np.unravel_index(np.arange(np.prod(_FILE_SIZES)), _FILE_SIZES), -1)
    return Field(np.stack([shape[k][every].sum(1) for k in range(3)]),
                 file[all_files + np.cumsum((0, *_FILE_SIZES[:-1]))].sum(1), step)


def train(docs: DataFrame, text: str = "text", sample_rows: int = 6_000, length: int = 16) -> Field:
    """Fit the field to what the patterns find in a sample of about ``sample_rows`` texts.

    The sample follows from the texts' hashes. Its runs of ``length`` words are
    those with a secret and one in a hundred of the others. Without any text, the
    field tags nothing.
    """
    texts = docs.select(named(text).alias("text")).where(F.col("text") != "")
    total = texts.count()
    share = min(1.0, sample_rows / max(total, 1))
    sample = pa.array(sorted(texts.where(drawn(F.xxhash64("text"), share)).distinct()
                             .toArrow()["text"].to_pylist()), pa.string())
    shapes, kinds, tags = [], [], []
    for part in slices(sample):
        words = split_words(part)
        bounds = row_bounds(words, part)
        shape = word_shapes(part, words)
        kind = file_kinds(words, bounds, shape)
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = _pattern_tags(sample[part.first + row].as_py(), words, part, row, bounds)
            for n, first in enumerate(range(1, b - a - length, length)):
                run = own[first:first + length]
                if run.any() or (n + row) % 100 == 0:
                    shapes.append(shape[a + first - 1:a + first + length + 1])
                    kinds.append(kind[row])
                    tags.append(run)
    if not tags:
        step = np.zeros((3, 3))
        return Field(np.tile([1.0, 0.0, 0.0], (3, int(np.prod(_SIZES)), 1)), np.zeros((int(np.prod(_FILE_SIZES)), 3)), step)
    return fit(np.stack(shapes), np.array(kinds), np.stack(tags))


_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                      T.StructField("end", T.LongType())])


def find_secrets(docs: DataFrame, field: Field, text: str = "text", spans: str = "spans",
                 keep: list[str] | None = None) -> DataFrame:
    """Add every secret of a text as (kind, start, end), by start and then by kind.

    Positions count code points, the end is exclusive. Pattern matches are all
    kept; kind ``model`` marks words that only the field takes for a secret. A
    null or empty text has no spans. A column that has the name of the spans
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def compute(texts: pa.Array) -> list[pa.Array]:
        field = shared.value
        found = [find_patterns(t or "") for t in texts.to_pylist()]
        for part in slices(texts):
            words = split_words(part)
            bounds = row_bounds(words, part)
            shapes = word_shapes(part, words)
            score = scores(field, words, bounds, shapes, file_kinds(words, bounds, shapes))
            for first, last in decode(score, words.row, field.step):
                row = words.row[first]
                begin = part.offsets[row]
                size = lambda a, b: len(part.data[a:b].tobytes().decode())
                start = size(begin, words.start[first])
                end = start + size(words.start[first], words.end[last])
                known = found[part.first + row]
                if all(e <= start or s >= end for _, s, e in known):
                    known.append(("model", start, end))
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in sorted(k, key=lambda s: (s[1], KINDS.index(s[0])))]
                for k in found]
        return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return append_columns(docs, [text], T.StructType([T.StructField(spans, T.ArrayType(_SPAN))]), compute, keep)
