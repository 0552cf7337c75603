"""Manifest, languages and ranked search against plain Python statements, and on odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import jobs, language_id, manifest, ranked_search

SCHEMA = ("doc_id long, text string, lang string, n_chars long, source string, tree string, index int, node string, word int,"
          " query int, key int, rank int, score string, terms int, languages int, leaf int, root int, proof int")
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def table(spark, rows):
    """Rows (doc_id, text, lang) with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, g, None if t is None else len(t), "s", "x", 1, "x", 1, 1, 1, 1, "x", 1, 1, 1, 1, 1)
                                  for i, t, g in rows], SCHEMA)


def words(seed: int, count: int, syllables: str = "ka lo mi ne su to ra vi") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 4))) for _ in range(count))


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        found += [level[place ^ 1]] if place ^ 1 < len(level) else []
        place >>= 1
    return found


def expected_proofs(rows) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof) of every row, sorted."""
    coded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for key, text, lang in rows:
        leaf = digest(*map(coded, (key, "s", lang, None if text is None else len(text), text)))
        groups.setdefault(lang, []).append((key is not None, key or 0, leaf, key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels_of([r[2] for r in sorted(groups[g])]) for g in names]
    forest = levels_of([t[-1][0] for t in trees])
    return sorted(((r[3] is not None, r[3] or 0), r[2], tree[-1][0], forest[-1][0],
                   "".join(siblings(tree, k) + siblings(forest, g)))
                  for g, tree in enumerate(trees) for k, r in enumerate(sorted(groups[names[g]])))


@pytest.mark.parametrize("rows", [
    # More than 1,024 rows of a group take two stages.
    [(i * 7 - 500, words(i, 5), random.Random(i).choice(["en"] * 9 + ["de", "é", None])) for i in range(3000)],
    [(10**12, "far", "en"), (-3, "", "en"), (None, None, "en"), (None, "no key", "en"), (5, "twice", "en"), (5, "twice", "en"),
     (5, "other text", "en"), (7, "alone", "fr"), (8, "no group", None)],
    [(1, "one row", "en")]])
def test_manifest_matches_plain_trees(spark, rows):
    found = manifest.prove_rows(table(spark, rows), COLUMNS).collect()
    proofs = sorted(((r.doc_id is not None, r.doc_id or 0), r.leaf, r.subroot, r.root, r.proof) for r in found)
    assert proofs == expected_proofs(rows)
    assert all(r.folded_root == r.root for r in found)


def test_manifest_shows_altered_rows(spark):
    rows = [(i, words(i, 5), "en") for i in range(50)]
    altered = {"n_chars": F.when(F.col("doc_id") % 10 == 3, 1).otherwise(F.col("n_chars"))}
    found = manifest.prove_rows(table(spark, rows), COLUMNS, altered).collect()
    assert {r.doc_id for r in found if r.folded_root != r.root} == {3, 13, 23, 33, 43}
    assert manifest.prove_rows(table(spark, rows).limit(0), COLUMNS).count() == 0


LANGUAGES = {"aa": "ka lo mi ne su to", "bb": "sch ung ver keit ent", "cc": "eau que aux é ç"}


def spoken(spark, count: int, seed: int):
    return table(spark, [(i, words(seed + i, 30, LANGUAGES[g]), g) for i in range(count) for g in LANGUAGES])


def test_languages_of_held_out_texts(spark):
    model = language_id.train(spoken(spark, 60, 0))
    mixed = f"{words(1, 40, LANGUAGES['aa'])} {words(2, 20, LANGUAGES['cc'])}"
    rows = language_id.identify_languages(spoken(spark, 40, 5000).union(table(spark, [(None, mixed, "mixed")])), model).collect()
    assert np.mean([r.lang_pred == r.lang for r in rows if r.lang != "mixed"]) >= 0.99
    assert all(r.languages == [r.lang_pred] for r in rows if r.lang != "mixed")
    both = next(r for r in rows if r.lang == "mixed")
    assert both.languages == ["aa", "cc"] and both.shares == pytest.approx([2 / 3, 1 / 3], abs=0.1)


def test_languages_of_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "123 !? 😀", "x"), (4, words(3, 50_000, LANGUAGES["bb"]), None), (5, "KA", "x"), (5, "KA", "x")]
    model = language_id.train(spoken(spark, 60, 0))
    found = language_id.identify_languages(table(spark, rows), model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "und"), (2, "und"), (3, "und"), (4, "bb"), (5, "aa"), (5, "aa")]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language_id.train(table(spark, rows).limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(table(spark, rows), nothing).collect()} == {"und"}
    assert language_id.identify_languages(table(spark, rows).limit(0), model).count() == 0


def test_shares_are_the_likeliest():
    likelihood = np.random.default_rng(4).random((300, 2)) ** 6
    shares, fit = language_id.estimate(likelihood, np.array([0, 300]), np.ones((1, 2), bool), np.ones(2) / 2)
    tried = np.linspace(0.001, 0.999, 999)
    # The prior counts as one more word, half of each language.
    grid = np.array([np.log(likelihood @ [p, 1 - p]).sum() + np.log(p * (1 - p)) / 2 for p in tried])
    assert shares[0] == pytest.approx([tried[grid.argmax()], 1 - tried[grid.argmax()]], abs=0.01)
    assert fit[0] == pytest.approx(np.log(likelihood @ shares[0]).sum())


def ranked_by_hand(docs, items, top: int = 20) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    known = [(key, Counter(split(text)), len(split(text))) for key, text in docs if split(text)]
    total, found = sum(n for _, _, n in known), []
    for item, text in items:
        scored = []
        for key, uses, n in known:
            length = 75 + 25 * n * len(known) // total
            score = sum(int(1000 * math.log((2 * len(known) + 2) / (2 * sum(t in u for _, u, _ in known) + 1)))
                        * (1_000_000_000 * uses[t] // (1000 * uses[t] + 12 * length)) for t in split(text))
            scored.append((-score, key is None, key or 0, key))
        best = [s for s in sorted(scored) if s[0] < 0][:top]
        found += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(best, 1)]
    return sorted(found, key=str)


def test_ranked_documents_match_brute_force(spark, monkeypatch):
    docs = [(i, words(i, random.Random(i).randint(1, 60)), "en") for i in range(400)]
    docs += [(1000 + i, "Ka-LO, mi! ça", "en") for i in range(30)]  # more equal scores than places
    docs += [(2000, None, "en"), (2001, " ?", "en"), (None, "ka lo", "en"), (7, "ka lo", "en"), (2002, words(9, 20_000), "en")]
    items = [(f"i{i}", words(i * 3, 12)) for i in range(25)] + [("ties", "ça ça ka"), ("none", "unseen"), ("empty", ""), (None, None),
                                                              ("i1", words(3, 12))]
    queries = spark.createDataFrame(items, "item_id string, text string")
    expected = ranked_by_hand([d[:2] for d in docs], items)
    for block in (ranked_search.BLOCK_WORDS, 100):
        monkeypatch.setattr(ranked_search, "BLOCK_WORDS", block)  # a small one takes several passes
        found = ranked_search.rank_documents(table(spark, docs), queries)
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert ranked_search.rank_documents(table(spark, docs), queries.limit(0)).count() == 0
    assert ranked_search.rank_documents(table(spark, docs).limit(0), queries).count() == 0


def test_jobs_return_their_columns(spark, root):
    folder = f"{root}/sf0.001"
    proofs = jobs.manifest_of_documents(spark, folder)
    assert proofs.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    assert proofs.where(F.col("verified") == tampered).count() == 0
    languages = jobs.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert languages.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.95
    assert jobs.documents_for_benchmark(spark, folder).columns == ["item_id", "rank", "doc_id", "score"]
