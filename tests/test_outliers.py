"""Outlier detectors on small vectors, with fences and thresholds on the boundary."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import types as T

from feedlens.operators.outliers import iqr_outliers, z_score_outliers
from feedlens.operators.quantiles import approx_quantiles, exact_quantiles


def frame(spark, values, kind="bigint"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"k int, x {kind}")


def flagged(df):
    return sorted(r.x for r in df.collect())


@pytest.mark.parametrize("values, fences, iqr_flags, z_flags, threshold", [
    ([1, 2, 3, 4, 7], (7.0, -1.0), [7], [], 3.0),
    ([5, 5, 5, 5], (5.0, 5.0), [5, 5, 5, 5], [], 3.0),
    ([5], (5.0, 5.0), [5], [], 3.0),
    ([-1, 0, 1], (4.0, -4.0), [], [-1, 1], 1.0),
    ([0] * 10 + [1], (0.0, 0.0), [0] * 10 + [1], [1], 3.0),
    ([0] * 9 + [1], (0.0, 0.0), [0] * 9 + [1], [], 3.0),
])
def test_boundary_vectors(spark, values, fences, iqr_flags, z_flags, threshold):
    df = frame(spark, values)
    out = iqr_outliers(df, "x").collect()
    assert flagged(iqr_outliers(df, "x")) == sorted(iqr_flags)
    if out:
        assert (out[0].upper_bound, out[0].lower_bound) == fences
    assert flagged(z_score_outliers(df, "x", threshold)) == sorted(z_flags)


def test_empty_and_all_null_give_no_rows(spark):
    empty = spark.createDataFrame([], "k int, x bigint")
    nulls = spark.createDataFrame([(1, None), (2, None)], "k int, x bigint")
    for df in (empty, nulls):
        assert iqr_outliers(df, "x").count() == 0
        assert z_score_outliers(df, "x").count() == 0
    q = exact_quantiles(empty, "x", [0.25, 0.75], ["q1", "q3"]).collect()
    assert len(q) == 1 and q[0].n == 0 and q[0].q1 is None


def test_nan_is_ignored(spark):
    df = frame(spark, [1.0, 2.0, float("nan"), 3.0, 100.0], "double")
    assert flagged(iqr_outliers(df, "x")) == [100.0]
    assert all(not math.isnan(v) for v in flagged(z_score_outliers(df, "x", 1.0)))


def _brute(values, p):
    vals = sorted(v for v in values if v is not None)
    return vals[math.ceil(p * len(vals)) - 1] if vals else None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    values = [rnd.choice([None, rnd.randint(0, 50), rnd.random() * 1000, 7.0]) for _ in range(3000)]
    df = frame(spark, [None if v is None else float(v) for v in values], "double").repartition(5)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    row = exact_quantiles(df, "x", probs, [f"p{i}" for i in range(len(probs))], buckets=16).collect()[0]
    assert row.n == sum(v is not None for v in values)
    for i, p in enumerate(probs):
        assert row[f"p{i}"] == _brute([None if v is None else float(v) for v in values], p)


def test_grouped_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 1000)) for _ in range(4000)]
    rows += [("hot", 5)] * 2000 + [("hot", rnd.randint(0, 10)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, x bigint")
    got = {r.g: (r.n, r.q1, r.q3) for r in
           exact_quantiles(df, "x", [0.25, 0.75], ["q1", "q3"], by=["g"], buckets=8).collect()}
    for g in ("a", "b", None, "hot"):
        vals = [x for gg, x in rows if gg == g]
        assert got[g] == (len(vals), _brute(vals, 0.25), _brute(vals, 0.75))


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(11)
    values = [rnd.randint(0, 100000) for _ in range(20000)]
    df = frame(spark, values).repartition(7)
    row = approx_quantiles(df, "x", [0.25, 0.75], ["q1", "q3"], relative_error=0.01).collect()[0]
    vals = sorted(values)
    n = len(vals)
    for p, q in ((0.25, row.q1), (0.75, row.q3)):
        target = math.ceil(p * n)
        lo = vals.index(q) + 1
        hi = n - vals[::-1].index(q)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_fractional_values_are_split_twice(spark):
    df = frame(spark, [float(v) for v in range(100)], "double")
    row = exact_quantiles(df, "x", [0.25, 0.75], ["q1", "q3"], buckets=4).collect()[0]
    assert (row.q1, row.q3) == (24.0, 74.0)


@pytest.mark.parametrize("name, key, value", [
    ("likes_per_user_iqr_approx", "userId", "total_likes"),
    ("likes_per_reaction_iqr_approx", "postId", "likes_per_reaction"),
])
def test_approx_iqr_reports_against_brute_force(spark, name, key, value):
    from conftest import folder
    from feedlens.plans import jobs
    where = folder("sf0.01")
    rows = getattr(jobs, name)(spark, where).collect()
    assert rows and len({(r.upper_bound, r.lower_bound) for r in rows}) == 1
    upper, lower = rows[0].upper_bound, rows[0].lower_bound
    if name.startswith("likes_per_user"):
        base = jobs.reports._per_user_likes(jobs.current_users(spark, where), jobs.current_posts(spark, where))
    else:
        base = jobs.reports._likes_per_reaction(jobs.current_posts(spark, where))
    values = [(r[key], r[value]) for r in base.collect() if r[value] is not None]
    vals = sorted(v for _, v in values)
    n = len(vals)
    iqr = (upper - lower) / 4
    for p, q in ((0.25, lower + 1.5 * iqr), (0.75, upper - 1.5 * iqr)):
        below = sum(v < q - 1e-9 for v in vals)
        through = sum(v <= q + 1e-9 for v in vals)
        target = math.ceil(p * n)
        assert below + 1 - 0.01 * n <= target <= through + 0.01 * n
    expected = {k for k, v in values if v <= lower or v >= upper}
    assert {r[key] for r in rows} == expected


def test_registered_quartiles_approx_within_bound(spark):
    from conftest import folder
    from feedlens.plans import jobs
    where = folder("sf0.01")
    row = jobs.quartiles_approx(spark, where).collect()[0]
    vals = sorted(r.likes for r in jobs.current_posts(spark, where).collect() if r.likes is not None)
    n = len(vals)
    assert row.n == n
    for p, q in ((0.25, row.q1), (0.75, row.q3)):
        target = math.ceil(p * n)
        first = vals.index(q) + 1
        last = n - vals[::-1].index(q)
        assert first - 0.01 * n <= target <= last + 0.01 * n
