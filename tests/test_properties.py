"""Properties that hold for any input: exact quantiles equal a full sort,
results do not depend on partitioning, and the activity counts add up."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import folder
from feedlens.operators import activity
from feedlens.operators.quantiles import exact_quantiles
from feedlens.plans import jobs

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _brute(values, p):
    vals = sorted(values)
    return vals[max(math.ceil(p * len(vals)), 1) - 1] if vals else None


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), max_size=300),
       parts=st.integers(1, 6), buckets=st.sampled_from([2, 4, 16]))
def test_exact_quantiles_equal_sorting(spark, values, parts, buckets):
    df = spark.createDataFrame([(v,) for v in values], "x bigint").repartition(parts)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    row = exact_quantiles(df, "x", probs, [f"p{i}" for i in range(len(probs))], buckets=buckets).collect()[0]
    present = [v for v in values if v is not None]
    assert row.n == len(present)
    assert [row[f"p{i}"] for i in range(len(probs))] == [_brute(present, p) for p in probs]


@SETTINGS
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=200),
       groups=st.integers(1, 3))
def test_grouped_two_level_quantiles_equal_sorting(spark, values, groups):
    rows = [(i % groups, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.q1, r.q3) for r in
           exact_quantiles(df, "x", [0.25, 0.75], ["q1", "q3"], by=["g"], buckets=4, levels=2).collect()}
    for g in range(groups):
        vals = [v for gg, v in rows if gg == g]
        if vals:
            assert got[g] == (_brute(vals, 0.25), _brute(vals, 0.75))


def test_results_do_not_depend_on_partitioning(spark):
    where = folder("sf0.001")
    users = jobs.current_users(spark, where)
    posts = jobs.current_posts(spark, where)
    a = sorted(map(tuple, activity.user_totals(users, posts).collect()))
    b = sorted(map(tuple, activity.user_totals(users.repartition(7), posts.repartition(3, "likes")).collect()))
    assert a == b


def test_activity_counts_add_up(spark):
    where = folder("sf0.01")
    users = jobs.current_users(spark, where)
    posts = jobs.current_posts(spark, where)
    totals = activity.user_totals(users, posts)
    matched = activity.known_posts(users, posts).count()
    assert totals.agg({"total_posts": "sum"}).collect()[0][0] == matched
    idle = activity.idle_users(users, posts).count()
    active = totals.where("total_posts > 0").count()
    assert idle + active == users.count()
    merged = activity.merge(users, posts).count()
    assert merged == matched + idle
