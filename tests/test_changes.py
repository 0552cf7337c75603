"""Reports on what landed records change, against full recomputation."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from conftest import folder
from feedlens.operators.ranking import competition_ranks
from feedlens.plans import changes, changes_sql, jobs, landing
from feedlens.sources.tables import read_posts, read_profiles
from helpers import duck, duck_rows, rows_of

CASES = {
    "like_rank_changes": changes_sql.LIKE_RANK_CHANGES,
    "posts_with_city_then": changes_sql.POSTS_WITH_CITY_THEN,
    "city_totals_update": changes_sql.CITY_TOTALS_UPDATE,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, scale, name):
    got = rows_of(getattr(jobs, name)(spark, folder(scale)))
    want = duck_rows(duck(folder(scale)), CASES[name])
    assert len(got) == len(want)
    assert got == want


def test_ranks_of_two_columns(spark):
    draw = [(i, (i * 7919) % 97 if i % 5 else None, i % 3 * 10**12) for i in range(1000)]
    found = competition_ranks(spark.createDataFrame(draw, "id int, a long, b long"), {"a": "rank_a", "b": "rank_b"}).collect()
    rank = lambda k, v: None if v is None else 1 + sum(r[k] is not None and r[k] > v for r in draw)
    assert sorted((r.id, r.rank_a, r.rank_b) for r in found) == [(i, rank(1, a), rank(2, b)) for i, a, b in draw]


def test_no_rank_changes_without_landed_posts(spark):
    where = folder("sf0.001")
    users = jobs.current_users(spark, where)
    versions = landing.post_versions(read_posts(spark, where), jobs._valid_posts(spark, where).limit(0))
    changed = changes.like_rank_changes(users, versions)
    assert changed.where("rank_change != 0").count() == 0 and changed.count() == users.count()


def test_same_responses_change_city_totals_once(spark, tmp_path):
    where = folder("sf0.001")
    records = jobs._valid_users(spark, where), jobs._valid_posts(spark, where)
    users, posts = landing.merge_user_versions(read_profiles(spark, where), records[0]), landing.merge_post_versions(
        read_posts(spark, where), records[1])
    changes.store_city_totals(users, posts, str(tmp_path / "a"))
    changes.update_city_totals(str(tmp_path / "a"), users, posts, *records, str(tmp_path / "b"))
    for table in ("authors", "cities"):
        before, after = (spark.read.parquet(str(tmp_path / k / table)).where("posts != 0 or likes != 0") for k in "ab")
        assert rows_of(before) == rows_of(after) != []


def test_cities_of_moving_authors(spark):
    """Made-up moves: to b at 10:30 and back to a two days later; user 2 has no profile."""
    at = lambda day, time: f"2026-03-{day:02d} {time}"
    history = spark.createDataFrame(
        [(1, "a", "x", at(2, "10:00:00")), (1, "b", None, at(2, "10:30:00")), (1, None, "x", at(4, "09:00:00"))],
        "userId long, city string, state string, valid_from string").withColumn("valid_from", F.col("valid_from").cast("timestamp"))
    stamps = [at(1, "23:00:00"), at(2, "10:00:00"), at(2, "10:29:59"), at(2, "10:30:00"), at(3, "00:00:00"), at(4, "09:00:00")]
    rows = [(k, 1, s) for k, s in enumerate(stamps)] + [(9, 2, stamps[0])]
    posts = spark.createDataFrame(rows, "id long, userId long, at string").select(
        "id", "userId", F.lit(1).alias("views"), F.struct(F.lit(1).alias("likes"), F.lit(0).alias("dislikes")).alias("reactions"),
        F.col("at").cast("timestamp").alias("fetched_at"))
    versions = landing.post_versions(posts, jobs._valid_posts(spark, folder("sf0.001")).limit(0))
    found = {r.postId: (r.city, r.state, r.known_then) for r in changes.posts_with_city_then(versions, history).collect()}
    assert found == {0: ("a", "x", False), 1: ("a", "x", True), 2: ("a", "x", True), 3: ("b", None, True), 4: ("b", None, True),
                     5: (None, "x", True), 9: (None, None, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_like_baselines_by_period(spark, scale):
    found = jobs.like_baselines_by_period(spark, folder(scale))
    exact = duck_rows(duck(folder(scale)), changes_sql.LIKE_STATISTICS_BY_PERIOD)
    assert rows_of(found.select("first_day", "last_day", "posts", "n", "mean", "stddev")) == exact
    posts = jobs.current_posts(spark, folder(scale), ["fetched_at"]).where("likes is not null")
    likes = posts.select(F.to_date("fetched_at"), "likes").collect()
    for r in found.collect():
        values = sorted(v for day, v in likes if r.first_day <= day <= r.last_day)
        for p, quartile in ((0.25, r.q1), (0.75, r.q3)):
            if values:
                first, last = bisect_left(values, quartile) + 1, bisect_right(values, quartile)
                rank = math.ceil(p * len(values))
                assert first <= last and first - 0.01 * len(values) <= rank <= last + 0.01 * len(values)
            else:
                assert quartile is None and r.lower_bound is None
        if values:
            assert (r.lower_bound, r.upper_bound) == (r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1))
