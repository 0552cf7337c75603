"""Hand-made users and posts covering ties, NULLs, orphans, zero denominators
and values on a fence. Names and numbers are made up for the tests."""

from __future__ import annotations

import pytest

from feedlens.plans import insights, reports

USERS = [
    (1, "Ann", "Lee", "Springfield", "IL"),
    (2, "Bo", "Ray", "Springfield", "IL"),
    (3, "Cy", "Fox", "Dover", "DE"),
    (4, "Di", "Orr", "Dover", "DE"),
    (5, "Ed", "Kay", "Salem", "OR"),
    (6, "Fay", "Ng", None, None),
]
POSTS = [
    (10, 1, 100, 30, 10),
    (11, 1, 0, 0, 0),
    (12, 2, 20, 30, 0),
    (13, 3, 50, 50, 0),
    (14, 4, 10, 5, 6),
    (15, 6, 10, None, None),
    (16, 99, 1, 9, 0),
]


@pytest.fixture(scope="module")
def frames(spark):
    users = spark.createDataFrame(USERS, "userId bigint, firstName string, lastName string, city string, state string")
    posts = spark.createDataFrame(POSTS, "postId bigint, userId bigint, views int, likes int, dislikes int")
    return users, posts


def test_merged_pads_idle_users_and_drops_orphans(frames):
    merged = reports.users_posts_merged(*frames).collect()
    assert len(merged) == 7
    assert {r.postId for r in merged} == {10, 11, 12, 13, 14, 15, None}
    assert [r.userId for r in merged if r.postId is None] == [5]


def test_top_posts_breaks_ties_on_post_id(frames):
    got = [r.postId for r in reports.top_10_posts(frames[1], k=3).collect()]
    assert got == [13, 10, 12]


def test_created_posts_counts_zero(frames):
    got = {r.userId: r.total_posts for r in reports.created_posts(*frames).collect()}
    assert got == {1: 2, 2: 1, 3: 1, 4: 1, 5: 0, 6: 1}


def test_average_likes_uses_post_count(frames):
    got = {r.userId: r.average_likes_per_user for r in reports.average_likes_per_post_per_user(*frames).collect()}
    assert got == {1: 15.0, 2: 30.0, 3: 50.0, 4: 5.0, 5: None, 6: None}


def test_inactive_users_counts_null_likes_as_active(frames):
    assert reports.inactive_users(*frames).collect()[0].total_inactive_users == 1


def test_top_3_cities_keeps_tied_leaders(frames):
    got = [tuple(r) for r in reports.top_3_cities(*frames).collect()]
    assert got == [(3, "Dover", 50, 1), (1, "Springfield", 30, 1), (2, "Springfield", 30, 1)]


def test_top_3_cities_by_total(frames):
    got = [tuple(r) for r in reports.top_3_cities_by_total(*frames).collect()]
    assert got == [("Springfield", 60), ("Dover", 55), ("Salem", None)]


def test_consistency_checks(frames):
    assert [r.postId for r in reports.more_likes_than_views(*frames).collect()] == [12]
    assert [r.postId for r in reports.more_reactions_than_views(frames[1]).collect()] == [12, 14, 16]


def test_ratios_never_fail_on_zero(frames):
    got = {r.postId: r for r in reports.engagement_ratios(frames[1]).collect()}
    assert got[11].likes_per_view is None and got[11].likes_per_reaction is None
    assert got[15].total_reactions is None
    assert got[10].likes_per_reaction == 0.75


def test_zero_and_null_counter_posts(frames):
    zero = {r.postId: (r.zero_views, r.zero_reactions) for r in insights.zero_denominator_posts(frames[1]).collect()}
    assert zero == {11: (True, True)}
    nulls = {r.postId for r in insights.null_counter_posts(frames[1]).collect()}
    assert nulls == {15}


def test_orphans_and_idle_list(frames):
    assert [r.postId for r in insights.orphan_posts(*frames).collect()] == [16]
    assert [r.userId for r in insights.inactive_user_list(*frames).collect()] == [5]


def test_city_leaders_null_city_is_a_group(frames):
    got = sorted((r.city or "", r.userId) for r in insights.city_leaders(*frames).collect())
    assert got == [("", 6), ("Dover", 3), ("Salem", 5), ("Springfield", 1), ("Springfield", 2)]


def test_top_posts_per_user(frames):
    got = [(r.userId, r.postId, r.post_rank) for r in
           insights.top_3_posts_per_user(*frames).orderBy("userId", "post_rank").collect()]
    assert got[:2] == [(1, 10, 1), (1, 11, 2)]
    assert all(r[0] != 99 for r in got)


def test_cohort_activity_always_two_rows(spark, frames):
    users = frames[0].withColumn("gender", frames[0].userId.cast("string"))
    got = {r.in_cohort: r for r in insights.cohort_activity(users, frames[1]).collect()}
    assert set(got) == {True, False}
    assert got[True].total_users == 0 and got[True].total_likes is None
    assert got[False].total_users == 6


def test_dense_rank_all(spark):
    from feedlens.operators.ranking import dense_rank_all
    rows = [(i, v) for i, v in enumerate([5, 3, None, 5, 9, 1, 3, None, 7, 2, 2, 8] * 3)]
    df = spark.createDataFrame(rows, "k int, v bigint")
    got = {r.k: r.r for r in dense_rank_all(df, "v", "r").collect()}
    order = sorted({v for _, v in rows if v is not None}, reverse=True)
    want = {k: (order.index(v) + 1 if v is not None else len(order) + 1) for k, v in rows}
    assert got == want


def test_word_engagement_counts_each_post_once(spark):
    # Made-up posts: composed and decomposed accents, a no-break space, nulls.
    rows = [(1, "Caf\u00e9 caf\u00e9", "one\u00a0two", (5, 0)), (2, "cafe\u0301", None, (None, 0)), (3, None, "", (9, 1))]
    posts = spark.createDataFrame(rows, "id long, title string, body string, reactions struct<likes:int,dislikes:int>")
    got = {r.word: tuple(r)[1:] for r in insights.word_engagement(posts).collect()}
    assert got == {"caf\u00e9": (2, 5, 2.5), "one": (1, 5, 5.0), "two": (1, 5, 5.0)}
