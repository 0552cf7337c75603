"""Users, posts and how they relate.

The flat ``users`` and ``posts`` tables are the grain every report starts
from. Their relationship is ``posts.userId -> users.userId``, not enforced:
some posts name unknown users, many users have no post, and a single author
can own a large share of all posts.

Joins are shaped for that skew. Per-user measures are aggregated from posts
first (a partial aggregate collapses the hot author map-side) and only then
joined to users one-to-one. The row-level ``merge`` is an inner join, whose
skewed partitions adaptive execution can split, plus an anti-join for users
without posts, instead of a left outer join whose skewed right side could not
be split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.ratios import safe_ratio
from feedlens.operators.versions import latest

USER_COLUMNS = ["userId", "firstName", "lastName", "city", "state"]
POST_COLUMNS = ["postId", "userId", "views", "likes", "dislikes"]
MERGED_COLUMNS = USER_COLUMNS + ["postId", "views", "likes", "dislikes"]


def flatten(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Select and rename; dotted names lift struct fields (a NULL struct gives NULLs)."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst)
                       for dst, src in mapping.items()])


def flat_users(profiles: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Newest profile per id as ``userId, firstName, lastName, city, state``."""
    mapping = {"userId": "id", "firstName": "firstName", "lastName": "lastName",
               "city": "address.city", "state": "address.state"}
    for c in extra:
        mapping[c] = c
    return flatten(latest(profiles), mapping)


def flat_posts(posts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Newest post record per id as ``postId, userId, views, likes, dislikes``."""
    mapping = {"postId": "id", "userId": "userId", "views": "views",
               "likes": "reactions.likes", "dislikes": "reactions.dislikes"}
    for c in extra:
        mapping[c] = c
    return flatten(latest(posts), mapping)


def merge(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Users left-joined to posts: one row per matched post, plus one
    NULL-padded row per user without posts. Posts of unknown users drop out."""
    matched = posts.join(users, "userId", "inner")
    idle = idle_users(users, posts)
    padded = idle.select(*USER_COLUMNS, *[F.lit(None).cast(posts.schema[c].dataType).alias(c)
                                          for c in ("postId", "views", "likes", "dislikes")])
    return matched.select(*MERGED_COLUMNS).unionByName(padded)


def known_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts whose author is a known user (semi-join; skewed keys are split by AQE)."""
    return posts.join(users.select("userId"), "userId", "left_semi")


def unknown_author_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts whose author id matches no user."""
    return posts.join(users.select("userId"), "userId", "left_anti")


def author_ids(posts: DataFrame) -> DataFrame:
    """Distinct author ids. The partial aggregate removes repeats map-side, so a
    hot author adds one row per map task to the shuffle, not one per post."""
    return posts.select("userId").distinct()


def idle_users(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Users who wrote no post; a post with NULL counters still counts as written."""
    return users.join(author_ids(posts), "userId", "left_anti")


def post_totals(posts: DataFrame, by: Sequence[str] = ("userId",)) -> DataFrame:
    """Per key: post count and counter sums (NULL sum when no non-null value)."""
    return (posts.groupBy(*by)
                 .agg(F.count("postId").alias("total_posts"),
                      F.sum(F.col("likes").cast("bigint")).alias("total_likes"),
                      F.sum(F.col("dislikes").cast("bigint")).alias("total_dislikes"),
                      F.sum(F.col("views").cast("bigint")).alias("total_views")))


def user_totals(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Every user with post count (0 if none) and like/dislike/view totals.

    Posts are aggregated per author before the join, so the join is
    one-to-one and a prolific author costs one row, not millions.
    """
    totals = post_totals(posts)
    return (users.join(totals, "userId", "left")
                 .withColumn("total_posts", F.coalesce(F.col("total_posts"), F.lit(0).cast("bigint"))))


def average_likes_per_post(users: DataFrame, posts: DataFrame) -> DataFrame:
    """total_likes, total_posts and their guarded ratio per user."""
    return (user_totals(users, posts)
            .select("userId", "total_likes", "total_posts",
                    safe_ratio("total_likes", "total_posts").alias("average_likes_per_user")))


def group_totals(users: DataFrame, posts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Users, posts and likes per group of user attributes (NULL is its own group)."""
    per_user = user_totals(users, posts)
    return (per_user.groupBy(*by)
                    .agg(F.count(F.lit(1)).alias("total_users"),
                         F.sum("total_posts").alias("total_posts"),
                         F.sum("total_likes").alias("total_likes")))
