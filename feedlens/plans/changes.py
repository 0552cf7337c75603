"""What newly landed users and posts change: ranks, cities at the time of a post, and stored totals."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.ranking import competition_ranks
from feedlens.operators.versions import latest
from feedlens.plans import landing
from feedlens.sinks import write_table


def like_rank_changes(users: DataFrame, versions: DataFrame) -> DataFrame:
    """Every user's likes and rank with the stored posts alone, and with the landed ones too.

    ``versions`` are ``landing.post_versions``. One aggregation finds both states of every post, and each author's
    sums follow from one more, so a prolific author costs one row per task.
    """
    version = F.struct("fetched_at", "_from_page", "request_id", "record_index", "userId", "likes")
    posts = versions.groupBy("postId").agg(F.max(F.when(~F.col("_from_page"), version)).alias("old"), F.max(version).alias("new"))
    no_likes = F.lit(None).cast("int")
    states = F.explode(F.array(
        F.struct(F.col("old.userId").alias("userId"), F.col("old.likes").alias("before"), no_likes.alias("after")),
        F.struct(F.col("new.userId").alias("userId"), no_likes.alias("before"), F.col("new.likes").alias("after"))))
    sums = (posts.select(states.alias("state")).select("state.*").groupBy("userId")
            .agg(F.sum("before").alias("likes_before"), F.sum("after").alias("likes_after")))
    known = users.select("userId").join(sums, "userId", "left")
    ranked = competition_ranks(known, {"likes_before": "rank_before", "likes_after": "rank_after"})
    return ranked.select("userId", "likes_before", "likes_after", "rank_before", "rank_after",
                         (F.col("rank_before") - F.col("rank_after")).alias("rank_change"))


def posts_with_city_then(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Every version of a post with the city that its author lived in when it was fetched.

    ``history`` is ``landing.profile_history``. A post older than its author's first period gets that one, with
    ``known_then`` false.

    Posts and the starts of periods are merged as events in order of time, hour by hour: each hour knows the period
    that it starts with. So the posts of a prolific author are ordered in many tasks, and no post meets all periods.
    """
    posts = latest(versions, ["postId", "fetched_at"], landing.newest_version_first())
    place = F.struct(F.col("valid_from").alias("since"), "city", "state")
    columns = ["postId", "userId", "views", "likes", "dislikes"]
    starts = history.select("userId", F.col("valid_from").alias("fetched_at"), place.alias("place"))
    events = (posts.select(*columns, "fetched_at").unionByName(starts, allowMissingColumns=True)
              .withColumn("hour", F.date_trunc("hour", "fetched_at")))
    by_hour = Window.partitionBy("userId").orderBy("hour")
    hours = (events.groupBy("userId", "hour").agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
             .select("userId", "hour", F.min("earliest").over(Window.partitionBy("userId")).alias("first"),
                     F.max("latest").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("carried")))
    # A period that starts with the post's own stamp holds it, so it comes first.
    inside = Window.partitionBy("userId", "hour").orderBy("fetched_at", F.col("postId").asc_nulls_first())
    so_far = F.max("place").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = events.join(hours, ["userId", "hour"]).withColumn("then", F.coalesce(so_far, "carried"))
    home = F.coalesce("then", "first")
    return placed.where(F.col("postId").isNotNull()).select(
        "postId", "fetched_at", "userId", "views", "likes", "dislikes", home["city"].alias("city"), home["state"].alias("state"),
        F.when(F.col("first").isNotNull(), F.col("then").isNotNull()).alias("known_then"))


# --- totals per city, kept up to date --------------------------------------------------------

_TOTALS = ["users", "posts", "likes", "counted"]


def _added(df: DataFrame, key: str) -> DataFrame:
    """Sums per key; ``counted`` posts have likes, so that a sum without any can be told from 0."""
    return df.groupBy(key).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _TOTALS if c in df.columns])


def _signed(key: Column, name: str, sign: int, **totals: Column) -> Column:
    return F.struct(key.alias(name), *[(F.lit(sign) * F.coalesce(v.cast("long"), F.lit(0))).alias(k) for k, v in totals.items()])


def _post_part(author: str, likes: str, sign: int) -> Column:
    return _signed(F.col(author), "userId", sign, posts=F.lit(1), likes=F.col(likes), counted=F.col(likes).isNotNull())


def store_city_totals(users: DataFrame, posts: DataFrame, out_dir: str) -> None:
    """Count the current users and posts once, and write their totals per author and per city."""
    authors, cities = os.path.join(out_dir, "authors"), os.path.join(out_dir, "cities")
    write_table(_added(posts.select(_post_part("userId", "likes", 1).alias("part")).select("part.*"), "userId"), authors)
    known = users.join(users.sparkSession.read.parquet(authors), "userId", "left").withColumn("users", F.lit(1))
    write_table(_added(known, "city"), cities)


def _newer(records: DataFrame, stored: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Newest landed version of every record that replaces a stored one or is new, with the stored ``columns`` as ``old ...``."""
    order = [F.desc("fetched_at"), F.desc("request_id"), F.desc("record_index")]
    old = stored.select(key, F.col("fetched_at").alias("old fetched_at"), *[F.col(c).alias(f"old {c}") for c in columns])
    both = latest(records, [key], order).join(old, key, "left")
    return both.where(F.col("old fetched_at").isNull() | (F.col("fetched_at") >= F.col("old fetched_at")))


def update_city_totals(stored_dir: str, users: DataFrame, posts: DataFrame, user_records: DataFrame,
                       post_records: DataFrame, out_dir: str) -> None:
    """Apply what valid landed records change to the totals in ``stored_dir``; write the new ones.

    ``users`` and ``posts`` are the tables that the totals were counted from, with ``fetched_at``. Each replaced
    version is taken off and its successor added. Only authors with a changed post or profile are looked up, and one
    who moves takes all posts along. Applied to tables that have the records already, nothing changes.
    """
    spark = users.sparkSession
    authors, cities = (spark.read.parquet(os.path.join(stored_dir, t)) for t in ("authors", "cities"))
    newer = _newer(post_records, posts, "postId", ["userId", "likes"])
    parts = F.explode(F.array(_post_part("old userId", "old likes", -1), _post_part("userId", "likes", 1)))
    changed = _added(newer.select(parts.alias("part")).select("part.*").where("userId is not null"), "userId")
    write_table(_added(authors.unionByName(changed), "userId"), os.path.join(out_dir, "authors"))
    moved = _newer(user_records, users, "userId", []).select("userId", F.col("city").alias("new city"), F.lit(True).alias("sent"))
    before = users.select("userId", "city", F.lit(True).alias("known"))
    renamed = changed.select("userId", *[F.col(c).alias(f"more {c}") for c in _TOTALS[1:]])
    touched = changed.select("userId").union(moved.select("userId")).distinct()
    facts = touched.join(before, "userId", "left").join(moved, "userId", "left").join(authors, "userId", "left").join(
        renamed, "userId", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    left = F.when(F.col("known"), _signed(F.col("city"), "city", -1, users=F.lit(1), **{c: F.col(c) for c in _TOTALS[1:]}))
    joined = F.when(F.col("known") | F.col("sent"), _signed(
        F.when(F.col("sent"), F.col("new city")).otherwise(F.col("city")), "city", 1, users=F.lit(1),
        **{c: zero(c) + zero(f"more {c}") for c in _TOTALS[1:]}))
    signed = facts.select(F.explode(F.array_compact(F.array(left, joined))).alias("part")).select("part.*")
    write_table(_added(cities.unionByName(signed), "city"), os.path.join(out_dir, "cities"))


def compare_city_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Totals of every city that has a user in either table."""
    both = before.withColumn("later", F.lit(False)).unionByName(after.withColumn("later", F.lit(True)))
    at = lambda c, later: F.coalesce(F.sum(F.when(F.col("later") == later, F.col(c))), F.lit(0))
    likes = lambda later: F.when(at("counted", later) > 0, at("likes", later))
    found = both.groupBy("city").agg(
        at("users", False).alias("users_before"), at("users", True).alias("users_after"),
        at("posts", False).alias("posts_before"), at("posts", True).alias("posts_after"),
        likes(False).alias("likes_before"), likes(True).alias("likes_after"))
    return found.where("users_before > 0 or users_after > 0")


# --- statistics for any period, from daily summaries ------------------------------------------

def daily_like_summaries(posts: DataFrame, sketch_size: int = 2000) -> DataFrame:
    """One row per day: posts, non-null likes, exact sums of the likes and their squares, and a quantile sketch.

    ``posts`` has ``fetched_at`` and ``likes``. Ranks read from the sketch are off by 0.3% of the values at most,
    with a chance of 99%; days and periods with fewer values than ``sketch_size`` are exact.
    """
    likes = F.col("likes").cast("long")
    return posts.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count("likes").alias("n"), F.sum(likes).alias("total"),
        F.sum(likes.cast("decimal(20,0)") * likes.cast("decimal(18,0)")).cast("decimal(38,0)").alias("squares"),
        F.kll_sketch_agg_bigint(likes, F.lit(sketch_size)).alias("sketch"))


def like_baselines(summaries: DataFrame) -> DataFrame:
    """Like statistics and Tukey fences of every period from one day with posts to another.

    Only the daily summaries are read. Each first day adds up the days after it, one by one.
    """
    so_far = summaries.select("day", F.collect_list("day").over(Window.orderBy("day")).alias("days"))
    days = so_far.select("day", F.explode("days").alias("first_day"))
    period = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    added = days.join(summaries, "day").select(
        "first_day", F.col("day").alias("last_day"), *[F.sum(c).over(period).alias(c) for c in ("posts", "n", "total")],
        F.sum("squares").over(period).cast("decimal(38,0)").alias("squares"),
        F.kll_merge_agg_bigint("sketch").over(period).alias("sketch"))
    mean = F.try_divide(F.col("total").cast("double"), F.col("n"))
    # n * squares - total ** 2 is whole and exact, so nothing is lost between two large numbers.
    spread = (F.col("n").cast("decimal(19,0)") * F.col("squares").cast("decimal(38,0)")
              - F.col("total").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)")).cast("double")
    deviation = F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n").cast("double") * (F.col("n") - 1))))
    quartile = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(p))).cast("int")
    found = added.select("first_day", "last_day", "posts", "n", mean.alias("mean"), deviation.alias("stddev"),
                         quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return found.withColumns({"lower_bound": F.col("q1") - reach, "upper_bound": F.col("q3") + reach})
