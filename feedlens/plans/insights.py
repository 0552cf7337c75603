"""Reports beyond the basic set: group totals, leaders, cohorts, data checks.

Same conventions as ``feedlens.plans.reports``: flat ``users`` and ``posts``
in, a lazy DataFrame out. Group keys are compared exactly as stored and a
NULL key is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.ratios import exceeds, safe_ratio, total_reactions
from feedlens.functions.text import distinct_words, name_key
from feedlens.operators import activity
from feedlens.operators.outliers import iqr_fences, iqr_outliers, z_score_outliers
from feedlens.operators.quantiles import mean_stddev
from feedlens.operators.ranking import dense_rank_all, leaders, top_per_group
from feedlens.operators.versions import version_summary
from feedlens.session import scratch_dir
from feedlens.sinks import write_table

FEMALE = "female"


def user_activity_summary(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Per user: posts, likes, dislikes, views and likes per view."""
    return (activity.user_totals(users, posts)
            .select("userId", "city", "total_posts", "total_likes", "total_dislikes", "total_views",
                    safe_ratio("total_likes", "total_views").alias("likes_per_view")))


def city_totals(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Users, posts and likes per city, densely ranked by likes.

    The rank runs over one row per city, an already aggregated frame.
    """
    per_city = activity.group_totals(users, posts, ["city"])
    return (dense_rank_all(per_city, "total_likes", "city_rank")
            .select("city", "total_users", "total_posts", "total_likes", "city_rank"))


def city_totals_normalized(users: DataFrame, posts: DataFrame) -> DataFrame:
    """City totals after merging case, surrounding-space and Unicode variants.

    Totals are first aggregated per stored name, so the normalizing UDF sees
    each distinct name once.
    """
    per_name = activity.group_totals(users, posts, ["city"])
    return (per_name.withColumn("city_key", name_key("city"))
            .groupBy("city_key")
            .agg(F.sum("total_users").alias("total_users"),
                 F.sum("total_posts").alias("total_posts"),
                 F.sum("total_likes").alias("total_likes")))


def state_totals(users: DataFrame, posts: DataFrame) -> DataFrame:
    return activity.group_totals(users, posts, ["state"]).select(
        "state", "total_users", "total_posts", "total_likes")


def city_state_totals(users: DataFrame, posts: DataFrame) -> DataFrame:
    return activity.group_totals(users, posts, ["city", "state"]).select(
        "city", "state", "total_users", "total_posts", "total_likes")


def city_leaders(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Per city, every user with the city's greatest total likes."""
    per_user = activity.user_totals(users, posts).select("city", "userId", "total_likes")
    return leaders(per_user, ["city"], "total_likes")


def top_3_posts_per_user(users: DataFrame, posts: DataFrame, k: int = 3) -> DataFrame:
    """Each known user's k most-liked posts, ties on postId."""
    # Ranked before the semi-join: every task then ships k posts per author at most.
    best = top_per_group(posts.select("userId", "postId", "likes"), ["userId"], "likes", k, "post_rank",
                         "row_number", ["postId"])
    return activity.known_posts(users, best)


def cohort_flag(gender_col: str = "gender", value: str = FEMALE):
    """Exact, case- and space-sensitive membership; NULL is not a member."""
    return F.coalesce(F.col(gender_col) == F.lit(value), F.lit(False))


def cohort_activity(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Engagement of cohort members against everyone else: always two rows."""
    per_user = activity.user_totals(users, posts).withColumn("in_cohort", cohort_flag())
    agg = (per_user.groupBy("in_cohort")
                   .agg(F.count(F.lit(1)).alias("total_users"),
                        F.count_if(F.col("total_posts") > 0).alias("active_users"),
                        F.sum("total_posts").alias("total_posts"),
                        F.sum("total_likes").alias("total_likes")))
    sides = users.sparkSession.createDataFrame([(True,), (False,)], "in_cohort boolean")
    out = sides.join(F.broadcast(agg), "in_cohort", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("in_cohort",
                      F.coalesce("total_users", zero).alias("total_users"),
                      F.coalesce("active_users", zero).alias("active_users"),
                      F.coalesce("total_posts", zero).alias("total_posts"),
                      "total_likes",
                      safe_ratio("total_likes", "total_posts").alias("average_likes_per_post"))


def posts_per_user_histogram(users: DataFrame, posts: DataFrame) -> DataFrame:
    """How many users wrote each number of posts, zero included."""
    return (activity.user_totals(users, posts).groupBy("total_posts")
            .agg(F.count(F.lit(1)).alias("users")))


def flagged_posts_per_user(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Per known user, counts of posts failing each consistency check."""
    # Counted before the semi-join: every task then ships one row per author.
    counts = (posts.groupBy("userId")
                   .agg(F.count_if(exceeds("likes", "views")).alias("likes_over_views"),
                        F.count_if(exceeds(total_reactions(), "views")).alias("reactions_over_views"))
                   .where((F.col("likes_over_views") > 0) | (F.col("reactions_over_views") > 0)))
    return activity.known_posts(users, counts)


def inactive_user_list(users: DataFrame, posts: DataFrame) -> DataFrame:
    return activity.idle_users(users, posts).select(*activity.USER_COLUMNS)


def orphan_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    return activity.unknown_author_posts(users, posts).select(*activity.POST_COLUMNS)


def zero_denominator_posts(posts: DataFrame) -> DataFrame:
    """Posts whose views or total reactions are zero."""
    zero_views = F.coalesce(F.col("views") == 0, F.lit(False))
    zero_reactions = F.coalesce(total_reactions() == 0, F.lit(False))
    return (posts.select("postId", zero_views.alias("zero_views"), zero_reactions.alias("zero_reactions"))
                 .where(F.col("zero_views") | F.col("zero_reactions")))


def null_counter_posts(posts: DataFrame) -> DataFrame:
    """Posts with at least one missing counter."""
    return (posts.select("postId", "userId",
                         F.col("views").isNull().alias("null_views"),
                         F.col("likes").isNull().alias("null_likes"),
                         F.col("dislikes").isNull().alias("null_dislikes"))
                 .where(F.col("null_views") | F.col("null_likes") | F.col("null_dislikes")))


def iqr_outliers_by_city(users: DataFrame, posts: DataFrame, factor: float = 1.5) -> DataFrame:
    """Users whose total likes lie on or outside their own city's Tukey fences."""
    per_user = activity.user_totals(users, posts).select("userId", "city", "total_likes")
    return iqr_outliers(per_user, "total_likes", factor, by=["city"]).select(
        "userId", "city", "total_likes", "upper_bound", "lower_bound")


def z_score_outliers_by_city(users: DataFrame, posts: DataFrame, threshold: float = 3.0) -> DataFrame:
    per_user = activity.user_totals(users, posts).select("userId", "city", "total_likes")
    return z_score_outliers(per_user, "total_likes", threshold, by=["city"]).select(
        "userId", "city", "total_likes", "mean", "stddev", "total_likes_z_score", "abs_z_score")


def anomaly_flags_per_post(users: DataFrame, posts: DataFrame, factor: float = 1.5,
                           threshold: float = 3.0) -> DataFrame:
    """One row per post failing any consistency check or per-post outlier test.

    The three measures (likes of known posts, likes per view, likes per
    reaction) are stacked as ``(measure, value)`` rows so that one grouped
    quantile plan and one grouped mean/deviation aggregate serve all of them;
    the resulting single row of statistics is broadcast to every post.
    """
    measures = ["likes", "per_view", "per_reaction"]
    known_ids = users.select("userId", F.lit(True).alias("_known"))
    base = (posts.join(known_ids, "userId", "left")
                 .withColumn("_known", F.coalesce("_known", F.lit(False)))
                 .withColumn("per_view", safe_ratio("likes", "views"))
                 .withColumn("per_reaction", safe_ratio("likes", total_reactions())))
    values = {"likes": F.when(F.col("_known"), F.col("likes").cast("double")),
              "per_view": F.col("per_view"), "per_reaction": F.col("per_reaction")}
    stacked = (base.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value"))
                                               for m, v in values.items()])).alias("_s"))
                   .select("_s.measure", "_s.value"))
    fences = iqr_fences(stacked, "value", factor, by=["measure"])
    spread = mean_stddev(stacked, "value", by=["measure"])
    per_measure = fences.join(spread, "measure", "full")
    stats = per_measure.groupBy().pivot("measure", measures).agg(
        F.first("upper_bound").alias("hi"), F.first("lower_bound").alias("lo"),
        F.first("mean").alias("mean"), F.first("stddev").alias("sd"))
    flagged = base.crossJoin(F.broadcast(stats))

    def outside(m: str):
        v = values[m]
        return (v <= F.col(f"{m}_lo")) | (v >= F.col(f"{m}_hi"))

    def far(m: str):
        z = F.try_divide(values[m] - F.col(f"{m}_mean"), F.col(f"{m}_sd"))
        return F.abs(z) >= F.lit(threshold)

    flags = {
        "likes_over_views": F.col("_known") & exceeds("likes", "views"),
        "reactions_over_views": exceeds(total_reactions(), "views"),
        "likes_iqr": outside("likes"),
        "likes_z": far("likes"),
        "view_ratio_iqr": outside("per_view"),
        "view_ratio_z": far("per_view"),
        "reaction_ratio_iqr": outside("per_reaction"),
        "reaction_ratio_z": far("per_reaction"),
    }
    out = flagged.select("postId", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()])
    any_flag = F.lit(False)
    for n in flags:
        any_flag = any_flag | F.col(n)
    return out.where(any_flag)


def post_versions(posts_table: DataFrame) -> DataFrame:
    """Stored posts with more than one row: copies, versions, counter changes."""
    return version_summary(posts_table, "id", "fetched_at", ["views", "reactions"], "counters_changed").select(
        "id", "copies", "versions", "first_fetched", "last_fetched", "counters_changed")


def profile_versions(profiles_table: DataFrame) -> DataFrame:
    """Stored users with more than one row: copies, versions, address moves."""
    return version_summary(profiles_table, "id", "fetched_at", ["address"], "address_changed").select(
        "id", "copies", "versions", "address_changed")


def cohort_ids(profiles_latest: DataFrame) -> DataFrame:
    """Ids of current users in the cohort (gender equal to 'female' exactly)."""
    return profiles_latest.where(cohort_flag()).select("id")


def cohort_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts of cohort users, as a semi-join of posts on the cohort."""
    cohort = users.where(cohort_flag()).select("userId")
    return posts.join(cohort, "userId", "left_semi").select(*activity.POST_COLUMNS)


def user_posts_text(users: DataFrame, posts_text: DataFrame) -> DataFrame:
    """Title and body of cohort users' posts: ``id, title, body, userId``."""
    cohort = users.where(cohort_flag()).select("userId")
    return (posts_text.join(cohort, "userId", "left_semi")
            .select(F.col("postId").alias("id"), "title", "body", "userId"))


def city_name_variants(users: DataFrame) -> DataFrame:
    """Per canonical city key, each stored spelling and its number of users.

    Shows which raw names ``city_totals_normalized`` merges. Users are counted
    per stored name first, so the normalizing UDF sees distinct names only.
    """
    per_name = users.groupBy("city").agg(F.count(F.lit(1)).alias("users"))
    return (per_name.withColumn("city_key", name_key("city"))
            .select("city_key", "city", "users"))


def daily_engagement_by_city(users: DataFrame, posts_table: DataFrame) -> DataFrame:
    """Per city and fetch day, the posts and likes of the city's users as of the
    end of that day (the newest version of every post fetched by then).

    Each stored version adds its post to its author's city on its fetch day
    and, when it replaces an older version, removes the older one from that
    version's city. Summing these changes per (city, day) and running them
    over the days gives every day's totals without materializing a snapshot
    per day. Rows exist for (city, day) pairs where something changed; days
    are UTC dates, whatever the session time zone. ``users`` are the current
    flat users.
    """
    versions = posts_table.select("id", "userId", F.col("reactions.likes").alias("likes"), "fetched_at").distinct()
    w = Window.partitionBy("id").orderBy("fetched_at")
    versions = (versions.withColumn("_prev_user", F.lag("userId").over(w))
                        .withColumn("_prev_likes", F.lag("likes").over(w))
                        .withColumn("_first", F.row_number().over(w) == 1)
                        .withColumn("day", F.date_from_unix_date(
                            F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))))
    added = versions.select("day", "userId", F.lit(1).alias("d_posts"),
                            F.coalesce(F.col("likes").cast("bigint"), F.lit(0)).alias("d_likes"),
                            F.col("likes").isNotNull().cast("int").alias("d_counted"))
    removed = versions.where(~F.col("_first")).select(
        "day", F.col("_prev_user").alias("userId"), F.lit(-1).alias("d_posts"),
        (-F.coalesce(F.col("_prev_likes").cast("bigint"), F.lit(0))).alias("d_likes"),
        (-F.col("_prev_likes").isNotNull().cast("int")).alias("d_counted"))
    changes = (added.unionByName(removed)
               .groupBy("userId", "day").agg(F.sum("d_posts").alias("d_posts"), F.sum("d_likes").alias("d_likes"),
                                            F.sum("d_counted").alias("d_counted")))
    per_city = (changes.join(users.select("userId", "city"), "userId")
                .groupBy("city", "day").agg(F.sum("d_posts").alias("d_posts"), F.sum("d_likes").alias("d_likes"),
                                           F.sum("d_counted").alias("d_counted")))
    running = Window.partitionBy("city").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = (per_city.withColumn("total_posts", F.sum("d_posts").over(running))
                   .withColumn("_counted", F.sum("d_counted").over(running))
                   .withColumn("_likes", F.sum("d_likes").over(running)))
    return out.select("city", "day", F.col("total_posts").cast("bigint").alias("total_posts"),
                      F.when(F.col("_counted") > 0, F.col("_likes")).cast("bigint").alias("total_likes"))


def likes_concentration(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Per tenth of the users with likes known, from most to least liked: users, likes and shares.

    Users are numbered without a global sort in one task: they are dealt out in
    ranges of the order, written once, and each range starts where the one
    before it ends.
    """
    spark = users.sparkSession
    totals = (activity.user_totals(users, posts).select("userId", "total_likes")
              .where(F.col("total_likes").isNotNull()))
    path = scratch_dir(spark, "ranked-users")
    write_table(totals.repartitionByRange(F.col("total_likes").desc(), F.col("userId"))
                .withColumn("part", F.spark_partition_id()), path)
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"),
                          F.sum("size").over(Window.partitionBy()).alias("n"))
    inside = Window.partitionBy("part").orderBy(F.col("total_likes").desc(), "userId")
    place = F.col("start") + F.row_number().over(inside)
    tenths = (ranged.join(starts, "part").withColumn("place", place)
              .groupBy(F.expr("cast((10 * place + n - 1) div n as int)").alias("tenth"))
              .agg(F.count(F.lit(1)).alias("users"), F.sum("total_likes").alias("total_likes")))
    everyone = F.sum("total_likes").over(Window.partitionBy())
    so_far = F.sum("total_likes").over(Window.orderBy("tenth"))
    return tenths.select("tenth", "users", "total_likes",
                         F.when(everyone != 0, F.col("total_likes") / everyone).alias("likes_share"),
                         F.when(everyone != 0, so_far / everyone).alias("cumulative_share"))


def word_engagement(posts: DataFrame) -> DataFrame:
    """Per word of post titles and bodies: posts that use it, their likes, and likes per post."""
    used = posts.select(F.explode(distinct_words("title", "body")).alias("word"), F.col("reactions.likes").alias("likes"))
    return (used.groupBy("word").agg(F.count(F.lit(1)).alias("total_posts"), F.sum("likes").alias("total_likes"))
            .withColumn("average_likes_per_post", F.col("total_likes") / F.col("total_posts")))
