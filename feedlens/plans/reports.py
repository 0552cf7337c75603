"""The engagement reports, one lazy function each.

Every report takes the flat ``users`` (``userId, firstName, lastName, city,
state``) and ``posts`` (``postId, userId, views, likes, dislikes``) frames
built by ``feedlens.operators.activity`` and returns a DataFrame; none of
them starts a job. Reports that read "merged" rows see only posts of known
users; the others see every post, unknown authors included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.ratios import exceeds, safe_ratio, total_reactions
from feedlens.operators import activity
from feedlens.operators.outliers import iqr_outliers, z_score_outliers
from feedlens.operators.ranking import leaders, top_k


# --- tables -----------------------------------------------------------------

def users_posts_merged(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Users with their posts; users without posts get one NULL-padded row."""
    return activity.merge(users, posts)


# --- leaderboards and activity --------------------------------------------------

def top_10_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most-liked posts of all authors, ties on postId."""
    return top_k(posts.select(*activity.POST_COLUMNS), "likes", k, ["postId"])


def top_liked_users(users: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most likes in total, ties on userId."""
    totals = activity.user_totals(users, posts).select("userId", "total_likes")
    return top_k(totals, "total_likes", k, ["userId"])


def created_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Post count per user, zeros included, ordered by userId."""
    return (activity.user_totals(users, posts).select("userId", "total_posts")
            .orderBy("userId"))


def average_likes_per_post_per_user(users: DataFrame, posts: DataFrame) -> DataFrame:
    """total_likes / total_posts per user (NULL with no posts or no likes)."""
    return activity.average_likes_per_post(users, posts)


def inactive_users(users: DataFrame, posts: DataFrame) -> DataFrame:
    """One row: how many users wrote no post."""
    return (activity.idle_users(users, posts)
            .agg(F.count(F.lit(1)).alias("total_inactive_users")))


def top_3_cities(users: DataFrame, posts: DataFrame, k: int = 3) -> DataFrame:
    """Each city's leading user(s) by total likes, the k best leaders overall.

    A city appears twice when its leaders tie; the city name is compared
    exactly as stored.
    """
    per_user = activity.user_totals(users, posts).select("userId", "city", "total_likes")
    lead = leaders(per_user, ["city"], "total_likes").withColumn("city_rank", F.lit(1))
    return top_k(lead, "total_likes", k, ["userId"]).select("userId", "city", "total_likes", "city_rank")


def top_3_cities_by_total(users: DataFrame, posts: DataFrame, k: int = 3) -> DataFrame:
    """The k cities whose users received the most likes in total."""
    per_city = activity.group_totals(users, posts, ["city"]).select("city", "total_likes")
    return top_k(per_city, "total_likes", k, ["city"])


# --- consistency checks ----------------------------------------------------------

def more_likes_than_views(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts of known users with likes strictly above views."""
    return (activity.known_posts(users, posts)
            .where(exceeds("likes", "views"))
            .select("userId", "postId", "likes", "views")
            .orderBy("userId", "postId"))


def more_reactions_than_views(posts: DataFrame) -> DataFrame:
    """Posts (any author) whose likes + dislikes strictly exceed views."""
    return (posts.where(exceeds(total_reactions(), "views"))
            .select("userId", "postId", "likes", "dislikes", "views")
            .orderBy("userId", "postId"))


# --- outliers ---------------------------------------------------------------------

def _per_user_likes(users: DataFrame, posts: DataFrame) -> DataFrame:
    return activity.user_totals(users, posts).select("userId", "total_likes")


def likes_per_user_iqr(users: DataFrame, posts: DataFrame, factor: float = 1.5,
                       relative_error: float = 0.0) -> DataFrame:
    return (iqr_outliers(_per_user_likes(users, posts), "total_likes", factor,
                         relative_error=relative_error)
            .orderBy("userId"))


def likes_per_user_z_score(users: DataFrame, posts: DataFrame, threshold: float = 3.0) -> DataFrame:
    return z_score_outliers(_per_user_likes(users, posts), "total_likes", threshold).orderBy("userId")


def _known_post_likes(users: DataFrame, posts: DataFrame) -> DataFrame:
    return activity.known_posts(users, posts).select("userId", "postId", "likes")


def likes_per_post_iqr(users: DataFrame, posts: DataFrame, factor: float = 1.5) -> DataFrame:
    return iqr_outliers(_known_post_likes(users, posts), "likes", factor).orderBy("userId", "postId")


def likes_per_post_z_score(users: DataFrame, posts: DataFrame, threshold: float = 3.0) -> DataFrame:
    return z_score_outliers(_known_post_likes(users, posts), "likes", threshold).orderBy("userId", "postId")


def _likes_per_view(posts: DataFrame) -> DataFrame:
    return posts.select("userId", "postId", "likes", "views",
                        safe_ratio("likes", "views").alias("likes_per_view"))


def likes_per_view_iqr(posts: DataFrame, factor: float = 1.5) -> DataFrame:
    return iqr_outliers(_likes_per_view(posts), "likes_per_view", factor).orderBy("userId", "postId")


def likes_per_view_z_score(posts: DataFrame, threshold: float = 3.0) -> DataFrame:
    return z_score_outliers(_likes_per_view(posts), "likes_per_view", threshold).orderBy("userId", "postId")


def _likes_per_reaction(posts: DataFrame) -> DataFrame:
    return posts.select("userId", "postId", "likes", "dislikes",
                        safe_ratio("likes", total_reactions()).alias("likes_per_reaction"))


def likes_per_reaction_iqr(posts: DataFrame, factor: float = 1.5, relative_error: float = 0.0) -> DataFrame:
    """Ordered by author; the author column is not part of the output."""
    return (iqr_outliers(_likes_per_reaction(posts), "likes_per_reaction", factor,
                         relative_error=relative_error)
            .orderBy("userId", "postId").drop("userId"))


def likes_per_reaction_z_score(posts: DataFrame, threshold: float = 3.0) -> DataFrame:
    return (z_score_outliers(_likes_per_reaction(posts), "likes_per_reaction", threshold)
            .orderBy("userId", "postId").drop("userId"))


def engagement_ratios(posts: DataFrame) -> DataFrame:
    """Per post: total reactions and the guarded likes-per-view / per-reaction ratios."""
    return posts.select("postId", "userId",
                        total_reactions().alias("total_reactions"),
                        safe_ratio("likes", "views").alias("likes_per_view"),
                        safe_ratio("likes", total_reactions()).alias("likes_per_reaction"))
