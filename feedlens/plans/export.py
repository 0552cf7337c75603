"""Runs that write their results: the full report export and table ingests.

``export_reports`` is the reporting run: it reads the stored tables once,
lands the current flat ``users`` and ``posts`` tables as Parquet under the
output folder (which also cuts the lineage, so a lost executor recomputes
from those files rather than from the raw tables), then computes every
report from them and writes each one as delimited text in its own folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.versions import latest
from feedlens.plans import landing, reports
from feedlens.sources.pages import newest_first
from feedlens.sinks import write_delimited, write_table

# The reports of a reporting run, in run order: name -> report(users, posts).
REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "users_flat": lambda u, p: u,
    "posts_flat": lambda u, p: p,
    "users_posts_merged": reports.users_posts_merged,
    "top_10_posts": lambda u, p: reports.top_10_posts(p),
    "top_liked_users": reports.top_liked_users,
    "created_posts": reports.created_posts,
    "average_likes_per_post_per_user": reports.average_likes_per_post_per_user,
    "inactive_users": reports.inactive_users,
    "top_3_cities": reports.top_3_cities,
    "top_3_cities_by_total": reports.top_3_cities_by_total,
    "more_likes_than_views": reports.more_likes_than_views,
    "more_reactions_than_views": lambda u, p: reports.more_reactions_than_views(p),
    "likes_per_user_iqr": reports.likes_per_user_iqr,
    "likes_per_user_z_score": reports.likes_per_user_z_score,
    "likes_per_post_iqr": reports.likes_per_post_iqr,
    "likes_per_post_z_score": reports.likes_per_post_z_score,
    "likes_per_view_iqr": lambda u, p: reports.likes_per_view_iqr(p),
    "likes_per_view_z_score": lambda u, p: reports.likes_per_view_z_score(p),
    "likes_per_reaction_iqr": lambda u, p: reports.likes_per_reaction_iqr(p),
    "likes_per_reaction_z_score": lambda u, p: reports.likes_per_reaction_z_score(p),
}


def export_reports(spark: SparkSession, users: DataFrame, posts: DataFrame, out_dir: str,
                   sep: str = "|", names: list[str] | None = None, parallel: int = 4) -> DataFrame:
    """Write every report under ``out_dir/<report>``; return ``report, rows``.

    ``users`` and ``posts`` are the flat tables; they are written once to
    ``out_dir/_sources`` and every report reads those files. The reports are
    independent, so up to ``parallel`` of them are submitted at a time from
    driver threads and share the cluster.
    """
    sources = os.path.join(out_dir, "_sources")
    write_table(users, os.path.join(sources, "users"))
    write_table(posts, os.path.join(sources, "posts"))
    u = spark.read.parquet(os.path.join(sources, "users"))
    p = spark.read.parquet(os.path.join(sources, "posts"))

    def run(name: str) -> tuple[str, int]:
        report = REPORTS[name](u, p)
        target = os.path.join(out_dir, name)
        written = Observation()
        write_delimited(report.observe(written, F.count(F.lit(1)).alias("rows")), target, sep)
        return name, written.get["rows"]

    wanted = names or list(REPORTS)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(run, wanted))
    return spark.createDataFrame(counts, "report string, rows bigint")


def _quarantine_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("request_id", "resource", "record_index", "reason")


def ingest_posts(api_pages: DataFrame, out_dir: str) -> str:
    """Write the flat posts table from landed pages, replacing the old one, and
    set aside the quarantined responses; returns the table's path.

    Bodies are parsed and checked once; the checked records are kept for the
    two writes and released afterwards.
    """
    table = os.path.join(out_dir, "posts")
    checked = landing.checked_post_records(api_pages, ["posts"]).persist()
    try:
        valid = checked.where(F.col("reason").isNull())
        write_table(latest(valid, ["postId"], newest_first()).select(*landing.POST_OUT), table)
        write_table(_quarantine_rows(checked), os.path.join(out_dir, "posts_quarantine"))
    finally:
        checked.unpersist()
    return table


def ingest_users(api_pages: DataFrame, out_dir: str) -> str:
    """Write the flat users table from landed pages, replacing the old one, and
    set aside the quarantined responses; returns the table's path."""
    table = os.path.join(out_dir, "users")
    checked = landing.checked_user_records(api_pages).persist()
    try:
        valid = checked.where(F.col("reason").isNull())
        write_table(latest(valid, ["userId"], newest_first())
                    .select("userId", "firstName", "lastName", "city", "state"), table)
        write_table(_quarantine_rows(checked), os.path.join(out_dir, "users_quarantine"))
    finally:
        checked.unpersist()
    return table


def upsert_posts(posts_table: DataFrame, api_pages: DataFrame, out_dir: str) -> str:
    """Write stored posts merged with landed records; quarantine invalid records.

    Landed bodies are parsed and checked once for both writes.
    """
    table = os.path.join(out_dir, "posts_merged")
    checked = landing.checked_post_records(api_pages).persist()
    try:
        valid = checked.where(F.col("reason").isNull())
        write_table(landing.merge_post_versions(posts_table, valid), table)
        write_table(_quarantine_rows(checked), os.path.join(out_dir, "posts_quarantine"))
    finally:
        checked.unpersist()
    return table


def upsert_users(profiles_table: DataFrame, api_pages: DataFrame, out_dir: str) -> str:
    """Write stored profiles merged with landed user records; quarantine invalid ones."""
    table = os.path.join(out_dir, "users_merged")
    checked = landing.checked_user_records(api_pages).persist()
    try:
        valid = checked.where(F.col("reason").isNull())
        write_table(landing.merge_user_versions(profiles_table, valid), table)
        write_table(_quarantine_rows(checked), os.path.join(out_dir, "users_quarantine"))
    finally:
        checked.unpersist()
    return table


def merged_posts_as_stored(merged: DataFrame) -> DataFrame:
    """Shape a merged posts table like the stored ``posts`` table, so it can be
    merged again (re-applying the same pages then changes nothing)."""
    return merged.select(F.col("postId").alias("id"), "userId",
                         F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("body"),
                         "views", F.struct("likes", "dislikes").alias("reactions"), "fetched_at")


def merged_users_as_stored(merged: DataFrame) -> DataFrame:
    """Shape a merged users table like the stored ``profiles`` table."""
    address = F.when(F.col("city").isNotNull() | F.col("state").isNotNull(), F.struct("city", "state"))
    return merged.select(F.col("userId").alias("id"), "firstName", "lastName", "gender",
                         address.alias("address"), "fetched_at")


def complete_run(stopped: DataFrame, resumed: DataFrame, out_dir: str) -> str:
    """Write a resumed fetch run's records, and as text the advertised pages still without an answer."""
    table = os.path.join(out_dir, "records")
    write_table(landing.complete_run(stopped, resumed), table)
    write_delimited(landing.restart_missing_pages(stopped.unionByName(resumed)), os.path.join(out_dir, "missing_pages"))
    return table


def fetch_cohort_posts(api_pages: DataFrame, out_dir: str) -> str:
    """Write the cohort's posts gathered from landed filter and lookup responses."""
    table = os.path.join(out_dir, "cohort_posts")
    write_table(landing.cohort_posts_fetch(api_pages), table)
    return table
