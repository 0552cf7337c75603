"""Jobs over a folder of stored tables: ``job(spark, folder) -> DataFrame``.

Each job reads ``profiles``, ``posts`` and/or ``api_pages`` from
``<folder>/<name>.parquet``, builds the current flat tables and returns the
report as a lazy DataFrame.

Jobs whose purpose is to write (the flat and current tables, ``posts_ingest``, ``users_ingest``,
``posts_upsert``, ``users_upsert``, ``cohort_posts_fetch``,
``csv_sink_roundtrip``, ``reports_export``) write into a fresh folder below
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators import activity
from feedlens.operators.quantiles import approx_quantiles, exact_quantiles, mean_stddev
from feedlens.operators.versions import latest
from feedlens.plans import changes, export, fields, insights, landing, lookups, releases, reports
from feedlens.session import scratch_dir
from feedlens.sinks import read_delimited, write_delimited, write_table
from feedlens.sources.tables import read_api_pages, read_lookup_pages, read_posts, read_profiles, read_table

def current_users(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """The flat users table: newest profile per id."""
    return activity.flat_users(read_profiles(spark, folder), extra)


def current_posts(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """The flat posts table: newest post record per id."""
    return activity.flat_posts(read_posts(spark, folder), extra)


def _both(spark, folder):
    return current_users(spark, folder), current_posts(spark, folder)


def _as_text(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as ``|``-separated text with a header, and return what was written."""
    target = scratch_dir(spark, name)
    write_delimited(df, target, "|")
    return read_delimited(spark, target, df.schema, "|")


def _as_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet, and return what was written."""
    target = scratch_dir(spark, name)
    write_table(df, target)
    return spark.read.schema(df.schema).parquet(target)


# --- tables ------------------------------------------------------------------------

def users_flat(spark: SparkSession, folder: str) -> DataFrame:
    return _as_text(spark, current_users(spark, folder), "users-flat")


def posts_flat(spark: SparkSession, folder: str) -> DataFrame:
    return _as_text(spark, current_posts(spark, folder), "posts-flat")


def users_posts_merged(spark: SparkSession, folder: str) -> DataFrame:
    return _as_text(spark, reports.users_posts_merged(*_both(spark, folder)), "users-posts-merged")


def latest_posts(spark: SparkSession, folder: str) -> DataFrame:
    return _as_table(spark, latest(read_posts(spark, folder)), "latest-posts")


def latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _as_table(spark, latest(read_profiles(spark, folder)), "latest-profiles")


# --- reports ------------------------------------------------------------------------

def top_10_posts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_10_posts(current_posts(spark, folder))


def top_liked_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_liked_users(*_both(spark, folder))


def created_posts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.created_posts(*_both(spark, folder))


def average_likes_per_post_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_likes_per_post_per_user(*_both(spark, folder))


def inactive_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inactive_users(*_both(spark, folder))


def top_3_cities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_3_cities(*_both(spark, folder))


def top_3_cities_by_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_3_cities_by_total(*_both(spark, folder))


def more_likes_than_views(spark: SparkSession, folder: str) -> DataFrame:
    return reports.more_likes_than_views(*_both(spark, folder))


def more_reactions_than_views(spark: SparkSession, folder: str) -> DataFrame:
    return reports.more_reactions_than_views(current_posts(spark, folder))


def likes_per_user_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.likes_per_user_iqr(*_both(spark, folder))


def likes_per_user_iqr_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.likes_per_user_iqr(*_both(spark, folder), relative_error=0.01)


def likes_per_user_z_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.likes_per_user_z_score(*_both(spark, folder))


def likes_per_post_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.likes_per_post_iqr(*_both(spark, folder))


def likes_per_post_z_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.likes_per_post_z_score(*_both(spark, folder))


def likes_per_view_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.likes_per_view_iqr(current_posts(spark, folder))


def likes_per_view_z_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.likes_per_view_z_score(current_posts(spark, folder))


def likes_per_reaction_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.likes_per_reaction_iqr(current_posts(spark, folder))


def likes_per_reaction_iqr_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.likes_per_reaction_iqr(current_posts(spark, folder), relative_error=0.01)


def likes_per_reaction_z_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.likes_per_reaction_z_score(current_posts(spark, folder))


def engagement_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return reports.engagement_ratios(current_posts(spark, folder))


# --- statistics ---------------------------------------------------------------------

def mean_stddev_of_likes(spark: SparkSession, folder: str) -> DataFrame:
    """n, mean and sample deviation of the likes of all current posts."""
    return mean_stddev(current_posts(spark, folder), "likes")


def quartiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact discrete first and third quartiles of likes."""
    return exact_quantiles(current_posts(spark, folder), "likes", [0.25, 0.75], ["q1", "q3"])


def quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of likes within a 1% rank error."""
    return approx_quantiles(current_posts(spark, folder), "likes", [0.25, 0.75], ["q1", "q3"],
                            relative_error=0.01)


# --- group totals, leaders, cohorts, checks -----------------------------------------

def _users_with_gender(spark, folder):
    return current_users(spark, folder, extra=["gender"])


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return insights.user_activity_summary(*_both(spark, folder))


def city_totals(spark: SparkSession, folder: str) -> DataFrame:
    return insights.city_totals(*_both(spark, folder))


def city_totals_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return insights.city_totals_normalized(*_both(spark, folder))


def state_totals(spark: SparkSession, folder: str) -> DataFrame:
    return insights.state_totals(*_both(spark, folder))


def city_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    return insights.city_state_totals(*_both(spark, folder))


def city_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return insights.city_leaders(*_both(spark, folder))


def top_3_posts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_3_posts_per_user(*_both(spark, folder))


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return insights.cohort_activity(_users_with_gender(spark, folder), current_posts(spark, folder))


def posts_per_user_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return insights.posts_per_user_histogram(*_both(spark, folder))


def flagged_posts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return insights.flagged_posts_per_user(*_both(spark, folder))


def inactive_user_list(spark: SparkSession, folder: str) -> DataFrame:
    return insights.inactive_user_list(*_both(spark, folder))


def orphan_posts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.orphan_posts(*_both(spark, folder))


def zero_denominator_posts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.zero_denominator_posts(current_posts(spark, folder))


def null_counter_posts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.null_counter_posts(current_posts(spark, folder))


def iqr_outliers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return insights.iqr_outliers_by_city(*_both(spark, folder))


def z_score_outliers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return insights.z_score_outliers_by_city(*_both(spark, folder))


def anomaly_flags_per_post(spark: SparkSession, folder: str) -> DataFrame:
    return insights.anomaly_flags_per_post(*_both(spark, folder))


def post_versions(spark: SparkSession, folder: str) -> DataFrame:
    return insights.post_versions(read_posts(spark, folder))


def profile_versions(spark: SparkSession, folder: str) -> DataFrame:
    return insights.profile_versions(read_profiles(spark, folder))


def filtered_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of current users in the cohort (gender = 'female', exact)."""
    return insights.cohort_ids(latest(read_profiles(spark, folder)))


def cohort_posts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.cohort_posts(_users_with_gender(spark, folder), current_posts(spark, folder))


def user_posts_text(spark: SparkSession, folder: str) -> DataFrame:
    return insights.user_posts_text(_users_with_gender(spark, folder),
                                    current_posts(spark, folder, extra=["title", "body"]))


# --- landed API responses -------------------------------------------------------------

def _pages(spark, folder):
    return read_api_pages(spark, folder)


def json_page_decode(spark: SparkSession, folder: str) -> DataFrame:
    return landing.json_page_decode(_pages(spark, folder))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    return landing.union_batches(_pages(spark, folder))


def pages_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return landing.pages_quarantine(_pages(spark, folder))


def page_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return landing.page_manifest(_pages(spark, folder))


def restart_missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return landing.restart_missing_pages(_pages(spark, folder))


def fetch_attempt_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landing.fetch_attempt_audit(_pages(spark, folder))


def out_of_order_landings(spark: SparkSession, folder: str) -> DataFrame:
    return landing.out_of_order_landings(_pages(spark, folder))


def post_counter_changes(spark: SparkSession, folder: str) -> DataFrame:
    return landing.post_counter_changes(current_posts(spark, folder), _pages(spark, folder))


def cohort_posts_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort posts from landed lookups, written as a table and read back."""
    table = export.fetch_cohort_posts(_pages(spark, folder), scratch_dir(spark, "cohort_posts"))
    return spark.read.parquet(table)


def keyed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return landing.keyed_lookup(_pages(spark, folder))


def lookup_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return landing.lookup_completeness(_pages(spark, folder))


def paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All landed posts; the pages that are still missing are written to ``missing-pages-*`` beside."""
    pages = _pages(spark, folder)
    missing = landing.restart_missing_pages(pages).where(F.col("resource") == "posts")
    write_delimited(missing, scratch_dir(spark, "missing-pages"), "|")
    return landing.paged_scan(pages)


def paged_scan_fields(spark: SparkSession, folder: str) -> DataFrame:
    return landing.paged_scan_fields(_pages(spark, folder))


def posts_ingest_plan(spark: SparkSession, folder: str) -> DataFrame:
    return landing.posts_ingest(_pages(spark, folder))


def users_ingest_plan(spark: SparkSession, folder: str) -> DataFrame:
    return landing.users_ingest(_pages(spark, folder))


def posts_upsert_plan(spark: SparkSession, folder: str) -> DataFrame:
    return landing.posts_upsert(read_posts(spark, folder), _pages(spark, folder))


def users_upsert_plan(spark: SparkSession, folder: str) -> DataFrame:
    return landing.users_upsert(read_profiles(spark, folder), _pages(spark, folder))


# --- runs that write ---------------------------------------------------------------------

def posts_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed post pages into a fresh flat posts table; return the table."""
    table = export.ingest_posts(_pages(spark, folder), scratch_dir(spark, "posts_ingest"))
    return spark.read.parquet(table)


def users_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed user pages into a fresh flat users table; return the table."""
    table = export.ingest_users(_pages(spark, folder), scratch_dir(spark, "users_ingest"))
    return spark.read.parquet(table)


def posts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed post records into the stored posts; return the merged table."""
    table = export.upsert_posts(read_posts(spark, folder), _pages(spark, folder),
                                scratch_dir(spark, "posts_upsert"))
    return spark.read.parquet(table)


def users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed user records into the stored profiles; return the merged table."""
    table = export.upsert_users(read_profiles(spark, folder), _pages(spark, folder),
                                scratch_dir(spark, "users_upsert"))
    return spark.read.parquet(table)


def csv_sink_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flat users report as pipe-separated text and read it back."""
    users = current_users(spark, folder)
    target = scratch_dir(spark, "users_csv")
    write_delimited(users, target, "|")
    return read_delimited(spark, target, users.schema, "|")


def reports_export(spark: SparkSession, folder: str) -> DataFrame:
    """The full reporting run; one row per written report with its row count."""
    users, posts = _both(spark, folder)
    return export.export_reports(spark, users, posts, scratch_dir(spark, "reports"))


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Bring users and posts up to date from the landed responses, then write every report.

    Invalid records and unparseable bodies are set aside beside the updated
    tables. Returns the merged table as it was written.
    """
    out = scratch_dir(spark, "full-run")
    pages = _pages(spark, folder)
    users = spark.read.parquet(export.upsert_users(read_profiles(spark, folder), pages, out))
    posts = spark.read.parquet(export.upsert_posts(read_posts(spark, folder), pages, out))
    users, posts = users.select(*activity.USER_COLUMNS), posts.select(*activity.POST_COLUMNS)
    delivered = os.path.join(out, "reports")
    export.export_reports(spark, users, posts, delivered)
    return read_delimited(spark, os.path.join(delivered, "users_posts_merged"),
                          reports.users_posts_merged(users, posts).schema, "|")


def reports_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reports on the stored tables, then those on the tables brought up to date."""
    root, pages = scratch_dir(spark, "releases"), _pages(spark, folder)
    releases.publish(spark, *_both(spark, folder), root)
    users, posts = landing.users_upsert(read_profiles(spark, folder), pages), landing.posts_upsert(read_posts(spark, folder), pages)
    releases.publish(spark, users.select(*activity.USER_COLUMNS), posts.select(*activity.POST_COLUMNS), root)
    return releases.published_reports(spark, root)


def cohort_fetch_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Write the posts found for the users that the cohort filter returned; account for every user's lookup."""
    pages = _pages(spark, folder)
    export.fetch_cohort_posts(pages, scratch_dir(spark, "cohort_posts"))
    return landing.cohort_lookups(pages)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's names and addresses with their periods, written as a table."""
    return _as_table(spark, landing.profile_history(read_profiles(spark, folder), _pages(spark, folder)),
                     "profile-history")


def _valid_posts(spark: SparkSession, folder: str) -> DataFrame:
    return landing.checked_post_records(_pages(spark, folder)).where(F.col("reason").isNull())


def _valid_users(spark: SparkSession, folder: str) -> DataFrame:
    return landing.checked_user_records(_pages(spark, folder)).where(F.col("reason").isNull())


def like_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the landed posts move every user in the ranking by likes."""
    users = landing.merge_user_versions(read_profiles(spark, folder), _valid_users(spark, folder))
    return changes.like_rank_changes(users, landing.post_versions(read_posts(spark, folder), _valid_posts(spark, folder)))


def posts_with_city_then(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a post with the city its author lived in at that time."""
    history = landing.profile_history(read_profiles(spark, folder), _pages(spark, folder))
    return changes.posts_with_city_then(landing.post_versions(read_posts(spark, folder), _valid_posts(spark, folder)), history)


def city_totals_update(spark: SparkSession, folder: str) -> DataFrame:
    """Store the totals per city, then apply what the landed users and posts change; compare both states."""
    stored, updated = scratch_dir(spark, "city-totals"), scratch_dir(spark, "city-totals-updated")
    users, posts = current_users(spark, folder, ["fetched_at"]), current_posts(spark, folder, ["fetched_at"])
    changes.store_city_totals(users, posts, stored)
    changes.update_city_totals(stored, users, posts, _valid_users(spark, folder), _valid_posts(spark, folder), updated)
    cities = [spark.read.parquet(os.path.join(at, "cities")) for at in (stored, updated)]
    return changes.compare_city_totals(*cities)


def like_baselines_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Like statistics of every period of days, from daily summaries that are written first."""
    posts = current_posts(spark, folder, ["fetched_at"])
    return changes.like_baselines(_as_table(spark, changes.daily_like_summaries(posts), "daily-likes"))


def field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields every source sent per day, to notice undeclared, missing or changed ones."""
    return fields.field_drift(_pages(spark, folder).unionByName(read_lookup_pages(spark, folder)))


def posts_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Write the posts table in line with the users' lookups; return what became of every post."""
    states = lookups.write_reconciled_posts(read_posts(spark, folder), read_lookup_pages(spark, folder), scratch_dir(spark, "posts-reconcile"))
    return spark.read.parquet(states).select(*activity.POST_COLUMNS, "state")


def erase_closed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all tables without the users whose accounts are closed; return what was erased of each."""
    tables = {name: read_table(spark, folder, name) for name in ("profiles", "posts", "api_pages", "lookup_pages")}
    return spark.read.parquet(lookups.erase_accounts(tables, scratch_dir(spark, "erase-accounts")))


# --- added reports -------------------------------------------------------------------------

def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return insights.city_name_variants(current_users(spark, folder))


def retry_backoff_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landing.retry_backoff_audit(_pages(spark, folder))


def daily_engagement_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return insights.daily_engagement_by_city(current_users(spark, folder), read_posts(spark, folder))


def profiles_as_of(spark: SparkSession, folder: str, as_of: str = "2026-03-15 00:00:00 UTC") -> DataFrame:
    """Every user as last fetched at or before ``as_of``, to reproduce a past report."""
    return latest(read_profiles(spark, folder).where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp")))


def likes_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all likes that goes to each tenth of the users, from most to least liked."""
    return insights.likes_concentration(*_both(spark, folder))


def word_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of post titles and bodies go with likes."""
    return insights.word_engagement(latest(read_posts(spark, folder)))
