"""Every report and landed-page plan equals its DuckDB statement, on the
regular tables and on the small copy with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from conftest import folder
from feedlens.plans import jobs, landing_sql, report_sql
from helpers import duck, duck_rows, rows_of

CASES = {
    "users_flat": report_sql.USERS_FLAT,
    "posts_flat": report_sql.POSTS_FLAT,
    "users_posts_merged": report_sql.USERS_POSTS_MERGED,
    "top_10_posts": report_sql.TOP_10_POSTS,
    "top_liked_users": report_sql.TOP_LIKED_USERS,
    "created_posts": report_sql.CREATED_POSTS,
    "average_likes_per_post_per_user": report_sql.AVERAGE_LIKES_PER_POST_PER_USER,
    "inactive_users": report_sql.INACTIVE_USERS,
    "top_3_cities": report_sql.TOP_3_CITIES,
    "top_3_cities_by_total": report_sql.TOP_3_CITIES_BY_TOTAL,
    "more_likes_than_views": report_sql.MORE_LIKES_THAN_VIEWS,
    "more_reactions_than_views": report_sql.MORE_REACTIONS_THAN_VIEWS,
    "likes_per_user_iqr": report_sql.LIKES_PER_USER_IQR,
    "likes_per_user_z_score": report_sql.LIKES_PER_USER_Z_SCORE,
    "likes_per_post_iqr": report_sql.LIKES_PER_POST_IQR,
    "likes_per_post_z_score": report_sql.LIKES_PER_POST_Z_SCORE,
    "likes_per_view_iqr": report_sql.LIKES_PER_VIEW_IQR,
    "likes_per_view_z_score": report_sql.LIKES_PER_VIEW_Z_SCORE,
    "likes_per_reaction_iqr": report_sql.LIKES_PER_REACTION_IQR,
    "likes_per_reaction_z_score": report_sql.LIKES_PER_REACTION_Z_SCORE,
    "mean_stddev_of_likes": report_sql.MEAN_STDDEV,
    "quartiles_exact": report_sql.QUARTILES_EXACT,
    "engagement_ratios": report_sql.ENGAGEMENT_RATIOS,
    "latest_posts": report_sql.LATEST_POSTS,
    "latest_profiles": report_sql.LATEST_PROFILES,
    "user_activity_summary": report_sql.USER_ACTIVITY_SUMMARY,
    "city_totals": report_sql.CITY_TOTALS,
    "city_totals_normalized": report_sql.CITY_TOTALS_NORMALIZED,
    "state_totals": report_sql.STATE_TOTALS,
    "city_state_totals": report_sql.CITY_STATE_TOTALS,
    "city_leaders": report_sql.CITY_LEADERS,
    "top_3_posts_per_user": report_sql.TOP_3_POSTS_PER_USER,
    "cohort_activity": report_sql.COHORT_ACTIVITY,
    "posts_per_user_histogram": report_sql.POSTS_PER_USER_HISTOGRAM,
    "flagged_posts_per_user": report_sql.FLAGGED_POSTS_PER_USER,
    "inactive_user_list": report_sql.INACTIVE_USER_LIST,
    "orphan_posts": report_sql.ORPHAN_POSTS,
    "zero_denominator_posts": report_sql.ZERO_DENOMINATOR_POSTS,
    "null_counter_posts": report_sql.NULL_COUNTER_POSTS,
    "iqr_outliers_by_city": report_sql.IQR_OUTLIERS_BY_CITY,
    "z_score_outliers_by_city": report_sql.Z_SCORE_OUTLIERS_BY_CITY,
    "anomaly_flags_per_post": report_sql.ANOMALY_FLAGS_PER_POST,
    "post_versions": report_sql.POST_VERSIONS,
    "profile_versions": report_sql.PROFILE_VERSIONS,
    "filtered_scan": report_sql.FILTERED_SCAN,
    "cohort_posts": report_sql.COHORT_POSTS,
    "user_posts_text": report_sql.USER_POSTS_TEXT,
    "profiles_as_of": report_sql.PROFILES_AS_OF,
    "likes_concentration": report_sql.LIKES_CONCENTRATION,
    "json_page_decode": landing_sql.JSON_PAGE_DECODE,
    "union_batches": landing_sql.UNION_BATCHES,
    "pages_quarantine": landing_sql.PAGES_QUARANTINE,
    "page_manifest": landing_sql.PAGE_MANIFEST,
    "restart_missing_pages": landing_sql.RESTART_MISSING_PAGES,
    "fetch_attempt_audit": landing_sql.FETCH_ATTEMPT_AUDIT,
    "out_of_order_landings": landing_sql.OUT_OF_ORDER_LANDINGS,
    "post_counter_changes": landing_sql.POST_COUNTER_CHANGES,
    "keyed_lookup": landing_sql.KEYED_LOOKUP,
    "lookup_completeness": landing_sql.LOOKUP_COMPLETENESS,
    "paged_scan": landing_sql.PAGED_SCAN,
    "paged_scan_fields": landing_sql.PAGED_SCAN_FIELDS,
    "posts_ingest_plan": landing_sql.POSTS_INGEST,
    "users_ingest_plan": landing_sql.USERS_INGEST,
    "posts_upsert_plan": landing_sql.POSTS_UPSERT,
    "users_upsert_plan": landing_sql.USERS_UPSERT,
    "cohort_posts_fetch": landing_sql.COHORT_POSTS_FETCH,
    "cohort_fetch_flow": landing_sql.COHORT_FETCH_FLOW,
    "profile_history": landing_sql.PROFILE_HISTORY,
    "full_run": landing_sql.FULL_RUN,
    "csv_sink_roundtrip": report_sql.CSV_SINK_ROUNDTRIP,
    "city_name_variants": report_sql.CITY_NAME_VARIANTS,
    "retry_backoff_audit": landing_sql.RETRY_BACKOFF_AUDIT,
    "daily_engagement_by_city": report_sql.DAILY_ENGAGEMENT_BY_CITY,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, scale, name):
    where = folder(scale)
    got = rows_of(getattr(jobs, name)(spark, where))
    want = duck_rows(duck(where), CASES[name])
    assert len(got) == len(want)
    assert got == want


def test_reports_export_counts(spark):
    where = folder("sf0.001")
    got = rows_of(jobs.reports_export(spark, where))
    want = duck_rows(duck(where), report_sql.REPORTS_EXPORT)
    assert got == want
