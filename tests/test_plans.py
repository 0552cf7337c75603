"""Plan properties: reports are lazy, read only the columns they use, keep
filters at the scan, stay in the JVM and never use a single-partition window
over raw rows."""

from __future__ import annotations

import pytest

from conftest import folder
from feedlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _job_count(spark, build):
    tracker = spark.sparkContext.statusTracker()
    group = "plan-test"
    spark.sparkContext.setJobGroup(group, "building only")
    before = len(tracker.getJobIdsForGroup(group))
    build()
    after = len(tracker.getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup("", "")
    return after - before


@pytest.mark.parametrize("name", ["top_liked_users", "likes_per_user_iqr", "engagement_ratios",
                                  "likes_per_reaction_z_score", "city_totals", "posts_upsert_plan",
                                  "pages_quarantine", "anomaly_flags_per_post"])
def test_building_a_report_starts_no_job(spark, name):
    where = folder("sf0.001")
    assert _job_count(spark, lambda: getattr(jobs, name)(spark, where)) == 0


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_post_text_is_never_read_by_counter_reports(spark):
    text = _formatted(spark, jobs.likes_per_view_iqr(spark, folder("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("title" not in s and "body" not in s for s in schemas)
    assert all("reactions:struct<likes:int>" in s for s in schemas)


def test_status_filter_reaches_the_scan(spark):
    text = _formatted(spark, jobs.json_page_decode(spark, folder("sf0.001")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and all("EqualTo(status,200)" in p and "EqualTo(resource,posts)" in p for p in pushed)


@pytest.mark.parametrize("name", ["top_liked_users", "likes_per_post_iqr", "anomaly_flags_per_post",
                                  "pages_quarantine", "posts_upsert_plan", "top_3_posts_per_user"])
def test_reports_use_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, folder("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_single_partition_window_over_rows(spark):
    plan = _plan(jobs.top_3_posts_per_user(spark, folder("sf0.001")))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["average_likes_per_post_per_user", "engagement_ratios", "likes_per_reaction_iqr",
                                  "zero_denominator_posts", "pages_quarantine", "restart_missing_pages"])
def test_same_answers_with_ansi_off(spark, name):
    from helpers import rows_of
    where = folder("odd")
    strict = rows_of(getattr(jobs, name)(spark, where))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = rows_of(getattr(jobs, name)(spark, where))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert strict == lenient
