"""Releases of reports appear as a whole, or not at all."""

from __future__ import annotations

import pytest

from conftest import folder
from feedlens.plans import changes_sql, export, jobs, releases
from helpers import duck, duck_rows, rows_of


def test_both_releases_match_sql(spark):
    where = folder("sf0.001")
    assert rows_of(jobs.reports_publish(spark, where)) == duck_rows(duck(where), changes_sql.REPORTS_PUBLISH)


def test_failed_run_leaves_the_earlier_release(spark, tmp_path, monkeypatch):
    users, posts = jobs._both(spark, folder("sf0.001"))
    monkeypatch.setattr(export, "REPORTS", {"users_flat": lambda u, p: u, "posts_flat": lambda u, p: p})
    root = str(tmp_path)
    assert releases.publish(spark, users, posts, root) == 1
    with pytest.raises(ValueError):
        releases.read_report(spark, root, "no such report", users.schema)

    def fails(u, p):
        raise RuntimeError("made-up failure after the first report")

    monkeypatch.setitem(export.REPORTS, "posts_flat", fails)
    with pytest.raises(RuntimeError):
        releases.publish(spark, users.limit(1), posts, root)
    assert releases.read_report(spark, root, "users_flat", users.schema).count() == users.count()
    assert {(r.release, r.current) for r in releases.published_reports(spark, root).collect()} == {(1, True)}
    monkeypatch.setitem(export.REPORTS, "posts_flat", lambda u, p: p)
    assert releases.publish(spark, users.limit(1), posts, root) == 2
    assert releases.read_report(spark, root, "users_flat", users.schema).count() == 1
