"""The live paged source and keyed lookups, driven by recorded responses.

Every response here is made up for the tests: a recorded run with throttling,
server errors, a missing user, a cut-off body and a short last page.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import replay
from feedlens.plans import landing
from feedlens.sources import live
from feedlens.sources.tables import API_PAGES_SCHEMA

T0 = dt.datetime(2026, 3, 10)
FIELDS = "id,userId,views,reactions"


def _post(i, user):
    return {"id": i, "userId": user, "views": 10 * i, "reactions": {"likes": i, "dislikes": 0}}


def _page(records, total, skip):
    return json.dumps({"posts": records, "total": total, "skip": skip, "limit": 30})


def _rows():
    rows, rid = [], 0

    def add(path, status, body, attempt=1, resource="posts", skip=0):
        nonlocal rid
        rid += 1
        t = T0 + dt.timedelta(seconds=rid)
        rows.append((rid, "api.test", resource, path, skip, 30, attempt, status, t, t, body))

    p0 = f"/posts?limit=30&skip=0&select={FIELDS}"
    p1 = f"/posts?limit=30&skip=30&select={FIELDS}"
    add(p0, 429, None)
    add(p0, 200, _page([_post(i, 1) for i in range(30)], 35, 0), attempt=2)
    add(p1, 503, "<html>busy</html>", skip=30)
    add(p1, 200, _page([_post(i, 2) for i in range(30, 35)], 35, 30), attempt=2, skip=30)
    add("/users/1/posts", 200, _page([_post(1, 1)], 1, 0), resource="users/{id}/posts")
    add("/users/2/posts", 404, '{"message":"not found"}', resource="users/{id}/posts")
    for a in range(1, 6):
        add("/users/3/posts", 503, None, attempt=a, resource="users/{id}/posts")
    add("/users/4/posts", 200, '{"posts":[{"id":9', resource="users/{id}/posts")
    return rows


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    spark.sparkContext.addPyFile(replay.__file__)


@pytest.fixture(scope="module")
def recorded(tmp_path_factory):
    path = tmp_path_factory.mktemp("recorded") / "api_pages.parquet"
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(API_PAGES_SCHEMA)
    cols = list(zip(*_rows()))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
    pq.write_table(table, str(path))
    return str(path)


def test_paged_read_retries_and_combines_pages(spark, recorded):
    df = live.read_pages(spark, "posts", transport="replay:Replay", recorded=recorded, backoff_base="0", pages_per_partition="1")
    assert df.count() == 35
    assert df.rdd.getNumPartitions() == 2
    assert df.where(F.col("reactions.likes") == 34).count() == 1


def test_empty_resource_gives_declared_schema(spark, tmp_path):
    path = tmp_path / "api_pages.parquet"
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(API_PAGES_SCHEMA)
    row = [1, "api.test", "posts", f"/posts?limit=30&skip=0&select={FIELDS}", 0, 30, 1, 200, T0, T0,
           _page([], 0, 0)]
    pq.write_table(pa.Table.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, schema)],
                                        schema=schema), str(path))
    df = live.read_pages(spark, "posts", transport="replay:Replay", recorded=str(path), backoff_base="0")
    assert df.count() == 0 and df.schema == live.POSTS_SCHEMA


def test_retry_policy():
    calls, sleeps = [], []

    class Scripted:
        def __init__(self, statuses):
            self.statuses = list(statuses)

        def get(self, path, headers):
            calls.append(headers)
            status = self.statuses.pop(0)
            return status, "{}" if status == 200 else None

    assert live.fetch(Scripted([429, 500, 200]), "/x", {"Authorization": "Bearer t"}, sleep=sleeps.append) == "{}"
    assert sleeps == [1.0, 2.0] and calls[0]["Authorization"] == "Bearer t"
    with pytest.raises(live.FetchError) as err:
        live.fetch(Scripted([503] * 5), "/x", {}, sleep=sleeps.append)
    assert err.value.status == 503 and len(calls) == 8
    with pytest.raises(live.FetchError):
        live.fetch(Scripted([404, 200]), "/x", {}, sleep=sleeps.append)
    assert len(calls) == 9
    assert sleeps[2:] == [1.0, 2.0, 4.0, 8.0]


def test_filter_goes_to_filter_endpoint():
    path = live.page_path("users", 60, 30, ["id"], ("gender", "fe male&x"))
    assert path == "/users/filter?key=gender&value=fe%20male%26x&limit=30&skip=60&select=id"


def test_lookup_children(spark, recorded):
    keys = spark.createDataFrame([(1,), (2,), (1,), (4,), (3,)], "id bigint")
    ok = live.lookup_children(keys.where("id <= 2"), "id", transport="replay:Replay", recorded=recorded, backoff_base="0")
    assert [(r.lookup_user, r.id) for r in ok.collect()] == [(1, 1)]
    skipped = live.lookup_children(keys, "id", transport="replay:Replay", recorded=recorded, backoff_base="0", failed_pages="skip")
    assert skipped.count() == 1
    with pytest.raises(Exception):
        live.lookup_children(keys, "id", transport="replay:Replay", recorded=recorded, backoff_base="0").collect()


def test_decode_records_types():
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    total, rows = live.decode_records('{"users":[{"id":"7","name":5},{"id":8,"name":"Zoë"}],"total":2}',
                                      "users", schema)
    assert total == 2 and rows == [(None, None), (8, "Zoë")]
    with pytest.raises(ValueError):
        live.decode_records('{"users":[', "users", schema)


def _write_recorded(path, rows):
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(API_PAGES_SCHEMA)
    cols = list(zip(*rows))
    pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)],
                                        schema=schema), str(path))


def test_resume_fetches_only_missing_pages(spark, tmp_path):
    def row(rid, skip, status, body, attempt=1):
        t = T0 + dt.timedelta(seconds=rid)
        return (rid, "api.test", "posts", f"/posts?limit=30&skip={skip}&select={FIELDS}", skip, 30, attempt,
                status, t, t, body)

    pages = {s: _page([_post(i, 1) for i in range(s, min(s + 30, 70))], 70, s) for s in (0, 30, 60)}
    first_run = [row(1, 0, 200, pages[0])] + [row(1 + a, 30, 503, None, a) for a in range(1, 6)]
    second_run = [row(20, 30, 429, None), row(21, 30, 200, pages[30], 2), row(22, 60, 200, pages[60]),
                  row(23, 0, 500, None)]
    first, second = tmp_path / "first.parquet", tmp_path / "second.parquet"
    _write_recorded(first, first_run)
    _write_recorded(second, second_run)

    landed = spark.read.parquet(str(first))
    missing = landing.restart_missing_pages(landed)
    assert sorted(r.skip for r in missing.collect()) == [30, 60]
    refetched = live.fetch_pages(missing, transport="replay:Replay", recorded=str(second), backoff_base="0")
    assert sorted((r.skip, r.status, r.attempt) for r in refetched.collect()) == [(30, 200, 2), (60, 200, 1)]
    combined = landing.paged_scan(landed.unionByName(refetched))
    assert sorted(r.id for r in combined.collect()) == list(range(70))


def test_failed_pages_are_rows(spark, tmp_path):
    """Made-up responses of two hosts: pages that fail at once, five times, are cut off, or succeed."""
    def row(rid, source, skip, status, attempt=1, body=None):
        t = T0 + dt.timedelta(seconds=rid)
        return (rid, source, "posts", f"/posts?limit=30&skip={skip}&select={FIELDS}", skip, 30, attempt, status, t, t, body)

    path = tmp_path / "pages.parquet"
    _write_recorded(path, [row(1, "a", 0, 200, body=_page([_post(1, 1)], 90, 0)), row(2, "b", 0, 403), row(3, "a", 60, 200, body="{")]
                    + [row(3 + a, "a", 30, 503, a, "busy") for a in range(1, 6)])
    listed = spark.createDataFrame([("a", "posts", 0), ("b", "posts", 0), ("a", "posts", 30), ("b", "posts", 30), ("a", "posts", 30)],
                                   "source string, resource string, skip int")
    fetched = live.fetch_pages(listed, transport="replay:Replay", recorded=str(path), backoff_base="0")
    assert fetched.schema.simpleString() == API_PAGES_SCHEMA.simpleString()
    assert sorted((r.source, r.skip, r.status, r.attempt) for r in fetched.collect()) == [
        ("a", 0, 200, 1), ("a", 30, 503, 5), ("b", 0, 403, 1), ("b", 30, 404, 1)]
    schema = T.StructType([*live.POSTS_SCHEMA.fields, T.StructField("failed", T.StringType())])
    read = live.read_pages(spark, "posts", schema, failed_column="failed", transport="replay:Replay", recorded=str(path),
                           source="a", backoff_base="0").collect()
    assert sorted((r.id or 0, r.failed or "") for r in read) == [
        (0, f"/posts?limit=30&skip=30&select={FIELDS}"), (0, f"/posts?limit=30&skip=60&select={FIELDS}"), (1, "")]


def test_page_grid_across_chunks(spark):
    from feedlens.plans.landing import page_grid
    totals = spark.createDataFrame([("a", "posts", 0), ("a", "users", 1), ("b", "posts", 61), ("c", "posts", 150)],
                                   "source string, resource string, total bigint")
    got = sorted((r.source, r.resource, r.skip) for r in page_grid(totals, "total", 30, chunk_pages=2).collect())
    want = sorted([("a", "users", 0)] + [("b", "posts", s) for s in (0, 30, 60)]
                  + [("c", "posts", s) for s in range(0, 150, 30)])
    assert got == want


def test_equality_filter_is_pushed_to_the_api(spark, tmp_path):
    def row(rid, skip, body):
        t = T0 + dt.timedelta(seconds=rid)
        path = f"/users/filter?key=gender&value=female&limit=30&skip={skip}&select=id"
        return (rid, "api.test", "users/filter", path, skip, 30, 1, 200, t, t, body)

    first = json.dumps({"users": [{"id": i} for i in range(30)], "total": 32, "skip": 0, "limit": 30})
    second = json.dumps({"users": [{"id": 30}, {"id": 31}], "total": 32, "skip": 30, "limit": 30})
    path = tmp_path / "api_pages.parquet"
    _write_recorded(path, [row(1, 0, first), row(2, 30, second)])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("gender", T.StringType())])
    df = live.read_pages(spark, "users", schema, transport="replay:Replay", recorded=str(path), backoff_base="0",
                         token="made-up-token").where(F.col("gender") == "female")
    rows = df.collect()
    assert sorted(r.id for r in rows) == list(range(32))
    assert {r.gender for r in rows} == {"female"}


def test_listed_pages_are_requested_by_many_tasks(spark, recorded):
    listed = spark.createDataFrame([("api.test", "posts", i * 30) for i in range(500)], "source string, resource string, skip int")
    fetched = live.fetch_pages(listed, transport="replay:Replay", recorded=recorded, backoff_base="0")
    assert fetched.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_lookups_are_requested_by_many_tasks(spark, recorded):
    users = spark.createDataFrame([(i,) for i in range(500)], "id long")
    found = live.lookup_children(users, "id", transport="replay:Replay", recorded=recorded, backoff_base="0", failed_pages="skip")
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
