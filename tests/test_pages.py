"""Decoding and validating landed responses. All bodies here are made up for
the tests, including the deliberately broken ones."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.plans import landing
from feedlens.sources.tables import API_PAGES_SCHEMA

T0 = dt.datetime(2026, 3, 5, 12, 0, 0)


def page(rid, resource, body, status=200, skip=0, path=None, attempt=1, fetched=0, landed=0, source="s"):
    path = path or f"/{resource}?limit=30&skip={skip}"
    f = T0 + dt.timedelta(seconds=fetched)
    return (rid, source, resource, path, skip, 30, attempt, status, f, f + dt.timedelta(seconds=landed), body)


POSTS_BODY = ('{"posts":[{"id":1,"userId":2,"views":10,"reactions":{"likes":3,"dislikes":1}},'
              '{"id":"2","userId":2,"views":5},'
              '{"id":3,"userId":4,"views":null,"reactions":null,"tags":["x"]},'
              '{"id":4,"userId":4,"views":1.5},'
              '{"id":5},'
              '{"id":null,"userId":1}],"total":6,"skip":0,"limit":30}')
USERS_BODY = ('{"users":[{"id":7,"firstName":" Jos\\u00e9","lastName":"ODD","gender":"female",'
              '"address":{"city":"Rome ","state":"Lazio"},"age":40},'
              '{"id":8,"firstName":"Zoë","address":null},{"firstName":"nobody"}],"total":3,"skip":0,"limit":30}')


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        page(1, "posts", POSTS_BODY),
        page(1, "posts", POSTS_BODY),                       # landed twice
        page(2, "posts", '{"posts":[{"id":9,"userId":1', skip=30),   # cut off
        page(3, "posts", "<html>busy</html>", status=503, skip=30),
        page(4, "users", USERS_BODY, fetched=5),
        page(5, "users", None, status=429, skip=30),
    ]
    return spark.createDataFrame(rows, API_PAGES_SCHEMA)


def test_decode_keeps_every_record_and_nulls_bad_types(pages):
    got = {r.record_index: r for r in landing.json_page_decode(pages).collect()}
    assert len(got) == 6
    assert got[0].likes == 3 and got[0].dislikes == 1
    assert got[1].id is None and got[1].userId == 2          # number sent as a string
    assert got[3].views is None                              # a fraction is not an integer


def test_union_keeps_landed_copies(pages):
    assert landing.union_batches(pages).count() == 12


def test_ingest_keeps_only_valid_records(pages):
    got = sorted(r.postId for r in landing.posts_ingest(pages).collect())
    assert got == [1, 3]


def test_quarantine_reasons(pages):
    got = sorted((r.request_id, r.record_index if r.record_index is not None else -1, r.reason)
                 for r in landing.pages_quarantine(pages).collect())
    assert got == [(1, 1, "invalid_record"), (1, 3, "invalid_record"), (1, 4, "invalid_record"),
                   (1, 5, "invalid_record"), (2, -1, "unparseable_body"), (4, 2, "invalid_record")]


def test_users_text_is_kept_exactly(pages):
    got = {r.userId: r for r in landing.users_ingest(pages).collect()}
    assert got[7].firstName == " José" and got[7].lastName == "ODD" and got[7].city == "Rome "
    assert got[8].city is None and got[8].state is None
    assert set(got) == {7, 8}


def test_paged_scan_fields_drop_undeclared(pages):
    df = landing.paged_scan_fields(pages)
    assert df.columns == ["source", "skip", "record_index", "id", "firstName", "lastName", "address"]
    assert df.count() == 3


def test_manifest_and_restart(pages):
    manifest = {r.resource: r for r in landing.page_manifest(pages).collect()}
    assert (manifest["posts"].total, manifest["posts"].expected_pages, manifest["posts"].landed_pages) == (6, 1, 1)
    assert landing.restart_missing_pages(pages).count() == 0


def test_fetch_audit(spark):
    rows = [page(i, "users", None, status=503, attempt=i, path="/users?skip=0", fetched=i) for i in range(1, 6)]
    rows += [page(9, "users", None, status=429, attempt=1, path="/users?skip=30", skip=30)]
    audit = {r.path: r for r in landing.fetch_attempt_audit(spark.createDataFrame(rows, API_PAGES_SCHEMA)).collect()}
    assert audit["/users?skip=0"].exhausted and audit["/users?skip=0"].attempts == 5
    assert not audit["/users?skip=30"].exhausted and audit["/users?skip=30"].final_status == 429


def test_out_of_order_needs_a_newer_row_landed_earlier(spark):
    rows = [page(1, "posts", "{}", fetched=0, landed=100),
            page(2, "posts", "{}", fetched=10, landed=5),
            page(3, "posts", "{}", fetched=20, landed=200),
            page(4, "users", "{}", fetched=30, landed=0)]
    late = landing.out_of_order_landings(spark.createDataFrame(rows, API_PAGES_SCHEMA), bucket_seconds=1)
    assert [(r.request_id, r.delay_seconds) for r in late.collect()] == [(1, 100)]


def test_upsert_is_idempotent(spark, root):
    import os
    from feedlens.plans.export import merged_posts_as_stored
    from feedlens.sources.tables import read_api_pages, read_posts
    folder = os.path.join(root, "sf0.001")
    pages_df, stored = read_api_pages(spark, folder), read_posts(spark, folder)
    once = landing.posts_upsert(stored, pages_df)
    twice = landing.posts_upsert(merged_posts_as_stored(once), pages_df)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_checked_records_skip_empty_arrays(spark):
    rows = [page(1, "posts", '{"posts":[],"total":0,"skip":0,"limit":30}'),
            page(2, "posts", '{"posts":[{"id":1,"userId":2}],"total":1}'),
            page(3, "posts", '{"posts":[{"id":1,')]
    checked = landing.checked_post_records(spark.createDataFrame(rows, API_PAGES_SCHEMA)).collect()
    got = sorted((r.request_id, r.record_index if r.record_index is not None else -1, r.reason) for r in checked)
    assert got == [(2, 0, None), (3, -1, "unparseable_body")]


def test_users_upsert_is_idempotent(spark, root):
    import os
    from feedlens.plans.export import merged_users_as_stored
    from feedlens.sources.tables import read_api_pages, read_profiles
    where = os.path.join(root, "odd")
    pages_df, stored = read_api_pages(spark, where), read_profiles(spark, where)
    once = landing.users_upsert(stored, pages_df)
    twice = landing.users_upsert(merged_users_as_stored(once), pages_df)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_paged_scan_without_landed_pages_keeps_its_schema(spark, pages):
    nothing = pages.where("resource = 'none'")
    scan = landing.paged_scan(nothing)
    assert scan.count() == 0
    assert scan.schema.simpleString() == ("struct<source:string,skip:int,record_index:int,id:bigint,userId:bigint,"
                                          "views:int,reactions:struct<likes:int,dislikes:int>>")
    assert landing.page_manifest(nothing).count() == 0
