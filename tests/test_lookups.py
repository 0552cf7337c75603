"""Fields sent per day, reconciled posts and erased accounts, against SQL and made-up responses."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import folder
from feedlens.plans import jobs, lookups, lookups_sql
from feedlens.plans.fields import field_drift
from feedlens.sources.tables import API_PAGES_SCHEMA, read_lookup_pages, read_posts, read_table
from helpers import duck, duck_rows, rows_of

CASES = {
    "field_drift": lookups_sql.FIELD_DRIFT,
    "posts_reconcile": lookups_sql.POSTS_RECONCILE,
    "erase_closed_accounts": lookups_sql.ERASE_CLOSED_ACCOUNTS,
}
TABLES = ("profiles", "posts", "api_pages", "lookup_pages")


def plain(rows):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, scale, name):
    got = plain(rows_of(getattr(jobs, name)(spark, folder(scale))))
    want = plain(duck_rows(duck(folder(scale)), CASES[name]))
    assert len(got) == len(want) > 0
    assert got == want


def responses(spark, rows):
    """Landed responses made up for a test: (request_id, source, path, status, minute, body)."""
    made = [(i, source, "users/{id}/posts", path, 0, 30, 1, status, None, None, body) for i, source, path, status, _, body in rows]
    at = {r[0]: r[4] for r in rows}
    stamp = F.timestamp_seconds(F.lit(1772600000) + 60 * F.create_map(*[F.lit(x) for kv in at.items() for x in kv])[F.col("request_id")])
    return (spark.createDataFrame(made, API_PAGES_SCHEMA).withColumn("fetched_at", stamp).withColumn("landed_at", stamp))


def post(i, user, **more):
    return {"id": i, "userId": user, "views": 1, "reactions": {"likes": 1, "dislikes": 0}} | more


def page(total, *posts):
    return json.dumps({"posts": posts, "total": total, "skip": 0, "limit": 30})


def test_types_of_fields(spark):
    """Made-up records with a value of every JSON type."""
    body = '{"posts":[{"id":1,"a":1.0,"b":1e3,"c":[1],"d":true,"e":{"f":null,"g":"x"}},{"id":"2","a":null,"A":12345678901234567890}, 7],"total":2}'
    rows = responses(spark, [(1, "h", "/posts", 200, 0, body), (1, "h", "/posts", 200, 0, body), (2, "h", "/posts", 200, 0, "{")])
    found = {r.field: (r.records, r.present, r.nulls, r.types, r.declared) for r in field_drift(rows).collect()}
    assert found == {
        "id": (2, 2, 0, ["integer", "string"], True), "a": (2, 2, 1, ["number"], False), "A": (2, 1, 0, ["integer"], False),
        "b": (2, 1, 0, ["number"], False), "c": (2, 1, 0, ["array"], False), "d": (2, 1, 0, ["boolean"], False),
        "e": (2, 1, 0, ["object"], False), "e.f": (2, 1, 1, [], False), "e.g": (2, 1, 0, ["string"], False),
        "userId": (2, 0, 0, [], True), "views": (2, 0, 0, [], True), "reactions": (2, 0, 0, [], True),
        "reactions.likes": (2, 0, 0, [], True), "reactions.dislikes": (2, 0, 0, [], True)}


def test_only_fully_read_users_lose_posts(spark, tmp_path):
    """Made-up lookups: user 1 is read on both hosts, user 2 on one of two, user 3 is gone, user 4 was not asked for."""
    stored = read_posts(spark, folder("sf0.001")).limit(1)
    posts = stored.select(F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.lit(u).alias("u")) for p, u in
                                              [(10, 1), (11, 1), (20, 2), (21, 2), (30, 3), (40, 4)]])).alias("k"), *stored.columns[2:]).select(
        F.col("k.p").cast("long").alias("id"), F.col("k.u").cast("long").alias("userId"), *stored.columns[2:])
    pages = responses(spark, [
        (1, "a", "/users/1/posts", 200, 1, page(2, post(10, 1), post(12, 1))), (2, "b", "/users/1/posts", 200, 2, page(0)),
        (3, "a", "/users/2/posts", 200, 3, page(1, post(20, 2, views="9"))), (4, "b", "/users/2/posts", 503, 4, None),
        (5, "a", "/users/3/posts", 404, 5, None)])
    first = spark.read.parquet(lookups.write_reconciled_posts(posts, pages, str(tmp_path / "a")))
    assert {r.postId: r.state for r in first.collect()} == {
        10: "returned", 11: "removed", 12: "added", 20: "returned", 21: "kept", 30: "removed", 40: "kept"}
    assert [r.postId for r in spark.read.parquet(str(tmp_path / "a" / "quarantine")).collect()] == [20]


def test_reconciling_again_changes_nothing(spark, tmp_path):
    posts, pages = read_posts(spark, folder("sf0.01")), read_lookup_pages(spark, folder("sf0.01"))
    lookups.write_reconciled_posts(posts, pages, str(tmp_path / "a"))
    once = spark.read.parquet(str(tmp_path / "a" / "posts"))
    assert once.columns == posts.columns
    lookups.write_reconciled_posts(once, pages, str(tmp_path / "b"))
    assert rows_of(once) == rows_of(spark.read.parquet(str(tmp_path / "b" / "posts")))


def test_erased_text():
    """Made-up bodies: whole ones, and ones that were cut off at every place."""
    body = page(3, post(1, 5), post(2, 6, note='"posts":[ }'), post(3, 5))
    for gone in ({5}, {6}, {5, 6}, {7}):
        left = json.loads(lookups.without_records(body, gone))
        assert left == json.loads(body) | {"posts": [p for p in json.loads(body)["posts"] if p["userId"] not in gone]}
    assert lookups.without_records(body, {7}) == body
    second = body.index('{"id": 2')
    for end in range(second, body.index('{"id": 3')):
        cut = lookups.without_records(body[:end], {6})
        assert '"id": 2' not in cut and '"id": 1' in cut
        assert lookups.without_records(body[:end], {7}, asked=6) == body[:end]


def test_nothing_is_left_of_closed_accounts(spark, tmp_path):
    where = folder("sf0.01")
    tables = {name: read_table(spark, where, name) for name in TABLES}
    # The posts of an existing user are asked for again, and the made-up answers say that the account is closed.
    user = lookups.landed_owners(tables["lookup_pages"]).groupBy("userId").count().orderBy(F.desc("count")).first().userId
    hosts = [r.source for r in tables["lookup_pages"].select("source").distinct().collect()]
    closing = responses(spark, [(10**12 + i, h, f"/users/{user}/posts", 404, 10**5, None) for i, h in enumerate(hosts)])
    tables["lookup_pages"] = tables["lookup_pages"].unionByName(closing)
    erased = spark.read.parquet(lookups.erase_accounts(tables, str(tmp_path)))
    gone = {r.userId: r for r in erased.collect()}
    assert gone[user].post_rows > 0 and gone[user].landed_records > 0
    left = {r.userId: r[1:] for r in jobs.erase_closed_accounts(spark, str(tmp_path)).collect()}
    assert left == {u: (0, 0, 0) for u in gone}
    for name in ("api_pages", "lookup_pages"):
        after = read_table(spark, str(tmp_path), name)
        assert after.count() == tables[name].count()
        others = lambda t: rows_of(lookups.landed_owners(t).where(~F.col("userId").isin(list(gone))).groupBy("userId").count())
        assert others(after) == others(tables[name])
        assert not after.where(F.col("body").rlike(f'"userId": ?{user}[^0-9]')).count()
    assert os.path.isdir(tmp_path / "posts.parquet")
