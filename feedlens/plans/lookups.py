"""Keeping the stored tables in line with what lookups of single users say.

A lookup is a source and the user whose posts were asked for. Its responses
are rows of the resource ``users/{id}/posts``, one per attempt and page.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import json as J
from feedlens.session import ship_package
from feedlens.sinks import write_table
from feedlens.sources import pages as P

LOOKUP = "users/{id}/posts"


def _stamp() -> Column:
    return F.struct("fetched_at", "request_id")


# --- posts that the API no longer has -----------------------------------------------------

def lookup_records(pages: DataFrame) -> DataFrame:
    """Every post record that lookups answered with, and one row without a record per response that holds none.

    ``total`` is NULL unless the response is an answer: status 200, and a JSON
    object with a posts array and a total.
    """
    doc = J.parse("body")
    rows = (pages.where(F.col("resource") == LOOKUP).withColumn("user", P.lookup_user())
            .select("source", "user", "request_id", "fetched_at", "status",
                    F.when(F.col("status") == 200, F.try_variant_get(doc, "$.posts", "array<variant>")).alias("posts"),
                    F.when(F.col("status") == 200, J.as_integer(J.field(doc, "total"))).alias("total")))
    answered = F.col("posts").isNotNull() & F.col("total").isNotNull()
    rows = rows.select("source", "user", "request_id", "fetched_at", "status", F.when(answered, F.col("total")).alias("total"),
                       F.posexplode_outer(F.when(answered, F.col("posts"))).alias("record_index", "rec"))
    fields = {"postId" if name == "id" else name: value for name, value in P.post_fields().items()}
    return (rows.withColumns(fields | {"valid": F.col("record_index").isNotNull() & P.post_is_valid()}).drop("rec")
            .dropDuplicates(["source", "user", "request_id", "record_index"]))


def users_fully_read(records: DataFrame) -> DataFrame:
    """Users all of whose lookups are complete: ended by a 404, or holding as many posts as the newest answer advertises."""
    lookups = (records.where(F.col("user").isNotNull()).groupBy("source", "user")
               .agg(F.max_by("status", _stamp()).alias("status"), F.count_distinct("postId").alias("posts"),
                    F.max_by("total", F.when(F.col("total").isNotNull(), _stamp())).alias("total")))
    complete = (F.col("status") == 404) | F.coalesce(F.col("posts") >= F.col("total"), F.lit(False))
    return lookups.groupBy("user").agg(F.min(complete).alias("read")).where("read").select(F.col("user").alias("userId"))


def reconcile_posts(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Newest version of every stored or looked-up post, with what became of it.

    ``state`` is ``added``, ``returned``, ``removed`` (its author was read
    completely, and no answer holds it) or ``kept``. Title and text come from
    the newest stored version, since lookups do not ask for them.
    """
    stored = posts.select(F.col("id").alias("postId"), "userId", "views", F.col("reactions.likes").alias("likes"),
                          F.col("reactions.dislikes").alias("dislikes"), "title", "body", "fetched_at",
                          F.lit(False).alias("landed"), F.lit(None).cast("bigint").alias("request_id"),
                          F.lit(None).cast("int").alias("record_index"), F.lit(True).alias("valid"))
    found = (records.where(F.col("postId").isNotNull()).withColumn("landed", F.lit(True))
             .withColumns({c: F.lit(None).cast("string") for c in ("title", "body")}).select(*stored.columns))
    version = F.when(F.col("valid"), F.struct("fetched_at", "landed", "request_id", "record_index"))
    versions = (stored.unionByName(found).groupBy("postId")
                .agg(F.max_by(F.struct("userId", "views", "likes", "dislikes", "fetched_at"), version).alias("now"),
                     F.max_by(F.struct("title", "body"), F.when(~F.col("landed"), F.col("fetched_at"))).alias("text"),
                     F.max("landed").alias("answered"), F.max(~F.col("landed")).alias("stored"))
                .where(F.col("now").isNotNull()).select("postId", "now.*", "text.*", "answered", "stored"))
    read = users_fully_read(records).withColumn("read", F.lit(True))
    state = (F.when(~F.col("stored"), "added").when(F.col("answered"), "returned").when(F.col("read"), "removed").otherwise("kept"))
    return versions.join(read, "userId", "left").withColumn("state", state).drop("answered", "stored", "read")


def write_reconciled_posts(posts: DataFrame, pages: DataFrame, out_dir: str) -> str:
    """Write the posts table without removed posts, the invalid records, and what became of every post.

    ``posts`` below ``out_dir`` has the columns of the stored table, so the same
    answers can be applied to it again; that changes nothing. Returns the path
    of the table of states.
    """
    spark, at = posts.sparkSession, lambda name: os.path.join(out_dir, name)
    write_table(lookup_records(pages), at("records"))
    records = spark.read.parquet(at("records"))
    write_table(reconcile_posts(posts, records), at("states"))
    states = spark.read.parquet(at("states"))
    write_table(states.where(F.col("state") != "removed").select(
        F.col("postId").alias("id"), "userId", "title", "body", "views", F.struct("likes", "dislikes").alias("reactions"), "fetched_at"), at("posts"))
    write_table(records.where(F.col("record_index").isNotNull() & ~F.col("valid")).drop("valid", "total", "status"), at("quarantine"))
    return at("states")


# --- closed accounts ----------------------------------------------------------------------

def closed_accounts(pages: DataFrame) -> DataFrame:
    """Users whose newest lookup response is a 404 on every source that was asked."""
    newest = (pages.where(F.col("resource") == LOOKUP).select("source", P.lookup_user().alias("userId"), "status", "fetched_at", "request_id")
              .where(F.col("userId").isNotNull()).groupBy("source", "userId").agg(F.max_by("status", _stamp()).alias("status")))
    return newest.groupBy("userId").agg(F.min(F.col("status") == 404).alias("gone")).where("gone").select("userId")


def _owner(record: Column, name: str) -> Column:
    """The user a record belongs to; an id may also be sent as text."""
    value = J.field(record, name)
    text = J.as_string(value)
    return F.coalesce(J.as_integer(value), F.when(text.rlike(r"^\d+$"), text.try_cast("bigint")))


def landed_owners(pages: DataFrame) -> DataFrame:
    """The user of every record in landed responses: one row per record, copies included."""
    doc = F.when(F.col("status") == 200, J.parse("body"))

    def owners(array: str, name: str) -> Column:
        found = F.transform(F.try_variant_get(doc, f"$.{array}", "array<variant>"), lambda r: _owner(r, name))
        return F.coalesce(found, F.array().cast("array<bigint>"))

    return pages.select(F.explode(F.concat(owners("users", "id"), owners("posts", "userId"))).alias("userId")).where(F.col("userId").isNotNull())


def account_traces(gone: DataFrame, profiles: DataFrame, posts: DataFrame, pages: DataFrame) -> DataFrame:
    """What is stored of every user in ``gone``: profile rows, post rows and landed records, copies included."""
    counted = {"profile_rows": profiles.select(F.col("id").alias("userId")), "post_rows": posts.select("userId"),
               "landed_records": landed_owners(pages)}
    found = gone
    for name, rows in counted.items():
        found = found.join(rows.join(gone, "userId", "left_semi").groupBy("userId").agg(F.count(F.lit(1)).alias(name)), "userId", "left")
    return found.select("userId", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counted])


_ARRAY = re.compile(r'"(users|posts)"\s*:\s*\[')
_GAP = re.compile(r"[\s,]*")


def without_records(body: str, gone: set[int], asked: int | None = None) -> str:
    """``body`` without the records of the users in ``gone``; every other character stays.

    The body may be cut off. Its last, incomplete record goes if it is of such
    a user, or if nothing tells whose it is; ``asked`` is the user whose posts
    were asked for, if any.
    """
    kept, at, decoder = [], 0, json.JSONDecoder()
    while start := _ARRAY.search(body, at):
        key = "id" if start[1] == "users" else "userId"
        kept.append(body[at:start.end()])
        at, first = start.end(), True
        while True:
            begin = _GAP.match(body, at).end()
            if begin == len(body) or body[begin] == "]":
                # What stands between the last record and the end of the array stays.
                break
            try:
                record, end = decoder.raw_decode(body, begin)
                owner = str(record.get(key)) if isinstance(record, dict) else ""
                drop = owner.isdecimal() and int(owner) in gone
            except ValueError:
                end = len(body)
                named = re.search(rf'"{key}"\s*:\s*"?(\d+)(?!\d|$)', body[begin:])
                owner = int(named[1]) if named else asked
                drop = owner is None or owner in gone
            if not drop:
                kept.append(body[begin if first else at:end])
                first = False
            at = end
    return "".join(kept) + body[at:]


def erase_from_pages(pages: DataFrame, gone: DataFrame) -> DataFrame:
    """Landed responses without the records of the users in ``gone``.

    Numbers that may be a user's id are looked up in ``gone`` first, so a task
    holds only the users that its own pages name. Requests stay, as they say
    that the accounts are closed.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def erase(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for bodies, users, asked in batches:
            yield pd.Series([None if body is None else without_records(body, set() if ids is None else set(map(int, ids)), None if pd.isna(user) else int(user))
                             for body, ids, user in zip(bodies, users, asked)], dtype=object)

    named = F.regexp_extract_all("body", F.lit(r'"(?:userId|id)"\s*:\s*"?(\d+)'), F.lit(1))
    ids = F.array_distinct(F.concat(F.transform(named, lambda n: n.try_cast("bigint")), F.array(P.lookup_user())))
    touched = (pages.where(F.col("body").isNotNull()).select("request_id", F.explode(ids).alias("userId"))
               .join(gone, "userId", "left_semi").groupBy("request_id").agg(F.collect_set("userId").alias("_gone")))
    cut_off = (F.col("status") == 200) & J.parse("body").isNull()
    rows = pages.join(touched, "request_id", "left").withColumn("_open", F.when(F.col("_gone").isNotNull() | cut_off, F.col("body")))
    erased = F.when(F.col("_open").isNotNull(), erase("_open", "_gone", P.lookup_user())).otherwise(F.col("body"))
    return rows.withColumn("body", erased).select(*pages.columns)


def erase_accounts(tables: dict[str, DataFrame], out_dir: str) -> str:
    """Write ``profiles``, ``posts``, ``api_pages`` and ``lookup_pages`` without the users that the API reports as gone.

    Returns the path of a table that says how much of every such user was erased.
    """
    spark, at = tables["posts"].sparkSession, lambda name: os.path.join(out_dir, name)
    write_table(closed_accounts(tables["lookup_pages"]), at("closed_accounts"))
    gone = spark.read.parquet(at("closed_accounts"))
    landed = tables["api_pages"].unionByName(tables["lookup_pages"])
    write_table(account_traces(gone, tables["profiles"], tables["posts"], landed), at("erased"))
    for name, key in (("profiles", "id"), ("posts", "userId")):
        rows = tables[name]
        write_table(rows.join(gone.withColumnRenamed("userId", "_gone"), rows[key] == F.col("_gone"), "left_anti"), at(f"{name}.parquet"))
    for name in ("api_pages", "lookup_pages"):
        write_table(erase_from_pages(tables[name], gone), at(f"{name}.parquet"))
    return at("erased")
