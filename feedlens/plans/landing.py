"""Plans over landed API responses: decode, validate, ingest, merge, audit.

Inputs are the ``api_pages`` rows (see ``feedlens.sources.pages``) and, for
merges, the stored ``profiles`` / ``posts`` tables. Every function returns a
lazy DataFrame; the writers in ``feedlens.sinks`` persist them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import json as J
from feedlens.operators.versions import latest
from feedlens.sources import pages as P

POST_OUT = ["postId", "userId", "views", "likes", "dislikes"]


# --- decoding -----------------------------------------------------------------------

def json_page_decode(api_pages: DataFrame) -> DataFrame:
    """Every record of landed ``posts`` pages as typed columns, without validation."""
    recs = P.records(P.parsed_pages(api_pages, ["posts"]), "posts")
    f = P.post_fields()
    return recs.select("request_id", "record_index", *[c.alias(n) for n, c in f.items()])


def union_batches(api_pages: DataFrame) -> DataFrame:
    """Post records of every landed ``posts`` page, landed copies included."""
    recs = P.records(P.parsed_pages(api_pages, ["posts"], distinct=False), "posts")
    f = P.post_fields()
    return recs.select("request_id", *[c.alias(n) for n, c in f.items()])


def _post_records(api_pages: DataFrame, resources=P.POST_RESOURCES) -> DataFrame:
    """Post records with validity, stamped with their page's fetch time."""
    pages = P.parsed_pages(api_pages, list(resources))
    recs = P.records(pages, "posts", ["request_id", "fetched_at"])
    return recs.select("request_id", "fetched_at", "record_index", "rec",
                       P.post_is_valid().alias("valid"))


def valid_post_records(api_pages: DataFrame, resources=P.POST_RESOURCES) -> DataFrame:
    """Valid post records: ``request_id, fetched_at, record_index, postId, ...``."""
    recs = _post_records(api_pages, resources).where("valid")
    f = P.post_fields()
    return recs.select("request_id", "fetched_at", "record_index",
                       f["id"].alias("postId"), f["userId"].alias("userId"),
                       f["views"].alias("views"), f["likes"].alias("likes"),
                       f["dislikes"].alias("dislikes"))


def valid_user_records(api_pages: DataFrame, resources=("users",)) -> DataFrame:
    """User records with an integer id: ``request_id, fetched_at, record_index, ...``."""
    pages = P.parsed_pages(api_pages, list(resources))
    recs = P.records(pages, "users", ["request_id", "fetched_at"]).where(P.user_is_valid())
    f = P.user_fields()
    return recs.select("request_id", "fetched_at", "record_index",
                       f["id"].alias("userId"), f["firstName"].alias("firstName"),
                       f["lastName"].alias("lastName"), F.col("rec"))


def posts_ingest(api_pages: DataFrame) -> DataFrame:
    """The flat posts table from landed ``posts`` pages: newest valid record per id."""
    recs = valid_post_records(api_pages, ["posts"])
    return latest(recs, ["postId"], P.newest_first()).select(*POST_OUT)


def users_ingest(api_pages: DataFrame) -> DataFrame:
    """The flat users table from landed ``users`` pages: newest valid record per id."""
    recs = valid_user_records(api_pages, ["users"]).withColumn("address", P.address_struct())
    return (latest(recs, ["userId"], P.newest_first())
            .select("userId", "firstName", "lastName",
                    F.col("address.city").alias("city"), F.col("address.state").alias("state")))


def pages_quarantine_rows(rows: DataFrame) -> DataFrame:
    """Quarantine rows of landed responses that are already distinct: one per
    status-200 body that does not parse into its resource's envelope
    (``unparseable_body``) and one per record failing its resource's rule
    (``invalid_record``). Works on batch and streaming frames alike."""
    known = P.POST_RESOURCES + P.USER_RESOURCES
    ok = rows.where((F.col("status") == 200) & F.col("resource").isin(*known))
    parsed = P.with_records(ok.select("request_id", "resource", "body"))
    # One generator row per record, plus one row (index NULL) for a body that did not parse.
    exploded = parsed.select("request_id", "resource",
                             F.posexplode_outer("records").alias("record_index", "rec"),
                             F.col("records").isNull().alias("_unparseable"))
    reason = (F.when(F.col("_unparseable"), F.lit("unparseable_body"))
              .when(F.col("record_index").isNotNull() & ~P.record_valid(F.col("resource")),
                    F.lit("invalid_record")))
    return (exploded.select("request_id", "resource",
                            F.when(~F.col("_unparseable"), F.col("record_index")).cast("int").alias("record_index"),
                            reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def checked_post_records(api_pages: DataFrame, resources=P.POST_RESOURCES) -> DataFrame:
    """Every record of status-200 post responses, decoded and checked once:
    ``request_id, resource, fetched_at, record_index, postId, userId, views,
    likes, dislikes, reason``. ``reason`` is NULL for a valid record,
    ``invalid_record`` otherwise, and ``unparseable_body`` on the one row of a
    body that does not parse (its record fields are NULL)."""
    ok = P.landed(api_pages, (F.col("status") == 200) & F.col("resource").isin(*resources))
    parsed = P.with_records(ok.select("request_id", "resource", "fetched_at", "body"))
    rows = parsed.select("request_id", "resource", "fetched_at",
                         F.posexplode_outer("records").alias("record_index", "rec"),
                         F.col("records").isNull().alias("_unparseable"))
    f = P.post_fields()
    reason = (F.when(F.col("_unparseable"), F.lit("unparseable_body"))
              .when(F.col("record_index").isNotNull() & ~P.post_is_valid(), F.lit("invalid_record")))
    # posexplode_outer also yields one empty row for a parsed but empty array; drop it.
    rows = rows.where(F.col("_unparseable") | F.col("record_index").isNotNull())
    return rows.select("request_id", "resource", "fetched_at",
                       F.when(~F.col("_unparseable"), F.col("record_index")).cast("int").alias("record_index"),
                       f["id"].alias("postId"), f["userId"].alias("userId"), f["views"].alias("views"),
                       f["likes"].alias("likes"), f["dislikes"].alias("dislikes"), reason.alias("reason"))


def checked_user_records(api_pages: DataFrame) -> DataFrame:
    """Every record of status-200 ``users`` responses, decoded and checked once:
    ``request_id, resource, fetched_at, record_index, userId, firstName,
    lastName, gender, city, state, reason`` (``reason`` as in
    ``checked_post_records``)."""
    ok = P.landed(api_pages, (F.col("status") == 200) & (F.col("resource") == "users"))
    parsed = P.with_records(ok.select("request_id", "resource", "fetched_at", "body"))
    rows = (parsed.select("request_id", "resource", "fetched_at",
                          F.posexplode_outer("records").alias("record_index", "rec"),
                          F.col("records").isNull().alias("_unparseable"))
            .where(F.col("_unparseable") | F.col("record_index").isNotNull()))
    f = P.user_fields()
    reason = (F.when(F.col("_unparseable"), F.lit("unparseable_body"))
              .when(~P.user_is_valid(), F.lit("invalid_record")))
    return rows.select("request_id", "resource", "fetched_at",
                       F.when(~F.col("_unparseable"), F.col("record_index")).cast("int").alias("record_index"),
                       f["id"].alias("userId"), f["firstName"].alias("firstName"), f["lastName"].alias("lastName"),
                       J.as_string(J.field(F.col("rec"), "gender")).alias("gender"),
                       f["address"]["city"].alias("city"), f["address"]["state"].alias("state"),
                       reason.alias("reason"))


def pages_quarantine(api_pages: DataFrame) -> DataFrame:
    """Status-200 responses and records that fail decoding or validation, with a reason."""
    return pages_quarantine_rows(P.landed(api_pages, F.col("status") == 200))


# --- pages and attempts -----------------------------------------------------------------

def page_totals(rows: DataFrame) -> DataFrame:
    """Parseable status-200 bodies of the paged resources with their advertised
    total: ``source, resource, skip, fetched_at, request_id, total``."""
    ok = rows.where((F.col("status") == 200) & F.col("resource").isin(*P.PAGED_RESOURCES))
    parsed = P.with_records(ok.select("source", "resource", "skip", "fetched_at", "request_id", "body"))
    return (parsed.where(F.col("records").isNotNull())
            .select("source", "resource", "skip", "fetched_at", "request_id", "total"))


def _totals(api_pages: DataFrame) -> DataFrame:
    return page_totals(P.landed(api_pages, F.col("status") == 200))


def page_manifest(api_pages: DataFrame, page_size: int = P.PAGE_SIZE) -> DataFrame:
    """Per (source, resource): advertised total, implied pages, landed and missing pages."""
    bodies = _totals(api_pages)
    newest = F.struct(F.col("fetched_at"), F.col("request_id"))
    on_grid = ((F.col("skip") % page_size) == 0) & (F.col("skip") >= 0) & (F.col("skip") < F.col("_total"))
    totals = bodies.groupBy("source", "resource").agg(F.max_by("total", newest).alias("_total"))
    landed = (bodies.join(totals, ["source", "resource"])
              .where(on_grid)
              .groupBy("source", "resource").agg(F.count_distinct("skip").alias("landed_pages")))
    expected = F.when(F.col("_total") > 0, F.ceil(F.col("_total") / page_size)).otherwise(F.lit(0))
    return (totals.join(landed, ["source", "resource"], "left")
            .select("source", "resource", F.col("_total").alias("total"),
                    expected.cast("bigint").alias("expected_pages"),
                    F.coalesce("landed_pages", F.lit(0)).cast("bigint").alias("landed_pages"))
            .withColumn("missing_pages", F.col("expected_pages") - F.col("landed_pages")))


def page_grid(totals: DataFrame, total: str, page_size: int, chunk_pages: int = 1024) -> DataFrame:
    """Every page offset ``0, page_size, ...`` below ``total`` per (source, resource).

    Built in two steps so no task generates a whole resource: each row first
    expands into chunks of ``chunk_pages`` pages, the chunks are spread over
    the cluster, and each chunk then expands into its offsets.
    """
    span = page_size * chunk_pages
    chunks = (totals.where(F.col(total) > 0)
              .select("source", "resource", F.col(total).alias("_t"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col(total) / span) - 1,
                                           F.lit(1).cast("bigint"))).alias("_chunk")))
    start = F.col("_chunk") * span
    stop = F.least(F.col("_t") - 1, start + span - 1)
    return (chunks.repartition("source", "resource", "_chunk")
            .select("source", "resource",
                    F.explode(F.sequence(start, stop, F.lit(page_size).cast("bigint"))).alias("_skip"))
            .select("source", "resource", F.col("_skip").cast("int").alias("skip")))


def restart_missing_pages(api_pages: DataFrame, page_size: int = P.PAGE_SIZE) -> DataFrame:
    """The exact pages a resumed fetch must request: on the page grid below the
    advertised total and without a parseable status-200 body."""
    bodies = _totals(api_pages)
    newest = F.struct(F.col("fetched_at"), F.col("request_id"))
    totals = bodies.groupBy("source", "resource").agg(F.max_by("total", newest).alias("_total"))
    grid = page_grid(totals.where(F.col("_total") > 0), "_total", page_size)
    done = bodies.select("source", "resource", "skip").distinct()
    missing = grid.join(done, ["source", "resource", "skip"], "left_anti")
    tries = (P.landed(api_pages, F.col("resource").isin(*P.PAGED_RESOURCES))
             .groupBy("source", "resource", "skip")
             .agg(F.count_distinct("request_id").alias("attempts"),
                  F.max_by("status", F.struct("attempt", "fetched_at")).alias("last_status")))
    return (missing.join(tries, ["source", "resource", "skip"], "left")
            .select("source", "resource", "skip",
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    "last_status"))


def fetch_attempt_audit(api_pages: DataFrame) -> DataFrame:
    """Per request (source, path): attempts, final status, success and exhaustion."""
    rows = P.landed(api_pages)
    retryable = (F.col("status") == 429) | F.col("status").between(500, 599)
    agg = (rows.groupBy("source", "path")
           .agg(F.max("resource").alias("resource"),
                F.count_distinct("request_id").alias("attempts"),
                F.max_by("status", F.struct("attempt", "fetched_at", "request_id")).alias("final_status"),
                F.max(F.col("status") == 200).alias("succeeded"),
                F.min(retryable).alias("_all_retryable")))
    exhausted = ~F.col("succeeded") & (F.col("attempts") >= 5) & F.col("_all_retryable")
    return agg.select("source", "path", "resource", "attempts", "final_status", "succeeded",
                      exhausted.alias("exhausted"))


def out_of_order_landings(api_pages: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Rows landed after a newer response (greater fetched_at) of the same source and
    resource had already landed.

    "Some newer row landed earlier" is a suffix minimum of ``landed_at`` in
    fetch order. It is computed in two levels so no task holds a whole
    resource: a window inside each fetch-time bucket, and a running minimum
    over the (few) buckets of each resource.
    """
    rows = (P.landed(api_pages)
            .select("request_id", "source", "resource", "fetched_at", "landed_at",
                    F.unix_micros("fetched_at").alias("_f"), F.unix_micros("landed_at").alias("_l"))
            .withColumn("_bucket", F.floor(F.col("_f") / (bucket_seconds * 1_000_000))))
    group = ["source", "resource"]
    within = (Window.partitionBy(*group, "_bucket").orderBy("_f")
              .rangeBetween(1, Window.unboundedFollowing))
    rows = rows.withColumn("_later_here", F.min("_l").over(within))
    per_bucket = rows.groupBy(*group, "_bucket").agg(F.min("_l").alias("_bucket_min"))
    after = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    per_bucket = per_bucket.withColumn("_later_buckets", F.min("_bucket_min").over(after))
    rows = rows.join(per_bucket.select(*group, "_bucket", "_later_buckets"), group + ["_bucket"])
    earliest_newer = F.least("_later_here", "_later_buckets")
    return (rows.where(earliest_newer < F.col("_l"))
            .select("request_id", "source", "resource", "fetched_at", "landed_at",
                    F.floor((F.col("_l") - F.col("_f")) / 1_000_000).cast("bigint").alias("delay_seconds")))


def retry_backoff_audit(api_pages: DataFrame, backoff_base: float = 1.0, backoff_max: float = 10.0) -> DataFrame:
    """Requests that were retried, with the gaps between their attempts.

    After attempt k the policy waits min(backoff_max, backoff_base * 2^(k-1))
    seconds. ``too_early`` marks requests where some retry was sent sooner.
    Groups are single requests (a handful of attempts), so the window is small.
    """
    rows = P.landed(api_pages).select("source", "path", "attempt", "fetched_at", "request_id")
    w = Window.partitionBy("source", "path").orderBy("attempt", "fetched_at", "request_id")
    gap = (F.unix_micros("fetched_at") - F.lag(F.unix_micros("fetched_at")).over(w)) / 1_000_000
    wait = F.least(F.lit(backoff_max), F.lit(backoff_base) * F.pow(F.lit(2.0), F.lag("attempt").over(w) - 1))
    gaps = rows.withColumn("_gap", gap).withColumn("_wait", wait)
    return (gaps.groupBy("source", "path")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.min("_gap").alias("min_gap_seconds"),
                 F.max("_gap").alias("max_gap_seconds"),
                 F.max(F.col("_gap") < F.col("_wait")).alias("too_early"))
            .where(F.col("attempts") > 1))


# --- merging new records into stored tables ---------------------------------------------

def _newest_page_posts(api_pages: DataFrame) -> DataFrame:
    recs = valid_post_records(api_pages)
    return latest(recs, ["postId"], P.newest_first())


def post_counter_changes(posts_current: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Counters of stored posts before and after the newest landed record."""
    new = _newest_page_posts(api_pages).select(
        "postId", F.col("views").alias("views_after"), F.col("likes").alias("likes_after"),
        F.col("dislikes").alias("dislikes_after"))
    old = posts_current.select("postId", F.col("views").alias("views_before"),
                               F.col("likes").alias("likes_before"),
                               F.col("dislikes").alias("dislikes_before"))
    return old.join(new, "postId").select("postId", "views_before", "views_after", "likes_before",
                                          "likes_after", "dislikes_before", "dislikes_after")


def newest_version_first() -> list[Column]:
    # Newest stamp wins; on equal stamps a landed record beats a stored row,
    # then the greater request_id, then the later array position.
    return [F.col("fetched_at").desc(), F.col("_from_page").desc(),
            F.col("request_id").desc_nulls_last(), F.col("record_index").desc_nulls_last()]


def posts_upsert(posts_table: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Stored posts merged with landed records: newest version of every post."""
    return merge_post_versions(posts_table, valid_post_records(api_pages))


def post_versions(posts_table: DataFrame, records: DataFrame) -> DataFrame:
    """Stored posts and valid landed post records (``request_id, fetched_at,
    record_index, postId, userId, views, likes, dislikes``) in one shape."""
    stored = posts_table.select(
        F.col("id").alias("postId"), "userId", "views", F.col("reactions.likes").alias("likes"),
        F.col("reactions.dislikes").alias("dislikes"), "fetched_at",
        F.lit(False).alias("_from_page"), F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("int").alias("record_index"))
    new = records.select(
        *POST_OUT, "fetched_at", F.lit(True).alias("_from_page"), "request_id", "record_index")
    return stored.unionByName(new)


def merge_post_versions(posts_table: DataFrame, records: DataFrame) -> DataFrame:
    """Stored posts merged with valid landed post records: newest version of every post."""
    return (latest(post_versions(posts_table, records), ["postId"], newest_version_first())
            .select(*POST_OUT, "fetched_at",
                    F.when(F.col("_from_page"), "page").otherwise("stored").alias("origin")))


def users_upsert(profiles_table: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Stored profiles merged with landed user records: newest version of every user."""
    new = checked_user_records(api_pages).where(F.col("reason").isNull())
    return merge_user_versions(profiles_table, new)


def user_versions(profiles_table: DataFrame, records: DataFrame) -> DataFrame:
    """Stored profiles and valid landed user records (``request_id, fetched_at,
    record_index, userId, firstName, lastName, gender, city, state``) in one shape."""
    stored = profiles_table.select(
        F.col("id").alias("userId"), "firstName", "lastName", "gender",
        F.col("address.city").alias("city"), F.col("address.state").alias("state"), "fetched_at",
        F.lit(False).alias("_from_page"), F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("int").alias("record_index"))
    new = records.select("userId", "firstName", "lastName", "gender", "city", "state",
                         "fetched_at", F.lit(True).alias("_from_page"), "request_id", "record_index")
    return stored.unionByName(new)


def merge_user_versions(profiles_table: DataFrame, records: DataFrame) -> DataFrame:
    """Stored profiles merged with valid landed user records: newest version of every user."""
    return (latest(user_versions(profiles_table, records), ["userId"], newest_version_first())
            .select("userId", "firstName", "lastName", "gender", "city", "state", "fetched_at",
                    F.when(F.col("_from_page"), "page").otherwise("stored").alias("origin")))


def profile_history(profiles_table: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Every name and address a user has had, and from when to when.

    Successive versions with equal values are one period; the last one is open
    (``valid_to`` is NULL). Neither repeated nor late rows change a period.
    """
    records = checked_user_records(api_pages).where(F.col("reason").isNull())
    versions = latest(user_versions(profiles_table, records), ["userId", "fetched_at"], newest_version_first())
    by_time = Window.partitionBy("userId").orderBy("fetched_at")
    values = ["firstName", "lastName", "city", "state"]
    state = F.struct(*values)
    changes = (versions.withColumn("_before", F.lag(state).over(by_time))
               .where(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before"))))
    return changes.select("userId", *values, F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(by_time).alias("valid_to"))


# --- cohort lookups -----------------------------------------------------------------------

def cohort_ids_landed(api_pages: DataFrame) -> DataFrame:
    """Integer ids returned by the landed cohort filter pages."""
    pages = P.parsed_pages(api_pages, ["users/filter"])
    recs = P.records(pages, "users")
    return (recs.select(J.as_integer(J.field(F.col("rec"), "id")).alias("userId"))
            .where(F.col("userId").isNotNull()).distinct())


def cohort_posts_fetch(api_pages: DataFrame) -> DataFrame:
    """Posts of the landed cohort, from the landed per-user lookups."""
    looked_up = valid_post_records(api_pages, ["users/{id}/posts"])
    mine = looked_up.join(cohort_ids_landed(api_pages), "userId", "left_semi")
    return latest(mine, ["postId"], P.newest_first()).select(*POST_OUT)


def _answers(rows: DataFrame) -> DataFrame:
    """Add ``records``, ``total`` and ``answered``: when and by which request a
    row answered with JSON, NULL if it did not. Bodies are dropped."""
    ok = (F.col("status") == 200) & J.parse("body").isNotNull()
    return (P.with_records(rows.withColumn("answered", F.when(ok, F.struct("fetched_at", "request_id"))))
            .withColumn("records", F.when(F.col("answered").isNotNull(), F.col("records"))).drop("body"))


def _record_ids() -> Column:
    return F.transform("records", lambda r: J.as_integer(J.field(r, "id")))


def cohort_lookups(api_pages: DataFrame) -> DataFrame:
    """What became of the posts lookup of every user that the landed cohort filter returned.

    ``outcome`` is ``not_requested``, ``failed`` (no attempt was answered),
    ``partial`` or ``complete`` (all advertised posts are there, over all pages).
    """
    filtered = _answers(api_pages.where(F.col("resource") == "users/filter"))
    cohort = (filtered.select("source", F.explode(_record_ids()).alias("userId"))
              .where(F.col("userId").isNotNull()).distinct()
              .withColumn("address", F.concat(F.lit("/users/"), "userId", F.lit("/posts"))))
    lookups = _answers(api_pages.where(F.col("resource") == "users/{id}/posts"))
    # Landed copies add nothing to a maximum or a distinct count.
    found = (lookups.select("source", F.substring_index("path", "?", 1).alias("address"), "answered", "total",
                            F.explode_outer(_record_ids()).alias("postId"))
             .groupBy("source", "address")
             .agg(F.max("answered").alias("newest"), F.max_by("total", "answered").alias("advertised"),
                  F.count_distinct("postId").alias("posts"), F.lit(True).alias("requested")))
    outcome = (F.when(F.col("requested").isNull(), "not_requested").when(F.col("newest").isNull(), "failed")
               .when(F.col("posts") >= F.col("advertised"), "complete").otherwise("partial"))
    return (cohort.join(found, ["source", "address"], "left")
            .select("source", "userId", "advertised", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                    outcome.alias("outcome")))


def complete_run(stopped: DataFrame, resumed: DataFrame) -> DataFrame:
    """Records of a stopped fetch run, with the pages it lacked from the resumed one.

    Both are landed responses. A page (source, resource, skip) that the stopped
    run has an answer for is kept from there, whatever the resumed run got.
    Columns: ``source, resource, skip, record_index, id, resumed``.
    """
    both = (stopped.withColumn("resumed", F.lit(False)).unionByName(resumed.withColumn("resumed", F.lit(True)))
            .where((F.col("status") == 200) & F.col("resource").isin(*P.PAGED_RESOURCES) & F.col("skip").isNotNull()))
    page = F.struct("resumed", _record_ids().alias("ids"))
    rank = F.when(F.col("answered").isNotNull(), F.struct(~F.col("resumed"), "answered"))
    pages = _answers(both).groupBy("source", "resource", "skip").agg(F.max_by(page, rank).alias("page"))
    return pages.select("source", "resource", "skip", F.posexplode("page.ids").alias("record_index", "id"),
                        F.col("page.resumed").alias("resumed"))


def _newest_lookups(api_pages: DataFrame) -> DataFrame:
    pages = (P.parsed_pages(api_pages, ["users/{id}/posts"])
             .withColumn("lookup_user", P.lookup_user()))
    w = Window.partitionBy("lookup_user").orderBy(F.col("fetched_at").desc(), F.col("request_id").desc())
    return (pages.where(F.col("lookup_user").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r"))


def keyed_lookup(api_pages: DataFrame) -> DataFrame:
    """Posts of each per-user lookup, keyed by the user the lookup asked for."""
    recs = P.records(_newest_lookups(api_pages), "posts", ["lookup_user", "request_id"])
    f = P.post_fields()
    rows = (recs.select("lookup_user", "record_index", f["id"].alias("postId"), f["userId"].alias("userId"),
                        f["views"].alias("views"), f["likes"].alias("likes"), f["dislikes"].alias("dislikes"))
            .where(F.col("postId").isNotNull()))
    first = Window.partitionBy("lookup_user", "postId").orderBy("record_index")
    return (rows.withColumn("_r", F.row_number().over(first)).where("_r = 1")
            .select("lookup_user", *POST_OUT))


def lookup_completeness(api_pages: DataFrame) -> DataFrame:
    """Whether each user's newest landed lookup holds all of the user's posts."""
    return (_newest_lookups(api_pages)
            .select("lookup_user", F.col("envelope.total").alias("total"),
                    F.size("envelope.posts").cast("bigint").alias("landed"))
            .withColumn("complete", F.col("landed") >= F.col("total")))


# --- paged scans --------------------------------------------------------------------------

def _newest_per_page(api_pages: DataFrame, resource: str) -> DataFrame:
    pages = P.parsed_pages(api_pages, [resource])
    w = Window.partitionBy("source", "skip").orderBy(F.col("fetched_at").desc(), F.col("request_id").desc())
    return pages.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def paged_scan(api_pages: DataFrame) -> DataFrame:
    """All landed ``posts`` pages as one table in the declared nested record shape."""
    recs = P.records(_newest_per_page(api_pages, "posts"), "posts", ["source", "skip"])
    f = P.post_fields()
    reactions = J.field(F.col("rec"), "reactions")
    return recs.select("source", "skip", "record_index", f["id"].alias("id"), f["userId"].alias("userId"),
                       f["views"].alias("views"),
                       F.when(J.is_object(reactions),
                              F.struct(f["likes"].alias("likes"), f["dislikes"].alias("dislikes")))
                       .alias("reactions"))


def paged_scan_fields(api_pages: DataFrame) -> DataFrame:
    """All landed ``users`` pages keeping only the declared user fields."""
    recs = P.records(_newest_per_page(api_pages, "users"), "users", ["source", "skip"])
    f = P.user_fields()
    return recs.select("source", "skip", "record_index", *[c.alias(n) for n, c in f.items()])
