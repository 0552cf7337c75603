"""Decoding landed responses of the paged JSON API.

``api_pages`` keeps one row per HTTP attempt: request metadata, the status
and the raw body. A successful body is an envelope
``{"<array>": [records], "total": N, "skip": S, "limit": L}`` where the array
is ``users`` for the ``users`` and ``users/filter`` resources and ``posts``
for ``posts`` and ``users/{id}/posts``.

Everything here is a lazy DataFrame transformation. Bodies are parsed once
on the executors into VARIANT and cast to a declared envelope schema whose
record array stays VARIANT; records are then checked and decoded field by
field with ``feedlens.functions.json``. Rows landed twice share their
``request_id``; ``landed`` keeps one of them, after filters, so repeats are
dropped before anything else is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import json as J

PAGE_SIZE = 30
POST_RESOURCES = ("posts", "users/{id}/posts")
USER_RESOURCES = ("users", "users/filter")
PAGED_RESOURCES = ("users", "posts", "users/filter")

# Name of the record array inside a resource's envelope.
ARRAY_OF = {"users": "users", "users/filter": "users", "posts": "posts", "users/{id}/posts": "posts"}


def envelope_schema(array: str) -> str:
    """Declared envelope: the record array stays VARIANT for per-field checks."""
    return f"struct<{array}: array<variant>, total: bigint, skip: bigint, limit: bigint>"


# Both record arrays in one declared shape, so rows of every resource are
# parsed by the same single expression and pick their array afterwards.
ANY_ENVELOPE = "struct<users: array<variant>, posts: array<variant>, total: bigint, skip: bigint, limit: bigint>"


def with_records(pages: DataFrame) -> DataFrame:
    """Add ``records`` (the resource's record array) and ``total``; both NULL
    unless the body is a JSON object holding that array. One parse per row."""
    env = F.try_variant_get(J.parse("body"), "$", ANY_ENVELOPE)
    array = F.when(F.col("resource").isin(*POST_RESOURCES), env["posts"]).otherwise(env["users"])
    return (pages.withColumn("_env", env)
                 .withColumn("records", F.when(F.col("_env").isNotNull(), array))
                 .withColumn("total", F.when(F.col("records").isNotNull(), F.col("_env.total")))
                 .drop("_env"))


def landed(api_pages: DataFrame, condition: Column | None = None, distinct: bool = True) -> DataFrame:
    """Landed rows matching ``condition``; with ``distinct``, one row per request_id.

    Rows sharing a request_id are identical copies, so filtering before the
    de-duplication gives the same result with a smaller shuffle.
    """
    rows = api_pages if condition is None else api_pages.where(condition)
    return rows.dropDuplicates(["request_id"]) if distinct else rows


def ok_pages(api_pages: DataFrame, resources: Sequence[str], distinct: bool = True) -> DataFrame:
    """Status-200 rows of the given resources."""
    cond = (F.col("status") == 200) & F.col("resource").isin(*resources)
    return landed(api_pages, cond, distinct)


def with_envelope(pages: DataFrame, array: str) -> DataFrame:
    """Add ``envelope`` (NULL unless the body is a JSON object with a record array)."""
    doc = J.parse("body")
    env = F.try_variant_get(doc, "$", envelope_schema(array))
    has_array = env.isNotNull() & env[array].isNotNull()
    return pages.withColumn("envelope", F.when(has_array, env))


def parsed_pages(api_pages: DataFrame, resources: Sequence[str], distinct: bool = True) -> DataFrame:
    """Status-200 rows of resources sharing one array name, with a parseable envelope."""
    arrays = {ARRAY_OF[r] for r in resources}
    if len(arrays) != 1:
        raise ValueError("resources must share one record array")
    pages = with_envelope(ok_pages(api_pages, resources, distinct), arrays.pop())
    return pages.where(F.col("envelope").isNotNull())


def records(pages: DataFrame, array: str, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """One row per array element: ``keep..., record_index, rec`` (rec is VARIANT)."""
    return pages.select(*keep, F.posexplode(F.col(f"envelope.{array}")).alias("record_index", "rec"))


# --- record shapes ------------------------------------------------------------------

def post_fields(rec: str = "rec") -> dict[str, Column]:
    """Declared post record: id, userId, views, reactions {likes, dislikes}."""
    r = F.col(rec)
    return {
        "id": J.as_integer(J.field(r, "id")),
        "userId": J.as_integer(J.field(r, "userId")),
        "views": J.as_integer(J.field(r, "views"), "int"),
        "likes": J.as_integer(J.field(r, "reactions.likes"), "int"),
        "dislikes": J.as_integer(J.field(r, "reactions.dislikes"), "int"),
    }


def post_is_valid(rec: str = "rec") -> Column:
    """id and userId are JSON integers; views, likes, dislikes integer, null or missing."""
    r = F.col(rec)
    return (J.is_integer(J.field(r, "id")) & J.is_integer(J.field(r, "userId"))
            & J.integer_or_absent(J.field(r, "views"))
            & J.integer_or_absent(J.field(r, "reactions.likes"))
            & J.integer_or_absent(J.field(r, "reactions.dislikes")))


def user_is_valid(rec: str = "rec") -> Column:
    """A user (or cohort key) record needs an integer id."""
    return J.is_integer(J.field(F.col(rec), "id"))


def address_struct(rec: str = "rec") -> Column:
    """{city, state} when address is a JSON object, else NULL; non-strings give NULL."""
    addr = J.field(F.col(rec), "address")
    return F.when(J.is_object(addr), F.struct(J.as_string(J.field(addr, "city")).alias("city"),
                                              J.as_string(J.field(addr, "state")).alias("state")))


def user_fields(rec: str = "rec") -> dict[str, Column]:
    """Declared user record: id, firstName, lastName, address {city, state}."""
    r = F.col(rec)
    return {
        "id": J.as_integer(J.field(r, "id")),
        "firstName": J.as_string(J.field(r, "firstName")),
        "lastName": J.as_string(J.field(r, "lastName")),
        "address": address_struct(rec),
    }


def record_valid(resource: Column, rec: str = "rec") -> Column:
    """Validation rule of the record's resource."""
    return F.when(resource.isin(*POST_RESOURCES), post_is_valid(rec)).otherwise(user_is_valid(rec))


def lookup_user(path: str | Column = "path") -> Column:
    """The user id a ``/users/<n>/posts`` request asked for."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^/users/(\d+)/posts", 1).try_cast("bigint")


def newest_first() -> list[Column]:
    """Order of landed versions: newest fetch, then greatest request_id, then later position."""
    return [F.col("fetched_at").desc(), F.col("request_id").desc(), F.col("record_index").desc()]
