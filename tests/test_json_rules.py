"""The record rules on random JSON: Spark's VARIANT checks agree with a plain
Python statement of the same rules. The records are generated for the test."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.plans import landing
from feedlens.sources.tables import API_PAGES_SCHEMA

MISSING = object()
INT64 = (-(2 ** 63), 2 ** 63 - 1)
INT32 = (-(2 ** 31), 2 ** 31 - 1)

values = st.one_of(
    st.integers(-5, 5000), st.integers(INT64[0], INT64[1]), st.integers(2 ** 63, 2 ** 70),
    st.booleans(), st.none(), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False),
    st.sampled_from(["12", "", "x", "1.5"]), st.lists(st.integers(0, 3), max_size=2),
    st.just(MISSING))
records = st.fixed_dictionaries({
    "id": values, "userId": values, "views": values,
    "reactions": st.one_of(st.just(MISSING), st.none(), st.integers(0, 3),
                           st.fixed_dictionaries({"likes": values, "dislikes": values})),
    "tags": st.just(MISSING) | st.lists(st.text(max_size=3), max_size=2)})


def _clean(rec: dict) -> dict:
    out = {}
    for k, v in rec.items():
        if v is MISSING:
            continue
        out[k] = _clean(v) if isinstance(v, dict) else v
    return out


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def _expected(rec: dict):
    reactions = rec.get("reactions")
    sub = reactions if isinstance(reactions, dict) else {}
    counters = [rec.get("views"), sub.get("likes"), sub.get("dislikes")]
    valid = _is_int(rec.get("id")) and _is_int(rec.get("userId")) and all(c is None or _is_int(c) for c in counters)

    def as_int(v, bounds):
        return v if _is_int(v) and bounds[0] <= v <= bounds[1] else None
    decoded = (as_int(rec.get("id"), INT64), as_int(rec.get("userId"), INT64),
               *[as_int(c, INT32) for c in counters])
    return valid, decoded


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(records, min_size=1, max_size=25))
def test_post_record_rules(spark, batch):
    recs = [_clean(r) for r in batch]
    t = dt.datetime(2026, 3, 3)
    body = json.dumps({"posts": recs, "total": len(recs), "skip": 0, "limit": 30})
    row = (1, "s", "posts", "/posts?limit=30&skip=0", 0, 30, 1, 200, t, t, body)
    checked = landing.checked_post_records(spark.createDataFrame([row], API_PAGES_SCHEMA)).collect()
    got = {r.record_index: ((r.reason is None), (r.postId, r.userId, r.views, r.likes, r.dislikes)) for r in checked}
    assert sorted(got) == list(range(len(recs)))
    for i, rec in enumerate(recs):
        assert got[i] == _expected(rec), rec


texts = st.one_of(st.text(max_size=6), st.sampled_from([" José", "ODD ", "Zoë", "a|b", ""]), st.integers(0, 9),
                  st.none(), st.booleans(), st.just(MISSING))
users = st.fixed_dictionaries({
    "id": values, "firstName": texts, "lastName": texts, "gender": texts,
    "address": st.one_of(st.just(MISSING), st.none(), st.sampled_from(["Rome", 5]),
                         st.fixed_dictionaries({"city": texts, "state": texts})),
    "age": st.just(MISSING) | st.integers(0, 99)})


def _expected_user(rec: dict):
    def text(v):
        return v if isinstance(v, str) else None
    addr = rec.get("address")
    city = text(addr.get("city")) if isinstance(addr, dict) else None
    state = text(addr.get("state")) if isinstance(addr, dict) else None
    uid = rec.get("id") if _is_int(rec.get("id")) else None
    return (uid is not None, (uid, text(rec.get("firstName")), text(rec.get("lastName")),
                              text(rec.get("gender")), city, state))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(users, min_size=1, max_size=25))
def test_user_record_rules(spark, batch):
    recs = [_clean(r) for r in batch]
    t = dt.datetime(2026, 3, 3)
    body = json.dumps({"users": recs, "total": len(recs), "skip": 0, "limit": 30}, ensure_ascii=bool(len(recs) % 2))
    row = (1, "s", "users", "/users?limit=30&skip=0", 0, 30, 1, 200, t, t, body)
    checked = landing.checked_user_records(spark.createDataFrame([row], API_PAGES_SCHEMA)).collect()
    got = {r.record_index: ((r.reason is None), (r.userId, r.firstName, r.lastName, r.gender, r.city, r.state))
           for r in checked}
    for i, rec in enumerate(recs):
        assert got[i] == _expected_user(rec), rec
