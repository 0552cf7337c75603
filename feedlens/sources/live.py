"""Reading the live paged JSON API on executors.

``PagedApiSource`` is a Python data source (``spark.read.format("feedlens.paged")``).
On the driver it makes one size request, reads ``total`` and plans the page
offsets; each input partition is a range of pages (``pages_per_partition``,
8 by default, raised so there are at most ``max_partitions``), so pages are
fetched in parallel by executor tasks and records never pass through the
driver. The
requested fields are the top-level names of the schema given to ``.schema``;
an equality filter on a column (``.where(col(k) == v)``) is pushed to the
API's filter endpoint.

``lookup_children`` fetches the posts of every key of a DataFrame with
``mapInArrow``: keys are spread over tasks, one lookup per key.

Requests go through a transport chosen by options:

* ``base_url``: HTTP (``urllib``), with a timeout on every request;
* ``transport``: ``module:Class`` of another way to send requests, for example
  through a company's gateway. The class takes the options and has a method
  ``get(path, headers)`` that returns status and body.

``fetch_pages`` requests exactly the pages of a list, and returns responses as
they are landed, so that every plan over landed pages applies to them.

Retry policy: up to ``max_attempts`` (5) tries, only after HTTP 429 or 5xx,
with exponential backoff between ``backoff_base`` (1 s) and ``backoff_max``
(10 s); a 404 or any other status fails at once, and connection errors are
not retried. With ``failed_pages=fail`` (the default) a page that never
succeeds fails the read; ``skip`` leaves its records out. If the schema has the
column that ``failed_column`` names, such a page gives one row with its path there.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, InputPartition

from feedlens.session import ship_package
from feedlens.sources.pages import ARRAY_OF, PAGE_SIZE
from feedlens.sources.tables import API_PAGES_SCHEMA

USERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("address", T.StructType([T.StructField("city", T.StringType()),
                                           T.StructField("state", T.StringType())])),
])
POSTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("views", T.IntegerType()),
    T.StructField("reactions", T.StructType([T.StructField("likes", T.IntegerType()),
                                             T.StructField("dislikes", T.IntegerType())])),
])
DEFAULT_SCHEMAS = {"users": USERS_SCHEMA, "posts": POSTS_SCHEMA}


class FetchError(RuntimeError):
    def __init__(self, path: str, status: int, body: str | None):
        super().__init__(f"GET {path} failed with HTTP {status}")
        self.path, self.status, self.body = path, status, body


# --- transports -------------------------------------------------------------------------

class HttpTransport:
    """GET over HTTP(S) with a per-request timeout."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def get(self, path: str, headers: dict[str, str]) -> tuple[int, str | None]:
        request = urllib.request.Request(self.base_url + path, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def transport_from(options: dict[str, str], source: str = ""):
    """How requests are sent; ``{source}`` in ``base_url`` stands for the host to ask."""
    if options.get("transport"):
        module, name = options["transport"].split(":")
        return getattr(importlib.import_module(module), name)(options | ({"source": source} if source else {}))
    if options.get("base_url"):
        return HttpTransport(options["base_url"].replace("{source}", source), float(options.get("timeout", "30")))
    raise ValueError("set option base_url (HTTP) or transport (module:Class)")


# --- requests ---------------------------------------------------------------------------

def fetch(transport, path: str, headers: dict[str, str], max_attempts: int = 5,
          backoff_base: float = 1.0, backoff_max: float = 10.0, sleep=time.sleep) -> str | None:
    """GET ``path``; retry 429 and 5xx up to ``max_attempts`` tries in total."""
    for attempt in range(1, max_attempts + 1):
        status, body = transport.get(path, headers)
        if status == 200:
            return body
        retryable = status == 429 or 500 <= status <= 599
        if not retryable or attempt == max_attempts:
            raise FetchError(path, status, body)
        sleep(min(backoff_max, backoff_base * 2 ** (attempt - 1)))
    raise FetchError(path, -1, None)


def request_headers(options: dict[str, str]) -> dict[str, str]:
    headers = {"Accept": "application/json"}
    if options.get("token"):
        headers["Authorization"] = f"Bearer {options['token']}"
    return headers


def page_path(resource: str, skip: int, limit: int, fields: list[str],
              filter_pair: tuple[str, str] | None = None) -> str:
    """Request path of one page; a filter goes to the resource's filter endpoint."""
    select = ",".join(fields)
    if filter_pair:
        key, value = (urllib.parse.quote(str(x), safe="") for x in filter_pair)
        return f"/{resource}/filter?key={key}&value={value}&limit={limit}&skip={skip}&select={select}"
    return f"/{resource}?limit={limit}&skip={skip}&select={select}"


def _convert(value, data_type: T.DataType):
    """A JSON value as ``data_type``; NULL for a missing value or another JSON type."""
    if value is None:
        return None
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if isinstance(data_type, T.StringType):
        return value if isinstance(value, str) else None
    if isinstance(data_type, T.BooleanType):
        return value if isinstance(value, bool) else None
    if isinstance(data_type, T.StructType):
        if not isinstance(value, dict):
            return None
        return tuple(_convert(value.get(f.name), f.dataType) for f in data_type.fields)
    return None


def _spread(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal requests over tasks, which take time, not memory, so that few rows do not end up in one task.

    Spark drops a repartitioning by the very columns that ``distinct`` has
    shuffled by, and then merges the small partitions; a hash of them is kept.
    """
    count = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(count, F.xxhash64(*requests.columns))


def decode_records(body: str | None, array: str, schema: T.StructType,
                   fixed: dict[str, object] | None = None) -> tuple[int | None, list[tuple]]:
    """``(total, rows)`` of an envelope; unparseable bodies raise ValueError."""
    doc = json.loads(body) if body else None
    if not isinstance(doc, dict) or not isinstance(doc.get(array), list):
        raise ValueError("response is not a page envelope")
    fixed = fixed or {}
    rows = []
    for rec in doc[array]:
        rec = rec if isinstance(rec, dict) else {}
        rows.append(tuple(fixed[f.name] if f.name in fixed else _convert(rec.get(f.name), f.dataType)
                          for f in schema.fields))
    total = doc.get("total")
    return (total if isinstance(total, int) else None), rows


# --- the data source ----------------------------------------------------------------------

class PageRange(InputPartition):
    """Pages ``start, start + step, ...`` below ``stop``."""

    def __init__(self, start: int, stop: int, step: int):
        super().__init__((start, stop, step))
        self.start, self.stop, self.step = start, stop, step

    def skips(self) -> range:
        return range(self.start, self.stop, self.step)


class PagedApiReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema = schema
        self.options = dict(options)
        self.resource = self.options.get("resource", "posts")
        self.page_size = int(self.options.get("page_size", PAGE_SIZE))
        self.filter_pair: tuple[str, str] | None = None
        if self.options.get("filter_key"):
            self.filter_pair = (self.options["filter_key"], self.options.get("filter_value", ""))
        self.filter_value = None

    def pushFilters(self, filters):
        for f in filters:
            if (self.filter_pair is None and isinstance(f, EqualTo) and len(f.attribute) == 1
                    and isinstance(f.value, (str, int))):
                self.filter_pair = (f.attribute[0], str(f.value))
                self.filter_value = f.value
            # Spark applies every filter again, whatever the API makes of it.
            yield f

    def _fields(self) -> list[str]:
        skip = {self.options.get("failed_column"), self.filter_pair[0] if self.filter_pair else None}
        return [n for n in self.schema.fieldNames() if n not in skip]

    def _fetch(self, transport, path: str) -> str | None:
        return fetch(transport, path, request_headers(self.options), int(self.options.get("max_attempts", 5)),
                     float(self.options.get("backoff_base", 1.0)), float(self.options.get("backoff_max", 10.0)))

    def partitions(self):
        transport = transport_from(self.options)
        first = page_path(self.resource, 0, self.page_size, self._fields(), self.filter_pair)
        total, _ = decode_records(self._fetch(transport, first), ARRAY_OF[self.resource], self.schema)
        pages = -(-(total or 0) // self.page_size)
        # Pages per input partition: the requested number, raised so that
        # there are never more than max_partitions partitions.
        cap = max(1, int(self.options.get("max_partitions", 10000)))
        per = max(int(self.options.get("pages_per_partition", 8)), -(-pages // cap), 1)
        span = per * self.page_size
        return [PageRange(start, min(start + span, total), self.page_size)
                for start in range(0, pages * self.page_size, span)]

    def read(self, partition) -> Iterator[tuple]:
        if not isinstance(partition, PageRange):
            return
        transport = transport_from(self.options)
        fixed = {}
        if self.filter_pair and self.filter_pair[0] in self.schema.fieldNames():
            value = self.filter_pair[1] if self.filter_value is None else self.filter_value
            fixed[self.filter_pair[0]] = _convert(value, self.schema[self.filter_pair[0]].dataType)
        skip_failed, failed_column = self.options.get("failed_pages", "fail") == "skip", self.options.get("failed_column")
        for skip in partition.skips():
            path = page_path(self.resource, skip, self.page_size, self._fields(), self.filter_pair)
            try:
                _, rows = decode_records(self._fetch(transport, path), ARRAY_OF[self.resource],
                                         self.schema, fixed)
            except (FetchError, ValueError):
                if failed_column in self.schema.fieldNames():
                    rows = [tuple(path if name == failed_column else None for name in self.schema.fieldNames())]
                elif skip_failed:
                    continue
                else:
                    raise
            yield from rows


class PagedApiSource(DataSource):
    """``spark.read.format("feedlens.paged").option("resource", "posts")...load()``."""

    @classmethod
    def name(cls) -> str:
        return "feedlens.paged"

    def schema(self):
        return DEFAULT_SCHEMAS[self.options.get("resource", "posts")]

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return PagedApiReader(schema, self.options)


def register(spark: SparkSession) -> None:
    """Register the data source and let it receive pushed filters."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedApiSource)


def read_pages(spark: SparkSession, resource: str, schema: T.StructType | None = None,
               **options: str) -> DataFrame:
    """All pages of ``resource`` as one DataFrame of the given record schema."""
    register(spark)
    reader = spark.read.format("feedlens.paged").option("resource", resource)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()


# --- keyed child lookups -------------------------------------------------------------------

def lookup_children(keys: DataFrame, key: str, schema: T.StructType = POSTS_SCHEMA,
                    partitions: int | None = None, **options: str) -> DataFrame:
    """Fetch ``/users/<key>/posts`` for every distinct key, on executors.

    Returns ``lookup_user`` plus the record schema. A 404 (unknown user) gives
    no rows; further pages are requested while the first page's total says
    records are missing.
    """
    import pyarrow as pa

    ship_package(keys.sparkSession)
    opts = {k: str(v) for k, v in options.items()}
    out_schema = T.StructType([T.StructField("lookup_user", T.LongType())] + list(schema.fields))
    page_size = int(opts.get("page_size", PAGE_SIZE))

    def fetch_batches(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        transport = transport_from(opts)
        arrow_schema = to_arrow_schema(out_schema)
        headers = request_headers(opts)
        skip_failed = opts.get("failed_pages", "fail") == "skip"
        for batch in batches:
            out = []
            for user in batch.column(0).to_pylist():
                if user is None:
                    continue
                path, got = f"/users/{user}/posts", 0
                while path:
                    try:
                        body = fetch(transport, path, headers, int(opts.get("max_attempts", 5)),
                                     float(opts.get("backoff_base", 1.0)), float(opts.get("backoff_max", 10.0)))
                        total, rows = decode_records(body, "posts", schema)
                    except FetchError as err:
                        # Only the first page can say that the user is unknown.
                        if (err.status == 404 and not got) or skip_failed:
                            break
                        raise
                    except ValueError:
                        if skip_failed:
                            break
                        raise
                    out.extend((user,) + r for r in rows)
                    got += len(rows)
                    more = total is not None and got < total and rows
                    path = f"/users/{user}/posts?limit={page_size}&skip={got}" if more else None
            if out:
                names = out_schema.fieldNames()
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema=arrow_schema)

    ids = keys.select(keys[key].cast("bigint").alias("lookup_user")).distinct()
    return _spread(ids, partitions).mapInArrow(fetch_batches, out_schema)


# --- fetching listed pages (resuming a stopped run) -----------------------------------------

class _Counted:
    """A transport that keeps its last answer and how often it was asked."""

    def __init__(self, transport):
        self.transport, self.attempt, self.status, self.body = transport, 0, None, None

    def get(self, path: str, headers: dict[str, str]) -> tuple[int, str | None]:
        self.attempt, self.status, self.body = self.attempt + 1, None, None
        self.status, self.body = self.transport.get(path, headers)
        return self.status, self.body


def fetch_pages(pages: DataFrame, **options: str) -> DataFrame:
    """Request exactly the pages listed in ``pages`` (``source``, ``resource``, ``skip``), on executors.

    Returns the last response of every page in the shape of landed responses. A
    page that failed is a row too: with its last status, or none if the host
    could not be reached. Pages of ``users/filter`` take ``filter_key``,
    ``filter_value`` and ``filter_fields`` (``id``) from the options.
    """
    import pyarrow as pa

    ship_package(pages.sparkSession)
    opts = {k: str(v) for k, v in options.items()}
    page_size = int(opts.get("page_size", PAGE_SIZE))
    retries = int(opts.get("max_attempts", 5)), float(opts.get("backoff_base", 1.0)), float(opts.get("backoff_max", 10.0))

    def path_of(resource: str, skip: int) -> str:
        if resource == "users/filter":
            pair = opts["filter_key"], opts["filter_value"]
            return page_path("users", skip, page_size, opts.get("filter_fields", "id").split(","), pair)
        return page_path(resource, skip, page_size, DEFAULT_SCHEMAS[resource].fieldNames())

    def fetch_batches(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema, transports = to_arrow_schema(API_PAGES_SCHEMA), {}
        for batch in batches:
            for page in batch.to_pylist():
                source, resource, skip = page["source"], page["resource"], page["skip"]
                if source not in transports:
                    transports[source] = transport_from(opts, source)
                asked, path = _Counted(transports[source]), path_of(resource, skip)
                sent = dt.datetime.now(dt.timezone.utc)
                try:
                    fetch(asked, path, request_headers(opts), *retries)
                except (FetchError, OSError):
                    # The row says what the last attempt got.
                    pass
                row = (None, source, resource, path, skip, page_size, asked.attempt, asked.status, sent,
                       dt.datetime.now(dt.timezone.utc), asked.body)
                yield pa.RecordBatch.from_pylist([dict(zip(arrow_schema.names, row))], schema=arrow_schema)

    wanted = pages.select("source", "resource", F.col("skip").cast("int").alias("skip")).distinct()
    return (_spread(wanted).mapInArrow(fetch_batches, API_PAGES_SCHEMA)
            .withColumn("request_id", F.xxhash64("source", "path", "fetched_at")))
