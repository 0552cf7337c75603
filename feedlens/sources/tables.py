"""Readers for the stored tables.

``profiles`` and ``posts`` hold records already decoded under the declared
nested shapes, and ``api_pages`` holds raw HTTP responses of a later fetch
run. Each reader returns a lazy scan; Catalyst prunes columns and pushes
filters into the Parquet reader, so asking for a wide table costs nothing
until a report selects from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared record shapes of the stored tables (camelCase kept from the API).
ADDRESS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])
REACTIONS = T.StructType([
    T.StructField("likes", T.IntegerType()),
    T.StructField("dislikes", T.IntegerType()),
])
PROFILES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", ADDRESS),
    T.StructField("fetched_at", T.TimestampType()),
])
POSTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("views", T.IntegerType()),
    T.StructField("reactions", REACTIONS),
    T.StructField("fetched_at", T.TimestampType()),
])
API_PAGES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("skip", T.IntegerType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {"profiles": PROFILES_SCHEMA, "posts": POSTS_SCHEMA, "api_pages": API_PAGES_SCHEMA, "lookup_pages": API_PAGES_SCHEMA}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profiles")


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def read_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def read_lookup_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_pages")
