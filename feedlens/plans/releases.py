"""Reports published as whole releases.

A release is a folder of its own with every report. Its name is added to the
list of releases only when all of its reports are written, in one file, and
readers take the last release on the list. So they never see half of a release
or reports of two, and a run that fails leaves the earlier release in place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.plans import export
from feedlens.sinks import read_delimited, write_table

_LISTED = "release int, folder string, report string, rows long"


def _listed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_LISTED).parquet(os.path.join(root, "releases"))


def published_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every published ``release`` with its ``report`` names and ``rows``; readers get the ``current`` one."""
    listed = _listed(spark, root)
    last = listed.agg(F.max("release")).first()[0]
    return listed.select("release", "report", "rows", (F.col("release") == F.lit(last)).alias("current"))


def read_report(spark: SparkSession, root: str, report: str, schema: T.StructType) -> DataFrame:
    """A report of the current release."""
    found = _listed(spark, root).where(F.col("report") == report).orderBy(F.desc("release")).first()
    if found is None:
        raise ValueError(f"no release in {root} has the report {report}")
    return read_delimited(spark, os.path.join(root, found["folder"], report), schema)


def publish(spark: SparkSession, users: DataFrame, posts: DataFrame, root: str) -> int:
    """Write all reports on the flat tables below ``root``, then make them the current release; return its number."""
    releases = os.path.join(root, "releases")
    write_table(spark.createDataFrame([], _LISTED), releases, "append")  # so that there is a list to read
    number = (_listed(spark, root).agg(F.max("release")).first()[0] or 0) + 1
    folder = f"release-{number}-{uuid.uuid4().hex[:12]}"
    written = export.export_reports(spark, users, posts, os.path.join(root, folder))
    listed = written.select(F.lit(number).alias("release"), F.lit(folder).alias("folder"), "report", "rows")
    write_table(listed.coalesce(1), releases, "append")
    return number
