"""Session helpers.

The library never creates a session on its own: every function takes the
caller's ``SparkSession``. ``local_session`` is a convenience for tests and
local runs; ``scratch_dir`` resolves the shared folder used to cut lineage
and to keep streaming progress.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every report relies on: UTC timestamps, adaptive execution (runtime
# join selection, shuffle coalescing, skew-join splitting) and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "feedlens") -> SparkSession:
    """Build (or reuse) a local session configured like a cluster job."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, the folder that driver and executors share.

    Only a local session, where driver and executors are one process, gets a
    temporary folder if it names none. On a cluster that is an error, since
    every executor would write to its own disk.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError(f"set spark.checkpoint.dir to a folder shared by all executors of {master}")
        current = tempfile.mkdtemp(prefix="feedlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``feedlens`` importable in Python workers (once per SparkContext).

    Operators that run Python on executors (pandas UDFs, Arrow map functions,
    the paged data source) call this first. It zips the installed package and
    hands it to ``SparkContext.addPyFile``, which distributes it to every
    executor; where the package is already installed it does no harm.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import feedlens
    import zipfile
    root = os.path.dirname(os.path.abspath(feedlens.__file__))
    out_dir = tempfile.mkdtemp(prefix="feedlens-pkg-")
    archive = os.path.join(out_dir, "feedlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
