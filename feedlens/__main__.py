"""Run one job from the command line.

    python -m feedlens likes_per_user_iqr /data/engagement             # prints the first rows
    python -m feedlens top_liked_users /data/engagement --out /out/top  # writes '|'-separated text
    spark-submit --py-files feedlens.zip feedlens/__main__.py reports_export /data/engagement

The session comes from ``SparkSession.builder.getOrCreate()``, so settings
given to ``spark-submit`` (master, ``spark.checkpoint.dir``, ...) apply.
With ``--out`` the result is written as ``|``-separated text with a header.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedlens.plans import jobs
from feedlens.session import RECOMMENDED_CONF, ensure_checkpoint_dir
from feedlens.sinks import write_delimited
from feedlens.streaming import jobs as streaming_jobs


def available() -> dict:
    found = {}
    for module in (jobs, streaming_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = available()
    parser = argparse.ArgumentParser(prog="feedlens", description="Run one feedlens job over a folder of tables.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding profiles.parquet, posts.parquet, api_pages.parquet")
    parser.add_argument("--out", help="write the result here as '|'-separated text")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"feedlens-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    result = known[args.job](spark, args.folder)
    if args.out:
        write_delimited(result, args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
