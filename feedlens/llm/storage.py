"""Tables that an operator reads more than once, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlens.session import scratch_dir
from feedlens.sinks import write_table


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The copy is made once, so later steps neither repeat the work nor depend
    on an executor that may be lost.
    """
    path = scratch_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
