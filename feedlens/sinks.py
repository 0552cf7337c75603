"""Delimited-text export and read-back.

Reports are written as delimited text with a header line, NULL as an empty
field, an empty text as a quoted one, and every value kept exactly: no trimming of surrounding spaces, and
values holding the separator, quotes or line breaks are quoted with quotes
doubled (RFC 4180 style), so the reader with ``multiLine`` restores them.
Writing is parallel, one file per partition; ``single_file`` asks for one
part file and is meant for small reports only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# An empty field is NULL and a quoted empty one is an empty text. The reader can tell them apart only if
# what it calls NULL is not the empty text itself.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0"}


def _check_flat(df: DataFrame) -> None:
    nested = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType, T.VariantType))]
    if nested:
        raise ValueError(f"flatten nested columns before writing text: {nested}")


def write_delimited(df: DataFrame, path: str, sep: str = "|", single_file: bool = False,
                    mode: str = "overwrite") -> None:
    """Write ``df`` as ``sep``-separated text with a header (written even when empty)."""
    _check_flat(df)
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(sep=sep, **CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Read text written by ``write_delimited`` back with its column types."""
    return (spark.read.schema(schema).options(sep=sep, multiLine="true", mode="FAILFAST", **READ_OPTIONS)
            .csv(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet, replacing what was there."""
    df.write.mode(mode).parquet(path)
