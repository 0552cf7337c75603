"""Append columns that are computed in Python from whole Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.session import ship_package


def named(name: str):
    """Column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def drawn(hashed: Column, share: Column | float) -> Column:
    """Whether a 64-bit hash belongs to a random share of all hashes, however small it is."""
    return hashed.bitwiseAND(F.lit(2**63 - 1)).cast("double") <= share * F.lit(2.0**63)


def append_columns(df: DataFrame, inputs: list[str], added: T.StructType,
                   compute: Callable[..., list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """Return the ``keep`` columns of ``df`` (default all) followed by the ``added`` ones.

    ``compute`` gets the ``inputs`` columns of one batch as Arrow arrays and
    returns one array per added column. A column of ``df`` that has the name
    of an added one is replaced.
    """
    ship_package(df.sparkSession)
    new = set(added.names)
    keep = [c for c in (df.columns if keep is None else keep) if c not in new]
    # Inputs travel under names of their own where they are not kept themselves.
    extra = [c for c in dict.fromkeys(inputs) if c not in keep]
    source = df.select(*[named(c) for c in keep], *[named(c).alias(f"input {i}") for i, c in enumerate(extra)])
    place = {c: i for i, c in enumerate(keep + extra)}
    schema = T.StructType([source.schema[i] for i in range(len(keep))] + added.fields)
    at, kept = [place[c] for c in inputs], len(keep)
    fresh = to_arrow_schema(added)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = compute(*[batch.column(i) for i in at])
            fields = [batch.schema.field(i) for i in range(kept)] + list(fresh)
            columns = batch.columns[:kept] + [a.cast(f.type) for a, f in zip(arrays, fresh)]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))

    return source.mapInArrow(run, schema)
