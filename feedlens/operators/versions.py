"""Record versions: the stored tables keep every fetch of a record.

A record may be stored twice unchanged (a repeat) or again later with new
values (a version). ``latest`` keeps the newest version per key. It is a
``row_number() = 1`` filter over a window partitioned by the key, which
Catalyst turns into a map-side ``WindowGroupLimit`` before the shuffle, so
repeats are dropped before they are exchanged. Keys are record ids, which are
never hot, so the key shuffle is balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).desc_nulls_last() if isinstance(c, str) else c)
    return out


def latest(df: DataFrame, keys: Sequence[str] = ("id",),
           newest_first: Sequence[str | Column] = ("fetched_at",)) -> DataFrame:
    """One row per key: the first row when ordered by ``newest_first``.

    String entries of ``newest_first`` sort descending (newest first); pass
    Columns to spell out other orders or tie-breakers.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(newest_first))
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def version_summary(df: DataFrame, key: str, stamp: str, compared: Sequence[str],
                    changed_name: str) -> DataFrame:
    """Keys stored more than once, with copies, versions and a change flag.

    ``changed_name`` is true when any ``compared`` column differs (null-safe)
    between the oldest and the newest stored row. One grouped aggregate:
    ``min_by``/``max_by`` pick the first and last rows without a window.
    """
    payload = F.struct(*[F.col(c) for c in compared])
    agg = (df.groupBy(key)
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.count_distinct(F.col(stamp)).alias("versions"),
                  F.min(stamp).alias("first_fetched"),
                  F.max(stamp).alias("last_fetched"),
                  F.min_by(payload, F.col(stamp)).alias("_first"),
                  F.max_by(payload, F.col(stamp)).alias("_last"))
             .where(F.col("copies") > 1))
    return (agg.withColumn(changed_name, ~F.col("_first").eqNullSafe(F.col("_last")))
               .drop("_first", "_last"))
