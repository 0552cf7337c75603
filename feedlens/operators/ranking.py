"""Top-k lists and per-group leaders.

``top_k`` is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and one merge
sees k rows per task, never the whole input. Ties are broken on the row key
so the result is deterministic.

Per-group ranks are a window ordered inside each group with a filter on the
rank. Catalyst adds a ``WindowGroupLimit`` before the shuffle, so a hot group
only ships its leading rows from every map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k(df: DataFrame, by: str | Column, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows by ``by`` descending (NULLs last), ties on ``tie_break`` ascending."""
    order = [_col(by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, group: Sequence[str], by: str, name: str,
                method: str = "dense_rank", tie_break: Sequence[str] = ()) -> DataFrame:
    """Append a rank of ``by`` descending (NULLs last) inside each group."""
    fn = {"dense_rank": F.dense_rank, "rank": F.rank, "row_number": F.row_number}[method]
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, fn().over(w))


def top_per_group(df: DataFrame, group: Sequence[str], by: str, k: int, name: str = "rank",
                  method: str = "row_number", tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows ranked ``<= k`` inside their group; the rank column is kept."""
    return rank_within(df, group, by, name, method, tie_break).where(F.col(name) <= k)


def leaders(df: DataFrame, group: Sequence[str], by: str) -> DataFrame:
    """Per group, every row holding the greatest ``by`` (all rows if all are NULL)."""
    return (rank_within(df, group, by, "_leader_rank", "dense_rank")
            .where(F.col("_leader_rank") == 1).drop("_leader_rank"))


def dense_rank_all(df: DataFrame, by: str, name: str, buckets: int = 64, accuracy: int = 2048) -> DataFrame:
    """Dense rank of ``by`` descending, NULLs last, without ordering all values
    in one task: the distinct values are split into buckets by sketch edges,
    running counts over the (at most ``buckets``) buckets give each bucket's
    offset, and values are ranked inside their own bucket."""
    from feedlens.operators.quantiles import sketch_edges, with_bucket
    vals = df.select(F.col(by).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    bucketed = with_bucket(vals, sketch_edges(vals, [], buckets, accuracy), [], buckets)
    counts = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_b").orderBy(F.col("_v").desc())
    ranks = (bucketed.withColumn("_r", F.row_number().over(inside)).join(offsets, "_b")
             .select("_v", (F.col("_before") + F.col("_r")).cast("int").alias(name)))
    distinct = counts.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_d"))
    out = df.join(ranks, df[by] == ranks["_v"], "left").drop("_v").crossJoin(F.broadcast(distinct))
    return out.withColumn(name, F.coalesce(F.col(name), (F.col("_d") + 1).cast("int"))).drop("_d")


def competition_ranks(df: DataFrame, ranks: dict[str, str], buckets: int = 256, accuracy: int = 4096) -> DataFrame:
    """Add, for every column and new name in ``ranks``, 1 + the number of rows with a greater value.

    Equal values share a rank; NULL has none. All columns are ranked at once: rows are counted per distinct
    value, running counts over buckets of values say how many come before each bucket, and values are ordered
    inside their own bucket only.
    """
    from feedlens.operators.quantiles import sketch_edges, with_bucket
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("_s"), F.col(c).alias("_v")) for i, c in enumerate(ranks)]))
    counts = (df.select(each.alias("_x")).select("_x.*").where(F.col("_v").isNotNull())
              .groupBy("_s", "_v").agg(F.count(F.lit(1)).alias("_c")))
    bucketed = with_bucket(counts, sketch_edges(counts, ["_s"], buckets, accuracy), ["_s"], buckets, ["_c"])
    greater = lambda w, n: F.coalesce(F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = bucketed.groupBy("_s", "_b").agg(F.sum("_c").alias("_n"))
    sizes = sizes.select("_s", "_b", greater(Window.partitionBy("_s").orderBy(F.desc("_b")), "_n").alias("_before"))
    inside = greater(Window.partitionBy("_s", "_b").orderBy(F.desc("_v")), "_c")
    found = bucketed.withColumn("_inside", inside).join(sizes, ["_s", "_b"])
    for i, (column, name) in enumerate(ranks.items()):
        own = found.where(F.col("_s") == i).select(F.col("_v").alias("_of"), (F.col("_before") + F.col("_inside") + 1).alias(name))
        df = df.join(own, F.col(column) == F.col("_of"), "left").drop("_of")
    return df
