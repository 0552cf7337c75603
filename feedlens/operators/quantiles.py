"""Quantiles of a column, exact or approximate, whole-table or per group.

Exact discrete quantile ``Q(p)`` is the value at rank ``ceil(p * n)`` among
the ``n`` non-null values in ascending order: always an input value, never
interpolated.

Spark's ``percentile_disc`` gets there by holding every distinct value in a
single final task, which does not survive a continuous measure at scale.
``exact_quantiles`` instead runs a lazy, bucketed selection:

1. a ``percentile_approx`` sketch (partial aggregates, one per task and group)
   yields ``buckets - 1`` edges that split the values into buckets of about
   ``n / buckets`` values each;
2. every value gets its bucket by binary search over the edges
   (``log2(buckets)`` ``element_at`` comparisons, all codegen), and one
   partial aggregate counts each distinct value per bucket; everything after
   this works on distinct values weighted by their counts;
3. per-bucket totals (at most ``buckets`` rows per group) and a running sum
   locate, for each ``p``, the bucket holding rank ``ceil(p * n)`` and the
   rank inside it;
4. for fractional values the target bucket is split the same way once more
   (``levels``);
5. only the remaining distinct values are ranked, by a running sum.

Correctness never depends on the sketch: counts are exact, the sketch only
balances the buckets. The final ranking task holds the distinct values of
one bucket of one group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_values(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "_v") -> DataFrame:
    """Group keys plus the non-null, non-NaN values of ``value`` renamed ``name``."""
    col = F.col(value)
    if isinstance(df.schema[value].dataType, (T.DoubleType, T.FloatType)):
        col = F.when(~F.isnan(col), col)
    return df.select(*by, col.alias(name)).where(F.col(name).isNotNull())


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (NULL is a group).

    With no keys, ``right`` must be a one-row frame and is broadcast: its size
    is fixed by construction, not by the data.
    """
    if not keys:
        return left.crossJoin(F.broadcast(right))
    renamed = right.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_key{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).drop(*[f"_key{i}" for i in range(len(keys))])


def _bucket_steps(buckets: int) -> list[str]:
    """Binary search over ``_edges`` for ``_v``: SQL for the number of edges
    strictly below the value, one step per projection.

    Step ``i`` refers to step ``i - 1`` by lateral column alias, so the
    expression stays linear in size and all steps are built in one call.
    """
    steps, prev, step, i = [], "0", buckets // 2, 0
    while step >= 1:
        cand = f"({prev} + {step})"
        steps.append(f"CASE WHEN element_at(_edges, {cand}) < _v THEN {cand} ELSE {prev} END AS _bs{i}")
        prev, step, i = f"_bs{i}", step // 2, i + 1
    return steps


def _quoted(names: Sequence[str]) -> list[str]:
    return ["`" + n.replace("`", "``") + "`" for n in names]


def sketch_edges(vals: DataFrame, keys: list[str], buckets: int, accuracy: int) -> DataFrame:
    """Per group: ``keys..., _n, _edges`` with ``buckets - 1`` approximate edges.

    The literal array of ranks is passed as SQL text so that building the plan
    costs one call, not one per edge.
    """
    edge_probs = ", ".join(repr(i / buckets) for i in range(1, buckets))
    return vals.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.expr(f"percentile_approx(_v, array({edge_probs}), {int(accuracy)})").alias("_edges"))


def with_bucket(vals: DataFrame, sketch: DataFrame, keys: list[str], buckets: int,
                keep: Sequence[str] = ()) -> DataFrame:
    """``keys..., _v, keep..., _b``: each value's bucket among its group's edges.

    The search steps refer to each other by lateral column alias inside one
    ``selectExpr``; the analyzer turns them into a chain of projections.
    """
    joined = join_on_keys(vals, sketch.select(*keys, "_edges"), keys)
    passed = _quoted([*keys, "_v", *keep])
    last = f"_bs{int(math.log2(buckets)) - 1}"
    return joined.selectExpr(*passed, *_bucket_steps(buckets)).selectExpr(*passed, f"{last} AS _b")


def _target_buckets(counts: DataFrame, keys: list[str], ranks: DataFrame, extra: list[str]) -> DataFrame:
    """For each wanted rank, its bucket and the rank inside that bucket.

    ``counts``: ``keys..., _b, _c`` (at most ``buckets`` rows per group);
    ``ranks``: ``keys..., extra..., _rank``. Returns ``keys..., extra..., _b, _rank``.
    """
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_through", F.sum("_c").over(running))
    hit = join_on_keys(counts, ranks, keys)
    return (hit.where((F.col("_through") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_through")))
            .select(*keys, *extra, "_b", (F.col("_rank") - (F.col("_through") - F.col("_c"))).alias("_rank")))


def default_levels(vtype: T.DataType) -> int:
    """2 for fractional values, nearly all of which are distinct; 1 for integers."""
    return 2 if isinstance(vtype, (T.DoubleType, T.FloatType, T.DecimalType)) else 1


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, by: Sequence[str] = (),
                    buckets: int | None = None, accuracy: int = 2048,
                    levels: int | None = None) -> DataFrame:
    """Exact discrete quantiles per group: columns ``by..., n, names...``.

    With no ``by`` the result is always one row (quantiles NULL when n = 0);
    with ``by`` there is one row per group that has at least one value.

    ``buckets`` (a power of two) defaults to 256 for whole-table quantiles and
    64 per group. ``levels`` is how often a bucket is split again before its
    distinct values are ranked. By default it is 1 for integer columns, whose
    distinct values inside a bucket are bounded by its value range, and 2 for
    fractional ones (the second level splits the target bucket into 64, so the
    final ranking sees about n / (buckets * 64) values).
    """
    buckets = buckets or (64 if by else 256)
    if buckets < 2 or buckets & (buckets - 1):
        raise ValueError("buckets must be a power of two >= 2")
    names = list(names or [f"q{int(p * 100)}" for p in probs])
    by = list(by)
    vals = clean_values(df, value, by)
    vtype = vals.schema["_v"].dataType
    if levels is None:
        levels = default_levels(vtype)

    sketch = sketch_edges(vals, by, buckets, accuracy)
    wanted = F.array(*[F.struct(F.lit(i).alias("_p"), F.lit(float(p)).alias("_prob"))
                       for i, p in enumerate(probs)])
    ranks = (sketch.select(*by, "_n", F.explode(wanted).alias("_w"))
                   .select(*by, F.col("_w._p").alias("_p"),
                           F.greatest(F.ceil(F.col("_w._prob") * F.col("_n")), F.lit(1)).alias("_rank")))

    # Level 1: one pass over the rows gives counts per (bucket, distinct value);
    # everything after works on distinct values weighted by their counts.
    per_value = (with_bucket(vals, sketch, by, buckets)
                 .groupBy(*by, "_b", "_v").agg(F.count(F.lit(1)).alias("_c")))
    counts = per_value.groupBy(*by, "_b").agg(F.sum("_c").alias("_c"))
    targets = _target_buckets(counts, by, ranks, ["_p"])
    # Distinct values of the target buckets, once per wanted rank landing there.
    current = join_on_keys(per_value, targets.drop("_rank"), by + ["_b"]).select(*by, "_p", "_v", "_c")
    keys = by + ["_p"]
    ranks = targets.select(*keys, "_rank")

    # Further levels: split the target bucket again (edges over its distinct values).
    sub_buckets = min(buckets, 64)
    for _ in range(levels - 1):
        sub_sketch = sketch_edges(current, keys, sub_buckets, accuracy)
        sub = with_bucket(current, sub_sketch, keys, sub_buckets, keep=["_c"])
        sub_targets = _target_buckets(sub.groupBy(*keys, "_b").agg(F.sum("_c").alias("_c")), keys, ranks, [])
        current = join_on_keys(sub, sub_targets.drop("_rank"), keys + ["_b"]).select(*keys, "_v", "_c")
        ranks = sub_targets.select(*keys, "_rank")

    # Final: running counts over the distinct values that remain.
    inside = join_on_keys(current, ranks, keys)
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (inside.withColumn("_through", F.sum("_c").over(w))
                    .where((F.col("_through") - F.col("_c") < F.col("_rank"))
                           & (F.col("_rank") <= F.col("_through"))))
    wide = picked.groupBy(*by).agg(*[F.max(F.when(F.col("_p") == i, F.col("_v"))).cast(vtype).alias(n)
                                     for i, n in enumerate(names)])
    base = sketch.select(*by, F.col("_n").alias("n"))
    if not by:
        # Both are global aggregates: exactly one row each, even without values.
        return base.crossJoin(wide)
    return join_on_keys(base, wide, by, "left")


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     names: Sequence[str] | None = None, by: Sequence[str] = (),
                     relative_error: float = 0.01) -> DataFrame:
    """Approximate quantiles whose ranks lie within ``relative_error * n`` of
    ``ceil(p * n)``: columns ``by..., n, names...``.

    The sketch is asked for half the allowed error so that the rounding of
    ranks at both ends stays inside the bound. Results may differ between
    runs and partitionings; any value meeting the bound is correct.
    """
    if not 0 < relative_error < 1:
        raise ValueError("relative_error must lie in (0, 1); use exact_quantiles for 0")
    names = list(names or [f"q{int(p * 100)}" for p in probs])
    vals = clean_values(df, value, by)
    vtype = vals.schema["_v"].dataType
    accuracy = int(math.ceil(2.0 / relative_error))
    agg = vals.groupBy(*by).agg(F.count("_v").alias("n"),
                                F.percentile_approx("_v", list(probs), accuracy).alias("_qs"))
    return agg.select(*by, "n", *[F.element_at("_qs", i + 1).cast(vtype).alias(n)
                                  for i, n in enumerate(names)])


def quartiles(df: DataFrame, value: str, by: Sequence[str] = (), relative_error: float = 0.0) -> DataFrame:
    """First and third quartiles as ``by..., n, q1, q3``; exact when ``relative_error`` is 0."""
    if relative_error == 0:
        return exact_quantiles(df, value, [0.25, 0.75], ["q1", "q3"], by)
    return approx_quantiles(df, value, [0.25, 0.75], ["q1", "q3"], by, relative_error)


def mean_stddev(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean and sample standard deviation of non-null values."""
    vals = clean_values(df, value, by)
    return vals.groupBy(*by).agg(F.count("_v").alias("n"),
                                 F.avg("_v").alias("mean"),
                                 F.stddev_samp("_v").alias("stddev"))
