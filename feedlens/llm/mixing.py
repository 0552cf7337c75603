"""Mix sources to target weights by hash thresholds.

Every document has a hash. A source's share is the documents whose hash lies
below a threshold, so choosing them needs neither a sort nor a random draw,
and a larger budget always contains a smaller one. The threshold comes from a
histogram of words by source and leading hash bits; only the bucket in which
the budget runs out is split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.columns import named
from feedlens.llm.storage import saved

# A table of sources of at most this many rows is sent to every task.
BROADCAST_SOURCES = 100_000

BITS = 12
LEVELS = 5

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)).cast("long"), F.lit(0).cast("long"))


def target_sizes(sizes: DataFrame, weights: list[float], total_share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in order of code points, null last, get the weights in turn. They
    share ``total_share`` of all words by weight. No target exceeds ``most``
    times its source; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    # Sources reach their limit in order of limit per weight. One is above it
    # if the words left after all earlier ones would give it more than that.
    limit = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), F.encode("source", "UTF-8"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(float(total_share))
            - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = weighted.withColumn("per_weight", left / weight_left).withColumn("limit", limit)
    # The first source that stays below its limit fixes the rate of all later ones.
    open_rate = F.min(F.when(F.col("per_weight") * F.col("weight") <= F.col("limit"),
                             F.struct(F.col("limit") / F.col("weight"), F.col("per_weight")))).over(everything)
    rate = open_rate["per_weight"]
    target = F.when(rate.isNull(), F.col("limit")).otherwise(F.least(F.col("limit"), rate * F.col("weight")))
    return levelled.select("source", "source_size", target.alias("target"))


def _threshold(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which the documents' words come nearest to ``budget``."""
    state = budgets.select(F.col("source").alias("its_source"), "budget", F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        shift = 60 - BITS * level
        inside = rows.join(state, F.col("source").eqNullSafe(F.col("its_source"))
                           & (F.shiftright("place", shift + BITS) == F.col("prefix")))
        sums = (inside.groupBy("source", "budget", F.shiftright("place", shift).alias("bucket"))
                .agg(F.sum("size").alias("size")))
        running = sums.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
        # The boundary bucket is the first whose running sum exceeds the budget.
        over = F.col("upto") > F.col("budget")
        step = (running.groupBy(F.col("source").alias("its_source"))
                .agg(F.min(F.when(over, F.struct("bucket", "size", "upto", "budget"))).alias("cut"),
                     F.max("bucket").alias("last")))
        # Without one, every document of the bucket before is within the budget.
        state = step.select(
            "its_source",
            F.coalesce(F.col("cut.budget") - F.col("cut.upto") + F.col("cut.size"), F.lit(float("inf"))).alias("budget"),
            F.coalesce("cut.bucket", "last").alias("prefix"),
            F.col("cut.size").alias("boundary"))
    # What is left to split is one hash: it is taken if that is nearer to the budget.
    take = F.coalesce(F.col("budget") * 2 >= F.col("boundary"), F.lit(True))
    return state.select("its_source", (F.col("prefix") + take.cast("long")).alias("threshold"))


def mix_sources(docs: DataFrame, weights: list[float], total_share: float = 1.0, most: float = 2.0,
                key: str = "doc_id", text: str = "text", source: str = "source",
                keep: list[str] | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``copies`` says how often the mix takes the document: the whole part of
    target / source size for all, and once more for those below the source's
    hash threshold. Sizes are words; a null text has none, and a document
    without words is taken by the same rule at no cost. A null source is a
    source of its own. Identical rows have the same hash and share their fate.
    Columns of ``docs`` that have the name of an added one are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    place = F.shiftrightunsigned(F.xxhash64(named(key), named(text)), 4)
    rows = docs.select(F.struct(*[named(c) for c in kept]).alias("row"), named(source).alias("source"),
                       word_count(named(text)).alias("size"), place.alias("place"))
    light = saved(rows.select("source", "size", "place"), "mixing-sizes")
    sizes = light.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = target_sizes(sizes, weights, total_share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = targets.withColumn("whole", F.floor(ratio + 1e-12))
    budgets = plan.withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    cuts = _threshold(light, budgets)
    chosen = plan.join(cuts, F.col("source").eqNullSafe(F.col("its_source")), "left").drop("its_source")
    chosen = saved(chosen.select(F.col("source").alias("its_source"), "source_size", "target", "whole", "threshold"),
                   "mixing-thresholds")
    if chosen.count() <= BROADCAST_SOURCES:
        chosen = F.broadcast(chosen)
    joined = rows.join(chosen, F.col("source").eqNullSafe(F.col("its_source")))
    copies = F.col("whole") + (F.col("place") < F.col("threshold")).cast("long")
    return joined.select(*[F.col("row").getField(c).alias(c) for c in kept], "size", "source_size", "target",
                         copies.alias("copies"))
