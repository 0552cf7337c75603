"""Additive fingerprints of documents.

A text is a multiset of paragraphs. Each paragraph is hashed to a wide vector,
and a document's fingerprint is the sum of its vectors modulo a power of two.
So the order of paragraphs does not matter, and a paragraph is inserted or
deleted by adding or subtracting its vector.

Four components add whole hashes of the paragraph and tell equal multisets
apart. The others count, for each hash bit, in how many of the paragraph's
phrases it is set. Phrases agree in half of the bits by chance, so the squared
distance of two sums of such counts estimates how many phrases differ, and the
likeness of two documents follows from their fingerprints alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.columns import named

WHOLE = 4
# Three counters of 20 bits share a component of 60 bits.
COUNTER_BITS = 20
PER_COMPONENT = 3
HASHES = 2
RANGE_ROWS = 20_000

_MODULUS = (1 << 60) - 1
_FIRST_BITS = sum(1 << (COUNTER_BITS * k) for k in range(PER_COMPONENT))
_PHRASE_ENDS = r"[\n,.;:!?|]+"


def _sum(values: Column, term) -> Column:
    """Sum of a function of array elements, modulo 2**60."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + term(x)).bitwiseAND(F.lit(_MODULUS)))


def _rehashed(hashes: str, seed: int) -> Column:
    """Another, independent hash of every element."""
    return F.transform(hashes, lambda h: F.xxhash64(h, F.lit(seed)))


def with_fingerprint(df: DataFrame, text: str, fingerprint: str) -> DataFrame:
    """Add the fingerprint of a text as an array of longs; null counts as empty.

    The first element is the number of phrases, then come the ``WHOLE``
    paragraph sums and the counters.
    """
    content = F.coalesce(named(text), F.lit(""))
    # Separators at the ends of a text or paragraph leave empty phrases, which would not add up.
    phrases = F.filter(F.split(content, _PHRASE_ENDS, -1), lambda p: p != "")
    hashed = F.transform(phrases, lambda p: F.xxhash64(p))
    parts = df.withColumns({
        "paragraph hashes": F.transform(F.split(content, "\n", -1), lambda p: F.xxhash64(p)),
        "phrase hashes 0": hashed,
    }).withColumns({f"phrase hashes {k}": _rehashed("phrase hashes 0", k) for k in range(1, HASHES)})
    whole = [_sum(F.col("paragraph hashes"), lambda h, k=k: F.xxhash64(h, F.lit(k)).bitwiseAND(F.lit(_MODULUS)))
             for k in range(WHOLE)]
    counters = [_sum(F.col(f"phrase hashes {k}"), lambda h, b=bit: F.shiftrightunsigned(h, b).bitwiseAND(F.lit(_FIRST_BITS)))
                for k in range(HASHES) for bit in range(COUNTER_BITS)]
    count = F.size("phrase hashes 0").cast("long")
    return (parts.withColumn(fingerprint, F.array(count, *whole, *counters))
            .drop("paragraph hashes", *[f"phrase hashes {k}" for k in range(HASHES)]))


def combine(one: Column, other: Column, sign: int = 1) -> Column:
    """Fingerprint after inserting (or with ``sign=-1`` deleting) the paragraphs of ``other``."""
    return F.zip_with(one, other, lambda a, b: (a + F.lit(sign) * b).bitwiseAND(F.lit(_MODULUS)))


def as_text(fingerprint: Column) -> Column:
    """Hexadecimal form of a fingerprint."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 15, "0"))), "")


def _centred(fingerprint: Column) -> Column:
    """Per hash bit, phrases that have it minus phrases that don't."""
    counters = F.slice(fingerprint, WHOLE + 2, HASHES * COUNTER_BITS)
    counter = lambda x, k: F.shiftright(x, COUNTER_BITS * k).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1))
    lanes = F.flatten(F.transform(counters, lambda x: F.array(*[counter(x, k) for k in range(PER_COMPONENT)])))
    return F.transform(lanes, lambda c: (c * 2 - F.element_at(fingerprint, 1)).cast("double"))


def likeness(df: DataFrame, one: str, others: dict[str, str]) -> DataFrame:
    """Add, per new column, the likeness (0 to 1) of fingerprint ``one`` to another one.

    1 for equal fingerprints; about 0 for texts without a common phrase. Counters hold texts of up to 2**20 - 1
    phrases; the likeness of longer ones means nothing, but equal ones still have 1.
    """
    names = dict.fromkeys([one, *others.values()])
    wide = df.withColumns({f"{n} centred": _centred(named(n)) for n in names})
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda before, x: before + x)
    square = lambda values: F.aggregate(values, F.lit(0.0), lambda before, x: before + x * x)

    def compare(a: str, b: str) -> Column:
        first, second = named(f"{a} centred"), named(f"{b} centred")
        # One minus the squared distance over the sum of squares; 0 if neither text has a phrase.
        near = 2 * total(F.zip_with(first, second, lambda x, y: x * y)) / F.greatest(square(first) + square(second), F.lit(1.0))
        return F.when(named(a) == named(b), 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), near)))

    return wide.withColumns({new: compare(one, other) for new, other in others.items()}).drop(
        *[f"{n} centred" for n in names])


def _with_range(df: DataFrame, key: str) -> DataFrame:
    """Add the ``range`` of each row: ranges ascend as keys descend, null keys are in the last one.

    Quantiles cut the keys in up to a thousand pieces, and even steps cut these into ranges of about
    ``RANGE_ROWS`` rows.
    """
    pieces = min(1000, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = df.where(named(key).isNotNull()).approxQuantile(key, [k / pieces for k in range(pieces + 1)], 0.2 / pieces)
    cuts = sorted(set(cuts), reverse=True) or [0.0]
    steps = df.count() // (RANGE_ROWS * pieces) + 1
    value, piece = named(key).cast("double"), F.col("piece")
    above = F.least(F.size(F.filter(F.lit(cuts), lambda c: c > value)), F.lit(max(len(cuts) - 1, 1)))
    high, low = F.get(F.lit(cuts), F.greatest(piece - 1, F.lit(0))), F.get(F.lit(cuts), piece)
    step = F.floor((high - value) / F.greatest(high - low, F.lit(1.0)) * steps)
    inner = F.greatest(F.lit(0), F.least(F.coalesce(step, F.lit(0)), F.lit(steps - 1))) if steps > 1 else F.lit(0)
    last = F.lit((len(cuts) + 1) * steps)
    return df.withColumn("piece", above).withColumn(
        "range", F.when(value.isNull(), last).otherwise(piece * steps + inner).cast("long")).drop("piece")


def with_next(df: DataFrame, key: str, carried: list[str], prefix: str = "next ",
              derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add the ``carried`` columns of the row with the next lower ``key``; after the last comes the first.

    Rows are dealt out by ranges of the numeric key. Each range also gets the
    first row of the one after it, so neighbours across a border meet too. Null
    keys come last, and rows with equal keys follow each other by their carried
    columns. ``derive`` adds columns that cost much: once to every row, and to
    the first rows of the ranges.
    """
    ranged = _with_range(df, key)
    # One row per range: its first key, and the range that this key's row ends. The very first one ends the last.
    every = Window.orderBy("range")
    borders = ranged.groupBy("range").agg(F.max(named(key)).alias("first")).select(
        F.coalesce(F.lag("range").over(every), F.last("range").over(every.rowsBetween(0, Window.unboundedFollowing))).alias("range"),
        "first")
    row = F.struct(named(key).alias("key"), *[named(c).alias(f"carried {i}") for i, c in enumerate(carried)])
    firsts = derive(df.join(F.broadcast(borders), named(key).eqNullSafe(F.col("first"))))
    ends = (firsts.groupBy("range").agg(F.max(row).alias("row"))
            .select("range", F.col("row.key").alias(key),
                    *[F.col("row").getField(f"carried {i}").alias(c) for i, c in enumerate(carried)],
                    F.lit(True).alias("border")))
    order = Window.partitionBy("range").orderBy("border", named(key).desc_nulls_last(), *[named(c).desc() for c in carried])
    both = derive(ranged).withColumn("border", F.lit(False)).unionByName(ends, allowMissingColumns=True)
    return (both.withColumns({prefix + c: F.lead(named(c)).over(order) for c in carried})
            .where(~F.col("border")).drop("border", "range"))


def compare_with_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and a copy whose second half comes from the next document.

    Returns the key, ``n_chars``, ``edited`` (the edited text), both
    fingerprints as arrays, and the likeness of the text's fingerprint to the
    edited text's (``near_edited``) and the next document's (``near_next``).
    The next document is the one with the next lower key. A null text counts as
    empty; a single document is its own next.
    """
    rows = docs.select(named(key).alias("key"), F.coalesce(named(text), F.lit("")).alias("text"))
    paired = with_next(rows, "key", ["text", "fingerprint"], derive=lambda some: with_fingerprint(some, "text", "fingerprint"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next text", F.lit(1), half))
    cut = paired.select("key", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
                        "next fingerprint")
    full = likeness(with_fingerprint(cut, "edited", "edited_fingerprint"), "fingerprint",
                    {"near_edited": "edited_fingerprint", "near_next": "next fingerprint"})
    return full.withColumnRenamed("key", key).drop("next fingerprint")
