"""Repeated passages of lines, removed from all but the first document.

A passage is a stretch of whole lines. Every line starts one that is just long
enough, and ends one: the fewest lines from it onwards, or up to it, that have
the least number of words together. These depend on the lines alone, so a
repeated stretch has the same ones wherever it stands, and they cover all of it,
however short its lines are.

Hashes find the passages that occur in several documents. Only those are then
compared by their text, and the document with the lowest key keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.columns import named

# Blank lines belong to the line before them.
_LINE_STARTS = r"\n(?=[^\S\n]*\S)"


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once, also where ``use`` reads it in a lambda."""
    return F.get(F.transform(F.array(value), use), 0)


def _words(line: Column) -> Column:
    """Words of a line that is separated by single spaces."""
    return F.when(line == "", 0).otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)


def _reach(sizes: Column, least: int) -> Column:
    """For every line, how many lines from it onwards have ``least`` words together; null if all have fewer."""
    def count(i: Column) -> Column:
        step = lambda s, n: F.when(s["words"] >= least, s).otherwise(
            F.struct((s["words"] + n).alias("words"), (s["lines"] + 1).alias("lines")))
        none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        return F.aggregate(F.slice(sizes, i + 1, least), none, step, lambda s: F.when(s["words"] >= least, s["lines"]))

    return F.transform(sizes, lambda n, i: F.when(n >= least, 1).otherwise(count(i)))


def with_passages(df: DataFrame, text: str, passage_words: int) -> DataFrame:
    """Add ``cut``: the ``lines`` of a text, their ``contents`` without blank ends, and the ``passages``.

    A passage has its ``first`` line (from 1), the number of ``lines`` and a
    ``mark``, the hash of its contents.
    """
    def passage(first: Column, lines: Column, hashes: Column) -> Column:
        return F.struct(first.alias("first"), lines.alias("lines"), F.xxhash64(F.slice(hashes, first, lines)).alias("mark"))

    def passages(s: Column) -> Column:
        onwards = F.transform(s["onwards"], lambda n, i: F.when(n.isNotNull(), passage(i + 1, n, s["hashes"])))
        # Those that are also the shortest from their first line are there already.
        upto = F.transform(s["upto"], lambda n, i: F.when(F.get(s["onwards"], i - n + 1) != n,
                                                          passage(i - n + 2, n, s["hashes"])))
        return F.array_compact(F.concat(onwards, upto))

    def cut(s: Column) -> Column:
        sizes = F.transform(s["contents"], lambda x: _words(F.ltrim(x)))
        reach = _let(sizes, lambda n: F.struct(
            _reach(n, passage_words).alias("onwards"),
            F.reverse(_let(F.reverse(n), lambda back: _reach(back, passage_words))).alias("upto"),
            F.transform(s["contents"], lambda x: F.xxhash64(x)).alias("hashes")))
        return F.struct(s["lines"].alias("lines"), s["contents"].alias("contents"), _let(reach, passages).alias("passages"))

    lines = F.split(F.coalesce(named(text), F.lit("")), _LINE_STARTS, -1)
    contents = lambda x: F.struct(x.alias("lines"), F.transform(x, lambda y: F.rtrim(y, F.lit(" \t\r\n"))).alias("contents"))
    return df.withColumn("cut", _let(_let(lines, contents), cut))


def _repeated(passages: Column, marks: Column) -> Column:
    """Passages whose mark is among ``marks`` or belongs to an earlier one of the same text.

    After sorting, such a passage follows an entry with its mark, so long texts need no search per passage.
    """
    known = F.transform(marks, lambda m: F.struct(m.alias("mark"), F.lit(0).alias("first"), F.lit(0).alias("lines")))
    own = F.transform(passages, lambda p: F.struct(p["mark"].alias("mark"), p["first"].alias("first"), p["lines"].alias("lines")))
    return _let(F.array_sort(F.concat(known, own)),
                lambda x: F.filter(x, lambda p, k: (p["lines"] > 0) & (F.get(x, k - 1)["mark"] == p["mark"])))


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", passage_words: int = 20,
                           removed: str = "removed_passages") -> DataFrame:
    """Remove passages that a document with a lower key, or an earlier place in the text, has too.

    Returns all columns, with the shortened text, and the number of stretches
    taken out. A passage is any stretch of whole lines with ``passage_words``
    words or more; blank lines and blanks at the end of a line make no
    difference. A text without any repeated passage is returned unchanged; one
    that has nothing else becomes empty. A null text stays null. Rows with a
    null key are never the first document of a passage that another row has,
    and rows with equal keys count as one document. A column that has the name
    of the count is replaced.
    """
    columns = [c for c in docs.columns if c != removed]
    rows = docs.select(F.struct(*[named(c) for c in columns if c != text]).alias("row"), named(key).alias("key"),
                       named(text).alias("text"))
    marks = (with_passages(rows.select("key", "text"), "text", passage_words)
             .select("key", F.explode(F.array_distinct("cut.passages.mark")).alias("mark")))
    several = (marks.groupBy("mark").agg(F.min("key").alias("low"), F.max("key").alias("high"),
                                         F.count(F.when(F.col("key").isNull(), 1)).alias("unkeyed"))
               .where((F.col("low") != F.col("high")) | (F.col("unkeyed") > 0)).select("mark"))
    suspects = (marks.join(several, "mark").groupBy(F.col("key").alias("its_key"))
                .agg(F.collect_set("mark").alias("suspects")))
    held = with_passages(rows.join(suspects, F.col("key").eqNullSafe(F.col("its_key")), "left").drop("its_key"),
                         "text", passage_words)
    # Compare the suspected passages themselves: group them by their text.
    its_text = lambda s, p: F.array_join(F.slice(s["cut"]["contents"], p["first"], p["lines"]), "\n")
    suspected = lambda s: F.transform(
        _repeated(s["cut"]["passages"], s["suspects"]),
        lambda p: F.struct(its_text(s, p).alias("text"), p["mark"].alias("mark")))
    same = (held.where(F.col("suspects").isNotNull())
            .select("key", F.explode(_let(F.struct("cut", "suspects"), suspected)).alias("passage"))
            .groupBy("passage.text").agg(F.min("key").alias("its_key"), F.min("passage.mark").alias("mark")))
    first_in = same.groupBy("its_key").agg(F.collect_set("mark").alias("own"))
    judged = held.join(first_in, F.col("key").eqNullSafe(F.col("its_key")), "left")
    none = F.array().cast("array<bigint>")
    foreign = F.array_except(F.coalesce("suspects", none), F.coalesce("own", none))

    def repeated_lines(s: Column) -> Column:
        lines = F.flatten(F.transform(_repeated(s["passages"], s["foreign"]), lambda p: F.sequence(p["first"], p["first"] + p["lines"] - 1)))
        any_again = (F.size(s["foreign"]) > 0) | (F.size(F.array_distinct(s["marks"])) < F.size(s["marks"]))
        return F.when(any_again, F.array_distinct(lines)).otherwise(F.array().cast("array<int>"))

    gone = _let(F.struct(F.col("cut.passages").alias("passages"), F.col("cut.passages.mark").alias("marks"),
                         foreign.alias("foreign")), repeated_lines)

    def shortened(s: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(1), F.size(s["lines"])), s["gone"])
        kept = F.filter(F.transform(left, lambda i: F.get(s["lines"], i - 1)), lambda x: F.rtrim(x, F.lit(" \t\r\n")) != "")
        return F.struct(F.array_join(kept, "\n").alias("text"),
                        F.size(F.array_except(s["gone"], F.transform(s["gone"], lambda i: i + 1))).alias("count"))

    whole = F.struct(F.col("text").alias("text"), F.lit(0).alias("count"))
    result = judged.withColumn("result", _let(F.struct(F.col("cut.lines").alias("lines"), gone.alias("gone")),
                                              lambda s: F.when(F.size(s["gone"]) > 0, shortened(s)).otherwise(whole)))
    return result.select(*[F.col("result.text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in columns],
                         F.col("result.count").cast("long").alias(removed))
