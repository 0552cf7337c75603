"""A Merkle manifest: one root digest for a table, and a proof for every row.

Rows are the leaves of one hash tree per group, in the order of their keys, and
the groups' roots are the leaves of a last tree. A row's position follows from
bitmaps and not from sorting: the keys of a group set one bit each in 64-bit
words, of which only those with a key are kept, and a directory holds how many
rows come before each word. The position is that number plus the bits set below
the row's own.

Positions cut every tree into blocks of 1,024 slots. A block is reduced within
one task, and what remains of it takes a slot one stage higher, so a tree of a
thousand million rows needs three stages.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.columns import named
from feedlens.llm.storage import saved
from feedlens.session import ship_package

SLOT_BITS = 10
_NODE = "tree string, index long, total long, node string"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _directory(counts: DataFrame, span: int) -> DataFrame:
    """Add how many rows of the tree come ``before`` each word, and the tree's ``total``.

    Words are counted within runs of 1,024, those runs within longer ones, and so on.
    """
    running = lambda *within: F.coalesce(F.sum("n").over(
        Window.partitionBy("tree", *within).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if span <= 1 << SLOT_BITS:
        return counts.withColumns({"before": running(), "total": F.sum("n").over(Window.partitionBy("tree"))})
    above = F.shiftright("word", SLOT_BITS)
    runs = _directory(counts.groupBy("tree", above.alias("word")).agg(F.sum("n").alias("n")), (span >> SLOT_BITS) + 2)
    runs = runs.select("tree", F.col("word").alias("run"), F.col("before").alias("start"), "total")
    inside = counts.withColumn("run", above).withColumn("before", running("run"))
    return inside.join(runs, ["tree", "run"]).withColumn("before", F.col("before") + F.col("start")).drop("run", "start")


def _crowded_index(rows: DataFrame) -> DataFrame:
    """Positions within words that hold a key more than once: by key, then digest, then row number.

    Keys are split by the first digits of the digests, and equal digests by the part of the table that they
    are in, so that no task orders all rows of a key.
    """
    within, index = ["tree", "word"], F.col("before")
    for by in (["bit", "digits"], ["node", "part"]):
        earlier = Window.partitionBy(within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        sizes = rows.groupBy(within + by).agg(F.count("*").alias("n in part"))
        step = f"before {by[0]}"
        rows = rows.join(sizes.select(*within, *by, F.coalesce(F.sum("n in part").over(earlier), F.lit(0)).alias(step)),
                         within + by)
        within, index = within + by, index + F.col(step)
    return rows.withColumn("index", index + F.row_number().over(Window.partitionBy(within).orderBy("row")) - 1)


def with_positions(leaves: DataFrame) -> DataFrame:
    """``index`` of every leaf in its ``tree`` by ascending ``key`` (null first), and the tree's ``total``."""
    low, high = leaves.agg(F.min(F.shiftright("key", 6)), F.max(F.shiftright("key", 6))).first()
    low, high = low or 0, high or 0
    leaves = leaves.withColumns({"word": F.coalesce(F.shiftright("key", 6), F.lit(low - 1)),
                                 "bit": F.coalesce(F.col("key").bitwiseAND(F.lit(63)), F.lit(0)).cast("int"),
                                 "digits": F.substring("node", 1, 4), "part": F.shiftright("row", 33)})
    words = leaves.groupBy("tree", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.count("*").alias("n"))
    found = leaves.join(_directory(words, high - low + 2), ["tree", "word"])
    alone = F.bit_count("bits") == F.col("n")
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    kept = ["tree", "index", "total", "key", "node", "claimed"]
    return (found.where(alone).withColumn("index", F.col("before") + below).select(kept)
            .union(_crowded_index(found.where(~alone)).select(kept)))


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: pa.Table) -> list[list[str]]:
    """Digests of a block by slot, and those of every level above them in the block."""
    slots = [""] * nodes.num_rows
    for index, node in zip(nodes["index"].to_pylist(), nodes["node"].to_pylist()):
        slots[index & ((1 << SLOT_BITS) - 1)] = node
    levels = [slots]
    for _ in range(min(SLOT_BITS, (nodes["total"][0].as_py() - 1).bit_length())):
        levels.append([_digest(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def _reduced(nodes: pa.Table) -> pa.Table:
    """The one node that a block becomes."""
    index, total = nodes["index"][0].as_py() >> SLOT_BITS, nodes["total"][0].as_py()
    return pa.table({"tree": nodes["tree"][:1], "index": [index], "total": [-(-total >> SLOT_BITS)],
                     "node": _levels(nodes)[-1]})


def _paths(nodes: pa.Table, above: pa.Table) -> list[list[str]]:
    """Siblings of every node up to the root, each with its side (L or R); ``-`` where a node has none."""
    levels, rest = _levels(nodes)[:-1], above["path"][0].as_py()
    found = []
    for index in nodes["index"].to_pylist():
        slot, path = index & ((1 << SLOT_BITS) - 1), []
        for level in levels:
            other = slot ^ 1
            path.append(("L" if slot & 1 else "R") + level[other] if other < len(level) else "-")
            slot >>= 1
        found.append(path + rest)
    return found


def fold(node: str, path: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    return reduce(lambda own, step: _digest(step[1:], own) if step[0] == "L" else _digest(own, step[1:]), path, node)


def _extended(nodes: pa.Table, above: pa.Table) -> pa.Table:
    return pa.table({"tree": nodes["tree"], "index": nodes["index"], "subroot": above["subroot"].take([0] * len(nodes)),
                     "root": above["root"].take([0] * len(nodes)), "path": pa.array(_paths(nodes, above), pa.list_(pa.string()))})


def _proven(nodes: pa.Table, above: pa.Table) -> pa.Table:
    paths = _paths(nodes, above)
    return pa.table({
        "key": nodes["key"], "tree": nodes["tree"], "leaf": nodes["node"],
        "subroot": above["subroot"].take([0] * len(nodes)), "root": above["root"].take([0] * len(nodes)),
        "proof": ["".join(step[1:] for step in path) for path in paths],
        "folded_root": [fold(claimed, path) for claimed, path in zip(nodes["claimed"].to_pylist(), paths)]})


def _stages(nodes: DataFrame, count: int) -> list[DataFrame]:
    """The nodes, what their blocks become, and so on up to one node per tree."""
    stages = [nodes]
    for _ in range(max(1, -(-(max(count, 1) - 1).bit_length() // SLOT_BITS))):
        blocks = stages[-1].select("tree", "index", "total", "node", F.shiftright("index", SLOT_BITS).alias("block"))
        stages.append(saved(blocks.groupBy("tree", "block").applyInArrow(_reduced, _NODE), "manifest-nodes"))
    return stages


def _opened(nodes: DataFrame, above: DataFrame, function, schema: str) -> DataFrame:
    """Apply a function to every block and the path from it to the root."""
    block = F.shiftright("index", SLOT_BITS)
    return (nodes.groupBy("tree", block.alias("block"))
            .cogroup(above.groupBy("tree", F.col("index").alias("block"))).applyInArrow(function, schema))


def prove_rows(docs: DataFrame, columns: list[str], altered: dict[str, Column] | None = None, key: str = "doc_id",
               group: str = "lang") -> DataFrame:
    """Prove for every row that it belongs to the table.

    Returns ``key``, ``leaf`` (the digest of the row's ``columns``), ``subroot`` (that of its group), ``root``,
    ``proof`` (the siblings' digests from the leaf to the root, as one text) and ``folded_root``: the root that
    follows from the proof if the ``altered`` columns have these other values. It equals ``root`` only for
    unaltered rows.

    A node is the digest of the two below it, or of one at the end of a level that has more than one. Groups
    are ordered by their UTF-8 bytes, the null group first. Every row is a leaf: null keys come first, and rows with
    equal keys follow each other by digest. An empty table has no row and no root. Keys are whole numbers;
    groups are few enough to be listed in one task.
    """
    ship_package(docs.sparkSession)
    altered = altered or {}
    tree = F.coalesce(F.concat(F.lit("="), named(group).cast("string")), F.lit(""))
    # The table is read once; what follows works on digests.
    leaves = saved(docs.select(
        tree.alias("tree"), named(key).cast("long").alias("key"), row_digest([named(c) for c in columns]).alias("node"),
        row_digest([altered.get(c, named(c)) for c in columns]).alias("claimed"),
        F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    placed = saved(with_positions(leaves), "manifest-positions")
    trees = _stages(placed, leaves.count())
    subroots = trees.pop()
    count = subroots.count()
    groups = subroots.select(F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("index"),
                             F.lit(count).cast("long").alias("total"), "node", F.col("tree").alias("group"))
    groups = saved(groups, "manifest-groups")
    forest = _stages(groups, count)
    above = forest.pop().select("tree", "index", F.lit("").alias("subroot"), F.col("node").alias("root"),
                                F.array().cast("array<string>").alias("path"))
    extended = "tree string, index long, subroot string, root string, path array<string>"
    for nodes in reversed(forest):
        above = _opened(nodes.select("tree", "index", "total", "node"), above, _extended, extended)
    above = saved(above.select("index", "root", "path").join(groups, "index").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("index"), F.col("node").alias("subroot"), "root", "path"),
        "manifest-roots")
    for nodes in reversed(trees[1:]):
        above = _opened(nodes, above, _extended, extended)
    found = _opened(trees[0], above, _proven, "key long, tree string, leaf string, subroot string, root string, "
                                              "proof string, folded_root string")
    return found.select(F.col("key").alias(key), "leaf", "subroot", "root", "proof", "folded_root")
