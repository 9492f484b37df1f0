"""A Merkle tree over the rows of a table, one subtree for each group.

The manifest proves that a row belongs to a published dataset without the other rows: whoever
knows the root folds the row's digest with the siblings on its path and must get the root.

Rows get their place in a group from a range partitioning, so a group may hold most of the
table. Then up to ten levels are built at once for 1024 neighbouring leaves. A node stands on
the row of its first leaf, so its sibling on a level is always the same number of rows away:
``lag`` and ``lead`` fetch it, first children hash their parents, and the rows below a node
take both over. What is left, a thousandth of the rows, goes through the same steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.llm.storage import store

LEVELS = 10  # built at once, over 2^10 neighbouring leaves


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to, given the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def siblings(path: Column) -> Column:
    """The digests of a path on end, from the leaf to the root."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "")


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``slot`` in its ``team`` (from 0), sorted by ``order``, and the team's ``size``."""
    ranged = store(rows.repartitionByRange("team", *order).withColumn("part", F.spark_partition_id()))
    team = Window.partitionBy("team")
    before = team.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("team", "part").agg(F.count("*").alias("n")).select(
        "team", "part", F.sum("n").over(team).alias("size"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("team", "part").orderBy(*order))
    return ranged.join(counts, ["team", "part"]).withColumn("slot", F.col("before") + own - 1).drop("part", "before")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Add the ``path`` of each node over the next levels, and the node ``top`` where it ends."""
    block = F.shiftright("slot", LEVELS)
    ordered = Window.partitionBy("team", "block").orderBy("slot")
    filled = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out, runs = nodes.withColumn("block", block).withColumn("top", F.col("digest")), []
    for level in range(LEVELS):
        apart = 1 << level
        first = F.col("slot") % apart == 0              # rows on which a node stands
        elder = F.col("slot") % (2 * apart) < apart     # nodes that are the first of two
        several = F.col("size") > apart                 # no parent above a single node
        left, right, parent = (f"{name}{level}" for name in ("left", "right", "parent"))
        out = out.withColumns({left: F.lag("top", apart).over(ordered), right: F.lead("top", apart).over(ordered)})
        out = out.withColumns({
            left: F.when(first, F.when(elder, "").otherwise(F.col(left))),
            right: F.when(first, F.when(elder, F.coalesce(right, F.lit(""))).otherwise(""))})
        out = out.withColumn(parent, F.when(first & elder, F.sha2(F.concat("top", right), 256)))
        out = out.withColumns({c: F.last(c, ignorenulls=True).over(filled) for c in (left, right, parent)})
        out = out.withColumn("top", F.when(several, F.col(parent)).otherwise(F.col("top"))).drop(parent)
        runs.append(F.when(several, F.struct(F.col(left).alias("left"), F.col(right).alias("right"))))
    return out.withColumn("path", F.filter(F.array(*runs), lambda run: run.isNotNull())).select(
        *nodes.columns, "block", "top", "path")


def _rooted(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the whole ``path`` of each node and what ``finish`` adds to the last node of its team."""
    if largest <= 1:
        return finish(nodes).drop("digest", "size")
    climbed = _climbed(nodes)
    above = store(climbed.where(F.col("slot") % (1 << LEVELS) == 0).select(
        "team", F.col("block").alias("slot"), F.ceil(F.col("size") / (1 << LEVELS)).alias("size"),
        F.col("top").alias("digest")))
    above = _rooted(above, -(-largest >> LEVELS), finish) \
        .withColumnsRenamed({"slot": "block", "path": "further"})
    return climbed.join(above, ["team", "block"]).withColumn("path", F.concat("path", "further")) \
        .drop("block", "top", "further", "digest", "size")


def _tree(rows: DataFrame, order: list[str], finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    placed = _placed(rows, order)
    return _rooted(placed, placed.agg(F.max("size")).first()[0] or 0, finish)


def _root(nodes: DataFrame) -> DataFrame:
    """A single node is the root, and has no siblings."""
    none = F.array().cast("array<struct<left:string,right:string>>")
    return nodes.withColumns({"root": F.col("digest"), "path": none})


def _joined_groups(subroots: DataFrame) -> DataFrame:
    """Each group's ``subroot`` with the ``root`` of all groups and the path there."""
    one_team = subroots.select(F.lit("").alias("team"), F.col("team").alias("group"), "digest")
    above = _tree(one_team, ["group"], _root).select(F.col("group").alias("team"), "root", "path")
    return subroots.withColumn("subroot", F.col("digest")).join(above, "team")


def merkle_manifest(leaves: DataFrame, leaf_col: str = "leaf", group_col: str = "lang",
                    id_col: str = "doc_id") -> DataFrame:
    """Every row with its ``subroot``, the ``root`` of all groups, and the ``path`` to it.

    ``leaf_col`` holds the rows' digests (see ``row_digest``). In a group, leaves ascend by
    ``id_col``; rows with the same ID by their digest, and rows without an ID come first.
    While several nodes are left, each two neighbours become the digest of both, an odd last
    one that of itself. The groups' subroots, sorted by the group's text with null first, are
    joined in the same way. ``path`` lists what stands left and right of the row's node on
    each level. Other columns are kept; an empty table gives an empty result.
    """
    rows = leaves.select(F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"),
                         F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("team"),
                         F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"))
    return _tree(rows, ["id", "digest"], _joined_groups).select("row.*", "subroot", "root", "path")
