"""Exact deduplication that keeps very common texts out of the shuffle.

A Misra-Gries summary (Spark's ``approx_top_k``) names the digests that may be
frequent: whatever makes up more than about one in ``tracked`` rows is on its list. The
candidates are counted exactly, with partial sums in every task, and their winners, at
most ``heavy`` rows, are broadcast and joined map-side. All other digests are shuffled
as usual, where no group can be larger than the summary's error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastline.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     ignore: str = WHITE_SPACE, heavy: int = 1000,
                     tracked: int = 10_000) -> DataFrame:
    """One row per document with the document that stays of its group of equal texts.

    Texts are equal when they are identical after deleting the characters in ``ignore``.
    The longest original text stays, then the smallest ID. Returns ``doc_id, keep_id,
    group_size, kept, digest`` (SHA-256 as binary). A null text counts as empty. Rows
    that repeat an ID are counted each and share its decision; a null ID sorts first.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(F.translate(text, ignore, ""), 256)).alias("digest"),
        F.char_length(text).alias("length")).withColumn("short", F.xxhash64("digest")))

    candidates = rows.agg(F.expr(f"approx_top_k(short, {heavy}, {tracked})").alias("top")) \
        .select(F.explode("top.item").alias("short"))
    best = F.min(F.struct((-F.col("length")).alias("rank"), F.col("doc_id").alias("id")))
    winners = F.broadcast(
        rows.join(F.broadcast(candidates), "short").groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("digest", F.col("best.id").alias("keep_id"), "group_size",
                F.lit(True).alias("frequent")))
    split = rows.join(winners, "digest", "left")
    common = split.where("frequent").select("doc_id", "digest", "keep_id", "group_size")

    group = Window.partitionBy("digest")
    rare = split.where("frequent IS NULL").select(
        "doc_id", "digest",
        F.first("doc_id").over(group.orderBy(F.desc("length"), F.asc("doc_id"))).alias("keep_id"),
        F.count("*").over(group).alias("group_size"))
    return common.unionByName(rare).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
