"""Personal data by fixed forms and by contexts learned from them.

E-mail and network addresses, card and phone numbers that match their usual form are the
seeds. The words in front of them are patterns; so are the same words in front of other
identifiers, which no fixed form covers. A graph of patterns and instances is scored in
turns: a pattern is as good as the share of its instances that are personal data, an
instance as good as its best pattern. Good patterns then mark the instances they lead to.

Everything here is DataFrame functions; positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.session import materialize

KINDS = ("email", "ip", "card", "phone")
# A match starts where a run of its first characters starts, or right after another match;
# that finds the same matches as the plain forms, in linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What else may be an identifier: a word with a digit in it.
_OTHER = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ROW = ["doc_id", "row"]


def _valid() -> Column:
    digits = F.regexp_replace("match", "[^0-9]", "")
    size = F.length(digits)
    return F.when(F.col("kind") == "ip", F.col("match").rlike(rf"^({_BYTE}(\.|$)){{4}}$")) \
        .when(F.col("kind") == "card", size.between(14, 19) & F.call_function("luhn_check", digits)) \
        .when(F.col("kind") == "phone", size.between(10, 15)).otherwise(True)


def _matches(docs: DataFrame) -> DataFrame:
    """All matches of all forms with their positions and the words before them."""
    text = F.col("text")

    def of(kind: str, form: str) -> Column:
        gaps = F.transform(F.split(text, form, -1), lambda g: F.struct(
            F.length(g).alias("gap"), F.lower(F.regexp_extract(F.right(g, F.lit(60)), r"(\S+)\s*$", 1)).alias("word"),
            F.lower(F.regexp_extract(F.right(g, F.lit(60)), r"(\S+\s+\S+)\s*$", 1)).alias("words")))
        return F.transform(
            F.arrays_zip(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("match"), gaps.alias("before")),
            lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("no"), x["match"].alias("match"),
                                  x["before"].alias("before")))

    forms = F.flatten(F.array(*(of(k, f) for k, f in (FORMS | {"other": _OTHER}).items())))
    rows = docs.where(text.rlike("[0-9@]")).select(*ROW, F.explode(forms).alias("m")) \
        .select(*ROW, "m.kind", "m.no", "m.match", "m.before.*").where("match IS NOT NULL").distinct()
    order = Window.partitionBy(*ROW, "kind").orderBy("no").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(order)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))


def _instances(found: DataFrame) -> DataFrame:
    """Seeds with their kind, and the other identifiers that no seed overlaps, without one."""
    seed = F.col("kind") != "other"
    order = Window.partitionBy(*ROW).orderBy("start", F.desc(seed), "end", "kind")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    reach = F.coalesce(F.max(F.when(seed, F.col("end"))).over(before), F.lit(0))
    following = F.first(F.when(seed, F.col("start")), ignorenulls=True).over(after)
    return found.withColumn("reach", reach).withColumn("following", F.coalesce(following, F.col("end"))) \
        .where(seed | ((F.col("reach") <= F.col("start")) & (F.col("following") >= F.col("end")))) \
        .withColumn("seed", F.when(seed, F.col("kind"))).drop("reach", "following")


def score_patterns(edges: DataFrame, rounds: int, prior: float) -> DataFrame:
    """``pattern, kind, score`` from edges ``pattern, instance, seed, n``.

    ``seed`` is the kind of a known instance or null. Every turn spreads scores from
    patterns to unknown instances and back; ``prior`` counts as so many instances that are
    no personal data, so rare patterns stay low.
    """
    total = edges.groupBy("pattern").agg((F.sum("n") + prior).alias("total"))
    known = edges.where("seed IS NOT NULL").groupBy("pattern", F.col("seed").alias("kind")) \
        .agg(F.sum("n").alias("known"))
    scores = known.join(total, "pattern").select(
        "pattern", "kind", (F.col("known") / F.col("total")).alias("score"))
    unknown = edges.where("seed IS NULL").select("pattern", "instance", "n")
    for _ in range(rounds):
        instances = unknown.join(scores, "pattern").groupBy("instance", "kind") \
            .agg(F.max("score").alias("score"))
        spread = unknown.join(instances, "instance").groupBy("pattern", "kind") \
            .agg(F.sum(F.col("n") * F.col("score")).alias("spread"))
        scores = materialize(
            known.join(spread, ["pattern", "kind"], "full").join(total, "pattern").select(
                "pattern", "kind", ((F.coalesce("known", F.lit(0)) + F.coalesce("spread", F.lit(0.0)))
                                    / F.col("total")).alias("score")))
    return scores


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       rounds: int = 3, prior: float = 2.0, least_score: float = 0.6,
                       least_digits: int = 4) -> DataFrame:
    """One row per document: ``doc_id, spans``, sorted by start and kind.

    A span has ``start, end, kind`` and ``learned``: false for those with a fixed form,
    true for identifiers of at least ``least_digits`` digits that follow a pattern scored
    ``least_score`` or more. Documents without personal data, and null or empty texts, have
    an empty list. Rows that repeat both ID and text get the same spans.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("row", F.xxhash64("text"))
    found = materialize(_matches(source).where(_valid()))
    instances = materialize(_instances(found).withColumn(
        "pattern", F.explode(F.array_distinct(F.array("word", "words")))).where("pattern <> ''"))
    edges = instances.groupBy("pattern", F.col("match").alias("instance"), "seed").agg(F.count("*").alias("n"))
    good = score_patterns(edges, rounds, prior).where(F.col("score") >= least_score)
    best = good.groupBy("pattern").agg(F.max_by("kind", F.struct("score", "kind")).alias("found"))
    core = r"^[^\p{L}0-9+]*|[^\p{L}0-9]*$"  # punctuation around an identifier is not part of it
    lead = F.length("match") - F.length(F.regexp_replace("match", r"^[^\p{L}0-9+]*", ""))
    learned = instances.where("seed IS NULL").where(
        F.length(F.regexp_replace("match", "[^0-9]", "")) >= least_digits).join(best, "pattern") \
        .withColumn("start", F.col("start") + lead) \
        .withColumn("end", F.col("start") + F.length(F.regexp_replace("match", core, ""))) \
        .groupBy(*ROW, "start", "end").agg(F.min("found").alias("kind")).withColumn("learned", F.lit(True))
    spans = found.where("kind <> 'other'").withColumn("learned", F.lit(False)).select(
        *ROW, "start", "end", "kind", "learned").unionByName(learned)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    each = F.struct("start", place.alias("place"), "end", "kind", "learned")
    listed = spans.groupBy(*ROW).agg(F.array_sort(F.collect_list(each)).alias("spans"))
    nothing = F.expr("CAST(array() AS array<struct<start:bigint,place:bigint,end:bigint,kind:string,learned:boolean>>)")
    same = source.select(*ROW).alias("a").join(
        listed.alias("b"), F.expr("a.doc_id <=> b.doc_id AND a.row = b.row"), "left")
    return same.select("a.doc_id", F.coalesce("b.spans", nothing).alias("spans"))
