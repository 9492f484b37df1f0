"""Document quality from the text and from the record of the site it comes from.

A logistic classifier on simple measures of the text gives each document's evidence. Sites
are judged by their labelled documents in nested levels, such as host and path: every
level's share of good documents is shrunk toward that of the level above, the more the
fewer labels it has. How strongly is estimated from the spread between groups (empirical
Bayes). A document's log-odds are its site's plus its own evidence.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.session import materialize

_KIND = np.array([1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if c == 10 else 4 if c in (9, 13, 32)
                  else 5 if c in b"#$%&*|@\\<>{}[]=~^_" else 6 if c in b".,;:!?'\"()-/+`" else 0
                  for c in range(256)], np.uint8)
N_MEASURES = 11


def measures(text: str | None) -> list[float]:
    """Shares of kinds of characters, lengths of words and lines, and repetition."""
    data = (text or "").encode("utf-8", "surrogatepass")
    size = max(1, len(data))
    shares = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=7)[1:] / size
    words, lines = data.split(), data.split(b"\n")
    ends = data.count(b"!") + data.count(b"?")
    return [1.0, *np.minimum(8 * shares, 2.0), min(3.0, len(data) / max(1, len(words)) / 8),
            len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines), min(2.0, 20 * ends / size)]


def fit_classifier(docs: DataFrame, labelled: DataFrame, id_col: str, text_col: str, label_col: str,
                   max_documents: int = 6000) -> tuple[np.ndarray, float]:
    """Logistic weights and the log-odds of the label among the rows fitted to.

    Uses at most ``max_documents`` labelled rows, chosen by a hash of the ID. Only their
    measures reach the driver.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    drawn = rows.orderBy(F.xxhash64("id"), "id", "label").limit(max_documents)
    taken = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    measure = F.pandas_udf(lambda t: pd.Series([measures(x) for x in t]), "array<double>")
    found = taken.select(measure("text"), "label").collect()
    x = np.array([r[0] for r in found], float).reshape(-1, N_MEASURES)
    y = np.array([r[1] for r in found], float)
    weights = np.zeros(N_MEASURES)
    for _ in range(30):  # Newton's method with a ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(N_MEASURES)
        weights = weights + np.linalg.solve(curve, x.T @ (y - p) - 0.1 * weights)
    share = (y.sum() + 1) / (len(y) + 2)
    return weights, float(np.log(share / (1 - share)))


def shrink(groups: DataFrame, upper: Column) -> DataFrame:
    """Add ``share``: good / n of each group, pulled toward the level above.

    ``groups`` has ``good`` and ``n``. The pull counts as so many labels as a beta
    distribution with the groups' spread has (method of moments).
    """
    one = groups.agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("groups"),
                     F.sum(F.col("n") * F.col("n")).alias("squares"),
                     F.sum(F.col("good") * F.col("good") / F.col("n")).alias("spread")).first()
    pull = 1e4
    if one["n"] and one["groups"] > 1:
        mean = one["good"] / one["n"]
        variance = mean * (1 - mean)
        free = one["groups"] - 1
        room = one["n"] - one["squares"] / one["n"] - free
        if variance > 0 and room > 0:
            within = ((one["spread"] - one["n"] * mean ** 2) / variance - free) / room
            within = min(0.99, max(1e-4, within))
            pull = (1 - within) / within
    return groups.withColumn("share", (F.col("good") + pull * upper) / (F.col("n") + pull))


def quality_scores(docs: DataFrame, labelled: DataFrame, levels: list[str], id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``doc_id, score, evidence, site_share`` for each document; a high score is good.

    ``levels`` are the columns that name a site, from the widest. A site without labels has
    its parent's share, and one whose name is null counts as a site of its own. Null and
    empty texts are scored by the measures of an empty text. Without any label, every score
    is about a half.
    """
    weights, base = fit_classifier(docs, labelled, id_col, text_col, label_col)

    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([float(np.dot(measures(t), weights)) - base for t in texts], dtype=float)

    names = [f"level{k}" for k in range(len(levels))]
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(n) for c, n in zip(levels, names)]
    votes = materialize(labelled.where(F.col(label_col).isNotNull()).select(
        *keys, F.col(label_col).cast("double").alias("label")).groupBy(*names)
        .agg(F.sum("label").alias("good"), F.count("*").cast("double").alias("n")))
    total = votes.agg(F.sum("good"), F.sum("n")).first()
    overall = ((total[0] or 0.0) + 1) / ((total[1] or 0.0) + 2)

    evidence = F.pandas_udf(weigh, "double").asNondeterministic()
    scored = docs.select(F.col(id_col).alias("doc_id"), *keys, evidence(F.col(text_col)).alias("evidence"))
    scored = scored.withColumn("site_share", F.lit(overall))
    above = None
    for depth in range(1, len(names) + 1):
        groups = votes.groupBy(*names[:depth]).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if above is None:
            level = shrink(groups, F.lit(overall))
        else:
            level = shrink(groups.join(above, names[:depth - 1]), F.col("upper"))
        level = level.select(*names[:depth], "share")
        scored = scored.join(level, names[:depth], "left") \
            .withColumn("site_share", F.coalesce("share", "site_share")).drop("share")
        above = level.withColumnRenamed("share", "upper")
    odds = F.ln(F.col("site_share") / (1 - F.col("site_share"))) + F.col("evidence")
    return scored.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"), "evidence", "site_share")
