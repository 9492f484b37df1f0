"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one
vector, the product of its letters' vectors, each rotated by its place in the run. The
sum over a text is the text's profile, the sum over a language's texts its prototype. A
text gets the language whose prototype has the largest cosine with its profile, both
taken relative to the mean prototype, which all languages share.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
_SYMBOLS = 32
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _symbol_of() -> np.ndarray:
    """Code point to symbol: 0 for what is no letter, a to z on their own, others hashed."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    code = np.arange(0x110000, dtype=np.uint64) * np.uint64(2654435761) >> np.uint64(7)
    symbols = np.where(letters, 1 + code % np.uint64(_SYMBOLS - 1), 0).astype(np.uint8)
    symbols[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return symbols


@lru_cache(maxsize=1)
def _gram_vectors() -> np.ndarray:
    """The bound vector of every run of three symbols."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    pairs = (first[:, None] * second[None]).reshape(-1, 1, DIMENSIONS)
    return (pairs * letters[None]).reshape(-1, DIMENSIONS)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each run of three symbols occurs; None for a text without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbol_of()[points]
    if not symbols.any():
        return None
    symbols = np.concatenate(([0], symbols, [0])).astype(np.int32)
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0  # one gap between words, however long it is
    symbols = symbols[keep]
    if len(symbols) < 3:
        symbols = np.concatenate((symbols, np.zeros(3 - len(symbols), np.int32)))
    grams = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
    return np.bincount(grams, minlength=_SYMBOLS ** 3)


def profile(counts: np.ndarray) -> np.ndarray:
    used = np.flatnonzero(counts)
    return counts[used].astype(np.float32) @ _gram_vectors()[used].astype(np.float32)


def fit_prototypes(docs: DataFrame, text_col: str = "text",
                   lang_col: str = "lang") -> dict[str, list[float]]:
    """Sum the profiles of all documents by language; rows without a language are left out.

    Tasks add up their own texts first, so a language costs one vector per task and the
    result is one vector per language.
    """
    def add_up(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                counts = gram_counts(text.as_py())
                if counts is not None:
                    lang = lang.as_py()
                    totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * DIMENSIONS, "dim": np.arange(DIMENSIONS, dtype=np.int32),
                "value": profile(counts).astype(np.float64)})

    sums = docs.where(F.col(lang_col).isNotNull()).select(text_col, lang_col) \
        .mapInArrow(add_up, "lang string, dim int, value double") \
        .groupBy("lang", "dim").agg(F.sum("value").alias("value"))
    found: dict[str, list[float]] = {}
    for lang, dim, value in sums.collect():
        found.setdefault(lang, [0.0] * DIMENSIONS)[dim] = value
    return found


def language_of(text: Column, prototypes: dict[str, list[float]]) -> Column:
    """A struct of ``lang`` and ``score`` (cosine, 0 to 1) for each text.

    A text that is null, empty or without a letter, and any text when there are no
    prototypes, gives ``und`` and 0. Ties go to the language that sorts first.
    """
    names = sorted(prototypes)
    vectors = np.array([prototypes[n] for n in names], np.float64).reshape(len(names), DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    shared = vectors.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    vectors = vectors - shared
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    shared, vectors = shared.astype(np.float32), vectors.astype(np.float32)

    def guess(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            counts = gram_counts(text)
            if counts is None or not names:
                out.append((UNDETERMINED, 0.0))
                continue
            own = profile(counts)
            own = own / max(float(np.linalg.norm(own)), 1e-12) - shared
            cosines = vectors @ own / max(float(np.linalg.norm(own)), 1e-12)
            best = int(np.argmax(cosines))
            out.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
        return pd.DataFrame(out, columns=["lang", "score"])

    # Not repeated by the optimizer when a filter reads its result.
    return F.pandas_udf(guess, "lang string, score double").asNondeterministic()(text)
