"""Small tables for the tests. All texts are made up."""

from __future__ import annotations

import random

WORDS = ("river stone lamp green walk seven cloud paper under train music salt window bread "
         "north quiet apple rope candle field winter glass little market yellow").split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, accented, very long and unbroken texts."""
    return [None, "", " \t\n", "a", "a", "A a  a", "Éé ñ 東京", "x" * 30_000, prose(1, 9_000),
            prose(2, 60), prose(2, 60), "1 2 3", " ", "!!! ***", "\x00 \U0001f600"]


def documents(spark, texts):
    """A documents table with columns that clash with names the operators use."""
    rows = [(i, t, None if i % 3 else "en", "s", i, "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, length bigint, "
              "digest string, fingerprint int")
