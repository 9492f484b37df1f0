"""Byte-level BPE token IDs from a tokenizer file in the ``tokenizers`` JSON format.

The file's vocabulary is read as ranks for ``tiktoken``, which gives the same IDs several
times faster.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

# How byte-level BPE splits a text. Only white space in a row needs the look-ahead of the
# general form, which is slower.
_PLAIN = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_GENERAL = _PLAIN.replace(r"|\s+", r"|\s+(?!\S)|\s+")
_IN_A_ROW = re.compile(r"\s\s")


def read_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The vocabulary as bytes and IDs, and the added tokens, which are found as they stand.

    Printable Latin-1 characters stand for their own byte, the other bytes for the characters
    from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): number
             for token, number in content["model"]["vocab"].items() if token not in added}
    return ranks, added


class Tokenizer:
    """Equal vocabularies share their encoders, which each process builds once for all tasks."""

    def __init__(self, vocabulary: tuple[dict[bytes, int], dict[str, int]]):
        self.ranks, self.added = vocabulary
        self.digest = hashlib.sha256(
            repr([sorted(part.items()) for part in vocabulary]).encode()).hexdigest()

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Tokenizer) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    def encode(self, text: str) -> list[int]:
        plain, general = _encoders(self)
        return (general if _IN_A_ROW.search(text) else plain).encode(text, allowed_special="all")


@lru_cache(maxsize=2)
def _encoders(tokenizer: Tokenizer):
    import tiktoken

    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=tokenizer.ranks,
                                   special_tokens=tokenizer.added)
                 for name, pattern in (("plain", _PLAIN), ("general", _GENERAL)))
