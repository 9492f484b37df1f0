"""Removal of benchmark passages with an FM-index over each shard of the corpus.

A shard is what one task reads at a time. Its words are numbered by the benchmark's
vocabulary; stretches of known words that are long enough to hold a test phrase form the
shard's index text. All phrases are searched backward at once, their occurrences are
located, and overlapping ones are merged into spans to remove.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.fm_index import FMIndex

BLOCK_CHARS = 2_000_000  # about 180 MB in each Python worker
_SHARD_BYTES = 32_000_000
# Words are runs of digits, letters and everything outside ASCII; A-Z is lowered first.
_AS_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                  for c in range(256))

RESULT = "doc_id {id}, n_words bigint, spans array<struct<start:bigint,end:bigint>>, item_ids array<string>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_AS_WORDS).split()


class Phrases:
    """All windows of a block of benchmark items, grouped by length."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                        for w in split_words(text))
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(ids[start:start + window], set()).add(item)
        self.by_length = {}
        for size in sorted({len(p) for p in owners}):
            own = [p for p in owners if len(p) == size]
            self.by_length[size] = np.array(own, np.int64), [sorted(owners[p]) for p in own]
        self.shortest = min(self.by_length, default=0)


def _search(ids: list, texts: list[str | None], phrases: Phrases) -> tuple[list, list, list]:
    """Word counts, merged spans and occurring items of the documents of a shard."""
    counts, runs, owner, offset = [], [], [], []
    for row, text in enumerate(texts):
        words = split_words(text)
        counts.append(len(words))
        known = np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known != 0, [0])).astype(np.int8)))
        for start, end in edges.reshape(-1, 2):
            if end - start >= phrases.shortest:
                runs.append(known[start:end])
                owner.append(row)
                offset.append(start)
    spans: list[list] = [[] for _ in texts]
    items: list[set] = [set() for _ in texts]
    if runs:
        index = FMIndex(runs, len(phrases.vocabulary) + 1)
        begin = index.run_starts
        cover = np.zeros(index.size + 1, np.int64)
        for length, (patterns, owners) in phrases.by_length.items():
            which, at = index.locate(patterns)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
            rows = np.asarray(owner)[np.searchsorted(begin, at, "right") - 1]
            for row, pattern in np.unique(np.stack((rows, which), 1), axis=0):
                items[row].update(owners[pattern])
        hit = np.concatenate(([0], np.cumsum(cover)[:-1] > 0, [0])).astype(np.int8)
        for start, end in np.flatnonzero(np.diff(hit)).reshape(-1, 2):
            run = int(np.searchsorted(begin, start, "right")) - 1
            move = int(offset[run] - begin[run])
            spans[owner[run]].append({"start": int(start) + move, "end": int(end) + move})
    return counts, spans, [sorted(x) for x in items]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every document with its spans of words that occur in benchmark items.

    A test phrase is ``window`` consecutive words of an item, or the whole item if it is
    shorter. Returns ``doc_id, n_words, spans, item_ids``; spans are half-open ranges of
    word positions and do not touch. Null and empty texts have no words and no spans. Rows
    that repeat an ID, or have none, are searched and returned each.

    The benchmark travels to the tasks in blocks of at most about ``block_chars``
    characters. A larger one is searched block by block, each against all documents.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    own = F.col(id_col)
    if blocks > 1:  # what the blocks find is put together by ID and text
        own = F.struct(own.alias("id"), F.xxhash64(text_col).alias("text"))
    source = docs.select(own.alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = RESULT.format(id=kind)

    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        phrases = Phrases([tuple(r) for r in part.collect()], window)
        one = source.mapInArrow(_searcher(phrases), schema)
        found = one if found is None else found.unionByName(one)
    if blocks == 1:
        return found
    joined = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        F.expr(f"count(*) div {blocks}").alias("rows"))
    return joined.withColumn("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows"))).select(
        F.col("doc_id.id").alias("doc_id"), "n_words", _merged("spans").alias("spans"), "item_ids")


def _searcher(phrases: Phrases):
    def search(batches):
        for batch in batches:
            size = max(1, int(len(batch) * _SHARD_BYTES / max(1, batch.nbytes)))
            for start in range(0, len(batch), size):
                shard = batch.slice(start, size)
                counts, spans, items = _search(shard.column(0), shard.column(1).to_pylist(), phrases)
                yield pa.RecordBatch.from_arrays(
                    [shard.column(0), pa.array(counts, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(items, pa.list_(pa.string()))],
                    ["doc_id", "n_words", "spans", "item_ids"])
    return search


def _merged(spans: str):
    """Spans of several blocks, sorted and joined where they overlap or touch."""
    empty = F.expr("CAST(array() AS array<struct<start:bigint,end:bigint>>)")

    def add(done, x):
        last = F.element_at(done, -1)
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"])
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))) \
            .otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(spans), empty, add)
