"""Removal of long byte strings that occur more than once in a corpus.

The corpus is parsed as in prefix-free parsing: a rolling hash of a few bytes triggers a
phrase end wherever it is divisible by a number, so equal strings are cut alike wherever
they occur. Whether a string of ``min_bytes`` starts elsewhere too is decided from the
dictionary of phrases with their surroundings, not from each position:

1. Each trigger stands for the strings whose first trigger it is. Triggers whose next
   bytes occur once in the corpus are dropped; that is nearly all of an ordinary text.
2. Triggers with equal surroundings on both sides have equal strings, all repeated.
3. Where surroundings differ, as at the edges of a copied passage, the strings of each
   distinct surrounding are compared one by one, in corpus-wide groups of equal strings.

Groups are counted with partial sums and marked by joins, so a string that a third of the
corpus shares is spread over tasks. Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.storage import store

_BATCH_BYTES = 2_000_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_S = np.uint64(31)


def _mix(a, b):
    with np.errstate(over="ignore"):
        x = a * _A + (b ^ (b >> _S)) * _B
        return x ^ (x >> _S)


class Parse:
    """Phrases of some documents, laid one after the other.

    ``at`` are triggers, each with the distances ``low`` to ``high`` back to the starts of its
    strings; there are none if ``low`` is larger. ``loose`` are starts of strings without a
    trigger near enough. ``doc`` and ``loose_doc`` tell the document, ``begin`` its first
    position.
    """

    def __init__(self, texts: list[bytes], min_bytes: int):
        self.min_bytes = m = min_bytes
        self.block = block = 1 << m.bit_length() - 1  # two blocks cover a string
        key = block // 4
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begin = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(texts) + bytes(4 * block), np.uint8)
        hashes, width = _mix(data.astype(np.uint64), np.uint64(m)), 1
        while width < block:
            if width == max(1, block // 16):
                triggers = np.flatnonzero(hashes[:int(sizes.sum())] % np.uint64(key) == 0)
            if width == key:
                keys = hashes
            hashes = _mix(hashes[:-width], hashes[width:])
            width *= 2
        self.hashes = hashes

        end = self.begin + sizes
        doc = np.searchsorted(self.begin, triggers, "right") - 1
        inside = triggers + key <= end[doc]
        self.at, self.doc = triggers[inside], doc[inside]
        self.key = keys[self.at]
        first, last = self.begin[self.doc], end[self.doc] - m  # of the starts in the document
        before = np.concatenate(([-1], self.at))[:-1]
        self.high = np.minimum(self.at - np.maximum(first, before + 1), m - key)
        self.low = np.maximum(0, self.at - last)
        self.used = self.low <= self.high

        change = np.zeros(int(sizes.sum()) + 1, np.int64)
        long = sizes >= m
        np.add.at(change, self.begin[long], 1)
        np.add.at(change, end[long] - m + 1, -1)
        np.add.at(change, (self.at - self.high)[self.used], -1)
        np.add.at(change, (self.at - self.low)[self.used] + 1, 1)
        self.loose = np.flatnonzero(np.cumsum(change)[:-1] > 0)
        self.loose_doc = np.searchsorted(self.begin, self.loose, "right") - 1

    def strings(self, start: np.ndarray) -> np.ndarray:
        """Hashes of the strings that start at these positions."""
        return _mix(self.hashes[start], self.hashes[start + self.min_bytes - self.block])

    def surroundings(self) -> np.ndarray:
        """Hashes of all bytes that a trigger's strings cover, and where it lies in them."""
        start = self.at - self.high
        room = np.maximum(0, self.high - self.low) + self.min_bytes - self.block
        found = self.high.astype(np.uint64)
        for third in range(4):
            found = _mix(found, self.hashes[start + room * third // 3])
        return _mix(found, room.astype(np.uint64))


def _batches(batches, size_of: int = 1):
    """Slices of at most about ``_BATCH_BYTES`` of text."""
    for batch in batches:
        sizes = np.fromiter((len(x.as_buffer()) for x in batch.column(size_of)), np.int64, len(batch))
        part = np.cumsum(sizes) // _BATCH_BYTES
        edges = [0, *np.flatnonzero(np.diff(part)) + 1, len(batch)] if len(batch) else []
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def _first_two(doc: np.ndarray, string: np.ndarray) -> np.ndarray:
    """Leaves out what a document repeats for the third time or more, as periodic texts do."""
    order = np.lexsort((string, doc))
    keep = np.ones(len(doc), bool)
    keep[order[2:]] = (doc[order[2:]] != doc[order[:-2]]) | (string[order[2:]] != string[order[:-2]])
    return np.flatnonzero(keep)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64, copy=False).view(np.int64))


def repeated_strings(docs: DataFrame, min_bytes: int = 400, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, spans, kept``.

    A byte is removed if a string of ``min_bytes`` bytes (16 or more) covers it that also
    starts anywhere else in the corpus, the same document included. ``spans`` are the
    maximal removed ranges of the UTF-8 text, ``kept`` is the rest as binary. Null and empty
    texts have 0 bytes. Rows that repeat an ID, or have none, are texts of their own like any
    other; a row that is there twice is a copy of itself.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be 16 or more")
    named = F.col("doc_id").isNotNull() & (F.col("count") == 1)
    unique = docs.groupBy(F.col(id_col).alias("doc_id")).count().agg(F.bool_and(named)).first()[0]
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(id_col).alias("id"),
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    if not unique:  # the ID does not tell the texts apart
        source = source.withColumn("doc_id", F.xxhash64("id", "data"))
    kind, own_kind = (source.schema[c].dataType.simpleString() for c in ("doc_id", "id"))

    def parse(batches):
        for batch in _batches(batches):
            p = Parse(batch.column(1).to_pylist(), min_bytes)
            alone = p.strings(p.loose)
            twice = _first_two(p.loose_doc, alone)
            loose, loose_doc, alone = p.loose[twice], p.loose_doc[twice], alone[twice]
            doc = np.concatenate((p.doc, loose_doc))
            # A string without a trigger is its own surrounding; its place counts from -1 down.
            place = np.concatenate((p.at - p.begin[p.doc], -1 - loose + p.begin[loose_doc]))
            around = np.concatenate((p.surroundings(), alone)).view(np.int64)
            unused = np.concatenate((~p.used, np.zeros(len(alone), bool)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), _long(np.concatenate((p.key, alone))),
                 pa.array(around, mask=unused), pa.array(place)],
                ["doc_id", "key", "around", "place"])

    rows = source.select("doc_id", "data").where(F.octet_length("data") >= min_bytes) \
        .mapInArrow(parse, f"doc_id {kind}, key bigint, around bigint, place bigint")
    again = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    rows = store(rows.join(again, "key", "left_semi"))

    around = rows.where("around IS NOT NULL").groupBy("key", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))
    several = around.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1").select(
        "key", F.lit(True).alias("several"))
    around = around.join(several, "key", "left")
    first = F.struct("doc_id", "place") == F.col("first")
    no = F.lit(False)
    marks = rows.join(around, ["key", "around"], "left").select(
        "doc_id", F.struct("place", F.coalesce(F.col("n") > 1, no).alias("copied"),
                           F.coalesce(F.col("several") & first, no).alias("compare")).alias("mark"))
    marks = store(marks.groupBy("doc_id").agg(F.collect_list("mark").alias("marks")))

    compared = marks.where(F.exists("marks", lambda m: m["compare"]))
    strings = store(source.join(compared, "doc_id").select("doc_id", "data", "marks").mapInArrow(
        _compared(min_bytes), f"doc_id {kind}, string bigint, start bigint"))
    equal = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    starts = strings.join(equal, "string", "left_semi").groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"))
    found = marks.join(starts, "doc_id", "left").select(
        "doc_id", F.filter("marks", lambda m: m["copied"])["place"].alias("copied"), "starts")
    return source.join(found, "doc_id", "left").select("id", "data", "copied", "starts").mapInArrow(
        _cut(min_bytes), f"doc_id {own_kind}, n_bytes bigint, "
                         "spans array<struct<start:bigint,end:bigint>>, kept binary")


def _compared(min_bytes: int):
    """The strings of the triggers to compare, but for those that hold a trigger seen once."""
    def compare(batches):
        for batch in _batches(batches):
            p = Parse(batch.column(1).to_pylist(), min_bytes)
            reach = p.min_bytes - p.block // 4
            rows, starts = [], []
            for row, marks in enumerate(batch.column(2).to_pylist()):
                own = slice(*np.searchsorted(p.doc, [row, row + 1]))
                at, low, high = p.at[own], p.low[own], p.high[own]
                seen = np.array([m["place"] for m in marks], np.int64) + p.begin[row]
                wanted = np.array([m["place"] for m in marks if m["compare"] and m["place"] >= 0],
                                  np.int64) + p.begin[row]
                once = np.append(at[~np.isin(at, seen)], np.iinfo(np.int64).max)
                for k in np.flatnonzero(np.isin(at, wanted)):
                    start = np.arange(at[k] - high[k], at[k] - low[k] + 1)
                    start = start[once[np.searchsorted(once, start)] > start + reach]
                    starts.append(start)
                    rows.append(np.full(len(start), row))
            if starts:
                start, row = np.concatenate(starts), np.concatenate(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), _long(p.strings(start)),
                     pa.array(start - p.begin[row])], ["doc_id", "string", "start"])
    return compare


def _cut(min_bytes: int):
    def cut(batches):
        for batch in _batches(batches):
            texts = batch.column(1).to_pylist()
            touched = [k for k in range(len(texts)) if batch.column(2)[k].is_valid]
            parse = Parse([texts[k] for k in touched], min_bytes)
            spans, kept = [[] for _ in texts], list(texts)
            for number, k in enumerate(touched):
                size, begin = len(texts[k]), parse.begin[number]
                own = slice(*np.searchsorted(parse.doc, [number, number + 1]))
                copied = np.array(batch.column(2)[k].as_py(), np.int64)
                full = np.isin(parse.at[own] - begin, copied) & parse.used[own]
                at = parse.at[own][full] - begin
                loose = parse.loose[slice(*np.searchsorted(parse.loose_doc, [number, number + 1]))]
                _, same, count = np.unique(parse.strings(loose), return_inverse=True, return_counts=True)
                alone = np.concatenate((-1 - copied[copied < 0], loose[count[same] > 1] - begin,
                                        np.array(batch.column(3)[k].as_py() or [], np.int64)))
                cover = np.zeros(size + 1, np.int64)
                np.add.at(cover, np.append(at - parse.high[own][full], alone), 1)
                np.add.at(cover, np.append(at - parse.low[own][full], alone) + min_bytes, -1)
                gone = np.cumsum(cover)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])).astype(np.int8)))
                spans[k] = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
                kept[k] = np.frombuffer(texts[k], np.uint8)[~gone].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])
    return cut
