"""SimHash near-duplicates by exact comparison of fingerprints in tiles.

Two fingerprints that differ in at most ``r`` bits agree on at least one of ``r + 1``
blocks of bits, so only fingerprints that share a block are compared. A large group is cut
into tiles of bounded size by ranges of population counts, and tiles whose counts differ by
more than ``r`` never meet. Numpy compares a tile with itself or a near one by exclusive-or
and bit counts. Each pair of tiles gives the links of a spanning forest, never all pairs, and
Spark joins these into components.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roastline.llm.components import connected_components
from roastline.session import materialize

TILE = 4096
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64 bits, each set if it is set in over half of the hashes of the word shingles.

    A-Z is lowered; words are separated by ASCII white space. A shorter text is one
    shingle; a null text and one without words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), seed)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8",
                         len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def compute(batches):
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)),
                                np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(compute, f"doc_id {kind}, fingerprint bigint")


def near_links(key: np.ndarray, ones: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Links that join each row to the first row of its component within its key.

    Rows are sorted by key and population count. Each step compares all rows with the ones
    a fixed number of places further on; a row drops out when its key ends or the
    population counts are too far apart.
    """
    root = np.arange(len(prints))
    rows, ahead = np.arange(len(prints)), 0
    while len(rows):
        ahead += 1
        rows = rows[rows + ahead < len(prints)]
        other = rows + ahead
        rows = rows[(key[rows] == key[other]) & (ones[other] - ones[rows] <= distance)]
        other = rows + ahead
        near = np.bitwise_count(prints[rows] ^ prints[other]) <= distance
        a, b = root[rows[near]], root[other[near]]
        for x, y in zip(a[a != b], b[a != b]):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while len(a) and (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return np.stack((linked, root[linked]), 1)


def _compare(distance: int):
    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            keys = held.column("tile").to_numpy()
            start = int(np.searchsorted(keys != keys[-1], False)) if keys[0] == keys[-1] \
                else int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield from _linked(held.slice(0, start), distance)
            held = held.slice(start)
        if held is not None:
            yield from _linked(held, distance)
    return compare


def _linked(table: pa.Table, distance: int):
    if len(table):
        key, ones, prints = (table.column(c).to_numpy() for c in ("tile", "ones", "fingerprint"))
        links = near_links(key, ones, prints.view(np.uint64), distance)
        yield pa.RecordBatch.from_arrays([pa.array(prints[links[:, k]]) for k in (0, 1)], ["a", "b"])


def tile_pairs(nodes: DataFrame, distance: int, tile: int) -> DataFrame:
    """``fingerprint, ones, tile``: each fingerprint once for every pair of tiles to compare.

    ``nodes`` holds distinct fingerprints. Those that share a block of bits form a group. Groups
    of up to ``tile`` rows are one tile. Larger ones are counted by population count; a count that
    alone fills several tiles is dealt among them by a hash.
    """
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    blocks = [F.struct(F.lit(k).alias("no"), F.shiftrightunsigned("fingerprint", a)
                       .bitwiseAND((1 << b - a) - 1).alias("bits"))
              for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    level = ["no", "bits", "ones"]
    grouped = nodes.withColumn("block", F.explode(F.array(*blocks))).select(
        "fingerprint", "block.*", F.bit_count("fingerprint").alias("ones"))
    group = Window.partitionBy("no", "bits")
    near = group.orderBy("ones").rangeBetween(-distance, distance)
    upto = F.sum("n").over(group.orderBy("ones"))
    large = grouped.groupBy(*level).agg(F.count("*").alias("n")) \
        .withColumn("size", F.sum("n").over(group)).where(F.col("size") > tile) \
        .withColumn("first", F.floor((upto - F.col("n")) / tile)).withColumn("last", F.floor((upto - 1) / tile)) \
        .select(*level, "first", "last", F.min("first").over(near).alias("from"), F.max("last").over(near).alias("to"))
    none = F.lit(0).cast("bigint")
    own = F.col("first") + F.pmod(F.xxhash64("fingerprint"), F.col("last") - F.col("first") + 1)
    return grouped.join(large, level, "left").withColumn("own", F.coalesce(own, none)).withColumn(
        "other", F.explode(F.sequence(F.coalesce("from", none), F.coalesce("to", none)))).select(
        "fingerprint", "ones",
        F.xxhash64("no", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))


def simhash_components(docs: DataFrame, shingle: int = 3, distance: int = 2,
                       id_col: str = "doc_id", text_col: str = "text", tile: int = TILE) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; a
    component is named by its smallest document ID. Texts without words share the
    fingerprint 0 and are linked like any other. Every row has its own result, also one that
    repeats an ID or has none; a component's name is null only if no row in it has an ID. An
    empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = tile_pairs(nodes, distance, tile).repartition("tile").sortWithinPartitions("tile", "ones", "fingerprint") \
        .mapInArrow(_compare(distance), "a bigint, b bigint")
    joined = connected_components(links).withColumnRenamed("node", "fingerprint")
    groups = nodes.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = groups.join(groups.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
