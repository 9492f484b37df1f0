"""Packing of tokenized documents into training sequences by length patterns.

Only the histogram of piece lengths decides which lengths share a sequence. Patterns of
up to three lengths that fill a sequence exactly are enumerated, their repeat counts are
fitted to the histogram by non-negative least squares and rounded, and what is left over
is packed best fit, largest first, a whole pattern at a time. This part depends on the
sequence length alone, not on the number of documents. Spark then numbers the pieces of
each length and deals them to the places that the patterns have for it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastline.llm.tokens import Tokenizer, read_ranks
from roastline.session import materialize

PIECES = "doc_id {id}, piece int, start bigint, length bigint, ids_crc32 bigint"
_GROUP_ROWS = 100_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token IDs with ``end_id`` after each, cut into pieces for packing.

    A document over ``capacity`` tokens is cut into full pieces; the rest comes first.
    A null text is empty and gives one piece that holds ``end_id`` alone.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    tokenizer = Tokenizer(read_ranks(tokenizer_path))

    def cut(batches):
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "")
                ids.append(end_id)
                data, size = np.array(ids, "<u4").tobytes(), len(ids)
                cuts = [0, *range(size % capacity or capacity, size, capacity), size]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    piece.append(number)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(data[4 * a:4 * b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return source.mapInArrow(cut, PIECES.format(id=source.schema["doc_id"].dataType.simpleString()))


def full_patterns(capacity: int) -> np.ndarray:
    """All patterns of one to three lengths that add up to ``capacity``, padded with 0."""
    a, b = np.triu_indices(capacity + 1)  # a <= b
    c = capacity - a - b
    return np.stack((a, b, c), 1)[b <= c]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients.

    Minimises the squared difference between the histogram and the lengths used; longer
    lengths weigh more, as they are harder to place later.
    """
    size = len(histogram)
    weight = np.sqrt(np.arange(size) / (size - 1)) + 0.05
    weight[0] = 0  # padding
    per_length = np.bincount(patterns.ravel(), minlength=size) * weight ** 2
    step = 1 / np.maximum(3 * per_length[patterns].max(axis=1), 1e-9)  # scaled by use
    x = np.zeros(len(patterns))
    ahead, speed = x, 1.0
    for _ in range(rounds):
        used = sum(np.bincount(patterns[:, k], ahead, size) for k in range(3))
        slope = ((used - histogram) * weight ** 2)[patterns].sum(axis=1)
        new = np.maximum(0, ahead - step * slope)
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        ahead = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


def plan_patterns(histogram: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Repeat counts and patterns that use every piece of the histogram exactly once.

    ``histogram[n]`` counts the pieces of ``n`` tokens; its last index is the capacity.
    """
    left = histogram.astype(np.int64).copy()
    capacity = len(left) - 1
    plan = [(int(left[capacity]), (capacity,))] if left[capacity] else []
    left[capacity] = 0
    patterns = full_patterns(capacity)
    patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(axis=1)]
    repeats = np.round(fit_repeats(patterns, left)).astype(np.int64) if len(patterns) else []
    for k in np.argsort(-np.asarray(repeats), kind="stable"):
        sizes = tuple(int(s) for s in patterns[k][::-1] if s)
        count = min(int(repeats[k]), *(int(left[s]) // sizes.count(s) for s in sizes))
        if count > 0:
            plan.append((count, sizes))
            for s in sizes:
                left[s] -= count
    while left.any():  # best fit: each pass uses up at least one length
        sizes, room, need = [], capacity, {}
        while True:
            fits = [s for s in np.flatnonzero(left[:room + 1]) if left[s] > need.get(int(s), 0)]
            if not fits:
                break
            best = int(fits[-1])
            sizes.append(best)
            need[best] = need.get(best, 0) + 1
            room -= best
        count = min(int(left[s]) // n for s, n in need.items())
        plan.append((count, tuple(sizes)))
        for s, n in need.items():
            left[s] -= count * n
    return plan


def _places(plan: list[tuple[int, tuple[int, ...]]], capacity: int):
    """For each length, where its pieces go: first piece number, first sequence, offset."""
    places: dict[int, list] = {}
    taken = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for count, sizes in plan:
        offset = 0
        for s in sizes:
            places.setdefault(s, []).append((taken[s], sequence, offset))
            taken[s] += count
            offset += s
        sequence += count
    return {s: np.array(rows, np.int64).T for s, rows in places.items()}


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    No sequence holds more than ``capacity`` tokens, offsets have no gaps, and every piece
    has one place. Pieces are numbered within their length in groups of bounded size, so a
    length that many pieces share is spread over tasks. An empty table stays empty.
    """
    counts = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts:
        histogram[length] = count
    places = _places(plan_patterns(histogram), capacity)

    groups = int(histogram.max()) // _GROUP_ROWS + 1
    key = ["length", "grp"]
    dealt = pieces.withColumn("grp", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    starts = dealt.groupBy(*key).count().withColumn("before", F.coalesce(
        F.sum("count").over(Window.partitionBy("length").orderBy("grp")
                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("count")
    order = Window.partitionBy(*key).orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("number", F.row_number().over(order)).join(starts, key)

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sizes, numbers = length.to_numpy(), number.to_numpy()
        out = np.zeros((len(sizes), 2), np.int64)
        for size in np.unique(sizes):
            own = sizes == size
            first, sequence, offset = places[int(size)]
            at = np.searchsorted(first, numbers[own], "right") - 1
            out[own] = np.stack((sequence[at] + numbers[own] - first[at], offset[at]), 1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = F.pandas_udf(place, "sequence_id bigint, offset bigint").asNondeterministic()
    return numbered.withColumn("place", placed("length", F.col("before") + F.col("number") - 1)) \
        .select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its place."""
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col))
    return pack_pieces(pieces, capacity)
