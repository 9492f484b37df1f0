"""How the tokens of two tokenizers overlap, document by document.

Both tokenizers cover the same bytes, so their tokens can be walked side by side. All
documents of a block advance at once: one NumPy vector holds each document's current pair
of tokens, each step links the pairs and moves whichever token ends first, and documents
that are done leave the vector. Where both tokens end, the text can be cut for both.

A pair of token IDs is worth as much as the number of links that hold it anywhere. To add
that up, a block keeps its links as numbers into a list of its own pairs. Only these lists
are shuffled, to be summed over all blocks and sent back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from roastline.llm.storage import store
from roastline.llm.tokens import Tokenizer, read_ranks

BLOCK_CHARS = 1_000_000  # texts walked together
LANE_TOKENS = 512        # long documents are walked in several places at once
PAIR = 1 << 32           # a pair of IDs is one number: A's times this, plus B's

COUNTS = "doc_id {id}, n_a bigint, n_b bigint, n_groups bigint"


def walk(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all overlapping tokens A and B, in the order of the text.

    ``ends_*`` hold the byte at which each token ends, over all documents on end; ``starts``
    the tokens A at which a document, or a further lane of a long one, begins.
    """
    stops = np.append(starts[1:], len(ends_a))
    a = starts
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), side="right")
    at_a, at_b = [a[:0]], [a[:0]]
    while len(a):
        at_a.append(a)
        at_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stops
        if not going.all():
            a, b, stops = a[going], b[going], stops[going]
    # Each step moves one or both tokens on, so the sum of the two positions gives the order.
    place = np.full(len(ends_a) + len(ends_b), -1, np.int64)
    all_a, all_b = np.concatenate(at_a), np.concatenate(at_b)
    place[all_a + all_b] = all_a
    order = np.flatnonzero(place >= 0)
    return place[order], order - place[order]


@lru_cache
def _marked_ids(bits: int) -> pa.LargeStringArray:
    """All IDs of so many bits as text, each followed by a comma, a bar and a semicolon."""
    return pa.array([f"{i}{mark}" for i in range(1 << bits) for mark in ",|;"], pa.large_string())


def groups_text(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The groups between cuts as text, ``a1,a2|b1;a3|b2,b3;``, and where each group ends.

    ``cut_*`` mark the tokens that end at a cut; both have as many.
    """
    last_a, last_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1
    group_a, group_b = (np.repeat(np.arange(len(last)), np.diff(last, prepend=0)) for last in (last_a, last_b))
    place_a = np.arange(len(ids_a)) + np.append(0, last_b)[group_a]
    place_b = np.arange(len(ids_b)) + last_a[group_b]
    ids, mark = np.empty(len(ids_a) + len(ids_b), np.int32), np.zeros(len(ids_a) + len(ids_b), np.int8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    mark[place_a[cut_a]], mark[place_b[cut_b]] = 1, 2
    joined = _marked_ids(int(ids.max(initial=0)).bit_length()).take(pa.array(3 * ids + mark))
    _, offsets, data = joined.buffers()
    return memoryview(data or b""), np.frombuffer(offsets, np.int64)[last_a + last_b]


@dataclass
class Links:
    """The links of some texts: their tokens on end, and the positions that each link holds."""

    n_a: np.ndarray     # tokens A of each text
    n_b: np.ndarray
    a: np.ndarray       # IDs of all tokens A
    b: np.ndarray
    ends_a: np.ndarray  # the byte at which each token A ends
    at_a: np.ndarray    # for each link, the position of its token A
    at_b: np.ndarray
    cut: np.ndarray     # whether both tokens of the link end at the same byte

    def per_text(self, at_a: np.ndarray) -> np.ndarray:
        """How many of the given positions lie in each text."""
        return np.diff(np.searchsorted(at_a, np.append(0, np.cumsum(self.n_a))))

    def digests(self) -> tuple[np.ndarray, list[str]]:
        """The number of groups between cuts of each text, and the SHA-256 of their IDs."""
        cut_a, cut_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        cut_a[self.at_a[self.cut]] = cut_b[self.at_b[self.cut]] = True
        groups = self.per_text(self.at_a[self.cut])
        text, ends = groups_text(self.a, self.b, cut_a, cut_b)
        ends = np.append(0, ends)[np.append(0, np.cumsum(groups))].tolist()
        return groups, [hashlib.sha256(text[start:end - 1]).hexdigest() if end > start else ""
                        for start, end in zip(ends, ends[1:])]


class Aligner:
    """Encodes texts with both tokenizers and aligns them; equal files share it in a process."""

    def __init__(self, vocabulary: tuple[dict[bytes, int], dict[str, int]], model: bytes):
        # Without added tokens their names in a text are plain text.
        self.tokenizer, self.model = Tokenizer((vocabulary[0], {})), model

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Aligner) and (self.tokenizer, self.model) == (other.tokenizer, other.model)

    def __hash__(self) -> int:
        return hash((self.tokenizer, self.model))

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token IDs of both. A text whose tokens don't spell it out has none."""
        pieces, bytes_a, bytes_b = _tables(self)
        ids_a = [self.tokenizer.encode(" " + text) if text else [] for text in texts]
        ids_b = pieces.encode([text or "" for text in texts], num_threads=1)
        for row, text in enumerate(texts):
            whole = (" " + text).encode() if text else b""
            if b"".join([bytes_a[i] for i in ids_a[row]]) != whole or \
                    b"".join([bytes_b[i] for i in ids_b[row]]) != whole:
                ids_a[row], ids_b[row] = [], []
        return ids_a, ids_b

    def links(self, texts: list[str | None]) -> Links:
        """All links of the texts, which are walked as one."""
        _, bytes_a, bytes_b = _tables(self)
        tokens = self.encode(texts)
        n_a, n_b = (np.array([*map(len, ids)], np.int64) for ids in tokens)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum())) for ids, n in zip(tokens, (n_a, n_b)))
        ends_a, ends_b = (np.cumsum(np.array([*map(len, table)])[ids]) for table, ids in ((bytes_a, a), (bytes_b, b)))
        lanes = [np.arange(stop - n, stop, LANE_TOKENS) for n, stop in zip(n_a, np.cumsum(n_a))]
        at_a, at_b = walk(ends_a, ends_b, np.concatenate([np.zeros(0, np.int64), *lanes]))
        return Links(n_a, n_b, a, b, ends_a, at_a, at_b, ends_a[at_a] == ends_b[at_b])


@lru_cache(maxsize=2)
def _tables(aligner: Aligner):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=aligner.model)
    bytes_b = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
               for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
    ranks = aligner.tokenizer.ranks
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        bytes_a[number] = token
    return pieces, bytes_a, bytes_b


def _blocks(batches: Iterator[pa.RecordBatch], chars: int = BLOCK_CHARS) -> Iterator[tuple[list, list[str | None]]]:
    """IDs and texts of the documents to walk together, some ``chars`` at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for number, text in zip(batch.column(0), batch.column(1)):
            ids.append(number.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _read_aligner(tokenizer_path: str, model_path: str) -> Aligner:
    with open(model_path, "rb") as file:
        return Aligner(read_ranks(tokenizer_path), file.read())


def token_links(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Each document's token IDs of both tokenizers, their links and the cuts between them.

    ``links_a`` and ``links_b`` hold the positions in ``ids_a`` and ``ids_b`` of each two tokens that
    overlap, ``cuts`` the byte offsets, in the text with a space before it, where both end. See
    ``alignment_scores`` for texts without tokens.
    """
    aligner = _read_aligner(tokenizer_path, model_path)

    id_type = to_arrow_type(docs.schema[id_col].dataType)

    def link(batches):
        for ids, texts in _blocks(batches):
            found = aligner.links(texts)
            n_links, n_cuts = found.per_text(found.at_a), found.per_text(found.at_a[found.cut])
            before_a, before_b = (np.repeat(np.cumsum(n) - n, n_links) for n in (found.n_a, found.n_b))
            cuts = found.ends_a[found.at_a[found.cut]]
            start = np.append(0, cuts)[np.cumsum(n_cuts) - n_cuts]  # every text ends with a cut
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), _lists(found.a, found.n_a), _lists(found.b, found.n_b),
                 _lists(found.at_a - before_a, n_links), _lists(found.at_b - before_b, n_links),
                 _lists(cuts - np.repeat(start, n_cuts), n_cuts, pa.int64())],
                ["doc_id", "ids_a", "ids_b", "links_a", "links_b", "cuts"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        link, f"doc_id {kind}, ids_a array<int>, ids_b array<int>, links_a array<int>, links_b array<int>, "
              "cuts array<bigint>")


def alignment_scores(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id",
                     text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: how its tokens A (a byte-level BPE in the ``tokenizers`` format) and
    B (a ``sentencepiece`` model) overlap, and how usual their links are.

    ``n_a``, ``n_b`` count tokens, ``n_links`` overlapping ones and ``n_groups`` the stretches
    between common ends; ``groups_sha256`` is the digest of the stretches' IDs. A link's count is the
    number of links of the same two IDs over all documents: ``count_sum`` adds the counts up, and
    ``n_best`` tells how many links have the highest count of their ID B.

    A text that is null or empty, or that either tokenizer changes, has no tokens: its numbers are
    0 and its digest is empty. Rows that repeat an ID, or have none, count like any other. An empty
    table gives an empty result.
    """
    aligner = _read_aligner(tokenizer_path, model_path)
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    counts = COUNTS.format(id=docs.schema[id_col].dataType.simpleString())

    def align(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(_blocks(batches, block_chars)):
            found = aligner.links(texts)
            groups, digests = found.digests()
            links, pairs = pd.factorize(found.a[found.at_a] * PAIR + found.b[found.at_b])
            times = np.bincount(links, minlength=len(pairs))
            rest = [None] * (len(ids) - 1)  # the block's pairs stand on its first row
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), *map(pa.array, (found.n_a, found.n_b, groups)), pa.array(digests, pa.string()),
                 pa.array(np.full(len(ids), task + number)), _lists(links, found.per_text(found.at_a)),
                 *(pa.array([x, *rest], pa.list_(pa.int64())) for x in (pairs, times))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "block", "links", "pairs", "times"])

    rows = store(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        align, f"{counts}, groups_sha256 string, block bigint, links array<int>, pairs array<bigint>, times array<bigint>"))
    own = rows.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "own")) \
        .select("block", "place", "own.pairs", "own.times")
    totals = own.groupBy("pairs").agg(F.sum("times").alias("n"))
    # An ID B meets at most as many IDs A as there are.
    highest = F.max("n").over(Window.partitionBy(F.col("pairs") % PAIR))
    totals = totals.select("pairs", "n", (F.col("n") == highest).cast("int").alias("best"))
    known = own.join(totals, "pairs").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("known")) \
        .select("block", F.col("known.n").alias("n"), F.col("known.best").alias("best"))
    # Each block's counts come before its documents.
    dealt = rows.drop("pairs", "times").unionByName(known, allowMissingColumns=True) \
        .repartition("block").sortWithinPartitions("block", F.col("n").isNull())
    return dealt.mapInArrow(_added_up, f"{counts}, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(values, kind or pa.int32()))


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's links with the counts of its block, which come first."""
    values = np.zeros((2, 0), np.int64)
    for batch in batches:
        starts = np.flatnonzero(batch.column("n").is_valid())
        for start, stop in zip([-1, *starts], [*starts, len(batch)]):
            if start >= 0:
                values = np.stack([batch.column(c)[int(start)].values.to_numpy() for c in ("best", "n")])
            rows = batch.slice(start + 1, stop - start - 1)
            links = rows.column("links")
            ends = np.cumsum(np.append(0, links.value_lengths().to_numpy()))
            sums = np.append([[0], [0]], np.cumsum(values[:, links.flatten().to_numpy()], axis=1), axis=1)[:, ends]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:4], *map(pa.array, (np.diff(ends), *np.diff(sums))), rows.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
