"""Token alignment against a plain walk over every pair of tokens."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tests.llm.rows import documents, odd_texts, prose
from tokenizers import Tokenizer

from roastline.llm import jobs
from roastline.llm.alignment import alignment_scores, token_links
from roastline.llm.tokens import read_ranks


def _paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(texts):
    """For each text, its tokens of both kinds as (ID, start, end)."""
    path_a, path_b = _paths()
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    bytes_a = {number: token for token, number in read_ranks(path_a)[0].items()}

    def bytes_b(number):
        piece = b.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(number) else piece.replace("▁", " ").encode()

    for text in texts:
        both = []
        for ids, spelled in ((a.encode(" " + text, add_special_tokens=False).ids, bytes_a.get),
                             (b.encode(text), bytes_b)) if text else ():
            at, tokens = 0, []
            for number in ids:
                size = len(spelled(number))
                tokens.append((number, at, at + size))
                at += size
            both.append(tokens if b"".join(map(spelled, ids)) == (" " + text).encode() else None)
        yield both if both and None not in both else ([], [])


TEXTS = [t.replace("\x00", "") if t and len(t) > 20_000 else t for t in odd_texts()] + [
    "<|endoftext|> and </s> are plain here", "a ▁ b", "  two  spaces\n\n", prose(7, 900), prose(7, 900), "naïve café 东京"]


def test_scores_match_a_plain_walk(spark):
    tokens = list(_plain(TEXTS))
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] if len(a) < 3000 else None
             for a, b in tokens]
    for k, (a, b) in enumerate(tokens):  # long texts: only neighbours can overlap
        if links[k] is None:
            links[k], first = [], 0
            for x in a:
                while b[first][2] <= x[1]:
                    first += 1
                at = first
                while at < len(b) and b[at][1] < x[2]:
                    links[k].append((x[0], b[at][0]))
                    at += 1
    counts = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = alignment_scores(documents(spark, TEXTS).repartition(3), *_paths(), block_chars=4000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for row in rows:
        (a, b), own = tokens[row.doc_id], links[row.doc_id]
        cuts = sorted({t[2] for t in a} & {t[2] for t in b})
        text = ";".join(
            "|".join(",".join(str(n) for n, _, end in side if start < end <= stop) for side in (a, b))
            for start, stop in zip([0, *cuts], cuts))
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(cuts), len(own))
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if a else "")
        assert row.count_sum == sum(counts[pair] for pair in own)
        assert row.n_best == sum(counts[pair] == highest[pair[1]] for pair in own)


def test_links_name_overlapping_tokens(spark):
    tokens = list(_plain(TEXTS[-3:]))
    for row in token_links(documents(spark, TEXTS[-3:]), *_paths()).collect():
        a, b = tokens[row.doc_id]
        assert (row.ids_a, row.ids_b) == ([t[0] for t in a], [t[0] for t in b])
        assert row.cuts == sorted({t[2] for t in a} & {t[2] for t in b})
        assert [*zip(row.links_a, row.links_b)] == [
            (i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x[1] < y[2] and y[1] < x[2]]


def test_empty_table_and_texts_without_tokens(spark, tmp_path):
    assert alignment_scores(documents(spark, ["x"]).where("false"), *_paths()).collect() == []
    documents(spark, [None, ""]).write.parquet(f"{tmp_path}/documents.parquet")
    assert [tuple(r) for r in jobs.token_alignment(spark, str(tmp_path)).orderBy("doc_id").collect()] == [
        (k, 0, 0, 0, 0, 0, 0, "") for k in range(2)]
