"""Operators of the corpus pipeline against plain versions that look at every row."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tests.llm.rows import documents, odd_texts, prose

from roastline.llm import jobs, language
from roastline.llm.components import connected_components
from roastline.llm.decontamination import find_contamination
from roastline.llm.exact_dedup import exact_duplicates
from roastline.llm.packing import pack_documents, plan_patterns
from roastline.llm.simhash_dedup import fingerprint, simhash_components, tile_pairs
from roastline.llm.tokens import Tokenizer, read_ranks


def test_exact_duplicates_match_grouping_in_python(spark):
    texts = odd_texts() + ["same text"] * 30 + ["same  text", "sametext"]
    rows = exact_duplicates(documents(spark, texts), heavy=4, tracked=8).collect()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    assert len(rows) == len(texts)
    for row in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", texts[row.doc_id] or "")
        best = min(groups[key], key=lambda i: (-len(texts[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (best, len(groups[key]), best == row.doc_id)
        assert row.digest == hashlib.sha256(key.encode()).digest()


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_all_pairs(spark):
    base = prose(5, 400).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 400, 4)]
    texts = odd_texts() + near
    prints = [_plain_fingerprint(t) for t in texts]
    assert prints == [fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    component[i] = component[j] = min(component[i], component[j])
    for tile in (4096, 8):
        rows = simhash_components(documents(spark, texts), tile=tile).collect()
        assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(component))
        assert len(rows) == len(texts)


def test_tiles_with_distant_population_counts_never_meet(spark):
    pick = random.Random(3)
    first = [pick.getrandbits(42) for _ in range(1500)]  # the highest bits of all agree
    close = {(p, p ^ 1 << pick.randrange(42) ^ 1 << pick.randrange(42)) for p in first}
    prints = {p for pair in close for p in pair}
    pairs = tile_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), 2, 64).collect()
    tiles = {}
    for r in pairs:
        tiles.setdefault(r.fingerprint, set()).add(r.tile)
    assert all(tiles[a] & tiles[b] for a, b in close)
    # All pairs of this group's 47 tiles would copy every fingerprint 47 times.
    assert len(pairs) < 0.8 * 47 * len(prints)


def test_near_duplicates_of_rows_with_repeated_or_missing_ids(spark):
    one, two = prose(41, 90), prose(42, 90)
    rows = [(5, one), (5, two), (None, one), (None, two), (3, two), (None, "alone"), (5, one)]
    found = simhash_components(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.fingerprint & 2**64 - 1, r.doc_id or 0, r.component_id or 0) for r in found) == sorted(
        (fingerprint(text), i or 0, {one: 5, two: 3}.get(text, 0)) for i, text in rows)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (101, 100)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_chars", [10_000_000, 300])
def test_contamination_matches_a_scan_for_every_window(spark, block_chars):
    passage = prose(9, 40)
    items = [("p", passage), ("q", prose(10, 20)), ("short", "tiny item here"), ("r", passage),
             ("none", None), ("blank", " .,"), ("long", " ".join(["again"] * 15))]
    middle = " ".join(passage.split()[5:30])
    texts = odd_texts() + [passage.upper(), f"intro {middle}. outro", "so TINY item, here it is",
                           "again " * 40, " ".join(passage.split()[:12]), f"{passage} {passage}",
                           prose(10, 20) + " tiny item here " + middle]
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = find_contamination(documents(spark, texts), bench, block_chars=block_chars)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words, hit, own = _words(text), set(), set()
        for item, item_text in items:
            w = _words(item_text)
            for s in range(max(1, len(w) - 12) if w else 0):
                window = w[s:s + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        own.add(item)
        assert rows[i].n_words == len(words)
        assert rows[i].item_ids == sorted(own)
        spans = [k for s in rows[i].spans for k in range(s.start, s.end)]
        assert spans == sorted(hit)


def test_token_ids_equal_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer as Reference

    path = jobs.tokenizer_path()
    reference = Reference.from_file(path)
    own = Tokenizer(read_ranks(path))
    for text in [*odd_texts(), "it's  two\n\n gaps \n", "<|endoftext| >",
                 "one <|endoftext|>two<|endoftext|><|endoftext|>  three  <|endoftext|>\n", "<|endoftext|> 12a'LL don't", "­ x"]:
        assert own.encode(text or "") == reference.encode(text or "", add_special_tokens=False).ids


def test_packing_round_trip(spark):
    texts = odd_texts() + [prose(k, 3 + k % 90) for k in range(300)]
    capacity = 256
    rows = pack_documents(documents(spark, texts), jobs.tokenizer_path(), capacity).collect()
    own = Tokenizer(read_ranks(jobs.tokenizer_path()))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids, at = own.encode(text or "") + [2], 0
        for number, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at)
            assert r.length == capacity or number == 0
            part = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(part)
            at += r.length
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    least = -(-sum(r.length for r in rows) // capacity)
    assert len(by_sequence) <= 1.03 * least + 1


def test_pattern_plan_uses_every_piece_once():
    histogram = np.random.default_rng(3).integers(0, 500, 129)
    histogram[0] = 0
    used = np.zeros(129, np.int64)
    for count, sizes in plan_patterns(histogram):
        assert count > 0 and sum(sizes) <= 128
        np.add.at(used, list(sizes), count)
    assert (used == histogram).all()


def test_languages_of_held_out_documents(spark):
    docs = jobs.document_languages(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01").join(
        jobs.table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", "documents"), "doc_id")
    held = docs.where("held_out").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)


def test_language_of_odd_texts(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    found = docs.select("doc_id", language.language_of(docs.text, language.fit_prototypes(docs)).alias("g"))
    for r in found.collect():
        letters = any(c.isalpha() for c in texts[r.doc_id] or "")
        assert (r.g.lang == "en") if letters else (r.g.lang, r.g.score) == ("und", 0.0)
        assert 0 <= r.g.score <= 1


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert exact_duplicates(none).count() == 0
    assert simhash_components(none).count() == 0
    assert find_contamination(none, bench).count() == 0
    assert pack_documents(none, jobs.tokenizer_path()).count() == 0
    assert language.fit_prototypes(none) == {}
    assert find_contamination(documents(spark, ["x y"]), bench).first().spans == []
    assert documents(spark, ["x"]).select(language.language_of("text", {}).alias("g")).first().g.lang == "und"
