"""Toxicity, quality and personal data: held-out accuracy and a plain search for spans."""

import os
import re

import pytest
from tests.llm.rows import documents, odd_texts, prose

from roastline.llm import jobs
from roastline.llm.personal_data import KINDS, find_personal_data
from roastline.llm.quality import quality_scores
from roastline.llm.toxicity import fit_toxicity, marginals, toxicity_of

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _plain_spans(text):
    found = []
    for place, kind in enumerate(KINDS):
        for m in re.finditer(FORMS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or \
                    kind == "card" and not (14 <= len(digits) <= 19 and _luhn(digits)) or \
                    kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((m.start(), place, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(found)]


# Made-up contact data.
ODD_CONTACTS = [
    "mail a.b@c.de+x@y.z.w now", "😀 né@x.org, x@y, u@v@w.com", "10.0.0.1.2.3.4.5 and 300.1.1.1 01.002.3.255",
    "4111 1111 1111 1111 or 4111-1111-1111-1112, 5", "+1 (212) 555-0101 +123 +44 20 7946 0958.",
    "1" * 40_000, "a." * 20_000, "+" + "1 " * 9_000, "x@" * 5_000, "4111111111111111" * 3,
    "a@b.c\n1.2.3.4\n+1234567890", "1.2.3.4.5.6.7.8@e.f",
]


def test_fixed_forms_match_a_plain_search(spark):
    texts = odd_texts() + ODD_CONTACTS
    rows = find_personal_data(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert [(s.start, s.end, s.kind) for s in r.spans if not s.learned] == _plain_spans(texts[r.doc_id])


def test_contexts_lead_to_unseen_identifiers(spark):
    known = [f"{prose(k, 5)} hotline: +1 (212) 555-{1000 + k} {prose(k + 50, 4)}" for k in range(20)]
    texts = known + ["ring our hotline: 555/0199-22, thanks", "page 12345 of winter: 99887766"]
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    assert [(texts[20][s.start:s.end], s.kind, s.learned) for s in rows[20]] == [("555/0199-22", "phone", True)]
    assert rows[21] == []


def test_addresses_without_digits_teach_their_contexts(spark):
    # Made-up addresses; no word with a digit follows "account:" but the last one.
    known = [f"{prose(k, 5)} account: {'abcdefghijklmnopqrst'[k]}@mail.example {prose(k + 50, 4)}" for k in range(20)]
    texts = known + ["close account: user-48213 today", "bob@mail.example"]
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    assert [(texts[20][s.start:s.end], s.kind, s.learned) for s in rows[20]] == [("user-48213", "email", True)]
    assert all([s.learned for s in rows[k]] == [False] for k in (*range(20), 21))


def test_marginals_match_all_labelings():
    odds, moves = [0.5, 3.0, 0.2, 2.0], (0.3, 0.8, 1.7)
    step = {(0, 0): 1.0, (0, 1): moves[0], (1, 0): moves[1], (1, 1): moves[2]}
    total, toxic = 0.0, [0.0] * 4
    for labels in ([n >> k & 1 for k in range(4)] for n in range(16)):
        weight = 1.0
        for k, label in enumerate(labels):
            weight *= (odds[k] if label else 1.0) * (step[labels[k - 1], label] if k else 1.0)
        total += weight
        toxic = [t + weight * label for t, label in zip(toxic, labels)]
    assert marginals(odds, moves) == pytest.approx([t / total for t in toxic])


def test_toxicity_of_held_out_documents(spark):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    found = jobs.toxic_documents(spark, source).join(jobs.table(spark, source, "labels"), "doc_id")
    held = found.where("held_out").select("predicted", "toxic", "spans").collect()
    hits = sum(r.predicted and r.toxic for r in held)
    # This sample has about 30 toxic documents to learn from in each language but English.
    assert hits >= 0.85 * sum(r.toxic for r in held)
    assert hits >= 0.85 * sum(r.predicted for r in held)
    assert all(r.spans for r in held if r.predicted and r.toxic)


def test_toxicity_without_labels_and_of_odd_texts(spark):
    docs = documents(spark, odd_texts()).withColumnRenamed("length", "toxic")
    model = fit_toxicity(docs, docs.where("toxic > 90"))
    for r in docs.select(toxicity_of(docs.text, model).alias("t")).collect():
        assert 0 <= r.t.score <= 0.5 and r.t.spans == []


def test_quality_of_held_out_documents(spark):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    found = jobs.document_quality(spark, source).join(jobs.table(spark, source, "labels"), "doc_id")
    held = found.where("held_out").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)


def test_sparse_sites_lean_on_their_parent(spark):
    rows = [(k, "same text", f"host{k % 4}", str(k % 8), int(k % 4 > 1)) for k in range(400)]
    rows += [(1000, "same text", "host0", "new", None), (1001, None, None, None, None),
             (1002, "same text", "host3", "new", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, host string, path string, quality int")
    found = {r.doc_id: r.site_share for r in quality_scores(docs, docs, ["host", "path"]).collect()}
    assert len(found) == len(rows)
    assert found[1000] < 0.1 and found[1002] > 0.9 and 0.45 < found[1001] < 0.55


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("doc_id < 0").withColumnRenamed("length", "quality")
    assert find_personal_data(none).count() == 0
    assert quality_scores(none, none, ["source"]).count() == 0
    some = documents(spark, ["x", None]).withColumnRenamed("length", "quality")
    assert {round(r.score, 2) for r in quality_scores(some, none, ["source"]).collect()} == {0.5}


def test_personal_data_counts_cover_the_fixed_forms(spark):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    learned = {r.doc_id: [s.kind for s in r.spans if s.learned]
               for r in find_personal_data(jobs.table(spark, source, "documents")).collect()}
    for r in jobs.personal_data(spark, source).collect():
        kinds = [s.split(":")[0] for s in r.spans.split(",") if s]
        assert [r[f"n_{k}"] + learned[r.doc_id].count(k) for k in KINDS] == [kinds.count(k) for k in KINDS]
