"""The corpus stages over a small table. All texts are made up."""

import corpus_pipeline
import pytest
from tests.llm.rows import prose

from roastline.llm import jobs
from roastline.llm.decontamination import find_contamination
from roastline.llm.substring_dedup import repeated_strings

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, guess string, quality int"


def _docs(spark, rows, lang="en"):
    return spark.createDataFrame([(i, t, lang, "s", None, 1, "x", 0) for i, t in rows], COLUMNS)


@pytest.mark.parametrize("lang", ["en", None])
def test_whole_pipeline_keeps_one_of_each_text(spark, tmp_path, lang):
    item = prose(99, 40)
    near = prose(4, 400).split()
    texts = [(None, prose(1, 50)), (5, prose(1, 50)), (6, prose(1, 50)),   # equal, one without an ID
             (7, prose(2, 50)), (7, prose(2, 50)),                         # delivered twice
             (8, prose(3, 50)), (8, prose(5, 50)),                         # two texts under one ID
             (None, prose(6, 50)), (None, prose(7, 50)),
             (9, " ".join(near)), (10, " ".join([*near[:200], "changed", *near[201:]])),
             (11, item), (12, "12 34 !"), (13, ""), (14, None)]
    _docs(spark, texts, lang).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = jobs.table(spark, str(tmp_path), "documents")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == COLUMNS.replace(",", "").split()[::2]
    kept = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert len({text for _, text in kept}) == len(kept) == 7
    assert [i for i, _ in kept if i] == [5, 7, 8, 8, kept[-1][0]] and kept[-1][0] in (9, 10)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id or 0 for r in packed.where("piece = 0").collect()) == [i for i, _ in kept]


def test_size_of_the_benchmark_changes_no_row(spark):
    rows = [(1, prose(1, 60)), (1, prose(2, 60)), (1, prose(1, 60)), (None, prose(1, 60)), (None, prose(3, 60)), (2, None)]
    items = spark.createDataFrame([(str(k), prose(k, 60)) for k in range(1, 12, 2)], "item_id string, text string")
    one, several = (sorted(map(repr, find_contamination(_docs(spark, rows), items, block_chars=n).collect()))
                    for n in (10**6, 700))
    assert one == several and len(one) == len(rows)


def test_repeated_strings_of_rows_that_share_an_id(spark):
    shared = prose(1, 100)
    rows = [(1, shared + " one"), (1, prose(2, 100)), (None, "two " + shared), (None, prose(3, 100)), (2, prose(4, 100))]
    found = sorted((r.doc_id or 0, r.n_bytes - len(r.kept)) for r in repeated_strings(_docs(spark, rows)).collect())
    assert found == [(0, 0), (0, len(shared)), (1, 0), (1, len(shared)), (2, 0)]


def test_quality_of_documents_that_carry_a_quality(spark, tmp_path):
    _docs(spark, [(k, prose(k, 30)) for k in range(20)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.document_quality(spark, str(tmp_path)).count() == 20
