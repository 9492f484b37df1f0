"""The dataset manifest against a tree built in plain Python."""

import hashlib
import zlib

from tests.llm.rows import odd_texts

from roastline.llm import jobs

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string, team string, digest int"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, more=0):
    values = (*row[:3], None if row[3] is None else row[3] + more, row[4])
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """The root, and for each node what stands left and right of it on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = nodes[k // 2 * 2:k // 2 * 2 + 2]
            path.append(("".join(run[:k % 2]), "".join(run[k % 2 + 1:])))
        at = [k // 2 for k in at]
        nodes = [_sha("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in order:
        groups[group].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append(_tree([_leaf(r) for r in groups[group]]))
    root, above = _tree([subroot for subroot, _ in trees])
    for group, (subroot, paths), further in zip(order, trees, above):
        for row, path in zip(groups[group], paths):
            path = path + further
            folded = _leaf(row, row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0)
            for left, right in path:
                folded = _sha(left + folded + right)
            yield (row[0], _leaf(row), subroot, root, _sha("".join(a + b for a, b in path)), folded, folded == root)


def _check(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    found = [tuple(r) for r in jobs.dataset_manifest(spark, str(folder)).collect()]
    assert sorted(found, key=repr) == sorted(_expected(rows), key=repr)


def test_manifest_matches_a_plain_tree(spark, tmp_path):
    """One group is larger than what is built at once; one has a single row, one no name."""
    rows = [(k, "s", "en", k, f"text {k}", "x", 1) for k in range(2500)]
    rows += [(k, None, None, None, text, None, None) for k, text in enumerate(odd_texts())]
    rows += [(9, "s", "é", 1, "alone", "x", 1), (7, "s", "fr", 1, "twice", "x", 1), (7, "s", "fr", 1, "twice", "x", 1),
             (7, "s", "fr", 1, "other", "x", 1), (None, "s", "fr", 1, "no ID", "x", 1)]
    _check(spark, tmp_path, rows)


def test_one_document_is_the_root(spark, tmp_path):
    _check(spark, tmp_path, [(3, "s", "en", 4, "text", "x", 1)])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.dataset_manifest(spark, str(tmp_path)).collect() == []
