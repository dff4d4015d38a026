"""Hash trees and their proofs against a plain version that holds every node."""

from __future__ import annotations

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roomlens.llm import manifest, queries


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings as one string."""
    proofs, members, level = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(i, min(i + fanout, len(level))) for i in range(0, len(level), fanout)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    proofs[leaf] += "".join(level[other] for other in run if other != node)
        members = [[leaf for node in run for leaf in members[node]] for run in runs]
        level = [h(*(level[node] for node in run)) for run in runs]
    return level[0], proofs


def plain_manifest(rows: list[tuple], fanout: int = 2) -> dict:
    """rows: (group, order, leaf); returns (group, order, leaf) -> subroot, root and siblings."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups]
    trees = [plain_tree([r[2] for r in m], fanout) for m in members]
    root, ends = plain_tree([t[0] for t in trees], fanout)
    return {r: (t[0], root, p + e) for m, t, e in zip(members, trees, ends) for r, p in zip(m, t[1])}


@pytest.mark.parametrize(("fanout", "block"), [(2, 1024), (2, 4), (3, 9), (2, 2)])
def test_tree_and_proofs(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "_BLOCK_LEAVES", block)
    sizes = {None: 5, "": 1, "a": 37, "é": 2, "z": 8, "𝄞": 3}
    rows = [(g, n * 7 % 40, h(str(g), str(n))) for g, size in sizes.items() for n in range(size)]
    rows += [("a", None, h("x")), ("a", 7, h("y")), ("a", 7, h("y"))]
    table = spark.createDataFrame([(*r, "kept") for r in rows], "lang string, doc_id int, leaf string, index string")
    found = manifest.hash_tree(table.repartition(5), "leaf", "lang", "doc_id", fanout)
    found = found.select(
        "*", manifest.siblings(F.col("path")).alias("siblings"), manifest.folded(F.col("path"), F.col("leaf")).alias("folded")
    ).collect()
    expected = plain_manifest(rows, fanout)
    assert len(found) == len(rows)
    for r in found:
        subroot, root, proof = expected[r.lang, r.doc_id, r.leaf]
        assert (r.subroot, r.root, r.folded, r["index"]) == (subroot, root, root, "kept")
        assert r.siblings == proof or (r.lang, r.doc_id) == ("a", 7)  # equal rows swap places


def test_small_tables(spark):
    schema = "lang string, doc_id int, leaf string"
    assert manifest.hash_tree(spark.createDataFrame([], schema), "leaf", "lang", "doc_id").count() == 0
    lone = manifest.hash_tree(spark.createDataFrame([(None, None, None)], schema), "leaf", "lang", "doc_id").first()
    assert lone.root == lone.subroot == h("") and lone.path == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        data = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)

    def leaf(row, more=0):
        values = [row.doc_id, row.source, row.lang, None if row.n_chars is None else row.n_chars + more, row.text]
        texts = [None if v is None else str(v) for v in values]
        return h(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))

    docs = {r.doc_id: r for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    expected = plain_manifest([(r.lang, r.doc_id, leaf(r)) for r in docs.values()])
    found = queries.proven_documents(spark, data).collect()
    assert len(found) == len(docs) and 0 < sum(not r.verified for r in found) < len(docs) / 4
    for r in found:
        subroot, root, proof = expected[docs[r.doc_id].lang, r.doc_id, r.leaf]
        assert (r.subroot, r.root, r.proof_sha256) == (subroot, root, h(proof))
        assert r.verified == (r.folded_root == root)
