"""The stages of the corpus pipeline, each on what the one before it kept."""

from __future__ import annotations

import os

from corpus_pipeline import STAGES, run
from roomlens.llm.scratch import Scratch


def test_stages(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scratch, ids, columns = Scratch(spark, "test-stages"), {r.doc_id for r in docs.collect()}, docs.columns
    for name, stage in STAGES:
        found = scratch.keep(stage(spark, docs, data_dir), "stage")
        kept = [r.doc_id for r in found.collect()]
        assert kept and set(kept) <= ids, name
        if name != STAGES[-1][0]:
            assert found.columns == columns and len(set(kept)) == len(kept), name
            docs, ids = found, set(kept)
    assert set(kept) == ids, "packing loses no document"
    assert run(spark, data_dir).count() == len(kept)
