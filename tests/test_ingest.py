"""Ingestion keeps every feed row exactly once: in the typed table or in the quarantine."""

from __future__ import annotations

import os
import tempfile

import pytest

from roomlens.jobs import feed
from roomlens.sources.tables import LISTINGS, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_plus_quarantine_is_the_whole_feed(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ingest")
    typed = feed.ingest_listings(spark, data_dir, output=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    source = read_table(spark, data_dir, LISTINGS)
    n_typed = typed.count()
    assert n_typed + quarantine.count() == source.count()
    assert quarantine.filter("reason IS NULL").count() == 0
    keys = ["id", "scrape_id", "ingested_at"]
    both = typed.select(*keys).unionByName(quarantine.select(*keys))
    assert both.exceptAll(source.select(*keys)).count() == 0
    assert source.select(*keys).exceptAll(both).count() == 0
    # a rerun into the same folder replaces the earlier attempt instead of adding rows
    again = feed.ingest_listings(spark, data_dir, output=out)
    assert again.count() == n_typed
