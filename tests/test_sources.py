"""Raw-file readers: exact round trips of the listing feed through CSV and of Parquet tables."""

from __future__ import annotations

import os
import tempfile

from roomlens.sources.feed import LISTINGS_SCHEMA, read_listing_feed, with_row_index, write_csv
from roomlens.sources.tables import LISTINGS, table_path
from tests.compare import assert_same_rows


def test_listing_feed_csv_round_trip(spark, data_root):
    """Free text with newlines, CRLF, quotes, tags, emoji and edge blanks survives CSV unchanged."""
    for folder in ("sf0.001", "odd"):
        source = read_listing_feed(spark, table_path(os.path.join(data_root, folder), LISTINGS))
        path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "feed_csv")
        write_csv(source, path)
        back = read_listing_feed(spark, path, fmt="csv")
        assert back.schema == LISTINGS_SCHEMA
        assert_same_rows(back.collect(), source.collect(), back.columns, rel=0.0)


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(0, 1000, 7).withColumnRenamed("id", "k").repartition(5)
    rows = with_row_index(df, "k", partitions=4).collect()
    assert sorted((r["row_index"], r["k"]) for r in rows) == list(enumerate(range(0, 1000, 7)))
