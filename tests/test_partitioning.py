"""Results do not depend on how the input rows are partitioned."""

from __future__ import annotations

import os

from roomlens.functions.text import PROSE_FIELDS
from roomlens.plans import market as M
from roomlens.plans import text as T
from roomlens.plans import words as W
from roomlens.plans.listings import current_listings
from roomlens.sources.tables import Tables
from tests.compare import assert_same_rows


def test_results_survive_repartitioning(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    pattern = T.stop_pattern(t.stop_words)
    outputs = []
    for parts in (1, 13):
        listings = t.listings.repartition(parts)
        cur = current_listings(listings, ["id", "neighbourhood_cleansed", *PROSE_FIELDS])
        outputs.append(
            (
                W.combined_word_counts(cur, pattern).collect(),
                T.tfidf_sum_table(cur, pattern).collect(),
                M.price_map(listings, t.area_vertices, t.area_recodes).collect(),
                M.room_type_by_beds(listings, t.area_vertices, t.area_recodes).collect(),
            )
        )
    for a, b in zip(*outputs):
        assert_same_rows(a, b)
