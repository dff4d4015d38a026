"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import math
import os

import pytest

from roomlens.functions.text import PROSE_FIELDS
from roomlens.operators import tfidf
from roomlens.plans import market as M
from roomlens.plans import text as T
from roomlens.plans import words as W
from roomlens.plans.listings import current_listings
from roomlens.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_current_listings_drop_old_versions_before_the_shuffle(tables):
    plan = _plan(current_listings(tables.listings, ["id", "price"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ReadSchema: struct<id:bigint,scrape_id:bigint,price:string>" in plan


@pytest.mark.parametrize("report", ["price_map", "market_stats", "all_area_stats", "beds_distribution"])
def test_market_reports_never_shuffle_listings_on_the_area_key(tables, report):
    df = getattr(M, report)(tables.listings, tables.area_vertices, tables.area_recodes)
    plan = _plan(df)
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_area_listing_join_broadcasts_the_outlines(tables):
    plan = _plan(M.area_listing_join(tables.listings, tables.area_vertices, tables.area_recodes))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_text_jobs_stay_in_the_jvm(tables):
    cur = current_listings(tables.listings, ["id", "neighbourhood_cleansed", *PROSE_FIELDS])
    pattern = T.stop_pattern(tables.stop_words)
    for df in (
        T.sentiment_table(cur, pattern, tables.lexicon),
        T.tfidf_sum_table(cur, pattern),
        W.combined_word_counts(cur, pattern),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_terms_are_counted_once_and_stay_with_their_text(spark):
    docs = spark.createDataFrame([(1, "name", "sunny flat, sunny view"), (2, "name", "quiet flat")], "id long, field string, text string")
    counting = _plan(tfidf.term_frequencies(docs))
    assert counting.count("Exchange") == 1 and "hashpartitioning(id#" in counting
    for hot_terms in (1, 100):
        weighing = tfidf.weight_sums(docs, ["name"], hot_terms)
        assert "regexp_extract_all" not in _plan(weighing)
        idf = math.log(3 / 2) + 1  # of words in one text; that of flat, in both, is 1
        sums = {1: (1 + 3 * idf) / math.sqrt(1 + 5 * idf**2), 2: (1 + idf) / math.sqrt(1 + idf**2)}
        assert dict(weighing.collect()) == pytest.approx(sums)


def test_top_words_per_area_limits_before_the_shuffle(tables):
    cur = current_listings(tables.listings, ["id", "neighbourhood_cleansed", "summary", "description"])
    plan = _plan(W.top_words_per_area(W.combined_word_counts(cur, T.stop_pattern(tables.stop_words)), 5))
    assert "WindowGroupLimit" in plan
