"""The paths taken when a reference table is too large to broadcast give the same answers.

The size bounds are lowered for the test so that the outline table, the recode
tables and the lexicon all take their distributed (salted-join) paths.
"""

from __future__ import annotations

import os

import pytest

from roomlens.jobs import market, text
from roomlens.operators import sentiment
from roomlens.plans import market as M
from roomlens.plans import market_sql
from tests import plain_text as P
from tests.compare import assert_same_rows, duck

CASES = {
    "area_listing_join": (market.area_listing_join, market_sql.AREA_LISTING_JOIN_SQL),
    "price_map": (market.price_map, market_sql.PRICE_MAP_SQL),
    "market_stats": (market.market_stats, market_sql.MARKET_STATS_SQL),
    "area_stats": (market.area_stats, market_sql.AREA_STATS_SQL),
    "area_match_audit": (market.area_match_audit, market_sql.AREA_MATCH_AUDIT_SQL),
    "all_area_stats": (market.all_area_stats, market_sql.ALL_AREA_STATS_SQL),
    "listing_points": (market.listing_points, market_sql.LISTING_POINTS_SQL),
}


@pytest.fixture
def small_bounds(monkeypatch):
    monkeypatch.setattr(M, "MAX_OUTLINE_ROWS", 10)
    monkeypatch.setattr(M, "MAX_RECODES", 2)
    monkeypatch.setattr(sentiment, "MAX_LEXICON_WORDS", 5)


@pytest.mark.parametrize("name", sorted(CASES))
def test_market_reports_without_broadcast(spark, data_root, small_bounds, name):
    data_dir = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    df = job(spark, data_dir)
    assert_same_rows(df.collect(), duck(data_dir).execute(sql).fetchall(), df.columns)


def test_sentiment_without_broadcast(spark, data_root, small_bounds):
    from roomlens.functions.text import PROSE_FIELDS
    from roomlens.plans.listings import current_listings
    from roomlens.sources.tables import Tables

    data_dir = os.path.join(data_root, "odd")
    t = Tables(spark, data_dir)
    cur = current_listings(t.listings, ["id", *PROSE_FIELDS]).collect()
    stop = {r["word"] for r in t.stop_words.collect()}
    lex = P.lexicon_entries(t.lexicon.collect())
    got = {r["id"]: r for r in text.listing_sentiment(spark, data_dir).collect()}
    for r in cur:
        for f in PROSE_FIELDS:
            pol, subj = P.sentiment(P.tokens(P.clean(r[f], stop)), lex)
            assert got[r["id"]][f"{f}_polarity"] == pytest.approx(pol, abs=1e-12)
            assert got[r["id"]][f"{f}_subjectivity"] == pytest.approx(subj, abs=1e-12)
