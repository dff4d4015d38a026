"""Each job against its reference SQL, written on the plain (unreduced) definitions, at sf0.01 and on odd data."""

from __future__ import annotations

import os

import pytest

from roomlens.jobs import calendar, feed, market, text
from roomlens.plans import calendar_sql, feed_sql, market_sql, text_sql, trends_sql
from tests.compare import assert_same_rows, duck

CASES = {
    "area_listing_join": (market.area_listing_join, market_sql.AREA_LISTING_JOIN_SQL),
    "price_map": (market.price_map, market_sql.PRICE_MAP_SQL),
    "area_price_map": (market.area_price_map, market_sql.AREA_PRICE_MAP_SQL),
    "listing_points": (market.listing_points, market_sql.LISTING_POINTS_SQL),
    "search_listing_points": (market.search_listing_points, market_sql.SEARCH_LISTING_POINTS_SQL),
    "area_outlines": (market.area_outlines, market_sql.AREA_OUTLINES_SQL),
    "area_name_pairs": (market.area_name_pairs, market_sql.AREA_NAME_PAIRS_SQL),
    "beds_distribution": (market.beds_distribution, market_sql.BEDS_DISTRIBUTION_SQL),
    "room_type_by_beds": (market.room_type_by_beds, market_sql.ROOM_TYPE_BY_BEDS_SQL),
    "room_type_by_bedrooms": (market.room_type_by_bedrooms, market_sql.ROOM_TYPE_BY_BEDROOMS_SQL),
    "market_stats": (market.market_stats, market_sql.MARKET_STATS_SQL),
    "area_stats": (market.area_stats, market_sql.AREA_STATS_SQL),
    "area_beds": (market.area_beds, market_sql.AREA_BEDS_SQL),
    "area_room_types": (market.area_room_types, market_sql.AREA_ROOM_TYPES_SQL),
    "area_title": (market.area_title, market_sql.AREA_TITLE_SQL),
    "comparable_prices": (market.comparable_prices, market_sql.COMPARABLE_PRICES_SQL),
    "area_match_audit": (market.area_match_audit, market_sql.AREA_MATCH_AUDIT_SQL),
    "host_count_stats": (market.host_count_stats, market_sql.HOST_COUNT_STATS_SQL),
    "all_area_stats": (market.all_area_stats, market_sql.ALL_AREA_STATS_SQL),
    "all_area_room_mix": (market.all_area_room_mix, market_sql.ALL_AREA_ROOM_MIX_SQL),
    "all_area_beds": (market.all_area_beds, market_sql.ALL_AREA_BEDS_SQL),
    "unmatched_listing_areas": (market.unmatched_listing_areas, market_sql.UNMATCHED_LISTING_AREAS_SQL),
    "polygon_paths": (market.polygon_paths, market_sql.POLYGON_PATHS_SQL),
    "current_listings": (feed.current_listings, feed_sql.CURRENT_LISTINGS_SQL),
    "ingest_listings": (feed.ingest_listings, feed_sql.INGEST_LISTINGS_SQL),
    "invalid_listing_rows": (feed.invalid_listing_rows, feed_sql.INVALID_LISTING_ROWS_SQL),
    "redelivered_rows": (feed.redelivered_rows, feed_sql.REDELIVERED_ROWS_SQL),
    "supply_by_scrape": (feed.supply_by_scrape, feed_sql.SUPPLY_BY_SCRAPE_SQL),
    "host_portfolios": (feed.host_portfolios, feed_sql.HOST_PORTFOLIOS_SQL),
    "comparable_price_per_listing": (feed.comparable_price_per_listing, feed_sql.COMPARABLE_PRICE_PER_LISTING_SQL),
    "listing_lengths": (text.listing_lengths, text_sql.LISTING_LENGTHS_SQL),
    "listing_word_counts": (text.listing_word_counts, text_sql.LISTING_WORD_COUNTS_SQL),
    "listing_sentence_counts": (text.listing_sentence_counts, text_sql.LISTING_SENTENCE_COUNTS_SQL),
    "listing_readability": (text.listing_readability, text_sql.LISTING_READABILITY_SQL),
    "overlong_names": (text.overlong_names, text_sql.OVERLONG_NAMES_SQL),
    "amenity_flags": (text.amenity_flags, text_sql.AMENITY_FLAGS_SQL),
    "area_flags": (text.area_flags, text_sql.AREA_FLAGS_SQL),
    "listing_price_changes": (feed.listing_price_changes, trends_sql.LISTING_PRICE_CHANGES_SQL),
    "review_score_profile": (feed.review_score_profile, trends_sql.REVIEW_SCORE_PROFILE_SQL),
    "host_response_stats": (feed.host_response_stats, trends_sql.HOST_RESPONSE_STATS_SQL),
    "superhost_comparison": (feed.superhost_comparison, trends_sql.SUPERHOST_COMPARISON_SQL),
    "amenity_breakdown": (feed.amenity_breakdown, trends_sql.AMENITY_BREAKDOWN_SQL),
    "listing_turnover": (feed.listing_turnover, trends_sql.LISTING_TURNOVER_SQL),
    "current_calendar": (calendar.current_calendar, calendar_sql.CURRENT_CALENDAR_SQL),
    "calendar_availability": (calendar.calendar_availability, calendar_sql.CALENDAR_AVAILABILITY_SQL),
    "seasonal_prices": (calendar.seasonal_prices, calendar_sql.SEASONAL_PRICES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, df.columns)
