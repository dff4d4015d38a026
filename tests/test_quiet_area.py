"""Single-area reports for an outline area without listings and for a name no outline has."""

from __future__ import annotations

import os

import pytest

from roomlens.jobs import market
from roomlens.plans import market_sql
from tests.compare import assert_same_rows, duck

CHOSEN = "(SELECT pri_neigh FROM busiest LIMIT 1)"

CASES = {
    "area_beds": (market.area_beds, market_sql.AREA_BEDS_SQL),
    "area_room_types": (market.area_room_types, market_sql.AREA_ROOM_TYPES_SQL),
    "area_stats": (market.area_stats, market_sql.AREA_STATS_SQL),
    "area_title": (market.area_title, market_sql.AREA_TITLE_SQL),
    "listing_points": (market.listing_points, market_sql.LISTING_POINTS_SQL),
    "comparable_prices": (market.comparable_prices, market_sql.COMPARABLE_PRICES_SQL),
}


@pytest.fixture(scope="module")
def quiet_area(data_root):
    con = duck(os.path.join(data_root, "sf0.01"))
    rows = con.execute(market_sql.MARKET_JOIN_CTE + "SELECT pri_neigh FROM busiest WHERE c = 0 ORDER BY pri_neigh LIMIT 1").fetchall()
    assert rows, "the test data should hold an outline without listings"
    return rows[0][0]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["quiet", "unknown"])
def test_area_without_listings(spark, data_root, quiet_area, name, which):
    area = quiet_area if which == "quiet" else "No Such Area"
    data_dir = os.path.join(data_root, "sf0.01")
    job, sql = CASES[name]
    df = job(spark, data_dir, area=area)
    quoted = area.replace("'", "''")
    expected = duck(data_dir).execute(sql.replace(CHOSEN, f"'{quoted}'")).fetchall()
    assert_same_rows(df.collect(), expected, df.columns)
