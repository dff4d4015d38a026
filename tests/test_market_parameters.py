"""Market reports with non-default parameters, against SQL written on the plain joined table."""

from __future__ import annotations

import os

import pytest

from roomlens.functions.text import PROSE_FIELDS
from roomlens.jobs import market
from roomlens.plans import market_sql
from roomlens.plans.listings import current_listings
from roomlens.sources.tables import Tables
from tests import plain_text as P
from tests.compare import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiled_price_map(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    t = Tables(spark, data_dir)
    stop = {r["word"] for r in t.stop_words.collect()}
    cur = current_listings(t.listings, ["id", "neighbourhood_cleansed", *PROSE_FIELDS]).collect()
    worded = sorted({
        r["neighbourhood_cleansed"] for r in cur
        if P.tokens(P.clean(r["summary"], stop)) or P.tokens(P.clean(r["description"], stop))
    })
    names = sorted({r[0] for r in duck(data_dir).execute("SELECT DISTINCT pri_neigh FROM area_vertices").fetchall()})
    lo, hi = names[len(names) // 4], names[3 * len(names) // 4]
    sql = market_sql.MARKET_JOIN_CTE + f"""
    SELECT polygon_id, sub_polygon_id, point_id, neighbourhood, avg(vertex_lat) AS lat, avg(vertex_lon) AS lon,
           CAST(avg(price) AS DOUBLE) AS mean_price,
           CASE WHEN count(DISTINCT pri_neigh) = 1 THEN min(pri_neigh) END AS pri_neigh,
           CAST(sum(number_of_records) AS BIGINT) AS records,
           CAST(sum(number_of_records - 1) AS BIGINT) AS excess_records,
           coalesce(neighbourhood IN ({', '.join(_quote(w) for w in worded)}), false) AS has_words
    FROM j WHERE pri_neigh IS NULL OR (pri_neigh >= {_quote(lo)} AND pri_neigh <= {_quote(hi)})
    GROUP BY polygon_id, sub_polygon_id, point_id, neighbourhood
    """
    df = market.profiled_price_map(spark, data_dir, lo, hi)
    assert_same_rows(df.collect(), duck(data_dir).execute(sql).fetchall(), df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_with_room_types_and_price_window(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    area = duck(data_dir).execute(market_sql.MARKET_JOIN_CTE + "SELECT pri_neigh FROM busiest LIMIT 1").fetchall()[0][0]
    sql = market_sql.SEARCH_LISTING_POINTS_SQL.replace(
        "FROM j WHERE pri_neigh = (SELECT pri_neigh FROM busiest LIMIT 1)",
        f"FROM j WHERE pri_neigh = {_quote(area)} AND room_type IN ('Private room', 'Entire home/apt')",
    ).replace("beds_value >= 1 AND price_value >= 10 AND price_value <= 4800",
              "beds_value >= 2 AND price_value >= 50 AND price_value <= 300")
    df = market.search_listing_points(spark, data_dir, area, ["Private room", "Entire home/apt"], 2, 50, 300)
    assert_same_rows(df.collect(), duck(data_dir).execute(sql).fetchall(), df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_area_outlines_with_filters(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    areas = [r[0] for r in con.execute(market_sql.MARKET_JOIN_CTE + "SELECT pri_neigh FROM busiest LIMIT 3").fetchall()]
    hoods = [r[0] for r in con.execute(
        "SELECT neighbourhood FROM listings WHERE neighbourhood IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 4"
    ).fetchall()]
    for a, h in ((areas, None), (None, hoods), (areas, hoods)):
        cond = ["TRUE"]
        if a is not None:
            cond.append(f"pri_neigh IN ({', '.join(_quote(x) for x in a)})")
        if h is not None:
            cond.append(f"neighbourhood IN ({', '.join(_quote(x) for x in h)})")
        sql = market_sql.AREA_OUTLINES_SQL.replace(
            "FROM j GROUP BY polygon_id", f"FROM j WHERE {' AND '.join(cond)} GROUP BY polygon_id"
        )
        df = market.area_outlines(spark, data_dir, a, h)
        assert_same_rows(df.collect(), con.execute(sql).fetchall(), df.columns)
