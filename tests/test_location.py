"""Listings in outlines, against a plain check of every listing with every ring."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from roomlens.jobs import market
from roomlens.plans import location
from roomlens.sources.tables import Tables
from tests.compare import assert_same_rows


def inside(x: float, y: float, ring: list[tuple[float, float]]) -> bool:
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            odd = not odd
    return odd


def plain_location(tables: Tables) -> list[tuple]:
    recodes = {(r["side"], r["from_name"]): r["to_name"] for r in tables.area_recodes.collect()}
    newest, rings, names = {}, defaultdict(dict), defaultdict(set)
    for r in tables.listings.select("id", "scrape_id", "neighbourhood", "latitude", "longitude").collect():
        if r["id"] not in newest or r["scrape_id"] > newest[r["id"]]["scrape_id"]:
            newest[r["id"]] = r
    for v in tables.area_vertices.collect():
        rings[v["polygon_id"], v["sub_polygon_id"]][v["point_id"]] = (v["longitude"], v["latitude"])
        names[v["polygon_id"]].add(v["pri_neigh"])
    rings = {key: [points[n] for n in sorted(points)] for key, points in rings.items()}
    rows = []
    for r in newest.values():
        x, y, host_name = r["longitude"], r["latitude"], recodes.get(("listing", r["neighbourhood"]), r["neighbourhood"])
        known = x is not None and y is not None and math.isfinite(x) and math.isfinite(y)
        found = {polygon for (polygon, _), ring in rings.items() if known and inside(x, y, ring)}
        rows += [
            (r["id"], p, min(names[p]) if len(names[p]) == 1 else None, host_name in {recodes.get(("polygon", n), n) for n in names[p]})
            for p in found
        ] or [(r["id"], None, None, None)]
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listings_lie_where_a_plain_check_finds_them(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = market.locate_listings(spark, data_dir)
    assert found.columns == ["id", "polygon_id", "pri_neigh", "same_name"]
    assert_same_rows(found.collect(), plain_location(Tables(spark, data_dir)))


@pytest.mark.parametrize("side", [1, 7])
def test_made_up_outlines(spark, monkeypatch, side):
    """Overlapping squares, a polygon of two rings and two names, points on no map and broken coordinates."""
    monkeypatch.setattr(location, "MAX_BROADCAST_CELLS", 1)
    squares = [(1, 1, 0, 0, 4, "A"), (2, 1, 2, 2, 4, "B"), (3, 1, 10, 0, 2, "C"), (3, 2, 10, 5, 2, "D")]
    vertices = [
        (p, s, n, float(x + dx * size), float(y + dy * size), 1, name)
        for p, s, x, y, size, name in squares
        for n, (dx, dy) in enumerate([(0, 0), (1, 0), (1, 1), (0, 1)])
    ]
    vertices = spark.createDataFrame(
        vertices, "polygon_id long, sub_polygon_id long, point_id long, longitude double, latitude double, number_of_records long, pri_neigh string"
    )
    points = [(1, 1.0, 1.0, "A"), (2, 3.0, 3.0, "b"), (3, 11.0, 6.0, None), (4, 8.0, 1.0, "A"), (5, math.nan, 1.0, "A"),
              (6, math.inf, -math.inf, "A"), (7, None, 1.0, "A"), (8, 99.0, 1.0, "A")]
    listings = spark.createDataFrame([(*p, 1) for p in points], "id long, longitude double, latitude double, neighbourhood string, scrape_id long")
    recodes = spark.createDataFrame([("listing", "b", "B")], "side string, from_name string, to_name string")
    found = location.locate_listings(listings, vertices, recodes, side)
    nowhere = [(i, None, None, None) for i in (4, 5, 6, 7, 8)]
    assert_same_rows(found.collect(), [(1, 1, "A", True), (2, 1, "A", False), (2, 2, "B", True), (3, 3, None, False), *nowhere])
