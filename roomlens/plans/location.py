"""Which outlines contain which listings.

A grid lies over the outlines.  Each cell knows, for every ring that can contain a point in
it, the ring's edges at the cell's height.  A listing meets only the rings of its own cell,
and lies inside a ring if a ray from it crosses an odd number of these edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.operators.joins import join_dimension
from roomlens.plans.market import market_listings, market_vertices

RING = ["polygon_id", "sub_polygon_id"]
MAX_BROADCAST_CELLS = 100_000


def ring_edges(vertices: DataFrame) -> DataFrame:
    """The edges (x1, y1) to (x2, y2) of every ring; the last vertex joins the first."""
    ring = Window.partitionBy(*RING).orderBy("point_id")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def after(column: str) -> Column:
        return F.coalesce(F.lead(column).over(ring), F.first(column).over(whole))

    points = vertices.select(*RING, "point_id", F.col("vertex_lon").alias("x1"), F.col("vertex_lat").alias("y1"))
    return points.dropDuplicates([*RING, "point_id"]).withColumns({"x2": after("x1"), "y2": after("y1")}).drop("point_id")


def _cell(value: Column, low: Column, high: Column, side: int) -> Column:
    """The grid row or column of a coordinate: never falling as the coordinate rises."""
    return F.when(high > low, F.floor((value - low) / (high - low) * side).cast("int")).otherwise(0)


def locate_listings(listings: DataFrame, vertices: DataFrame, recodes: DataFrame, side: int | None = None) -> DataFrame:
    """(id, polygon_id, pri_neigh, same_name): each current listing with every outline that contains it.

    A listing in no outline has one row of nulls.  ``same_name`` tells whether the area that
    the host entered is the outline's.  The grid has ``side`` rows and columns, by default
    about four for each ring along an edge of the map.
    """
    outlines = market_vertices(vertices, recodes)
    edges = ring_edges(outlines)
    box = outlines.agg(
        F.min("vertex_lon"), F.max("vertex_lon"), F.min("vertex_lat"), F.max("vertex_lat"), F.count_distinct(*RING)
    ).first()
    west, east, south, north = map(F.lit, box[:4])
    side = side or max(1, round(4 * box[4] ** 0.5))

    def row(y: Column) -> Column:
        return _cell(y, south, north, side)

    def column(x: Column) -> Column:
        return _cell(x, west, east, side)

    names = outlines.groupBy("polygon_id").agg(
        F.when(F.min("pri_neigh") == F.max("pri_neigh"), F.min("pri_neigh")).alias("pri_neigh"),
        F.collect_set("area_key").alias("area_keys"),
    )
    width = edges.groupBy(*RING).agg(F.min("x1").alias("left"), F.max("x1").alias("right"))
    rows = edges.withColumn("row", F.explode(F.sequence(row(F.least("y1", "y2")), row(F.greatest("y1", "y2")))))
    bands = rows.groupBy(*RING, "row").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    cells = bands.join(width, RING).join(names, "polygon_id").select(
        "row", F.explode(F.sequence(column(F.col("left")), column(F.col("right")))).alias("column"),
        "polygon_id", "pri_neigh", "area_keys", "edges",
    )

    placed = market_listings(listings, recodes, ["id", "neighbourhood", "latitude", "longitude"])
    x, y = F.col("longitude"), F.col("latitude")
    on_map = x.between(west, east) & y.between(south, north)
    placed = placed.withColumns({"row": F.when(on_map, row(y)), "column": F.when(on_map, column(x))})
    crossed = F.filter("edges", lambda e: ((e["y1"] > y) != (e["y2"] > y)) & (
        x < (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
    ))
    met = join_dimension(placed, cells, ["row", "column"], "left", max_broadcast_rows=MAX_BROADCAST_CELLS)
    same = F.coalesce(F.array_contains("area_keys", F.col("listing_key")), F.lit(False))
    inside = F.when(F.size(crossed) % 2 == 1, F.struct("polygon_id", "pri_neigh", same.alias("same_name")))
    found = met.groupBy("id").agg(F.collect_set(inside).alias("outlines"))
    return found.select("id", F.explode_outer("outlines").alias("outline")).select("id", "outline.*")
