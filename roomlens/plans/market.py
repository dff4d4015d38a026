"""Listings meet neighbourhood outlines: the joined market table and its reports.

Both sides are recoded once (exact, case-sensitive, never chained) and matched by
area name.  The outline side has one row per vertex, so the defining join ``j``
repeats every listing once per vertex of its area; listings and vertices without
a partner appear once with nulls on the other side.

Area keys are few and skewed, so the listing side is never shuffled on them.
The vertex table is a dimension: after a bounded row count it is broadcast (a
salted join takes over beyond the bound).  The full outer join becomes a
broadcast left join of listings plus the vertices whose key has no listing.

The reports do not build ``j``.  Each one reduces listings first and then meets
the vertex dimension, using these identities of ``j``:

* a listing of key k appears once per vertex of k (``weight``), or once when
  unmatched; a vertex without listings appears once with null listing columns;
* distinct counts, minima and maxima are unaffected by the repetition;
* within one vertex, or one original outline name, all listings repeat equally,
  so means there are plain means over the listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.values import parse_money
from roomlens.operators.aggregates import exact_mean, measure_rows, sole, sole_value
from roomlens.operators.bounded import local_copy, row_count_at_most
from roomlens.operators.joins import join_dimension, salted_join
from roomlens.plans.listings import current_listings

VERTEX_KEY = ["polygon_id", "sub_polygon_id", "point_id"]

# Listing columns the market reports read from current listings.
MARKET_COLUMNS = [
    "id",
    "host_id",
    "name",
    "neighbourhood",
    "neighbourhood_cleansed",
    "latitude",
    "longitude",
    "room_type",
    "property_type",
    "bed_type",
    "bedrooms",
    "beds",
    "bathrooms",
    "accommodates",
    "price",
    "weekly_price",
    "monthly_price",
    "host_listings_count",
    "host_total_listings_count",
    "host_is_superhost",
]

JOIN_LISTING_COLUMNS = [
    "id",
    "host_id",
    "neighbourhood",
    "neighbourhood_cleansed",
    "listing_key",
    "latitude",
    "longitude",
    "room_type",
    "property_type",
    "bedrooms",
    "beds",
    "accommodates",
    "price",
]

JOIN_VERTEX_COLUMNS = [
    "polygon_id",
    "sub_polygon_id",
    "point_id",
    "vertex_lat",
    "vertex_lon",
    "number_of_records",
    "pri_neigh",
    "area_key",
]


MAX_RECODES = 100_000
MAX_OUTLINE_ROWS = 500_000


def _recode_table(recodes: DataFrame, side: str, column: str) -> DataFrame:
    return (
        recodes.filter(F.col("side") == F.lit(side))
        .select(F.col("from_name").alias(column), F.col("to_name").alias("_to_name"))
        .dropDuplicates([column])
    )


def recode(df: DataFrame, recodes: DataFrame, side: str, column: str, key: str) -> DataFrame:
    """Adds ``key``: ``column`` replaced by its recode of ``side`` (one pass, null stays null).

    A recode table within its bound becomes a map literal, so recoding is a plain
    projection; a larger one is joined as a dimension.
    """
    pairs = recodes.filter(F.col("side") == F.lit(side)).select("from_name", "to_name")
    rows = pairs.limit(MAX_RECODES + 1).collect()
    if len(rows) <= MAX_RECODES:
        mapping = {}
        for r in sorted(rows, key=lambda r: (r["from_name"] is None, r["from_name"] or "", r["to_name"] or "")):
            if r["from_name"] is not None:
                mapping.setdefault(r["from_name"], r["to_name"])
        if not mapping:
            return df.withColumn(key, F.col(column))
        literal = F.map_from_arrays(
            F.array(*[F.lit(k) for k in mapping]), F.array(*[F.lit(v) for v in mapping.values()])
        )
        return df.withColumn(key, F.coalesce(F.try_element_at(literal, F.col(column)), F.col(column)))
    table = _recode_table(recodes, side, column)
    joined = join_dimension(df, table, [column], how="left")
    return joined.withColumn(key, F.coalesce(F.col("_to_name"), F.col(column))).drop("_to_name")


def market_listings(listings: DataFrame, recodes: DataFrame, columns: Sequence[str] = MARKET_COLUMNS) -> DataFrame:
    """Current listings with ``listing_key`` and money parsed to decimal(12,2)."""
    current = current_listings(listings, columns=[c for c in columns if c in listings.columns])
    keyed = recode(current, recodes, "listing", "neighbourhood", "listing_key")
    money = {c: parse_money(c) for c in ("price", "weekly_price", "monthly_price") if c in keyed.columns}
    return keyed.withColumns(money)


def market_vertices(vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    """Outline vertices with ``vertex_lat``/``vertex_lon`` and the recoded ``area_key``.

    Within ``MAX_OUTLINE_ROWS`` the table is returned as a local copy, so every later
    broadcast of it, or of a table derived from it, has a proven size.
    """
    renamed = vertices.withColumnsRenamed({"latitude": "vertex_lat", "longitude": "vertex_lon"})
    keyed = recode(renamed, recodes, "polygon", "pri_neigh", "area_key")
    local = local_copy(keyed, MAX_OUTLINE_ROWS)
    return local if local is not None else keyed


def _bounded(vtx: DataFrame) -> bool:
    """True when the outline table reads no files and a bounded count proves it small."""
    return not vtx.inputFiles() and row_count_at_most(vtx, MAX_OUTLINE_ROWS) is not None


def _bc(df: DataFrame, vtx: DataFrame) -> DataFrame:
    """Broadcast hint for a table derived from the outline table, when that table is a proven-small local copy."""
    return F.broadcast(df) if _bounded(vtx) else df


def _fact_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str, vtx: DataFrame) -> DataFrame:
    """Joins listing-sized rows to an outline-derived table without shuffling them on the skewed key."""
    if _bounded(vtx):
        return fact.join(F.broadcast(dim), list(on), how)
    return salted_join(fact, dim, on, how=how)


def _vertex_side(vertices: DataFrame, on: str) -> DataFrame:
    """Vertex columns keyed by ``on`` for a join against the listing key."""
    return vertices.select(*JOIN_VERTEX_COLUMNS, F.col("area_key").alias(on))


def area_listing_join(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    """The joined market table ``j`` (full outer join on recoded area names)."""
    lst = market_listings(listings, recodes).select(*JOIN_LISTING_COLUMNS)
    vtx = market_vertices(vertices, recodes)
    matched = _fact_join(lst, _vertex_side(vtx, "listing_key"), ["listing_key"], "left", vtx)
    used_keys = keys_with_listings(lst, vtx)
    lonely = vtx.join(_bc(used_keys, vtx), "area_key", "left_anti").select(*JOIN_VERTEX_COLUMNS)
    columns = [*JOIN_VERTEX_COLUMNS[:7], "area_key", *[c for c in JOIN_LISTING_COLUMNS if c != "listing_key"], "listing_key"]
    order = [
        "polygon_id", "sub_polygon_id", "point_id", "vertex_lat", "vertex_lon", "number_of_records",
        "pri_neigh", "area_key", "id", "host_id", "neighbourhood", "neighbourhood_cleansed", "listing_key",
        "latitude", "longitude", "room_type", "property_type", "bedrooms", "beds", "accommodates", "price",
    ]
    assert set(order) == set(columns)
    return matched.select(*order).unionByName(lonely, allowMissingColumns=True).select(*order)


def keys_with_listings(lst: DataFrame, vtx: DataFrame) -> DataFrame:
    """Outline keys that at least one current listing matches (bounded by the outline keys)."""
    area_keys = vtx.select(F.col("area_key").alias("listing_key")).distinct()
    return (
        _fact_join(lst.select("listing_key"), area_keys, ["listing_key"], "inner", vtx)
        .distinct()
        .withColumnRenamed("listing_key", "area_key")
    )


def vertex_weights(vtx: DataFrame) -> DataFrame:
    """(listing_key, weight): how many vertex rows each outline key has."""
    return vtx.groupBy(F.col("area_key").alias("listing_key")).agg(F.count(F.lit(1)).alias("weight"))


def weighted_listings(lst: DataFrame, vtx: DataFrame) -> DataFrame:
    """Current listings with ``weight`` (rows in ``j``) and ``matched``; one row per listing."""
    joined = _fact_join(lst, vertex_weights(vtx), ["listing_key"], "left", vtx)
    return joined.withColumns(
        {"matched": F.col("weight").isNotNull(), "weight": F.coalesce(F.col("weight"), F.lit(1))}
    )


def lonely_vertex_count(lst: DataFrame, vtx: DataFrame) -> DataFrame:
    """One row holding the number of vertices whose key no listing matches."""
    used = keys_with_listings(lst, vtx)
    return vtx.join(_bc(used, vtx), "area_key", "left_anti").agg(F.count(F.lit(1)).alias("n"))


def _with_lonely_group(result: DataFrame, lst: DataFrame, vtx: DataFrame, keys: Sequence[str], zero: dict) -> DataFrame:
    """Adds the all-null group that vertices without listings form in ``j``, merged with any existing one."""
    lonely = lonely_vertex_count(lst, vtx).filter("n > 0")
    extra = lonely.select(*[F.lit(None).cast(result.schema[k].dataType).alias(k) for k in keys],
                          *[F.lit(v).cast(result.schema[c].dataType).alias(c) for c, v in zero.items()])
    return result.unionByName(extra)


def _money_mean(c: str, weight: Column | None = None) -> Column:
    value = F.col(c)
    if weight is None:
        return exact_mean(value)
    total = F.sum(value * weight).cast("double")
    count = F.sum(F.when(value.isNotNull(), weight))
    return total / count


# ---------------------------------------------------------------- per-vertex maps


def _key_stats(lst: DataFrame, vtx: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Listing aggregates per (listing_key, *extra_keys) for listings of outline keys; skew-safe.

    Counts and sums use hash aggregation.  The sole neighbourhood name comes from
    the distinct (key, name) pairs, so the listing rows themselves are never sorted
    for a string min/max; callers pass matched listings only, which bounds both
    aggregates by the outline keys.
    """
    keys = ["listing_key", *extra_keys]
    numbers = lst.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )
    if "neighbourhood" in extra_keys:
        return numbers
    names = (
        lst.select(*keys, "neighbourhood")
        .distinct()
        .groupBy(*keys)
        .agg(F.min("neighbourhood").alias("nb_min"), F.max("neighbourhood").alias("nb_max"))
    )
    return numbers.join(_bc(names, vtx), keys, "left")


def _vertex_groups(vtx: DataFrame, stats: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per-vertex rows of ``j`` reduced: vertex columns plus the stats of its key (n = 0 if none)."""
    side = stats.withColumnRenamed("listing_key", "area_key")
    # the stats cover matched keys only, so they are bounded by the outline keys
    return vtx.join(_bc(side, vtx), "area_key", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))


def price_map(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    """Per vertex: position, mean price, sole names, records and records less one.

    Unmatched listings form one extra row with a null vertex.
    """
    lst = market_listings(listings, recodes)
    vtx = market_vertices(vertices, recodes)
    wl = weighted_listings(lst.select("id", "listing_key", "neighbourhood", "price"), vtx)
    stats = _key_stats(wl.filter("matched"), vtx)
    per_vertex = _vertex_groups(vtx, stats)
    mult = F.greatest(F.col("n"), F.lit(1))
    vertex_rows = per_vertex.groupBy(*VERTEX_KEY).agg(
        F.avg("vertex_lat").alias("lat"),
        F.avg("vertex_lon").alias("lon"),
        (F.sum("price_sum").cast("double") / F.sum("price_n")).alias("mean_price"),
        *sole_value("pri_neigh", "pri_neigh"),
        F.min("nb_min").alias("_nb_min"),
        F.max("nb_max").alias("_nb_max"),
        F.sum(F.col("number_of_records") * mult).alias("records"),
    )
    vertex_rows = vertex_rows.select(
        *VERTEX_KEY, "lat", "lon", "mean_price", "pri_neigh", "pri_neigh_many",
        F.when(F.col("_nb_min") == F.col("_nb_max"), F.col("_nb_min")).alias("neighbourhood"),
        F.coalesce(F.col("_nb_min") != F.col("_nb_max"), F.lit(False)).alias("neighbourhood_many"),
        "records",
    )
    unmatched = wl.filter(~F.col("matched")).agg(
        F.count(F.lit(1)).alias("_n"),
        exact_mean("price").alias("mean_price"),
        *sole_value("neighbourhood", "neighbourhood"),
    ).filter("_n > 0").select(
        *[F.lit(None).cast("bigint").alias(k) for k in VERTEX_KEY],
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
        "mean_price",
        F.lit(None).cast("string").alias("pri_neigh"),
        F.lit(False).alias("pri_neigh_many"),
        "neighbourhood",
        "neighbourhood_many",
        F.lit(None).cast("bigint").alias("records"),
    )
    out = vertex_rows.unionByName(unmatched)
    return out.withColumn("records_less_one", F.col("records") - F.lit(1))


def area_price_map(listings: DataFrame, vertices: DataFrame, recodes: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Per vertex of the listed original outline names: position, mean price, names, records."""
    lst = market_listings(listings, recodes)
    vtx = market_vertices(vertices, recodes).filter(F.col("pri_neigh").isin(list(areas)))
    keys = vtx.select(F.col("area_key").alias("listing_key")).distinct()
    matched = _fact_join(lst.select("id", "listing_key", "neighbourhood", "price"), keys, ["listing_key"], "left_semi", vtx)
    stats = _key_stats(matched, vtx)
    per_vertex = _vertex_groups(vtx, stats)
    mult = F.greatest(F.col("n"), F.lit(1))
    return per_vertex.groupBy(*VERTEX_KEY).agg(
        F.avg("vertex_lat").alias("lat"),
        F.avg("vertex_lon").alias("lon"),
        (F.sum("price_sum").cast("double") / F.sum("price_n")).alias("mean_price"),
        *sole_value("pri_neigh", "pri_neigh"),
        F.min("nb_min").alias("_nb_min"),
        F.max("nb_max").alias("_nb_max"),
        F.sum(F.col("number_of_records") * mult).alias("records"),
    ).select(
        *VERTEX_KEY, "lat", "lon", "mean_price", "pri_neigh", "pri_neigh_many",
        F.when(F.col("_nb_min") == F.col("_nb_max"), F.col("_nb_min")).alias("neighbourhood"),
        F.coalesce(F.col("_nb_min") != F.col("_nb_max"), F.lit(False)).alias("neighbourhood_many"),
        "records",
    )


def area_outlines(
    listings: DataFrame,
    vertices: DataFrame,
    recodes: DataFrame,
    areas: Sequence[str] | None = None,
    neighbourhoods: Sequence[str] | None = None,
) -> DataFrame:
    """Per vertex left after the optional filters: position, sole names and records."""
    lst = market_listings(listings, recodes).select("id", "listing_key", "neighbourhood", "price")
    vtx = market_vertices(vertices, recodes)
    wl = weighted_listings(lst, vtx)
    if neighbourhoods is not None:
        wl = wl.filter(F.col("neighbourhood").isin(list(neighbourhoods)))
    stats = _key_stats(wl.filter("matched"), vtx)
    per_vertex = _vertex_groups(vtx, stats)
    if areas is not None:
        per_vertex = per_vertex.filter(F.col("pri_neigh").isin(list(areas)))
    if neighbourhoods is not None:
        # a vertex row survives only through listings whose neighbourhood is listed
        per_vertex = per_vertex.filter(F.col("n") > 0)
    mult = F.greatest(F.col("n"), F.lit(1))
    vertex_rows = per_vertex.groupBy(*VERTEX_KEY).agg(
        F.avg("vertex_lat").alias("lat"),
        F.avg("vertex_lon").alias("lon"),
        *sole_value("pri_neigh", "pri_neigh"),
        F.min("nb_min").alias("_nb_min"),
        F.max("nb_max").alias("_nb_max"),
        F.sum(F.col("number_of_records") * mult).alias("records"),
    ).select(
        *VERTEX_KEY, "lat", "lon", "pri_neigh", "pri_neigh_many",
        F.when(F.col("_nb_min") == F.col("_nb_max"), F.col("_nb_min")).alias("neighbourhood"),
        F.coalesce(F.col("_nb_min") != F.col("_nb_max"), F.lit(False)).alias("neighbourhood_many"),
        "records",
    )
    if areas is not None:
        return vertex_rows
    unmatched = wl.filter(~F.col("matched")).agg(
        F.count(F.lit(1)).alias("_n"), *sole_value("neighbourhood", "neighbourhood")
    ).filter("_n > 0").select(
        *[F.lit(None).cast("bigint").alias(k) for k in VERTEX_KEY],
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("string").alias("pri_neigh"),
        F.lit(False).alias("pri_neigh_many"),
        "neighbourhood",
        "neighbourhood_many",
        F.lit(None).cast("bigint").alias("records"),
    )
    return vertex_rows.unionByName(unmatched)


POINT_KEY = ["latitude", "longitude", "room_type"]


def _listing_points(listings, vertices, recodes, area, room_types):
    """Per (position, room type, vertex) rows of one original outline name.

    Listings of the area's key are reduced per (position, room type) first and then
    meet the area's vertices, which are broadcast: all of them share one key, so
    either every vertex matches the groups or, without listings, none does and each
    vertex forms one all-null group.  Vertex keys are unique, so the joined rows are
    already one per output group.
    """
    vtx = market_vertices(vertices, recodes).filter(F.col("pri_neigh") == F.lit(area))
    lst = market_listings(listings, recodes)
    if room_types is not None:
        lst = lst.filter(F.col("room_type").isin(list(room_types)))
    keys = vtx.select(F.col("area_key").alias("listing_key")).distinct()
    lst = _fact_join(lst, keys, ["listing_key"], "left_semi", vtx)
    stats = lst.groupBy("listing_key", *POINT_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum("bathrooms").alias("bathrooms"),
        F.sum("bedrooms").alias("bedrooms"),
        F.sum("beds").alias("beds"),
        F.sum("host_listings_count").alias("host_listings_count"),
        sole("name", "name"),
        sole("neighbourhood", "neighbourhood"),
        sole("host_is_superhost", "host_is_superhost"),
        sole("bed_type", "bed_type"),
        sole("property_type", "property_type"),
        sole("beds", "beds_value"),
        sole("price", "price_value"),
    ).withColumnRenamed("listing_key", "area_key")
    vertex_cols = [*VERTEX_KEY, "number_of_records", "pri_neigh", "area_key"]
    matched = _fact_join(stats, vtx.select(*vertex_cols), ["area_key"], "inner", vtx).select(
        *POINT_KEY,
        *VERTEX_KEY,
        (F.col("price_sum").cast("double") / F.col("price_n")).alias("mean_price"),
        (F.col("number_of_records") * F.col("n")).alias("records"),
        "bathrooms",
        "bedrooms",
        "beds",
        "host_listings_count",
        "name",
        "neighbourhood",
        "pri_neigh",
        "host_is_superhost",
        "bed_type",
        "property_type",
        "beds_value",
        "price_value",
    )
    used = stats.select("area_key").distinct()
    empty = vtx.join(_bc(used, vtx), "area_key", "left_anti").select(
        *[F.lit(None).cast(matched.schema[c].dataType).alias(c) for c in POINT_KEY],
        *VERTEX_KEY,
        F.lit(None).cast("double").alias("mean_price"),
        F.col("number_of_records").alias("records"),
        *[F.lit(None).cast(matched.schema[c].dataType).alias(c)
          for c in ["bathrooms", "bedrooms", "beds", "host_listings_count", "name", "neighbourhood"]],
        "pri_neigh",
        *[F.lit(None).cast(matched.schema[c].dataType).alias(c)
          for c in ["host_is_superhost", "bed_type", "property_type", "beds_value", "price_value"]],
    )
    return matched.unionByName(empty)


def listing_points(listings: DataFrame, vertices: DataFrame, recodes: DataFrame, area: str,
                   room_types: Sequence[str] | None = None) -> DataFrame:
    """Per (position, room type, vertex) of one original outline name: price, sizes and sole attributes."""
    return _listing_points(listings, vertices, recodes, area, room_types).drop("beds_value", "price_value")


def search_listing_points(
    listings: DataFrame,
    vertices: DataFrame,
    recodes: DataFrame,
    area: str,
    room_types: Sequence[str] | None = None,
    beds_min: int = 1,
    price_lo: float = 10,
    price_hi: float = 4800,
) -> DataFrame:
    """Listing points of one area filtered by room type, a bed minimum and a price range.

    A group is kept only if its single bed count and single price pass; groups
    with several or no values are dropped.
    """
    points = _listing_points(listings, vertices, recodes, area, room_types)
    keep = (
        (F.col("beds_value") >= F.lit(beds_min))
        & (F.col("price_value") >= F.lit(price_lo))
        & (F.col("price_value") <= F.lit(price_hi))
    )
    return points.filter(keep).select(
        *POINT_KEY, *VERTEX_KEY, "mean_price", "records", "beds_value", "price_value", "name", "property_type"
    )


def profiled_price_map(
    listings: DataFrame,
    vertices: DataFrame,
    recodes: DataFrame,
    word_areas: DataFrame,
    name_lo: str | None = None,
    name_hi: str | None = None,
) -> DataFrame:
    """Per (vertex, raw neighbourhood): position, mean price, sole outline name, records,
    excess records, and whether the neighbourhood has word counts.

    Rows of ``j`` are kept when their outline name is null or within [name_lo, name_hi].
    ``word_areas`` is a one-column table ``neighbourhood`` of areas with word counts.
    """
    lst = market_listings(listings, recodes).select("id", "listing_key", "neighbourhood", "price")
    vtx = market_vertices(vertices, recodes)
    wl = weighted_listings(lst, vtx)
    stats = _key_stats(wl.filter("matched"), vtx, ["neighbourhood"])
    side = stats.withColumnRenamed("listing_key", "area_key")
    in_range = F.lit(True)
    if name_lo is not None:
        in_range = in_range & (F.col("pri_neigh") >= F.lit(name_lo))
    if name_hi is not None:
        in_range = in_range & (F.col("pri_neigh") <= F.lit(name_hi))
    vtx_kept = vtx.filter(in_range)
    per = vtx_kept.join(_bc(side, vtx), "area_key", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    mult = F.greatest(F.col("n"), F.lit(1))
    vertex_rows = per.groupBy(*VERTEX_KEY, "neighbourhood").agg(
        F.avg("vertex_lat").alias("lat"),
        F.avg("vertex_lon").alias("lon"),
        (F.sum("price_sum").cast("double") / F.sum("price_n")).alias("mean_price"),
        sole("pri_neigh", "pri_neigh"),
        F.sum(F.col("number_of_records") * mult).alias("records"),
        F.sum((F.col("number_of_records") - F.lit(1)) * mult).alias("excess_records"),
    )
    unmatched = wl.filter(~F.col("matched")).groupBy("neighbourhood").agg(
        exact_mean("price").alias("mean_price")
    ).select(
        *[F.lit(None).cast("bigint").alias(k) for k in VERTEX_KEY],
        "neighbourhood",
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
        "mean_price",
        F.lit(None).cast("string").alias("pri_neigh"),
        F.lit(None).cast("bigint").alias("records"),
        F.lit(None).cast("bigint").alias("excess_records"),
    )
    rows = vertex_rows.unionByName(unmatched)
    marks = word_areas.select("neighbourhood").distinct().withColumn("has_words", F.lit(True))
    return join_dimension(rows, marks, ["neighbourhood"], how="left").withColumn(
        "has_words", F.coalesce(F.col("has_words"), F.lit(False))
    ).select(*VERTEX_KEY, "neighbourhood", "lat", "lon", "mean_price", "pri_neigh", "records", "excess_records", "has_words")


# ---------------------------------------------------------------- listing-attribute reports


def area_name_pairs(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    lst = market_listings(listings, recodes, ["id", "neighbourhood", "neighbourhood_cleansed"])
    vtx = market_vertices(vertices, recodes)
    pairs = lst.select("neighbourhood_cleansed", "neighbourhood").withColumn("_one", F.lit(1))
    pairs = pairs.groupBy("neighbourhood_cleansed", "neighbourhood").agg(F.count("_one").alias("_n"))
    return _with_lonely_group(pairs, lst, vtx, ["neighbourhood_cleansed", "neighbourhood"], {"_n": 0}).groupBy(
        "neighbourhood_cleansed", "neighbourhood"
    ).agg(F.sum("_n").alias("_n")).drop("_n")


def _distinct_listings_by(listings, vertices, recodes, keys: Sequence[str]) -> DataFrame:
    lst = market_listings(listings, recodes, ["id", "neighbourhood", *keys])
    vtx = market_vertices(vertices, recodes)
    counted = lst.groupBy(*keys).agg(F.count("id").alias("listings"))
    merged = _with_lonely_group(counted, lst, vtx, keys, {"listings": 0})
    return merged.groupBy(*keys).agg(F.sum("listings").cast("bigint").alias("listings"))


def beds_distribution(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    """Distinct listings per bed count in ``j`` (null group includes vertices without listings)."""
    return _distinct_listings_by(listings, vertices, recodes, ["beds"])


def _room_mix(listings, vertices, recodes, size_col: str) -> DataFrame:
    lst = market_listings(listings, recodes, ["id", "neighbourhood", "room_type", size_col])
    vtx = market_vertices(vertices, recodes)
    wl = weighted_listings(lst, vtx)
    counted = wl.groupBy("room_type", size_col).agg(
        F.sum(F.col("id").cast("decimal(38,0)") * F.col("weight")).cast("decimal(38,0)").alias("id_sum"),
        F.count("id").alias("listings"),
    )
    merged = _with_lonely_group(counted, lst, vtx, ["room_type", size_col], {"id_sum": None, "listings": 0})
    return merged.groupBy("room_type", size_col).agg(
        F.sum("id_sum").cast("decimal(38,0)").alias("id_sum"), F.sum("listings").cast("bigint").alias("listings")
    )


def room_type_by_beds(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    return _room_mix(listings, vertices, recodes, "beds")


def room_type_by_bedrooms(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    return _room_mix(listings, vertices, recodes, "bedrooms")


STAT_MEASURES = ["listings", "hosts", "mean_price", "mean_weekly_price", "mean_monthly_price"]


def market_stats(listings: DataFrame, vertices: DataFrame, recodes: DataFrame, weighting: str = "vertex") -> DataFrame:
    """Five ordered measure rows over ``j``; 'vertex' weights listings by their outline's vertex count."""
    if weighting not in ("vertex", "listing"):
        raise ValueError("weighting must be 'vertex' or 'listing'")
    lst = market_listings(listings, recodes)
    vtx = market_vertices(vertices, recodes)
    wl = weighted_listings(lst, vtx)
    w = F.col("weight") if weighting == "vertex" else None
    return measure_rows(
        wl,
        [
            ("listings", F.count("id")),
            ("hosts", F.count_distinct("host_id")),
            ("mean_price", _money_mean("price", w)),
            ("mean_weekly_price", _money_mean("weekly_price", w)),
            ("mean_monthly_price", _money_mean("monthly_price", w)),
        ],
    )


def host_count_stats(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    lst = market_listings(listings, recodes)
    vtx = market_vertices(vertices, recodes)
    wl = weighted_listings(lst, vtx)
    return measure_rows(
        wl,
        [
            ("host_listings_count_n", F.sum(F.when(F.col("host_listings_count").isNotNull(), F.col("weight")))),
            ("host_total_listings_count_distinct", F.count_distinct("host_total_listings_count")),
        ],
        value_type="bigint",
    ).select("measure", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))


# ---------------------------------------------------------------- one chosen area


def _area_listings(listings, vertices, recodes, area: str, columns: Sequence[str] = MARKET_COLUMNS):
    """Listings of one original outline name (via its key) and whether the name exists."""
    vtx = market_vertices(vertices, recodes).filter(F.col("pri_neigh") == F.lit(area))
    keys = vtx.select(F.col("area_key").alias("listing_key")).distinct()
    lst = _fact_join(market_listings(listings, recodes, columns), keys, ["listing_key"], "left_semi", vtx)
    return lst, vtx


def _area_distinct_by(listings, vertices, recodes, area: str, key: str) -> DataFrame:
    lst, vtx = _area_listings(listings, vertices, recodes, area, ["id", "neighbourhood", key])
    counted = lst.groupBy(key).agg(F.count("id").alias("listings"))
    # an existing area without listings shows one all-null group of 0
    exists = vtx.select(F.lit(1).alias("_k")).limit(1)
    none_listed = lst.agg(F.count(F.lit(1)).alias("_l")).filter("_l = 0").withColumn("_k", F.lit(1))
    empty = exists.join(none_listed, "_k").select(F.lit(None).cast(counted.schema[key].dataType).alias(key), F.lit(0).cast("bigint").alias("listings"))
    return counted.unionByName(empty)


def area_beds(listings: DataFrame, vertices: DataFrame, recodes: DataFrame, area: str) -> DataFrame:
    return _area_distinct_by(listings, vertices, recodes, area, "beds")


def area_room_types(listings: DataFrame, vertices: DataFrame, recodes: DataFrame, area: str) -> DataFrame:
    return _area_distinct_by(listings, vertices, recodes, area, "room_type")


def area_stats(listings: DataFrame, vertices: DataFrame, recodes: DataFrame, area: str) -> DataFrame:
    """Five ordered measure rows for one original outline name (plain means: equal repetition)."""
    lst, _ = _area_listings(listings, vertices, recodes, area)
    return measure_rows(
        lst,
        [
            ("listings", F.count("id")),
            ("hosts", F.count_distinct("host_id")),
            ("mean_price", _money_mean("price")),
            ("mean_weekly_price", _money_mean("weekly_price")),
            ("mean_monthly_price", _money_mean("monthly_price")),
        ],
    )


def area_title(listings: DataFrame, vertices: DataFrame, recodes: DataFrame, area: str) -> DataFrame:
    """The chosen name when some outline carries it (every vertex is a row of ``j``)."""
    return vertices.filter(F.col("pri_neigh") == F.lit(area)).select("pri_neigh").limit(1)


def comparable_prices(
    listings: DataFrame,
    vertices: DataFrame,
    recodes: DataFrame,
    area: str,
    bedrooms: int,
    guests_min: int = 1,
    property_types: Sequence[str] | None = None,
    room_types: Sequence[str] | None = None,
    id_lo: int | None = None,
    id_hi: int | None = None,
) -> DataFrame:
    """Mean nightly, weekly and monthly price of comparable listings in one area; no model.

    Listings count only if their summed ``number_of_records`` over ``j`` exceeds 1,
    which is the sum over the vertices of their key (unmatched listings drop out).
    """
    vtx_all = market_vertices(vertices, recodes)
    key_records = vtx_all.groupBy(F.col("area_key").alias("listing_key")).agg(
        F.sum("number_of_records").alias("_records")
    ).filter("_records > 1").select("listing_key")
    vtx = vtx_all.filter(F.col("pri_neigh") == F.lit(area))
    keys = vtx.select(F.col("area_key").alias("listing_key")).distinct().join(key_records, "listing_key", "left_semi")
    lst = _fact_join(market_listings(listings, recodes), keys, ["listing_key"], "left_semi", vtx)
    cond = (F.col("bedrooms") == F.lit(bedrooms)) & (F.col("accommodates") >= F.lit(guests_min))
    if property_types is not None:
        cond = cond & F.col("property_type").isin(list(property_types))
    if room_types is not None:
        cond = cond & F.col("room_type").isin(list(room_types))
    if id_lo is not None:
        cond = cond & (F.col("id") >= F.lit(id_lo))
    if id_hi is not None:
        cond = cond & (F.col("id") <= F.lit(id_hi))
    return measure_rows(
        lst.filter(cond),
        [
            ("mean_price", _money_mean("price")),
            ("mean_weekly_price", _money_mean("weekly_price")),
            ("mean_monthly_price", _money_mean("monthly_price")),
        ],
    )


def area_match_audit(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    """Distinct (polygon_id, pri_neigh, neighbourhood) of ``j``."""
    lst = market_listings(listings, recodes, ["id", "neighbourhood"])
    vtx = market_vertices(vertices, recodes)
    names = lst.select("listing_key", "neighbourhood").distinct()
    outlines = vtx.select("area_key", "polygon_id", "pri_neigh").distinct()
    matched = _fact_join(names, outlines.withColumnRenamed("area_key", "listing_key"), ["listing_key"], "inner", vtx)
    matched = matched.select("polygon_id", "pri_neigh", "neighbourhood")
    outline_keys = outlines.select(F.col("area_key").alias("listing_key")).distinct()
    unmatched = _fact_join(names, outline_keys, ["listing_key"], "left_anti", vtx).select(
        F.lit(None).cast("bigint").alias("polygon_id"), F.lit(None).cast("string").alias("pri_neigh"), "neighbourhood"
    )
    lonely = outlines.join(_bc(keys_with_listings(lst, vtx), vtx), "area_key", "left_anti").select(
        "polygon_id", "pri_neigh", F.lit(None).cast("string").alias("neighbourhood")
    )
    return matched.unionByName(unmatched).unionByName(lonely).distinct()


# ---------------------------------------------------------------- every area at once


def _area_names(vtx: DataFrame) -> DataFrame:
    return vtx.select("pri_neigh", F.col("area_key").alias("listing_key")).distinct()


def _per_area(per_key: DataFrame, vtx: DataFrame, how: str) -> DataFrame:
    """Attaches listing aggregates per key to the original outline names.

    The aggregates are first cut to outline keys (a broadcast semi-join), which
    bounds them by the outline table, and then broadcast to the names.
    """
    keys = vtx.select(F.col("area_key").alias("listing_key")).distinct()
    matched = _fact_join(per_key, keys, ["listing_key"], "left_semi", vtx)
    return _area_names(vtx).join(_bc(matched, vtx), "listing_key", how)


def all_area_stats(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    lst = market_listings(listings, recodes)
    vtx = market_vertices(vertices, recodes)
    per_key = lst.groupBy("listing_key").agg(
        F.count("id").alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        exact_mean("price").alias("mean_price"),
        exact_mean("weekly_price").alias("mean_weekly_price"),
        exact_mean("monthly_price").alias("mean_monthly_price"),
    )
    out = _per_area(per_key, vtx, "left")
    return out.select(
        "pri_neigh",
        F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings"),
        F.coalesce(F.col("hosts"), F.lit(0)).cast("bigint").alias("hosts"),
        "mean_price",
        "mean_weekly_price",
        "mean_monthly_price",
    )


def all_area_room_mix(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    lst = market_listings(listings, recodes, ["id", "neighbourhood", "room_type"])
    vtx = market_vertices(vertices, recodes)
    per_key = lst.groupBy("listing_key", "room_type").agg(F.count("id").alias("listings"))
    joined = _per_area(per_key, vtx, "inner")
    total = F.sum("listings").over(Window.partitionBy("pri_neigh"))
    return joined.select("pri_neigh", "room_type", "listings", (F.col("listings") / total).cast("double").alias("share"))


def all_area_beds(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    lst = market_listings(listings, recodes, ["id", "neighbourhood", "beds"])
    vtx = market_vertices(vertices, recodes)
    per_key = lst.groupBy("listing_key", "beds").agg(F.count("id").alias("listings"))
    return _per_area(per_key, vtx, "inner").select("pri_neigh", "beds", "listings")


def unmatched_listing_areas(listings: DataFrame, vertices: DataFrame, recodes: DataFrame) -> DataFrame:
    """Raw neighbourhood names whose current listings match no outline, with their counts."""
    lst = market_listings(listings, recodes, ["id", "neighbourhood"])
    vtx = market_vertices(vertices, recodes)
    wl = weighted_listings(lst, vtx)
    # the key is a function of the raw name, so grouping by both keeps one row per name
    return wl.filter(~F.col("matched")).groupBy("neighbourhood", "listing_key").agg(
        F.count(F.lit(1)).alias("listings")
    )
