"""Market report jobs: listings joined to neighbourhood outlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomlens.jobs.common import busiest_outline_names, current, tables
from roomlens.plans import market as M
from roomlens.plans.feed import polygon_paths as polygon_path_plan
from roomlens.plans.location import locate_listings as locate_plan
from roomlens.plans.text import with_stop_pattern
from roomlens.plans.words import areas_with_words
from roomlens.session import new_output_dir
from roomlens.sources.feed import write_table


def _inputs(spark: SparkSession, data_dir: str):
    t = tables(spark, data_dir)
    return t.listings, t.area_vertices, t.area_recodes


def _area(spark: SparkSession, data_dir: str, area: str | None) -> str:
    return area if area is not None else busiest_outline_names(spark, data_dir, 1)[0]


def area_listing_join(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes and returns the joined market table."""
    j = M.area_listing_join(*_inputs(spark, data_dir))
    path = output or new_output_dir(spark, "area_listing_join")
    write_table(j, path)
    return spark.read.parquet(path)


def price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_map(*_inputs(spark, data_dir))


def area_price_map(spark: SparkSession, data_dir: str, areas: Sequence[str] | None = None) -> DataFrame:
    """Default areas: the two outline names with the most listings."""
    if areas is None:
        areas = busiest_outline_names(spark, data_dir, 2)
    return M.area_price_map(*_inputs(spark, data_dir), areas)


def listing_points(spark: SparkSession, data_dir: str, area: str | None = None) -> DataFrame:
    return M.listing_points(*_inputs(spark, data_dir), _area(spark, data_dir, area))


def search_listing_points(
    spark: SparkSession,
    data_dir: str,
    area: str | None = None,
    room_types: Sequence[str] | None = None,
    beds_min: int = 1,
    price_lo: float = 10,
    price_hi: float = 4800,
) -> DataFrame:
    return M.search_listing_points(
        *_inputs(spark, data_dir), _area(spark, data_dir, area), room_types, beds_min, price_lo, price_hi
    )


def area_outlines(
    spark: SparkSession,
    data_dir: str,
    areas: Sequence[str] | None = None,
    neighbourhoods: Sequence[str] | None = None,
) -> DataFrame:
    return M.area_outlines(*_inputs(spark, data_dir), areas, neighbourhoods)


def area_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.area_name_pairs(*_inputs(spark, data_dir))


def beds_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.beds_distribution(*_inputs(spark, data_dir))


def room_type_by_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.room_type_by_beds(*_inputs(spark, data_dir))


def room_type_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.room_type_by_bedrooms(*_inputs(spark, data_dir))


def market_stats(spark: SparkSession, data_dir: str, weighting: str = "vertex") -> DataFrame:
    return M.market_stats(*_inputs(spark, data_dir), weighting)


def area_beds(spark: SparkSession, data_dir: str, area: str | None = None) -> DataFrame:
    return M.area_beds(*_inputs(spark, data_dir), _area(spark, data_dir, area))


def area_room_types(spark: SparkSession, data_dir: str, area: str | None = None) -> DataFrame:
    return M.area_room_types(*_inputs(spark, data_dir), _area(spark, data_dir, area))


def area_stats(spark: SparkSession, data_dir: str, area: str | None = None) -> DataFrame:
    return M.area_stats(*_inputs(spark, data_dir), _area(spark, data_dir, area))


def area_title(spark: SparkSession, data_dir: str, area: str | None = None) -> DataFrame:
    return M.area_title(*_inputs(spark, data_dir), _area(spark, data_dir, area))


def comparable_prices(
    spark: SparkSession,
    data_dir: str,
    area: str | None = None,
    bedrooms: int = 1,
    guests_min: int = 1,
    property_types: Sequence[str] | None = None,
    room_types: Sequence[str] | None = None,
    id_lo: int | None = None,
    id_hi: int | None = None,
) -> DataFrame:
    return M.comparable_prices(
        *_inputs(spark, data_dir), _area(spark, data_dir, area), bedrooms, guests_min,
        property_types, room_types, id_lo, id_hi,
    )


def area_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.area_match_audit(*_inputs(spark, data_dir))


def profiled_price_map(
    spark: SparkSession, data_dir: str, name_lo: str | None = None, name_hi: str | None = None
) -> DataFrame:
    t = tables(spark, data_dir)
    fields = ["summary", "description"]
    texts = with_stop_pattern(current(spark, data_dir, ["neighbourhood_cleansed", *fields]), t.stop_words, fields)
    word_areas = areas_with_words(*texts, fields)
    return M.profiled_price_map(t.listings, t.area_vertices, t.area_recodes, word_areas, name_lo, name_hi)


def host_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.host_count_stats(*_inputs(spark, data_dir))


def polygon_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygon_path_plan(tables(spark, data_dir).area_vertices)


def all_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.all_area_stats(*_inputs(spark, data_dir))


def all_area_room_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.all_area_room_mix(*_inputs(spark, data_dir))


def all_area_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.all_area_beds(*_inputs(spark, data_dir))


def unmatched_listing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unmatched_listing_areas(*_inputs(spark, data_dir))


def locate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which outline does each listing lie in, and is that the area its host names?"""
    return locate_plan(*_inputs(spark, data_dir))
