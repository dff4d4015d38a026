"""Feed ingestion, monitoring and listing-level market jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomlens.jobs.common import current, tables
from roomlens.plans import feed as FP
from roomlens.plans import trends
from roomlens.plans.model import price_model as price_model_plan
from roomlens.session import new_output_dir
from roomlens.sources.feed import LISTINGS_SCHEMA, read_area_vertex_file, read_listing_feed, vertex_table, write_table
from roomlens.sources.merged import MergedTable
from roomlens.sources.tables import LISTINGS, table_path

CURRENT_COLUMNS = [
    "id", "scrape_id", "last_scraped", "ingested_at", "name", "description", "neighbourhood",
    "neighbourhood_cleansed", "host_id", "room_type", "price", "bedrooms", "beds",
]

INGEST_COLUMNS = [
    "id", "scrape_id", "last_scraped", "ingested_at", "neighbourhood", "neighbourhood_cleansed", "room_type",
    "price", "weekly_price", "monthly_price", "security_deposit", "cleaning_fee", "extra_people",
    "host_is_superhost", "host_has_profile_pic", "host_identity_verified", "is_location_exact",
    "instant_bookable", "zip5",
]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing_feed(spark, table_path(data_dir, LISTINGS))


def ingest_listings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Types the feed, writes valid rows and the quarantine, and returns the typed table.

    Both tables are written with overwrite to folders of this run, so a rerun after
    a stop replaces a partial attempt instead of adding rows twice.
    """
    feed = _feed(spark, data_dir)
    base = output or new_output_dir(spark, "ingest_listings")
    write_table(FP.quarantined_listings(feed), f"{base}/quarantine")
    write_table(FP.typed_listings(feed), f"{base}/listings")
    return spark.read.parquet(f"{base}/listings").select(*INGEST_COLUMNS)


def ingest_area_vertex_file(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Reads the UTF-16LE outline file at ``source``, writes the vertex table to ``output``, returns it."""
    write_table(vertex_table(read_area_vertex_file(spark, source)), output)
    return spark.read.parquet(output)


def invalid_listing_rows(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes and returns one row per feed row and failed rule."""
    path = output or new_output_dir(spark, "invalid_listing_rows")
    write_table(FP.rule_violations(_feed(spark, data_dir)), path)
    return spark.read.parquet(path)


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.redelivered_rows(_feed(spark, data_dir))


def current_listings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merges the feed into the current listings table at ``output`` (newest scrape per id) and returns it.

    Call it again on the same ``output`` as further scrapes arrive.
    """
    table = current_listings_table(spark, output or new_output_dir(spark, "current_listings"))
    table.merge(_feed(spark, data_dir))
    return table.read().select(*CURRENT_COLUMNS)


def current_listings_table(spark: SparkSession, path: str) -> MergedTable:
    """The merged table of current listings, with all columns of the feed."""
    return MergedTable(spark, path, LISTINGS_SCHEMA, key=["id"], order="scrape_id")


def supply_by_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.supply_by_scrape(_feed(spark, data_dir))


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.host_portfolios(
        current(spark, data_dir, ["id", "host_id", "neighbourhood_cleansed", "price", "host_listings_count"])
    )


def comparable_price_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.comparable_price_per_listing(
        current(spark, data_dir, ["id", "neighbourhood_cleansed", "room_type", "bedrooms", "price"])
    )


def approx_area_distinct_counts(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    return FP.approx_area_distinct_counts(tables(spark, data_dir).listings, relative_error)


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    return FP.approx_price_quantiles(
        current(spark, data_dir, ["id", "neighbourhood_cleansed", "room_type", "price"]), accuracy
    )


def price_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fits the price model and writes the coefficients as a model table."""
    cur = current(spark, data_dir, ["id", "price", "bedrooms", "bathrooms", "accommodates", "room_type",
                                    "neighbourhood_cleansed"])
    model = price_model_plan(spark, cur)
    path = output or new_output_dir(spark, "price_model")
    write_table(model, path)
    return spark.read.parquet(path)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly price change of each listing between consecutive scrapes."""
    return trends.listing_price_changes(_feed(spark, data_dir))


def review_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review sub-scores of current listings per neighbourhood."""
    return trends.review_score_profile(
        current(spark, data_dir, ["id", "neighbourhood_cleansed", "review_scores_rating", *trends.REVIEW_SCORES])
    )


def host_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current listings with hosts answering within an hour, and mean rates, per neighbourhood."""
    return trends.host_response_stats(
        current(spark, data_dir, ["id", "neighbourhood_cleansed", "host_response_time", "host_response_rate",
                                  "host_acceptance_rate"])
    )


def superhost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do superhosts ask more, and are they rated better, than other hosts of the same neighbourhood?"""
    return trends.superhost_comparison(
        current(spark, data_dir, ["id", "neighbourhood_cleansed", "host_id", "host_is_superhost", "price",
                                  "review_scores_rating", "reviews_per_month"])
    )


def amenity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which amenities do a neighbourhood's listings offer, and at what price?"""
    return trends.amenity_breakdown(current(spark, data_dir, ["id", "neighbourhood_cleansed", "amenities", "price"]))


def listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings came, stayed, returned and went between scrapes?"""
    return trends.listing_turnover(_feed(spark, data_dir))
