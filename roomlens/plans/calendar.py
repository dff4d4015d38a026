"""Availability and seasonal prices from the booking calendars of listings.

Nights are by far the most rows.  They are merged and reduced to one row per listing
and month before they meet the listings, with aggregates that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomlens.functions.values import MONEY_TYPE, parse_flag, parse_money


# The current calendar: nights with typed values.
NIGHTS_SCHEMA = (
    T.StructType().add("listing_id", "long").add("date", "date").add("scrape_id", "long")
    .add("available", "boolean").add("price", MONEY_TYPE)
)


def typed_nights(calendar: DataFrame) -> DataFrame:
    """Crawled nights with availability as a boolean and the price as a decimal; unreadable values are null."""
    return calendar.select(
        "listing_id", "date", "scrape_id", parse_flag("available").alias("available"), parse_money("price").alias("price")
    )


def current_nights(calendar: DataFrame) -> DataFrame:
    """One row per listing and night: what the newest crawl says, even where that is null."""
    return typed_nights(calendar).groupBy("listing_id", "date").agg(
        F.max_by("available", "scrape_id").alias("available"), F.max_by("price", "scrape_id").alias("price")
    )


def _month():
    return F.trunc("date", "month").alias("month")


def calendar_availability(calendar: DataFrame, current: DataFrame) -> DataFrame:
    """Per neighbourhood and month: the share of listing nights that are still available."""
    months = (
        current_nights(calendar)
        .where("available IS NOT NULL")
        .groupBy("listing_id", _month())
        .agg(F.count("*").alias("nights"), F.count_if("available").alias("available_nights"))
    )
    located = months.join(current.select(F.col("id").alias("listing_id"), "neighbourhood_cleansed"), "listing_id")
    totals = located.groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood"), "month").agg(
        F.count("*").alias("listings"), F.sum("nights").alias("nights"), F.sum("available_nights").alias("available_nights")
    )
    return totals.withColumn("available_share", F.col("available_nights") / F.col("nights"))


def seasonal_prices(calendar: DataFrame, current: DataFrame) -> DataFrame:
    """Per neighbourhood and month: mean asked price, and its level against the same listings' usual price."""
    months = (
        current_nights(calendar)
        .where("price > 0")
        .groupBy("listing_id", _month())
        .agg(F.count("*").alias("nights"), F.sum("price").alias("total"))
    )
    listing = Window.partitionBy("listing_id")
    usual = F.sum("total").over(listing).cast("double") / F.sum("nights").over(listing)
    levels = months.withColumn("level", F.col("total").cast("double") / usual)
    located = levels.join(current.select(F.col("id").alias("listing_id"), "neighbourhood_cleansed"), "listing_id")
    nights = F.sum("nights")
    return located.groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood"), "month").agg(
        nights.alias("nights"),
        (F.sum("total").cast("double") / nights).alias("mean_price"),
        (F.sum("level") / nights).alias("price_index"),
    )
