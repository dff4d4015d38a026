"""Jobs over the booking calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomlens.jobs.common import current, tables
from roomlens.plans import calendar as C
from roomlens.session import new_output_dir
from roomlens.sources.merged import MergedTable


def current_calendar_table(spark: SparkSession, path: str) -> MergedTable:
    """The merged table of nights: each listing night as its newest crawl found it."""
    return MergedTable(spark, path, C.NIGHTS_SCHEMA, key=["listing_id", "date"], order="scrape_id")


def current_calendar(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merges the calendar crawls into the table at ``output`` and returns it.

    Call it again on the same ``output`` as further crawls arrive.
    """
    table = current_calendar_table(spark, output or new_output_dir(spark, "current_calendar"))
    table.merge(C.typed_nights(tables(spark, data_dir).calendar))
    return table.read()


def calendar_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How booked up is each neighbourhood in each month?"""
    return C.calendar_availability(tables(spark, data_dir).calendar, current(spark, data_dir, ["id", "neighbourhood_cleansed"]))


def seasonal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which months do a neighbourhood's listings ask more than they usually do?"""
    return C.seasonal_prices(tables(spark, data_dir).calendar, current(spark, data_dir, ["id", "neighbourhood_cleansed"]))
