"""Dashboard entry points: a chosen area or metric drives several sheets together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomlens.jobs import market, words
from roomlens.jobs.common import busiest_neighbourhoods, busiest_outline_names
from roomlens.plans.dashboards import combine_sheets, text_views
from roomlens.session import new_output_dir
from roomlens.sources.reports import TEXT_REPORTS, read_text_report, save_text_report


def market_dashboard(spark: SparkSession, data_dir: str, area: str | None = None, bedrooms: int = 1,
                     beds_min: int = 1, price_lo: float = 10, price_hi: float = 4800) -> DataFrame:
    """Listing search map, beds, room types, stats, title and comparable prices of one outline area."""
    area = area if area is not None else busiest_outline_names(spark, data_dir, 1)[0]
    return combine_sheets(
        {
            "search_listing_points": market.search_listing_points(
                spark, data_dir, area, beds_min=beds_min, price_lo=price_lo, price_hi=price_hi
            ),
            "area_beds": market.area_beds(spark, data_dir, area),
            "area_room_types": market.area_room_types(spark, data_dir, area),
            "area_stats": market.area_stats(spark, data_dir, area),
            "area_title": market.area_title(spark, data_dir, area),
            "comparable_prices": market.comparable_prices(spark, data_dir, area, bedrooms),
        }
    )


def text_dashboard(spark: SparkSession, data_dir: str, metric: str = "length_of_",
                   neighbourhood: str | None = None, k: int = 45) -> DataFrame:
    """Price map, three score-versus-reviews views, the area menu and one area's word cloud."""
    neighbourhood = neighbourhood if neighbourhood is not None else busiest_neighbourhoods(spark, data_dir, 1)[0]
    return combine_sheets(
        {
            "profiled_price_map": market.profiled_price_map(spark, data_dir),
            "name_score_vs_reviews": words.name_score_vs_reviews(spark, data_dir, metric=metric),
            "summary_score_vs_reviews": words.summary_score_vs_reviews(spark, data_dir, metric=metric),
            "description_score_vs_reviews": words.description_score_vs_reviews(spark, data_dir, metric=metric),
            "area_menu": words.area_menu(spark, data_dir),
            "top_words": words.top_words(spark, data_dir, neighbourhood, k),
        }
    )


def save_text_reports(spark: SparkSession, data_dir: str, folder: str, neighbourhoods: Sequence[str] | None = None) -> None:
    """Writes the text profile (default areas: the nine busiest) and both word count tables as headed CSV."""
    save_text_report(words.profile_by_field(spark, data_dir, neighbourhoods), folder, "text_profile")
    save_text_report(words.area_word_counts(spark, data_dir), folder, "area_word_counts")
    save_text_report(words.combined_word_counts(spark, data_dir), folder, "combined_word_counts")


def text_dashboard_from_reports(
    spark: SparkSession, folder: str, neighbourhood: str, metric: str = "length_of_", k: int = 45
) -> DataFrame:
    """All views of the text dashboard from the files of ``save_text_reports`` alone; nothing is written."""
    return text_views(*(read_text_report(spark, folder, name) for name in TEXT_REPORTS), metric, neighbourhood, k)


def saved_text_dashboard(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Saves the text reports once and serves the dashboard of the busiest neighbourhood from the files."""
    folder = folder or new_output_dir(spark, "text_reports")
    save_text_reports(spark, data_dir, folder)
    return text_dashboard_from_reports(spark, folder, busiest_neighbourhoods(spark, data_dir, 1)[0])
