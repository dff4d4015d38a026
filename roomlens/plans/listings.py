"""Current listings: the newest scraped row of every listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.operators.latest import latest_rows


def current_listings(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per id: the row with the greatest scrape_id (copies are identical).

    Pass ``columns`` to prune before the shuffle; by default every column is kept.
    """
    return latest_rows(listings, key="id", order="scrape_id", columns=columns)


def top_areas(current: DataFrame, n: int = 9, area_col: str = "neighbourhood_cleansed") -> DataFrame:
    """The ``n`` areas with the most current listings (ties by name), as a one-column table."""
    return (
        current.groupBy(area_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col(area_col).isNotNull())
        .orderBy(F.col("_n").desc(), F.col(area_col).asc())
        .limit(n)
        .select(F.col(area_col).alias("neighbourhood"))
    )
