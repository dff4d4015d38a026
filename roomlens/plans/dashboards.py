"""Dashboards: one selection drives several report tables at once.

A dashboard result is one table of (sheet, position, row) where ``row`` is the
JSON text of one row of that sheet, so a front end can draw every sheet from a
single read.  Each sheet is computed by its own plan; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.plans.profiles import PROFILE_FIELDS, score_vs_outcome
from roomlens.plans.words import numbered_areas, top_words


def combine_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Stacks sheets as (sheet, position, row JSON)."""
    out = None
    for position, (name, df) in enumerate(sheets.items(), start=1):
        rows = df.select(
            F.lit(name).alias("sheet"),
            F.lit(position).alias("position"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def text_views(
    profile: DataFrame, area_words: DataFrame, combined_words: DataFrame, metric: str, neighbourhood: str, k: int
) -> DataFrame:
    """The text dashboard's views from its three reports, as (view, item, value, reviews).

    Views ``name``, ``summary`` and ``description`` set each profiled neighbourhood's score
    for ``metric`` against its reviews; ``words`` is one neighbourhood's word cloud and
    ``menu`` the neighbourhoods to choose from.
    """

    def view(name: str, rows: DataFrame, item: str, value: str, reviews: Column) -> DataFrame:
        return rows.select(
            F.lit(name).alias("view"), F.col(item).alias("item"), F.col(value).cast("double").alias("value"),
            reviews.cast("double").alias("reviews"),
        )

    none = F.lit(None)
    views = [
        view(field, score_vs_outcome(profile, field, metric, "score", "reviews_per_month", "value", "reviews"),
             "neighbourhood", "value", F.col("reviews"))
        for field in PROFILE_FIELDS
    ]
    views.append(view("words", top_words(combined_words, neighbourhood, k), "word", "count", none))
    views.append(view("menu", numbered_areas(area_words.select("neighbourhood").distinct()), "neighbourhood", "position", none))
    return reduce(DataFrame.unionByName, views)
