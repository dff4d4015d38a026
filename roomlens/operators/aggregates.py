"""Aggregate helpers: sole values, min-max scaling and measure rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sole_value(c: str | Column, name: str) -> list[Column]:
    """The group's single distinct non-null value (else null) and a ``<name>_many`` flag.

    Uses min and max, which combine map-side, instead of a distinct count.
    """
    col = F.col(c) if isinstance(c, str) else c
    lo, hi = F.min(col), F.max(col)
    return [F.when(lo == hi, lo).alias(name), F.coalesce(lo != hi, F.lit(False)).alias(f"{name}_many")]


def sole(c: str | Column, name: str) -> Column:
    """The group's single distinct non-null value, else null."""
    return sole_value(c, name)[0]


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scales each column to (v - min) / (max - min) across all rows of a small table.

    Meant for per-area tables (one row per area): the min and max are windows over
    the whole table.  A constant column scales to null and a null value stays null.
    """
    everything = Window.partitionBy()
    scaled = {}
    for c in columns:
        lo, hi = F.min(c).over(everything), F.max(c).over(everything)
        scaled[c] = F.when(hi != lo, (F.col(c) - lo) / (hi - lo)).cast("double")
    return df.withColumns(scaled)


def measure_rows(df: DataFrame, measures: Sequence[tuple[str, Column]], value_type: str = "double") -> DataFrame:
    """Computes global measures and returns them as ordered (measure, value, position) rows."""
    wide = df.agg(*[expr.cast(value_type).alias(f"m{i}") for i, (_, expr) in enumerate(measures)])
    pairs = [
        F.struct(F.lit(name).alias("measure"), F.col(f"m{i}").alias("value"), F.lit(i + 1).alias("position"))
        for i, (name, _) in enumerate(measures)
    ]
    return wide.select(F.explode(F.array(*pairs)).alias("m")).select("m.measure", "m.value", "m.position")


def exact_mean(c: str | Column) -> Column:
    """Mean as double from an exact sum (decimal ``avg`` would round to its result scale first)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col)
