"""Worksheet-style selection, ordering and labelling operators.

These are the small building blocks the reports are made of: member and range
filters (a missing selection keeps every row), filters on grouped values,
selections carried from one table to another, manual orderings, display labels
and measure rows.  All are plain DataFrame expressions; selections that become
joins are semi-joins against the (small) selected set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.operators.aggregates import measure_rows
from roomlens.operators.joins import join_dimension


def filter_members(df: DataFrame, col: str, values: Sequence | None) -> DataFrame:
    """Keeps rows whose ``col`` is one of ``values``; None means all members (no predicate)."""
    if values is None:
        return df
    return df.filter(F.col(col).isin(list(values)))


def filter_member_range(df: DataFrame, col: str, lo=None, hi=None, keep_null: bool = False) -> DataFrame:
    """Inclusive range of names or ids (either end open), optionally also keeping nulls."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    if keep_null:
        cond = cond | F.col(col).isNull()
    return df.filter(cond)


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Row-level numeric range; an end may be open.  Null values never pass."""
    return filter_member_range(df, col, lo, hi, keep_null=False)


def filter_aggregated(df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column],
                      ranges: Mapping[str, tuple]) -> DataFrame:
    """Groups by ``keys``, computes ``aggregates`` and keeps groups whose values lie in ``ranges``."""
    grouped = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggregates.items()])
    for name, (lo, hi) in ranges.items():
        grouped = filter_range(grouped, name, lo, hi)
    return grouped


def filter_linked(frames: Sequence[DataFrame], col: str, value) -> list[DataFrame]:
    """Applies one selection to several tables at once."""
    return [f.filter(F.col(col) == F.lit(value)) for f in frames]


def keep_groups(df: DataFrame, key: str, weight: str, more_than: float = 1) -> DataFrame:
    """Keeps the rows of keys whose summed ``weight`` exceeds ``more_than`` (null sums drop).

    The per-key sums combine map-side; the kept keys then select rows by semi-join.
    """
    kept = df.groupBy(key).agg(F.sum(weight).alias("_w")).filter(F.col("_w") > F.lit(more_than)).select(key)
    return join_dimension(df, kept, [key], how="left_semi")


def filter_by_selection(df: DataFrame, selection: DataFrame, on: Sequence[str]) -> DataFrame:
    """Members picked in one table restrict another (a semi-join on ``on``)."""
    return join_dimension(df, selection.select(*on).distinct(), list(on), how="left_semi")


def sort_manual(df: DataFrame, col: str, order: Sequence) -> DataFrame:
    """Orders rows by the position of ``col`` in ``order``; unlisted values come last, by value."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    return df.orderBy(F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1)), F.col(col))


def label_values(df: DataFrame, col: str, labels: Mapping[str, str], name: str | None = None) -> DataFrame:
    """Adds display labels for ``col``; values without a label keep their own text."""
    if not labels:
        return df.withColumn(name or f"{col}_label", F.col(col))
    mapping = F.map_from_arrays(F.array(*[F.lit(k) for k in labels]), F.array(*[F.lit(v) for v in labels.values()]))
    return df.withColumn(name or f"{col}_label", F.coalesce(F.try_element_at(mapping, F.col(col)), F.col(col)))


def add_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Adds literal columns, such as a record weight of 1 on a table without one."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def measure_table(df: DataFrame, measures: Sequence[tuple[str, Column]]) -> DataFrame:
    """Chosen global aggregates as ordered (measure, value, position) rows of doubles."""
    return measure_rows(df, measures)


def records_less_one(df: DataFrame, keys: Sequence[str], weight: str = "number_of_records") -> DataFrame:
    """Per group: the summed record weight minus one."""
    return df.groupBy(*keys).agg((F.sum(weight) - F.lit(1)).alias("records_less_one"))


def excess_records(df: DataFrame, keys: Sequence[str], weight: str = "number_of_records") -> DataFrame:
    """Per group: the sum over rows of (record weight - 1); differs from ``records_less_one``."""
    return df.groupBy(*keys).agg(F.sum(F.col(weight) - F.lit(1)).alias("excess_records"))


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The combinations of ``cols`` that occur."""
    return df.select(*cols).distinct()


def select_text(df: DataFrame, fields: Sequence[str], key: str = "id") -> DataFrame:
    """The key and the chosen text columns."""
    return df.select(key, *fields)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops the listed columns; names that are absent are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def stringify(df: DataFrame, cols: Sequence[str], missing: str | None = None) -> DataFrame:
    """Casts columns to text; a null becomes ``missing`` when one is given."""
    def text(c):
        as_text = F.col(c).cast("string")
        return as_text if missing is None else F.coalesce(as_text, F.lit(missing))

    return df.withColumns({c: text(c) for c in cols})
