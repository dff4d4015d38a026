"""Size-checked use of small tables.

A table is broadcast, or folded into an expression, only after a bounded count
proves it small: ``limit(max_rows + 1).count()`` reads at most ``max_rows + 1``
rows, so the check itself never scans a large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class TableTooLarge(ValueError):
    """A table expected to be small is larger than its bound."""


def row_count_at_most(df: DataFrame, max_rows: int) -> int | None:
    """The row count if it is at most ``max_rows``, else None."""
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def collect_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Collects a reference table that must stay small, failing loudly beyond the bound."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TableTooLarge(f"{what} has more than {max_rows} rows")
    return rows


def local_copy(df: DataFrame, max_rows: int) -> DataFrame | None:
    """A driver-built copy of a table proven to hold at most ``max_rows`` rows, else None.

    The copy is a local relation: its size is known exactly to the optimizer, it is
    broadcast without another scan, and tables derived from it stay bounded too.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return df.sparkSession.createDataFrame(rows, df.schema)
