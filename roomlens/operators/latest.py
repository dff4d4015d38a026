"""Newest row per key.

The feed delivers each listing once per scrape, sometimes more than once and
sometimes late.  The current version of a listing is its row with the greatest
scrape id; copies of one (id, scrape_id) pair are identical, so any of them will
do.  ``row_number() = 1`` over a window lets Spark place a partial
``WindowGroupLimit`` before the shuffle, so every map task keeps at most one row
per id and a listing with many copies never floods one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(
    df: DataFrame,
    key: str | Sequence[str] = "id",
    order: str = "scrape_id",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    ``columns`` prunes the input before the shuffle; the key and order columns are
    always kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        wanted = list(dict.fromkeys([*keys, order, *columns]))
        df = df.select(*wanted)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")
