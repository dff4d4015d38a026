"""Each version of a listing once, however often the feed delivers it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_arrivals(stream: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("id", "scrape_id")) -> DataFrame:
    """Each (id, scrape_id) version once; later copies emit nothing.

    Copies of one version are identical in every column, arrival time included, so
    keeping whichever copy comes first is exact.  The seen keys live in the JVM
    state store (streaming ``dropDuplicates``), with no Python per key.
    """
    columns = list(dict.fromkeys([*keys, *columns]))
    return stream.select(*columns).dropDuplicates(list(keys))
