"""Joins against dimension-sized tables that stay safe under key skew.

Area names are few and skewed (one area can hold a large share of all listings),
so a shuffle on the area key would send that share to a single task.  The fact
side is therefore never shuffled on such a key: the dimension side is broadcast
when a bounded count proves it small, and otherwise both sides meet in a salted
shuffle join where the fact side spreads each key over ``salts`` tasks and the
dimension side is replicated once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.operators.bounded import row_count_at_most

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_SALTS = 32


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
    salt_source: Column | None = None,
) -> DataFrame:
    """Equi-join on ``on`` with the fact side spread over ``salts`` buckets per key.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti' (the fact side is the left).  ``salt_source`` picks the
    bucket of a fact row (default: a hash of all its columns), so the result does
    not depend on task order.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("salted_join supports 'inner', 'left', 'left_semi' and 'left_anti'")
    source = salt_source if salt_source is not None else F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn("_salt", F.pmod(source, F.lit(salts)).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(salted_dim, [*on, "_salt"], how).drop("_salt")


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Joins a large fact table to a dimension: broadcast if proven small, else salted."""
    if row_count_at_most(dim, max_broadcast_rows) is not None:
        return fact.join(F.broadcast(dim), list(on), how)
    return salted_join(fact, dim, on, how=how, salts=salts)
