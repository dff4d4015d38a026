"""Shared pieces of the job entry points: inputs and data-derived default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.plans.listings import current_listings, top_areas
from roomlens.plans.market import market_listings, market_vertices
from roomlens.sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def current(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return current_listings(tables(spark, data_dir).listings, columns=columns)


def chosen_areas(spark: SparkSession, data_dir: str, n: int = 9) -> DataFrame:
    """Default neighbourhood choice for profiles: the n areas with the most current listings."""
    return top_areas(current(spark, data_dir, ["neighbourhood_cleansed"]), n)


def busiest_outline_names(spark: SparkSession, data_dir: str, n: int = 1) -> list[str]:
    """The n original outline names whose key carries the most current listings (ties by name)."""
    t = tables(spark, data_dir)
    lst = market_listings(t.listings, t.area_recodes, ["id", "neighbourhood"])
    vtx = market_vertices(t.area_vertices, t.area_recodes)
    per_key = lst.groupBy(F.col("listing_key").alias("area_key")).agg(F.count(F.lit(1)).alias("_n"))
    names = vtx.select("pri_neigh", "area_key").distinct().join(per_key, "area_key", "left")
    rows = (
        names.select("pri_neigh", F.coalesce(F.col("_n"), F.lit(0)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("pri_neigh").asc())
        .limit(n)
        .collect()
    )
    return [r["pri_neigh"] for r in rows]


def busiest_neighbourhoods(spark: SparkSession, data_dir: str, n: int = 1, column: str = "neighbourhood_cleansed") -> list[str]:
    """The n values of ``column`` with the most current listings (ties by name)."""
    cur = current(spark, data_dir, [column])
    rows = (
        cur.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(column).asc())
        .limit(n)
        .collect()
    )
    return [r[column] for r in rows]
