"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.scratch import Scratch


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has long columns ``a`` and ``b``, in any order and number; links
    with a null end or from an id to itself are passed over.  Returns ``id`` and
    ``label`` for every id that is not itself the smallest of its component.
    Each step replaces links by links to smaller neighbours and keeps the
    components, until every id points straight at the smallest one.  Minima are
    combined before they are shuffled, so a hub with very many links is no
    hot spot.
    """
    edges = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _is_star(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        raised = edges.join(lowest, "b").select("a", F.least("b", "m").alias("b")).distinct()
        raised = scratch.keep(raised, "large-star")
        lowest = raised.groupBy("a").agg(F.min("b").alias("m"))
        lowered = raised.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        before, edges = edges, scratch.keep(lowered.where("a <> b").distinct(), "small-star")
        scratch.drop(before, raised)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("label"))


def _is_star(edges: DataFrame) -> bool:
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()
