"""Shards of equal weight from a K-d tree over metadata.

The rows are split again and again at the weighted median of their widest dimension,
so that each shard holds rows that are alike.  Medians come from sums by level of a
dimension, never from sorted rows.  Rows that tie with a median are divided by the hash
of their group, and a group only where it weighs too much to go to one side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.llm.scratch import Scratch

_LEVELS = 4096
_HASHES = 1 << 16
_SLOT_ROWS = 20_000


def kd_shards(rows: DataFrame, weight: str, dimensions: Sequence[Column], group: str, id: str, shards: int = 24) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to all rows.

    ``weight`` names a column of non-negative integers; null counts as 0.  ``dimensions`` are
    numeric; null counts as the lowest value.  Rows with equal values in the ``group`` column
    stay in one shard, but for groups of over a hundredth of a shard that lie across a cut:
    those are divided by the hash of ``id``.  Rows may repeat; an empty table stays empty.
    """
    scratch = Scratch(rows.sparkSession, "shards")
    rows = rows.drop("shard", "slot")
    numbers = [F.expr("cast(null as double)") if d is None else d.cast("double") for d in dimensions]
    base = scratch.keep(
        rows.select(
            F.struct(*rows.columns).alias("row"),
            F.coalesce(F.col(weight).cast("long"), F.lit(0)).alias("weight"),
            F.pmod(F.xxhash64(group), F.lit(_HASHES)).alias("group_hash"),
            F.pmod(F.xxhash64(F.lit(1), id), F.lit(_HASHES)).alias("row_hash"),
            *(d.alias(f"d{k}") for k, d in enumerate(numbers)),
        ),
        "rows",
    )
    edges = base.agg(F.count("*"), *(f(f"d{k}") for k in range(len(numbers)) for f in (F.min, F.max))).first()
    levels = []
    for k in range(len(numbers)):
        low, high = edges[1 + 2 * k], edges[2 + 2 * k]
        scale = (_LEVELS - 1) / (high - low) if low is not None and high > low else 0.0
        levels.append(F.coalesce(F.floor((F.col(f"d{k}") - F.lit(low or 0.0)) * scale), F.lit(0)).cast("int"))
    tree = base.select("row", "weight", "group_hash", "row_hash", F.array(*levels).alias("levels"), F.lit(0).alias("first"), F.lit(shards).alias("n"))
    for _ in range((shards - 1).bit_length()):
        tree = scratch.keep(_split(tree, scratch), "tree")
    return _with_slots(tree, edges[0] // shards, id)


def _cut(sums: DataFrame, *kept: str) -> DataFrame:
    """Per node the first ``bin`` at which the running weight, from ``below`` on, reaches ``target``."""
    running = Window.partitionBy("first").orderBy("bin")
    reached = sums.withColumn("upto", F.col("below") + F.sum("bytes").over(running)).where("upto >= target")
    found = F.min_by(F.struct("bin", (F.col("upto") - F.col("bytes")).alias("below"), "upto", "target", *kept), "bin")
    return reached.groupBy("first").agg(found.alias("cut")).select("first", "cut.*")


def _split(tree: DataFrame, scratch: Scratch) -> DataFrame:
    """Divides each node of several shards in two, by weight in proportion to their shards."""
    open_rows = tree.where("n > 1")
    sums = (
        open_rows.select("first", "n", "weight", F.posexplode("levels").alias("dimension", "bin"))
        .groupBy("first", "n", "dimension", "bin")
        .agg(F.sum("weight").alias("bytes"))
    )
    widths = sums.groupBy("first", "dimension").agg((F.max("bin") - F.min("bin")).alias("width"), F.sum("bytes").alias("total"))
    widest = widths.groupBy("first").agg(F.max_by(F.struct("dimension", "total"), F.struct("width", -F.col("dimension"))).alias("w"))
    target = (F.col("total") * F.floor(F.col("n") / 2) / F.col("n")).alias("target")
    sums = sums.join(widest.select("first", "w.*"), ["first", "dimension"]).select("*", target, F.lit(0).alias("below"))
    share = (F.col("total") / F.col("n")).alias("share")
    by_level = _cut(sums.select("*", share), "dimension", "share").withColumnRenamed("bin", "level")
    by_level = scratch.keep(by_level, "levels")

    ties = open_rows.join(F.broadcast(by_level), "first").where(F.get("levels", F.col("dimension")) == F.col("level"))
    grouped = ties.groupBy("first", "below", "target", F.col("group_hash").alias("bin")).agg(F.sum("weight").alias("bytes"))
    by_group = scratch.keep(_cut(grouped).withColumnRenamed("bin", "hash"), "groups")

    tied = ties.drop("below", "target").join(F.broadcast(by_group), "first").where("group_hash = hash")
    single = tied.groupBy("first", "below", "target", F.col("row_hash").alias("bin")).agg(F.sum("weight").alias("bytes"))
    by_row = _cut(single).select("first", F.when(F.expr("upto - target <= target - below"), F.col("bin")).otherwise(F.col("bin") - 1).alias("last"))
    whole = F.when(F.expr("(upto - below) * 100 <= share"), F.when(F.expr("upto - target <= target - below"), _HASHES).otherwise(-1))
    cuts = by_level.select("first", "dimension", "level", "share").join(by_group, "first").join(by_row, "first")
    cuts = scratch.keep(cuts.select("first", "dimension", "level", "hash", F.coalesce(whole, "last").alias("last")), "cuts")

    placed = tree.join(F.broadcast(cuts), "first", "left")
    order = F.struct(F.get("levels", F.col("dimension")), F.col("group_hash"), F.col("row_hash"))
    left = order <= F.struct(F.col("level"), F.col("hash"), F.col("last"))
    half = F.floor(F.col("n") / 2).cast("int")
    first = F.when(F.col("n") == 1, F.col("first")).when(left, F.col("first")).otherwise(F.col("first") + half)
    count = F.when(F.col("n") == 1, F.lit(1)).when(left, half).otherwise(F.col("n") - half)
    return placed.select("row", "weight", "group_hash", "row_hash", "levels", first.alias("first"), count.alias("n"))


def _with_slots(tree: DataFrame, rows_per_shard: int, id: str) -> DataFrame:
    """Numbers the rows of each shard: parts of bounded size count on from one another."""
    parts = rows_per_shard // _SLOT_ROWS + 1
    part = F.floor(F.col("row_hash") * parts / _HASHES).alias("part")
    rows = tree.select("row", F.col("first").alias("shard"), part, "row_hash")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    bases = bases.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("shard", "part").orderBy("row_hash", F.col("row")[id])
    numbered = rows.withColumn("number", F.row_number().over(within)).join(bases, ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("base") + F.col("number") - 1).cast("long").alias("slot"))
