"""Hash trees over the rows of a table, with a proof for each row.

Rows are numbered within their group.  Each aligned block of rows keeps every level of its
part of the tree as one string of hexadecimal digests, of fixed width: parents are hashes
of substrings, and a row's siblings are the substrings beside its own.  The blocks' roots
are the leaves of the next round, until each group has one root; the groups' roots form the
last tree in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.llm.scratch import Scratch

_WIDTH = 64
_BLOCK_LEAVES = 1024


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts' concatenation."""
    return F.sha2(F.concat(*(p.cast("binary") for p in parts)), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, ``:`` and its text, or ``-`` for null."""
    texts = (c.cast("string") for c in columns)
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(path: Column, leaf: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(
        path, leaf.cast("binary"), lambda node, at: digest(at["left"], node, at["right"]).cast("binary")
    ).cast("string")


def siblings(path: Column) -> Column:
    """All siblings of a path, level by level, as one hexadecimal string."""
    return F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"]).cast("string")), "")


def _numbered(scratch: Scratch, rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``index``, from 0 in the given order within ``group``, and ``total``, the group's rows.

    Rows are sorted over all machines; only one count for each group and sorted part meets the others.
    """
    written = scratch.keep(rows, "unsorted")  # finding the ranges reads the rows once more
    placed = scratch.keep(
        written.repartitionByRange("group", order[0]).sortWithinPartitions("group", *order)
        .withColumn("at", F.monotonically_increasing_id()), "rows",
    ).withColumn("part", F.shiftright("at", 33))
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    parts = parts.select(
        "group", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("total"),
    )
    return placed.join(parts, ["group", "part"]).withColumn("index", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _piece(level: Column, first: Column, count: Column) -> Column:
    return F.substring(level, (first * _WIDTH + 1).cast("int"), (count * _WIDTH).cast("int"))


def _rise(scratch: Scratch, nodes: DataFrame, fanout: int, powers: list[int]) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each round, and ``group`` and ``digest`` of the groups' roots.

    ``nodes`` has ``group``, ``index``, ``total``, ``digest`` and ``row``, which the blocks carry along.
    """
    width = fanout * powers[-1]

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (_WIDTH * fanout)).cast("int") - 1)
        return F.array_join(F.transform(runs, lambda run: F.sha2(_piece(level, run * fanout, F.lit(fanout)), 256)), "").cast("binary")

    rounds = []
    while True:
        blocks = nodes.groupBy("group", "total", F.floor(F.col("index") / width).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("index", "digest", "row"))).alias("nodes")
        )
        lowest = F.array_join(F.col("nodes.digest"), "").cast("binary")
        steps = F.filter(F.array(*map(F.lit, powers)), lambda power: power < F.col("total"))
        levels = F.aggregate(
            "steps", F.array(lowest), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1))))
        )
        blocks = blocks.withColumn("steps", steps).withColumn("levels", levels)
        rounds.append(scratch.keep(blocks.select("group", "total", "block", "steps", "levels", F.col("nodes.row").alias("rows")), "blocks"))
        nodes = rounds[-1].select(
            "group", F.col("block").alias("index"), F.ceil(F.col("total") / width).alias("total"), F.col("block").alias("row"),
            F.element_at("levels", -1).cast("string").alias("digest"),
        )
        if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
            return rounds, nodes.select("group", "digest")


def _descend(rounds: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """``row`` and ``path`` of every leaf; ``roots`` gives each ``group`` the end of its ``path`` and any other columns."""

    def beside(place: Column, level: Column, power: Column) -> Column:
        own = F.floor(place / power)
        first = own - own % fanout
        return F.struct(
            _piece(level, first, own - first).alias("left"), _piece(level, own + 1, first + fanout - 1 - own).alias("right")
        )

    others = [c for c in roots.columns if c not in ("group", "path")]
    above = roots.withColumn("row", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        paths = F.transform("rows", lambda row, place: F.struct(row.alias("row"), F.concat(
            F.zip_with(F.slice("levels", 1, F.size("steps")), "steps", lambda level, power: beside(place, level, power)), "path"
        ).alias("path")))
        above = blocks.join(above.withColumnRenamed("row", "block"), ["group", "block"]).select("group", *others, F.inline(paths))
    return above


def hash_tree(rows: DataFrame, leaf: str, group: str, order: str, fanout: int = 2) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows with a digest in column ``leaf``.

    Within each value of ``group`` the leaves stand in ascending ``order``; every ``fanout``
    consecutive nodes, or the fewer last ones, are hashed into their parent until one is left.
    The groups' roots, null first and then by UTF-8 bytes, form the last tree.  ``path`` lists
    the siblings to the left and right on each level, from leaf to root (see ``folded``).

    Every row is a leaf: rows that repeat an ``order`` value, or have none (these come first),
    stand by their digests.  A null digest counts as that of nothing.  An empty table stays
    empty.  Columns named like the new ones are replaced; all others stay.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    powers = [1]
    while powers[-1] * fanout < _BLOCK_LEAVES:
        powers.append(powers[-1] * fanout)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"), F.col(order).alias("order"),
        F.coalesce(F.col(leaf), digest(F.lit(""))).alias("digest"), F.struct(*(F.col(c) for c in kept)).alias("row"),
    )
    rounds, subroots = _rise(scratch, _numbered(scratch, leaves, ["order", "digest"]), fanout, powers)
    tops = subroots.select(F.lit("").alias("group"), F.col("group").alias("row"), "digest")
    top_rounds, root = _rise(scratch, _numbered(scratch, tops, ["row"]), fanout, powers)
    end = F.expr("cast(array() as array<struct<left: binary, right: binary>>)")
    ends = _descend(top_rounds, root.select("group", F.col("digest").alias("root"), end.alias("path")), fanout)
    ends = ends.select(F.col("row").alias("group"), "root", "path").join(subroots, "group")
    found = _descend(rounds, ends.withColumnRenamed("digest", "subroot"), fanout)
    return found.select("row.*", "subroot", "root", "path")
