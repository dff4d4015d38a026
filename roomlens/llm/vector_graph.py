"""Near-duplicate vectors, found by walks on a robust-pruned neighbour graph.

Vectors go to the shards of their nearest centres, several each, so that shards overlap.
Each shard links its vectors to near ones, leaving out a neighbour that another one
already leads to.  A vector's neighbour lists from all of its shards are united.  Every
vector then walks greedily from its shard's medoid to its own surroundings and, once
within the wanted similarity, on through all neighbours that are within it too.  All
that a walk meets is measured exactly.  A sample of vectors is compared with all rows to
audit recall; if too few links were found, vectors go to more shards.  A walk counts the
links of its own end only, so the members of small groups are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.components import connected
from roomlens.llm.groups import whole_groups
from roomlens.llm.scratch import Scratch
from roomlens.llm.vectors import lengths, matrix, usable_vectors

_SHARD = 2048
_DEGREE = 24
_CANDIDATES = 64
_BEAM = 16
_FAR = 32
_ENTRIES = 12
_CENTRES = 1024
_AUDIT = 256
_SMALL_GROUP = 64


def robust_prune(rows: np.ndarray, near: np.ndarray, vectors: np.ndarray, degree: int, slack: float = 1.2) -> np.ndarray:
    """At most ``degree`` candidates of each of the ``rows`` of ``vectors``, nearest first, -1 where fewer are left.

    ``near`` has each row's candidates by falling similarity.  A chosen candidate rules
    out those that are nearer to it, by the factor ``slack``, than to the vector.
    """
    each = np.arange(len(near))
    apart = 1 - np.einsum("nd,ncd->nc", vectors[rows], vectors[near])
    alive = near != rows[:, None]
    chosen = np.full((len(near), degree), -1)
    for k in range(min(degree, near.shape[1])):
        first = alive.argmax(axis=1)
        some = alive[each, first]
        chosen[some, k] = near[each, first][some]
        to_chosen = 1 - np.einsum("nd,ncd->nc", vectors[near[each, first]], vectors[near])
        alive &= ~(some[:, None] & (slack * to_chosen <= apart))
        alive[each, first] = False
    return chosen


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, "shard"):
        for start, stop in zip(bounds, bounds[1:]):
            group = table.slice(start, stop - start)
            ids, vectors = group.column("id").to_numpy(), matrix(group.column("vector"))
            lists, entries = [], []
            for rows in np.array_split(np.arange(len(ids)), len(ids) // 512 + 1):
                near = np.argsort(-(vectors[rows] @ vectors.T), axis=1, kind="stable")
                far = np.linspace(_CANDIDATES, len(ids) - 1, _FAR).astype(int) if len(ids) > _CANDIDATES + _FAR else []
                near = np.hstack([near[:, :_CANDIDATES], near[:, far]])  # far ones lead out of dense groups
                lists.extend(row[row >= 0] for row in robust_prune(rows, near, vectors, _DEGREE))
                turns = np.stack([rows, rows + _ENTRIES // 2], axis=1) % _ENTRIES % near.shape[1]
                entries.append(np.take_along_axis(near, turns, axis=1))
            entries = np.concatenate(entries)  # pruning may leave a vector without a way in: two near ones lead to it
            order = np.argsort(entries.ravel(), kind="stable")
            ways = np.split(order // 2, np.searchsorted(entries.ravel()[order], np.arange(1, len(ids))))
            lists = [np.unique(np.concatenate(both)) for both in zip(lists, ways)]
            yield pa.record_batch({"id": ids, "neighbours": pa.array([ids[row] for row in lists], pa.list_(pa.int64()))})


def walk(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, edges: np.ndarray, start: int, least: float) -> np.ndarray:
    """Which vectors of similarity ``least`` or more each query meets on its walk from ``start``.

    ``edges`` has each vector's neighbours, -1 for none, and ``own`` the place of each query
    among the vectors, or -1: its neighbours are known from the start.  A query first expands the best
    vector of its beam until none of them is new.  Then it expands all that are within reach,
    and what is within reach among their neighbours, until there is no more.
    """
    count, size = len(queries), len(vectors)
    seen, done, within = (np.zeros((count, size), bool) for _ in range(3))
    beam = np.full((count, _BEAM), start)
    value = np.full((count, _BEAM), -np.inf)
    value[:, 0] = queries @ vectors[start]
    fresh = np.isfinite(value)
    seen[:, start], within[:, start] = True, value[:, 0] >= least
    held = np.flatnonzero(own >= 0)
    seen[held, own[held]] = within[held, own[held]] = True
    active = np.arange(count)
    while len(active):
        place = np.where(fresh[active], value[active], -np.inf).argmax(axis=1)
        node = beam[active, place]
        fresh[active, place], done[active, node] = False, True
        near = edges[node]
        new = (near >= 0) & ~seen[active[:, None], near]
        found = np.where(new, np.einsum("nd,nkd->nk", queries[active], vectors[near]), -np.inf)
        row, column = np.nonzero(new)
        seen[active[row], near[row, column]] = True
        within[active[row], near[row, column]] = found[row, column] >= least
        pool = np.hstack([value[active], found])
        best = np.argpartition(-pool, _BEAM - 1, axis=1)[:, :_BEAM]
        value[active] = np.take_along_axis(pool, best, axis=1)
        beam[active] = np.take_along_axis(np.hstack([beam[active], near]), best, axis=1)
        fresh[active] = np.take_along_axis(np.hstack([fresh[active], new]), best, axis=1)
        active = active[fresh[active].any(axis=1)]
    while True:
        query, node = np.nonzero(within & ~done)
        if not len(query):
            return within
        done[query, node] = True
        for part in np.array_split(np.arange(len(query)), len(query) // 4096 + 1):
            near = edges[node[part]]
            row, column = np.nonzero((near >= 0) & ~seen[query[part][:, None], near])
            pairs = np.unique(query[part][row] * size + near[row, column])
            asked, met = pairs // size, pairs % size
            seen[asked, met] = True
            within[asked, met] = np.einsum("nd,nd->n", queries[asked], vectors[met]) >= least


def _search(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "key"):
            for start, stop in zip(bounds, bounds[1:]):
                group = table.slice(start, stop - start)
                asks = group.column("asks").to_numpy()
                ids, vectors, weight = group.column("id").to_numpy(), matrix(group.column("vector")), group.column("copies").to_numpy()
                shards = group.column("shards").combine_chunks()
                shards = shards.flatten().to_numpy().reshape(len(ids), -1)
                nodes, points, lists = ids[~asks], vectors[~asks], group.column("neighbours").filter(pa.array(~asks)).to_pylist()
                if not len(nodes) or not asks.any():
                    continue
                order = np.argsort(nodes)
                edges = np.full((len(nodes), max(1, max(len(x) for x in lists))), -1)
                for i, x in enumerate(lists):
                    place = order[np.minimum(np.searchsorted(nodes, x, sorter=order), len(nodes) - 1)]
                    edges[i, : len(x)] = np.where(nodes[place] == x, place, -1) if len(x) else []
                medoid = int((points @ points.mean(axis=0)).argmax())
                own = group.column("cluster")[0].as_py()
                label, asked = nodes.copy(), ids[asks]
                for k in range(0, len(asked), 512):
                    part = slice(k, k + 512)
                    place = order[np.minimum(np.searchsorted(nodes, asked[part], sorter=order), len(nodes) - 1)]
                    place = np.where(nodes[place] == asked[part], place, -1)
                    met = walk(vectors[asks][part], place, points, edges, medoid, least) & (asked[part, None] != nodes)
                    query, node = np.nonzero(met)
                    exact = (vectors[asks][part][query] * points[node]).sum(axis=1) >= least
                    query, node = query[exact], node[exact]
                    both = shards[asks][part][query][:, :, None] == shards[~asks][node][:, None, :]
                    first = np.where(both.any(axis=2), shards[asks][part][query], np.iinfo(np.int32).max).min(axis=1) == own
                    links = np.bincount(query, weight[~asks][node] * first, minlength=len(asked[part])).astype(np.int64)
                    lowest = asked[part].copy()
                    np.minimum.at(lowest, query, label[node])
                    hubs = np.unique(np.stack([label[node], lowest[query]], axis=1), axis=0)
                    np.minimum.at(label, node, lowest[query])
                    a = np.concatenate([asked[part], nodes[np.unique(node)], hubs[:, 0]])
                    b = np.concatenate([lowest, label[np.unique(node)], hubs[:, 1]])
                    links = np.concatenate([links, np.zeros(len(a) - len(links), np.int64)])
                    yield pa.record_batch({"a": a, "b": b, "links": links})

    return run


def _centres(vectors: DataFrame, rows: int) -> np.ndarray:
    """Centres of clusters, from a sample of at most 16 vectors for each: up to 1024 centres."""
    count = min(_CENTRES, max(1, rows // (_SHARD // 4)))
    sample = np.stack([np.frombuffer(r.vector) for r in vectors.orderBy(F.xxhash64("id")).limit(16 * count).collect()])
    centres = sample[:count]
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.stack([np.bincount(nearest, column, minlength=len(centres)) for column in sample.T], axis=1)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def _assign(centres: np.ndarray, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(-(matrix(batch.column("vector")) @ centres.T), axis=1, kind="stable")[:, :overlap]
                yield pa.record_batch([*batch.columns, pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))], names=[*batch.schema.names, "shards"])

    return run


def _scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = matrix(batch.column("vector"))
            vectors = vectors / lengths(vectors)[:, None]
            yield pa.record_batch({"id": batch.column("id"), "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})


def near_vectors(
    table: DataFrame, threshold: float = 0.9, id: str = "vec_id", vector: str = "embedding", overlap: int = 3, recall: float = 0.98
) -> DataFrame:
    """Links vectors whose cosine is ``threshold`` or more, and groups those that links connect.

    Returns a row for each row of ``table``: the id column, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (whether that is its own).  Vectors that are null, empty, zero or not finite link
    with nothing, as do rows without an id.  Of rows that repeat an id, one vector counts.
    ``overlap`` shards hold each vector at first; it is doubled until sampled vectors found
    the share ``recall`` of their links, in the mean over vectors that have any.
    """
    scratch = Scratch(table.sparkSession, "vector-graph")
    usable = usable_vectors(table, id, vector).groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(_scale, "id long, vector binary")
    usable = scratch.keep(usable, "vectors")
    firsts = usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = scratch.keep(firsts.select(F.col("first").alias("id"), "vector", "copies"), "distinct")
    rows = firsts.count()
    everything = table.select(F.col(id).cast("long").alias("id"))
    if not rows:
        return everything.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    centres = _centres(firsts, rows)
    sample = [(r.id, np.frombuffer(r.vector)) for r in firsts.orderBy(F.xxhash64("id", F.lit(1))).limit(_AUDIT).collect()]
    expected = _count_links(firsts, sample, threshold)
    while True:
        found = _walk_all(firsts, centres, min(overlap, len(centres)), threshold, scratch)
        counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
        audited = {r.id: r.links for r in counts.where(F.col("id").isin([i for i, _ in sample])).collect()}
        shares = [min(1.0, audited.get(i, 0) / due) for i, due in expected.items() if due]
        if overlap >= len(centres) or sum(shares) >= recall * len(shares):
            break
        overlap *= 2
    twins = usable.join(firsts.select("vector", F.col("id").alias("first"), "copies"), "vector").select("id", "first", "copies")
    labels = connected(found.select("a", "b"), scratch)
    counts = _recount(firsts, labels, counts, threshold)
    linked = twins.join(counts.withColumnRenamed("id", "first"), "first", "left").join(labels.withColumnRenamed("id", "first"), "first", "left")
    linked = linked.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "first").alias("component_id"))
    result = everything.join(linked, "id", "left")
    group = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), F.coalesce(group == F.col("id"), F.lit(True)).alias("kept")
    )


def _walk_all(firsts: DataFrame, centres: np.ndarray, overlap: int, threshold: float, scratch: Scratch) -> DataFrame:
    """Links found by all vectors' walks: per task at most a few rows for each vector, never all pairs."""
    schema = "id long, vector binary, copies long, shards array<int>"
    assigned = scratch.keep(firsts.mapInArrow(_assign(centres, overlap), schema), "assigned")
    members = assigned.select("*", F.explode("shards").alias("cluster"))
    parts = members.groupBy("cluster").agg(F.ceil(F.count("*") / _SHARD).cast("int").alias("parts"))
    members = members.join(F.broadcast(parts), "cluster").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    shards = members.select(F.xxhash64("cluster", "part").alias("shard"), "id", "vector")
    lists = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(_build, "id long, neighbours array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    nodes = members.join(united, "id").select(F.xxhash64("cluster", "part").alias("key"), "cluster", "id", "vector", "copies", "shards", "neighbours", F.lit(False).alias("asks"))
    walks = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    none = F.array().cast("array<bigint>").alias("neighbours")
    walks = walks.select(F.xxhash64("cluster", "part").alias("key"), "cluster", "id", "vector", "copies", "shards", none, F.lit(True).alias("asks"))
    met = nodes.union(walks).repartition("key").sortWithinPartitions("key").mapInArrow(_search(threshold), "a long, b long, links long")
    return scratch.keep(met, "links")


def _recount(firsts: DataFrame, labels: DataFrame, counts: DataFrame, threshold: float) -> DataFrame:
    """``counts`` with exact numbers for groups of at most 64 different vectors, where a missed link would show most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "label"):
            for start, stop in zip(bounds, bounds[1:]):
                group = table.slice(start, stop - start)
                vectors = matrix(group.column("vector"))
                near = (vectors[:, None] * vectors).sum(axis=2) >= threshold
                np.fill_diagonal(near, False)
                yield pa.record_batch({"id": group.column("id").combine_chunks(), "exact": pa.array(near @ group.column("copies").to_numpy())})

    small = labels.groupBy("label").count().where(F.col("count") < _SMALL_GROUP).select("label")
    members = labels.join(small, "label").union(small.select("label", F.col("label").alias("id")).select(*labels.columns))
    grouped = firsts.join(members, "id").select("label", "id", "vector", "copies").repartition("label").sortWithinPartitions("label")
    exact = grouped.mapInArrow(run, "id long, exact long")
    return counts.join(exact, "id", "full").select("id", F.coalesce("exact", "links").alias("links"))


def _count_links(firsts: DataFrame, sample: list[tuple[int, np.ndarray]], threshold: float) -> dict[int, int]:
    """The true number of links of each sampled vector, from all rows."""
    ids, queries = np.array([i for i, _ in sample]), np.stack([v for _, v in sample])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(ids), np.int64)
        for batch in batches:
            if batch.num_rows:
                near = (queries @ matrix(batch.column("vector")).T >= threshold) & (ids[:, None] != batch.column("id").to_numpy())
                sums += near @ batch.column("copies").to_numpy()
        yield pa.record_batch({"id": ids, "links": sums})

    rows = firsts.mapInArrow(run, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")).collect()
    return {row.id: row.links for row in rows}
