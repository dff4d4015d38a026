"""Nearest neighbours by inner product, with cross-polytope hash tables.

Fast Hadamard pseudo-rotations turn each unit vector; its bucket in a table is the signed
axis that lies nearest.  A query looks into the buckets of its nearest axes in every
table, and the vectors found there are ranked by their exact inner product.  Vectors of
different length get one more coordinate, which makes them unit vectors whose angle to
a query orders them by inner product.  Each band of similar lengths has tables of its own,
so that a few long vectors do not press all others together; bands with few of the table's
vectors, and queries that met too few, are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.llm.groups import whole_groups
from roomlens.llm.scratch import Scratch
from roomlens.llm.vectors import lengths, matrix, usable_vectors

_BLOCK = 4096

# The cell in which all queries meet all vectors that have no hash tables.
_FULL = -1


def rotations(size: int, tables: int) -> np.ndarray:
    """A rotation matrix for each table: three rounds of random signs and a Hadamard transform."""
    hadamard = reduce(lambda h, _: np.block([[h, h], [h, -h]]), range(size.bit_length() - 1), np.ones((1, 1))) / np.sqrt(size)
    draw = np.random.default_rng(5)
    return np.stack([np.linalg.multi_dot([draw.choice([-1.0, 1.0], size)[:, None] * hadamard for _ in range(3)]) for _ in range(tables)])


def _bands(length: np.ndarray) -> np.ndarray:
    """Numbers of bands in which lengths differ by a factor of 2 at most."""
    return np.clip(np.rint(np.log2(length)), -1100, 1100).astype(np.int32)


def _hash(tables: int, probes: int, longest: dict[int, float]):
    """Cells of each vector; ``longest`` has the greatest length in each band that has hash tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = None
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                vectors, asks = matrix(part.column("vector")), np.asarray(part.column("asks"))
                width, length = vectors.shape[1], lengths(vectors)
                bands = _bands(length)
                rows = [np.flatnonzero(asks | ~np.isin(bands, list(longest)))]
                cells = [np.full(len(rows[0]), _FULL)]
                if longest:
                    if turns is None:
                        turns = rotations(1 << width.bit_length(), tables)
                    scale = np.where(asks, length, [longest.get(band, np.inf) for band in bands.tolist()])
                    padded = np.zeros((len(vectors), turns.shape[1]))
                    padded[:, :width] = vectors / scale[:, None]
                    rest = 1 - (padded**2).sum(axis=1)
                    padded[:, width] = np.where(asks, 0, np.sqrt(np.maximum(rest, 0)))
                    for table, turn in enumerate(turns):
                        turned = padded @ turn
                        signed = np.hstack([turned, -turned])
                        nearest = np.argpartition(-signed, probes, axis=1)[:, :probes]
                        nearest[~asks] = signed[~asks].argmax(axis=1)[:, None]
                        for number, band in enumerate(longest):
                            keep = np.repeat((asks | (bands == band))[:, None], probes, axis=1)
                            keep[~asks, 1:] = False
                            rows.append(np.nonzero(keep)[0])
                            cells.append(nearest[keep] + (number * tables + table) * signed.shape[1])
                rows = pa.array(np.concatenate(rows))
                yield pa.record_batch([pa.array(np.concatenate(cells).astype(np.int32)), *(c.take(rows) for c in part.columns)], names=["cell", *part.schema.names])

    return run


def _rank(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "key"):
            for start, stop in zip(bounds, bounds[1:]):
                group = table.slice(start, stop - start)
                asks = group.column("asks").to_numpy()
                ids, vectors = group.column("id").to_numpy(), matrix(group.column("vector"))
                points, queries, others = ids[~asks], ids[asks], vectors[~asks]
                for at in range(0, len(queries) if len(points) else 0, 512):
                    asked, sought = queries[at : at + 512], vectors[asks][at : at + 512]
                    rough = sought @ others.T
                    rough[asked[:, None] == points] = -np.inf
                    rows = [_nearest(q, v, points, others, r, k) for q, v, r in zip(asked, sought, rough)]
                    query = np.repeat(asked, [len(ids) for ids, _ in rows])
                    found = [np.concatenate(column) for column in zip(*rows)]
                    yield pa.record_batch({"query_id": pa.array(query), "id": pa.array(found[0]), "score": pa.array(found[1])})

    return run


def _nearest(query, vector, points, vectors, rough, k):
    """The k best points: picked by matrix product, then measured one way for all, so that equal vectors tie."""
    count = min(k, int(np.isfinite(rough).sum()))
    if count == 0:
        return points[:0], rough[:0]
    least = np.partition(rough, len(rough) - count)[len(rough) - count]
    near = np.flatnonzero(rough >= least - 1e-9 * max(1.0, abs(least)))
    exact = (vectors[near] * vector).sum(axis=1)
    order = np.lexsort((points[near], -exact))[:k]
    return points[near][order], exact[order]


def _merge(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "query_id"):
            query, id, score = (table.column(c).to_numpy() for c in ("query_id", "id", "score"))
            order = np.lexsort((id, -score, query))
            query, id, score = query[order], id[order], score[order]
            fresh = np.ones(len(query), bool)
            fresh[1:] = (query[1:] != query[:-1]) | (id[1:] != id[:-1])
            query, id, score = query[fresh], id[fresh], score[fresh]
            first = np.searchsorted(query, query)
            rank = np.arange(len(query)) - first + 1
            best = rank <= k
            yield pa.record_batch({"query_id": query[best], "rank": rank[best].astype(np.int32), "id": id[best], "score": score[best]})

    return run


def _search(hashed: DataFrame, k: int) -> DataFrame:
    """The ``k`` best points that each query meets in its cells; large cells are cut into blocks, and all pairs of blocks compared."""
    cells = hashed.groupBy("cell").agg(F.count_if("asks").alias("queries"), F.count_if(~F.col("asks")).alias("points")).where("queries > 0")
    blocks = cells.select("cell", *(F.ceil(F.col(c) / _BLOCK).cast("int").alias(c) for c in ("queries", "points"))).where("points > 0")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("asks"), F.col("queries")).otherwise(F.col("points"))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("points")).otherwise(F.col("queries")) - 1))
    spread = hashed.join(F.broadcast(blocks), "cell").select("*", own.alias("own"), others.alias("other"))
    pair = F.when(F.col("asks"), F.struct("own", "other")).otherwise(F.struct(F.col("other").alias("own"), F.col("own").alias("other")))
    keyed = spread.select(F.xxhash64("cell", pair).alias("key"), "id", "vector", "asks")
    found = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_rank(k), "query_id long, id long, score double")
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(_merge(k), "query_id long, rank int, id long, score double")


def nearest_neighbours(
    table: DataFrame, asks: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding", tables: int = 16, probes: int = 16
) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``asks`` holds, by inner product.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the inner product in
    double precision; ties go to the smaller id.  Rows without an id, and vectors that are
    null, empty, zero or not finite, take no part.  Where there are fewer than ``k``
    other rows, all are returned.  All vectors have the same number of components.  Of rows
    that repeat an id, one counts.  ``tables`` and ``probes`` trade time for recall: with 16 each, over 95 % of the 20 nearest of random vectors are found, in 500 as in 50,000.
    """
    scratch = Scratch(table.sparkSession, "neighbours")
    vectors = usable_vectors(table, id, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    asking = table.where(asks).select(F.col(id).cast("long").alias("id")).distinct().withColumn("_asks", F.lit(True))
    vectors = scratch.keep(vectors.join(asking, "id", "left").select("id", "vector", F.coalesce("_asks", F.lit(False)).alias("asks")), "vectors")

    @F.pandas_udf("double")
    def length(column):
        return pd.Series(lengths(matrix(pa.array(column, pa.binary()))))

    @F.pandas_udf("int")
    def band(column):
        return pd.Series(_bands(column.to_numpy()))

    measured = vectors.select(length("vector").alias("length"))
    bands = measured.groupBy(band("length").alias("band")).agg(F.count("*").alias("rows"), F.max("length").alias("longest")).collect()
    rows = sum(row.rows for row in bands)
    longest = {row.band: row.longest for row in bands if row.rows > min(_BLOCK, rows // 16)}
    points, queries = vectors.withColumn("asks", F.lit(False)), vectors.where("asks")
    hashed = points.union(queries).mapInArrow(_hash(tables, probes, longest), "cell int, id long, vector binary, asks boolean")
    found = _search(scratch.keep(hashed, "hashed"), k)
    if longest:
        found = scratch.keep(found, "found")
        due = min(k, rows - 1)
        served = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= due)
        short = scratch.keep(queries.join(served, "id", "left_anti"), "short")
        if not short.isEmpty():
            again = _search(points.union(short).withColumn("cell", F.lit(_FULL)), k)
            found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(again)
    return found.withColumnRenamed("id", id)
