"""Whitening of vectors by the leading components of their covariance.

Spark sums the covariance over all rows.  Its leading eigenvectors come from contour
integration: solves of the covariance, shifted by complex points around an interval,
project random vectors onto the eigenvectors within; a small eigenproblem in that space
separates them.  Counts of eigenvalues above the interval's ends, taken from the signs of
pivots, show that none is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.scratch import Scratch

_BATCH = 4096
_NODES = 16
_ZERO = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of the shifted matrix."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), abs(shift), np.finfo(float).tiny)
    positive = 0
    for k in range(len(rest)):
        at = k + np.abs(np.diagonal(rest)[k:]).argmax()
        rest[[k, at]] = rest[[at, k]]
        rest[:, [k, at]] = rest[:, [at, k]]
        pivot = rest[k, k] if abs(rest[k, k]) > tiny else -tiny
        positive += pivot > 0
        rest[k + 1 :, k + 1 :] -= np.outer(rest[k + 1 :, k], rest[k, k + 1 :] / pivot)
    return positive


def eigenpairs_within(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors (columns) of a symmetric matrix between two shifts that are no eigenvalues."""
    size = len(matrix)
    due = count_above(matrix, low) - count_above(matrix, high)
    if due == 0:
        return np.empty(0), np.empty((size, 0))
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(_NODES)
    angles = np.pi / 2 * (nodes + 1)  # the upper half circle; the lower one adds the complex conjugates
    basis = np.random.default_rng(5).standard_normal((size, min(size, due + max(4, due // 2))))
    scale = np.abs(matrix).max()
    best = np.inf
    for _ in range(40):
        projected = np.zeros_like(basis)
        for angle, weight in zip(angles, weights):
            turn = radius * np.exp(1j * angle)
            solved = np.linalg.solve((middle + turn) * np.eye(size) - matrix, basis.astype(complex))
            projected += weight / 2 * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turns
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0) / scale
        if len(inside) == due and (error < 1e-15 or error > best / 2):
            return values[inside], basis[:, inside]
        best = error if len(inside) == due else np.inf
    raise ArithmeticError(f"{due} eigenvalues lie between {low} and {high}, but {len(inside)} were found")


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors; fewer if the others are zero."""
    top = float(np.trace(matrix)) * (1 + 1e-9)
    if not top > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    low = _ZERO * top
    if count_above(matrix, low) > count:
        under, high = low, top  # halve towards a shift that leaves just the wanted eigenvalues above, or equal ones too
        while high - under > _ZERO * top:
            middle = (under + high) / 2
            above = count_above(matrix, middle)
            if above == count:
                under = middle
                break
            under, high = (middle, high) if above > count else (under, middle)
        low = max(low, _gap_below(matrix, under))
    values, vectors = [], []
    upper = top
    while upper > low:  # intervals of one order of magnitude each keep the solves well separated
        lower = max(low, _gap_below(matrix, upper / 8))
        found = eigenpairs_within(matrix, lower, upper)
        values.append(found[0])
        vectors.append(found[1])
        upper = lower
    basis, turns = np.linalg.qr(np.concatenate(vectors, axis=1)[:, :count])
    return np.concatenate(values)[:count], basis * np.sign(np.diagonal(turns))


def _gap_below(matrix: np.ndarray, shift: float) -> float:
    """The given shift, or the next one below it that has no eigenvalue close by."""
    for step in range(1, 60):
        if count_above(matrix, shift * (1 - 1e-3)) == count_above(matrix, shift * (1 + 1e-3)):
            return shift
        shift *= 1 - 4e-3
    return shift


def _whole_numbers(rows: pa.Array, scale: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and these as whole numbers ``floor(scale * x) + offset``, one a row."""
    filled = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = rows.value_lengths().fill_null(0).to_numpy()
    good = np.isfinite(filled)
    owner = np.repeat(np.arange(len(rows)), sizes)
    usable = (np.bincount(owner, ~good, len(rows)) == 0) & (sizes > 0)
    size = int(sizes[usable].max(initial=0))
    return usable, (np.floor(filled[usable[owner]] * scale) + offset).astype(np.int64).reshape(-1, max(size, 1))


def whiten(
    table: DataFrame, count: int = 8, scale: int = 1024, offset: int = 100_000, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Projects vectors on the leading components of their covariance, each scaled to variance 1.

    Entries x first become whole numbers ``floor(scale * x) + offset``, so sums over the table
    are exact.  Returns for each usable row and component: the id column, ``component`` (from
    1, by falling variance), ``n`` (usable rows), ``deviation`` (decimal: the sum over dimensions
    of ``(n * x - sum)`` squared), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of all results is from the identity).

    Null and empty vectors and those with null, infinite or NaN entries are left out, and so
    are vectors of another length than most (of equally common lengths, than the longest).
    Rows that repeat an id or have none count as often as they come.  Components without
    variance have no rows; a table with fewer than two different vectors gives none at all.
    """
    spark = table.sparkSession
    scratch = Scratch(spark, "whitening")
    rows = table.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usual = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    usual = usual.orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 1
    rows = rows.where(F.size("vector") == size)

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                usable, found = _whole_numbers(part.column("vector"), scale, offset)
                if usable.any():
                    yield part.column("id").filter(pa.array(usable)), found

    def entries(values: np.ndarray, n: int) -> pa.RecordBatch:
        return pa.record_batch({"entry": pa.array(range(-1, len(values)), pa.int32()), "value": pa.array(np.insert(values, 0, n))})

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(size, np.int64), 0
        for _, found in numbers(batches):
            total += found.sum(axis=0)
            n += len(found)
        yield entries(total, n)

    def added(parts: DataFrame, type: str) -> tuple[int, list]:
        """The rows and the sums of all tasks; as many values as the vectors have entries, or their square."""
        found = dict(parts.groupBy("entry").agg(F.sum(F.col("value").cast(type))).collect())
        return int(found.pop(-1, 0) or 0), [found[k] for k in sorted(found)]

    n, total = added(rows.mapInArrow(sums, "entry int, value long"), "decimal(38,0)")
    schema = table.select(F.col(id)).schema[0].dataType.simpleString()
    columns = "component int, n long, deviation decimal(38,0), whitened double, explained double"
    if n == 0:
        return spark.createDataFrame([], f"`{id}` {schema}, {columns}, identity_error double")
    total = [int(t) for t in total]
    centre = np.array([t // n for t in total])  # whole numbers near the means: what is left is small and exact
    rest = [t - int(c) * n for t, c in zip(total, centre)]
    mean = np.array([r / n for r in rest])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((size, size)), 0
        for _, found in numbers(batches):
            centred = (found - centre) - mean
            total += centred.T @ centred
            n += len(found)
        yield entries(total[np.triu_indices(size)], n)

    upper = np.array(added(rows.mapInArrow(products, "entry int, value double"), "double")[1])
    covariance = np.zeros((size, size))
    covariance[np.triu_indices(size)] = upper / n
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    values, vectors = leading_eigenpairs(covariance, count)
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)
    found_count = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = sum(r * r for r in rest)
        for ids, found in numbers(batches):
            near = found - centre
            whitened = (near - mean) @ vectors / np.sqrt(values)
            # sum of (n x - total)^2, multiplied out so that each row needs three large numbers only
            own, cross = (near * near).sum(axis=1).tolist(), (near.astype(object) @ np.array(rest, object)).tolist()
            deviation = [Decimal(n * n * a - 2 * n * b + squares) for a, b in zip(own, cross)]
            yield pa.record_batch({
                "id": ids, "deviation": pa.array(deviation, pa.decimal128(38, 0)),
                "whitened": pa.array(list(whitened), pa.list_(pa.float64())),
            })

    projected = scratch.keep(
        rows.mapInArrow(project, f"id {schema}, deviation decimal(38,0), whitened array<double>"), "projected"
    )

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = np.zeros((found_count, found_count)), np.zeros(found_count)
        for batch in batches:
            part = batch.column("whitened").flatten().to_numpy().reshape(-1, max(found_count, 1))[:, :found_count]
            total += part.T @ part
            sums += part.sum(axis=0)
        yield entries(np.concatenate([sums, total.ravel()]), 0)

    spreads = np.array(added(projected.select("whitened").mapInArrow(spread, "entry int, value double"), "double")[1]) / n
    means, second = spreads[:found_count], spreads[found_count:].reshape(found_count, found_count)
    error = float(np.abs(second - np.outer(means, means) - np.eye(found_count)).max(initial=0))
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return projected.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
