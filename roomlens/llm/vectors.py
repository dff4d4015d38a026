"""Usable vectors of a table, as bytes that numpy reads without copies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR_SQL = "id long, vector binary"


def usable_vectors(table: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (float64 bytes) of rows with an id whose vector is not null, empty or zero and holds finite numbers only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for key, value in zip(batch.column("id").to_pylist(), batch.column("vector")):
                numbers = value.values
                if key is None or numbers is None or numbers.null_count or not len(numbers):
                    continue
                numbers = numbers.to_numpy().astype(np.float64)
                if np.isfinite(numbers).all() and numbers.any():
                    ids.append(key)
                    rows.append(numbers.tobytes())
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "vector": pa.array(rows, pa.binary())})

    return table.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).mapInArrow(run, VECTOR_SQL)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of a column, one a row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, without overflow or underflow of the squares."""
    top = np.abs(vectors).max(axis=1, keepdims=True)
    return np.sqrt(((vectors / top) ** 2).sum(axis=1)) * top[:, 0]
