"""A filter of fixed size that tells which ids a table may hold."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 25
_BUCKET_BITS = 15


@dataclass(frozen=True)
class IdFilter:
    """One bit for each of 2^25 hash values (4 MB at any input size).

    It never rules out an id of the table.  It lets rows that a later join would drop
    skip the work and the shuffle before it; with very many ids it just lets more pass.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, id: str) -> IdFilter:
        value = F.col(id)
        folded = value.bitwiseXOR(F.shiftrightunsigned(value, _BITS)).bitwiseXOR(F.shiftrightunsigned(value, 2 * _BITS))
        places = table.select(folded.bitwiseAND((1 << _BITS) - 1).alias("place"))
        parts = places.groupBy(F.bitmap_bucket_number(F.col("place") + 1).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(F.col("place") + 1)).alias("bits")
        )
        found = np.zeros((1 << (_BITS - _BUCKET_BITS), 1 << (_BUCKET_BITS - 3)), np.uint8)
        for part in parts.collect():
            found[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
        return cls(found.ravel())

    def may_hold(self, ids: pa.Array) -> pa.Array:
        value = ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
        place = (value ^ (value >> np.uint64(_BITS)) ^ (value >> np.uint64(2 * _BITS))) & np.uint64((1 << _BITS) - 1)
        return pa.array((self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool))


def without(docs: DataFrame, dropped: DataFrame, id: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped``, a table with a column ``id``; null ids stay.

    Only rows that the filter lets through are shuffled to meet ``dropped``.
    """
    wanted = IdFilter.of(dropped, "id")

    @F.pandas_udf("boolean")
    def may_hold(ids: pd.Series) -> pd.Series:
        return wanted.may_hold(pa.array(ids, pa.int64(), from_pandas=True)).to_pandas()

    value = F.col(id).cast("long")
    unsure = docs.where(value.isNotNull() & may_hold(value))
    sure = docs.where(value.isNull() | ~may_hold(value))
    return sure.union(unsure.join(dropped.select(F.col("id").alias("_dropped")), F.expr(f"cast(`{id}` as bigint) = _dropped"), "left_anti"))
