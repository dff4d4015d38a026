"""A table that holds the newest row of every key and takes in further batches.

Each merge writes a new version of the table beside the last one.  A version counts once
Spark has marked its folder as complete, so readers see the old version or the new one and
a merge that was stopped is simply done again.  Of two rows with one key the greater
``order`` value stays, whichever came first, so the table does not depend on how its rows
were split into batches, on their order or on repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomlens.operators.latest import latest_rows


class MergedTable:
    """The versions of one merged table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], order: str):
        self.spark, self.path, self.schema, self.key, self.order = spark, path.rstrip("/"), schema, list(key), order
        self._written: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.path}/rows/{version:09d}"

    def _hadoop(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()), found

    def _complete(self, folder: str) -> bool:
        files, path = self._hadoop(f"{folder}/_SUCCESS")
        return files.exists(path)

    def versions(self) -> list[int]:
        """The complete versions, ascending."""
        files, path = self._hadoop(f"{self.path}/rows")
        if not files.exists(path):
            return []
        numbers = sorted(int(s.getPath().getName()) for s in files.listStatus(path))
        return [n for n in numbers if self._complete(self._folder(n))]

    def read(self, version: int | None = None) -> DataFrame:
        """The newest version, or a given one; without any, an empty table."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def _keyed(self, rows: DataFrame) -> DataFrame:
        """Whole ``rows`` beside their order and their key as one value, in which nulls are equal."""
        return rows.select(F.struct(*self.key).alias("_key"), F.col(self.order).alias("_order"), F.struct(*self.schema.names).alias("row"))

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Takes in the rows of ``batch`` and returns the version that holds them.

        With a ``version``, such as the number of a stream's batch, a batch that was merged
        before is not merged again.  Each merge reads, shuffles and writes the table once.
        """
        done = self.versions()
        if version is None:
            version = max(done, default=-1) + 1
        if version in done:
            return version
        before = max((v for v in done if v < version), default=None)
        self._merged(batch, before).write.mode("overwrite").parquet(self._folder(version))
        self._written.append(version)
        self._drop_superseded()
        return version

    def _merged(self, batch: DataFrame, before: int | None) -> DataFrame:
        """One row for each key: ``_kept`` from version ``before``, or new with the row that it ``_replaced``, if any."""
        if before is None:
            return latest_rows(batch.select(*self.schema.names), self.key, self.order).withColumn("_kept", F.lit(False))
        newest, current = latest_rows(self._keyed(batch), "_key", "_order"), self._keyed(self.read(before))
        known, old, new = F.col("old._key").isNotNull(), F.col("old._order"), F.col("new._order")
        taken = F.col("new._key").isNotNull() & (~known | old.isNull() | F.coalesce(new > old, F.lit(False)))
        pairs = newest.alias("new").join(current.alias("old"), F.col("new._key") == F.col("old._key"), "full")
        return pairs.select(
            F.when(taken, F.col("new.row")).otherwise(F.col("old.row")).alias("row"),
            (~taken).alias("_kept"),
            F.when(taken & known, F.col("old.row")).alias("_replaced"),
        ).select("row.*", "_kept", "_replaced")

    def changes(self, version: int, columns: Sequence[str] | None = None) -> DataFrame:
        """What a version changed: replaced rows with ``sign`` -1, new ones with 1.

        With ``columns``, rows replaced by one with the same values there are left out, as is the one in their place.
        """
        schema = T.StructType([*self.schema.fields, T.StructField("_kept", T.BooleanType()), T.StructField("_replaced", self.schema)])
        rows = self.spark.read.schema(schema).parquet(self._folder(version)).where("NOT _kept")
        if columns is not None:
            same = (F.col(c).eqNullSafe(F.col(f"_replaced.{c}")) for c in columns)
            rows = rows.where(F.col("_replaced").isNull() | ~reduce(and_, same))
        new = F.struct(F.lit(1).alias("sign"), *self.schema.names)
        old = F.struct(F.lit(-1).alias("sign"), *(f"_replaced.{c}" for c in self.schema.names))
        return rows.select(F.inline(F.when(F.col("_replaced").isNull(), F.array(new)).otherwise(F.array(old, new))))

    def _drop_superseded(self) -> None:
        """Deletes versions that this object wrote, but for its last two."""
        while len(self._written) > 2:
            version = self._written.pop(0)
            files, path = self._hadoop(self._folder(version))
            files.delete(path, True)
