"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomlens.session import new_output_dir


class Scratch:
    """Tables that one run writes to cut lineage, and may drop once nothing reads them.

    They lie under the session's ``spark.checkpoint.dir``, so a lost executor
    loses no data: its tasks run again from these files.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_output_dir(spark, name)
        self._paths: dict[int, str] = {}
        self._count = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` once and returns the written table."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def drop(self, *kept: DataFrame) -> None:
        """Deletes tables that this object wrote; their rows must not be needed again."""
        for df in kept:
            path = self._paths.pop(id(df), None)
            if path is not None:
                hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop, True)
