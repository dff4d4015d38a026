"""Session settings and the shared working folder.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``; a job never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "roomlens.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from the context or the configuration."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def work_dir(spark: SparkSession) -> str:
    """Base folder for tables the jobs write: ``roomlens.output.dir``, else under the checkpoint folder."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or roomlens.output.dir on the session"
        )
    return f"{base.rstrip('/')}/roomlens"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Sets the checkpoint folder only when the session has none; returns the one in use."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_dir(spark) or folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the shared work folder and reads it back.

    This cuts the lineage in one pass (a reliable ``checkpoint()`` computes its
    input twice unless it is cached) and stores the rows columnar.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, f"_intermediate/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
