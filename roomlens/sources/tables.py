"""The input tables of a data folder and how to open them.

A data folder holds one Parquet data set per table, named ``<table>.parquet``:
``listings`` (the scraped feed), ``area_vertices`` (outline vertices),
``area_recodes`` (name recodes applied before listings meet outlines),
``lexicon`` (sentiment lexicon), ``stop_words`` and ``calendar`` (booking calendars).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listings"
AREA_VERTICES = "area_vertices"
AREA_RECODES = "area_recodes"
LEXICON = "lexicon"
STOP_WORDS = "stop_words"
CALENDAR = "calendar"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazily opened input tables of one data folder."""

    spark: SparkSession
    data_dir: str

    @property
    def listings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, LISTINGS)

    @property
    def area_vertices(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, AREA_VERTICES)

    @property
    def area_recodes(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, AREA_RECODES)

    @property
    def lexicon(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, LEXICON)

    @property
    def stop_words(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, STOP_WORDS)

    @property
    def calendar(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, CALENDAR)
