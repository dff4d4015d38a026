"""Saved report files: headed CSV that later jobs and other tools read without the listing feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomlens.sources.feed import write_csv

OUTCOMES = "price double, review_scores_rating double, reviews_per_month double"

# The text reports and their columns.  ``text_profile`` is saved in one folder per text field.
TEXT_REPORTS = {
    "text_profile": f"neighbourhood string, metric string, label string, value double, score double, {OUTCOMES}, field string",
    "area_word_counts": "word string, neighbourhood string, count bigint",
    "combined_word_counts": "word string, neighbourhood string, count bigint",
}


def _exact_reader(spark: SparkSession) -> DataFrameReader:
    """Reads what ``write_csv`` wrote: an empty field is null, a quoted empty one the empty string, and blanks stay."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def save_text_report(report: DataFrame, folder: str, name: str) -> None:
    """Writes one of ``TEXT_REPORTS`` into ``folder``, replacing an earlier one of that name."""
    columns = T.StructType.fromDDL(TEXT_REPORTS[name]).names
    write_csv(report.select(*columns), f"{folder}/{name}", ["field"] if "field" in columns else None)


def read_text_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of ``TEXT_REPORTS`` as it was saved in ``folder``."""
    return _exact_reader(spark).schema(TEXT_REPORTS[name]).csv(f"{folder}/{name}")


def read_by_header(spark: SparkSession, path: str, schema: T.StructType, optional: Sequence[str] = ()) -> DataFrame:
    """The columns of ``schema`` from headed CSV, found by name wherever they stand.

    Other columns of the file are left out.  A column in ``optional`` that the file lacks is
    null; any other missing one is an error.  Values that do not parse are null.
    """
    saved = _exact_reader(spark).csv(path)
    missing = [f.name for f in schema if f.name not in saved.columns and f.name not in optional]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return saved.select(*(
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in saved.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema
    ))
