"""Text feature jobs over current listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomlens.functions.text import PROSE_FIELDS
from roomlens.jobs.common import busiest_neighbourhoods, current, tables
from roomlens.plans import text as T
from roomlens.session import new_output_dir
from roomlens.sources.feed import read_listing_feed, with_row_index, write_csv, write_table
from roomlens.sources.reports import read_by_header
from roomlens.sources.tables import LISTINGS, table_path


def listing_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.listing_lengths(current(spark, data_dir, ["id", *PROSE_FIELDS]))


def overlong_names(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    return T.overlong_names(current(spark, data_dir, ["id", "name"]), limit)


def listing_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.listing_word_counts(current(spark, data_dir, ["id", *PROSE_FIELDS]))


def listing_sentence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.listing_sentence_counts(current(spark, data_dir, ["id", *PROSE_FIELDS]))


def listing_readability(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.listing_readability(current(spark, data_dir, ["id", *PROSE_FIELDS]))


def amenity_flags(spark: SparkSession, data_dir: str, amenity: str = "Air Conditioning") -> DataFrame:
    return T.amenity_flags(current(spark, data_dir, ["id", "amenities"]), amenity)


def area_flags(spark: SparkSession, data_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Focus flags; by default the nine most common raw neighbourhood names are the focus areas."""
    if names is None:
        names = busiest_neighbourhoods(spark, data_dir, 9, "neighbourhood")
    return T.area_flags(current(spark, data_dir, ["id", "neighbourhood"]), names)


def clean_listing_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes and returns the cleaned text table."""
    t = tables(spark, data_dir)
    cleaned = T.clean_listing_text(current(spark, data_dir, ["id", *PROSE_FIELDS]), t.stop_words)
    return _written(spark, cleaned, output, "clean_listing_text")


def listing_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return T.listing_sentiment(current(spark, data_dir, ["id", *PROSE_FIELDS]), t.lexicon, t.stop_words)


def listing_tfidf_weights(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    t = tables(spark, data_dir)
    weights = T.listing_tfidf_weights(current(spark, data_dir, ["id", *PROSE_FIELDS]), t.stop_words)
    return _written(spark, weights, output, "listing_tfidf_weights")


def listing_tfidf_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return T.listing_tfidf_sums(current(spark, data_dir, ["id", *PROSE_FIELDS]), t.stop_words)


def listing_text_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes and returns the 45-feature table keyed by id."""
    t = tables(spark, data_dir)
    features = T.listing_text_features(current(spark, data_dir, ["id", *PROSE_FIELDS]), t.lexicon, t.stop_words)
    return _written(spark, features, output, "listing_text_features")


def export_listing_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes the feature table as headed CSV with a contiguous zero-based row index in id order.

    The part files, read by name, hold the rows in that order.  Returns (row_index, id) read back from the written files.
    """
    t = tables(spark, data_dir)
    features = T.listing_text_features(current(spark, data_dir, ["id", *PROSE_FIELDS]), t.lexicon, t.stop_words)
    path = output or new_output_dir(spark, "export_listing_features")
    indexed = with_row_index(features, "id")
    write_csv(indexed.repartitionByRange("row_index").sortWithinPartitions("row_index"), path)
    back = spark.read.option("header", True).schema(
        "row_index bigint, id bigint"
    ).option("enforceSchema", True).csv(path)
    return back.select("row_index", "id")


def finish_saved_features(spark: SparkSession, saved: str, output: str | None = None) -> DataFrame:
    """Continues from a saved feature file: adds readability and writes the final feature table.

    ``saved`` is headed CSV with at least the features of ``listing_text_features`` that need
    no readability.  Its row index and any other columns are left out.
    """
    features = T.finished_features(read_by_header(spark, saved, T.SAVED_FEATURES))
    return _written(spark, features, output, "finish_saved_features")


def _written(spark: SparkSession, df: DataFrame, output: str | None, name: str) -> DataFrame:
    path = output or new_output_dir(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing_feed(spark, table_path(data_dir, LISTINGS))
