"""Word count, word ranking and neighbourhood profile jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from roomlens.functions.text import PROSE_FIELDS
from roomlens.functions.values import parse_money
from roomlens.jobs.common import busiest_neighbourhoods, chosen_areas, current, tables
from roomlens.plans import profiles as P
from roomlens.plans import topics as topic_plans
from roomlens.plans import words as W
from roomlens.plans.text import listing_text_features, with_stop_pattern
from roomlens.session import materialize, new_output_dir
from roomlens.sources.feed import write_table

WORD_COLUMNS = ["id", "neighbourhood_cleansed", "summary", "description"]


def _texts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str | Column]:
    """Summaries and descriptions of current listings, and the stop-word pattern to clean them with."""
    return with_stop_pattern(
        current(spark, data_dir, WORD_COLUMNS), tables(spark, data_dir).stop_words, ["summary", "description"]
    )


def _combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.combined_word_counts(*_texts(spark, data_dir))


def _written(spark: SparkSession, df: DataFrame, output: str | None, name: str, partition_by=None) -> DataFrame:
    path = output or new_output_dir(spark, name)
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def area_word_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    counts = W.area_word_counts(*_texts(spark, data_dir))
    return _written(spark, counts, output, "area_word_counts")


def combined_word_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return _written(spark, _combined(spark, data_dir), output, "combined_word_counts")


def area_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.area_menu(*_texts(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, neighbourhood: str | None = None, k: int = 45) -> DataFrame:
    if neighbourhood is None:
        neighbourhood = busiest_neighbourhoods(spark, data_dir, 1)[0]
    return W.top_words(_combined(spark, data_dir), neighbourhood, k)


def top_words_per_area(spark: SparkSession, data_dir: str, k: int = 45) -> DataFrame:
    return W.top_words_per_area(_combined(spark, data_dir), k)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 45) -> DataFrame:
    return W.approx_top_words(_combined(spark, data_dir), k)


PROFILE_COLUMNS = ["id", "neighbourhood_cleansed", *PROSE_FIELDS, "price", "review_scores_rating", "reviews_per_month"]


def _chosen(spark: SparkSession, data_dir: str, neighbourhoods: Sequence[str] | None) -> DataFrame:
    if neighbourhoods is None:
        return chosen_areas(spark, data_dir)
    return spark.createDataFrame([(n,) for n in neighbourhoods], "neighbourhood string")


def _wide(
    spark: SparkSession, data_dir: str, neighbourhoods: Sequence[str] | None, features: Sequence[str] = P.PROFILE_FEATURES
) -> DataFrame:
    t = tables(spark, data_dir)
    return P.neighbourhood_text_profile(
        current(spark, data_dir, PROFILE_COLUMNS), t.lexicon, t.stop_words, _chosen(spark, data_dir, neighbourhoods), features
    )


def neighbourhood_text_profile(
    spark: SparkSession, data_dir: str, neighbourhoods: Sequence[str] | None = None, output: str | None = None
) -> DataFrame:
    """Writes and returns the wide profile (default areas: the nine busiest)."""
    return _written(spark, _wide(spark, data_dir, neighbourhoods), output, "neighbourhood_text_profile")


def profile_long(
    spark: SparkSession, data_dir: str, neighbourhoods: Sequence[str] | None = None, output: str | None = None
) -> DataFrame:
    return _written(spark, P.profile_long(_wide(spark, data_dir, neighbourhoods)), output, "profile_long")


def _by_field(
    spark: SparkSession, data_dir: str, neighbourhoods: Sequence[str] | None, features: Sequence[str] = P.PROFILE_FEATURES
) -> DataFrame:
    return P.profile_by_field(P.profile_long(_wide(spark, data_dir, neighbourhoods, features)))


def profile_by_field(
    spark: SparkSession, data_dir: str, neighbourhoods: Sequence[str] | None = None, output: str | None = None
) -> DataFrame:
    """Writes the long profile partitioned by field (one folder per field) and returns it."""
    written = _written(spark, _by_field(spark, data_dir, neighbourhoods), output, "profile_by_field", ["field"])
    return written.select("field", "neighbourhood", "metric", "label", "value", "score",
                          "price", "review_scores_rating", "reviews_per_month")


def _score_vs_reviews(spark, data_dir, field, neighbourhoods, metric):
    return P.score_vs_outcome(
        _by_field(spark, data_dir, neighbourhoods, [P.feature_name(field, metric)]), field, metric, "score", "reviews_per_month",
        "score_sum", "reviews_sum",
    )


def name_score_vs_reviews(spark: SparkSession, data_dir: str, neighbourhoods=None, metric: str = "length_of_") -> DataFrame:
    return _score_vs_reviews(spark, data_dir, "name", neighbourhoods, metric)


def summary_score_vs_reviews(spark: SparkSession, data_dir: str, neighbourhoods=None, metric: str = "length_of_") -> DataFrame:
    return _score_vs_reviews(spark, data_dir, "summary", neighbourhoods, metric)


def description_score_vs_reviews(
    spark: SparkSession, data_dir: str, neighbourhoods=None, metric: str = "length_of_"
) -> DataFrame:
    """Do neighbourhoods with longer descriptions get more reviews?"""
    return _score_vs_reviews(spark, data_dir, "description", neighbourhoods, metric)


def name_metric_vs_price(spark: SparkSession, data_dir: str, neighbourhoods=None, metric: str = "length_of_") -> DataFrame:
    return P.score_vs_outcome(
        _by_field(spark, data_dir, neighbourhoods, [P.feature_name("name", metric)]),
        "name", metric, "value", "price", "value_sum", "price_sum",
    )


def metric_bins(
    spark: SparkSession, data_dir: str, neighbourhoods=None, size: float = 0.166, origin: float = 0.0
) -> DataFrame:
    lengths = [P.feature_name(field, "length_of_") for field in ("name", "summary")]
    return P.metric_bins(_wide(spark, data_dir, neighbourhoods, lengths), size, origin)


def area_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return P.area_feature_means(current(spark, data_dir, PROFILE_COLUMNS), t.lexicon, t.stop_words)


def listing_topics(spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None) -> DataFrame:
    """What kinds of stay do listings describe?  Writes the topics' centres and heaviest words beside the result."""
    path = output or new_output_dir(spark, "listing_topics")
    texts = current(spark, data_dir, ["id", "neighbourhood_cleansed", "description"])
    topics, model = topic_plans.listing_topics(texts, tables(spark, data_dir).stop_words, k)
    write_table(model, f"{path}/centres")
    write_table(topic_plans.heaviest_words(spark.read.parquet(f"{path}/centres")), f"{path}/words")
    return _written(spark, topics, f"{path}/listings", "listing_topics")


def distinctive_area_words(spark: SparkSession, data_dir: str, k: int = 45) -> DataFrame:
    """Which words set a neighbourhood's listings apart from the rest of the city?"""
    return W.distinctive_area_words(*_texts(spark, data_dir), k)


def text_outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the way a listing is written go with its price, rating or reviews?"""
    t = tables(spark, data_dir)
    features = listing_text_features(current(spark, data_dir, PROFILE_COLUMNS), t.lexicon, t.stop_words, keep=P.OUTCOMES)
    return P.text_outcome_correlations(materialize(features.withColumn("price", parse_money("price")), "text_features"))
