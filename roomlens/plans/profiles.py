"""Neighbourhood text profiles: feature means, min-max scaling and reshaping.

Only the chosen neighbourhoods' listings are scored for the row-level features;
TF-IDF document frequencies are still fitted on every current listing, because
they describe the whole corpus.  The profile itself has one row per chosen
area, so scaling and reshaping work on a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.functions.text import LENGTH_NAMES
from roomlens.functions.values import parse_money
from roomlens.operators.aggregates import exact_mean, minmax_scale
from roomlens.plans import text as T

PROFILE_FIELDS = ("name", "summary", "description")

PROFILE_FEATURES = [
    "length_of_listing_name",
    "length_of_summary",
    "length_of_description",
    "name_tf_idf_sum",
    "summary_tf_idf_sum",
    "description_tf_idf_sum",
    "name_ARI",
    "summary_ARI",
    "description_ARI",
    "name_polarity",
    "summary_polarity",
    "description_polarity",
    "name_subjectivity",
    "summary_subjectivity",
    "description_subjectivity",
]

OUTCOMES = ["price", "review_scores_rating", "reviews_per_month"]

# Metric family keys, their display labels, and the field each feature belongs to.
METRIC_LABELS = {
    "length_of_": "Length",
    "_tf_idf_sum": "Word Importance",
    "_ARI": "Readability",
    "_polarity": "Sentiment",
    "_subjectivity": "Subjectivity",
}


def feature_name(field: str, metric: str) -> str:
    """The profile feature of a field and a metric family."""
    return LENGTH_NAMES[field] if metric == "length_of_" else f"{field}{metric}"


def profile_features(
    current: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    chosen: DataFrame | None = None,
    features: Sequence[str] = PROFILE_FEATURES,
) -> DataFrame:
    """Profile features and three outcomes for current listings of the chosen areas.

    Only what ``features`` need is computed: lengths and readability clean no text.

    ``chosen`` is a one-column table ``neighbourhood`` of neighbourhood_cleansed names
    (None: every area).
    """
    scored = [f for f in PROFILE_FIELDS if {f"{f}_polarity", f"{f}_subjectivity"} & set(features)]
    weighted = [f for f in PROFILE_FIELDS if f"{f}_tf_idf_sum" in features]
    prepared = current
    if scored or weighted:
        # every current listing is needed for document frequencies; clean them once
        prepared = T.cleaned_text_checkpoint(
            current, stop_words, PROFILE_FIELDS, ["neighbourhood_cleansed", *OUTCOMES]
        )
    mine = prepared
    if chosen is not None:
        names = chosen.select(F.col("neighbourhood").alias("neighbourhood_cleansed")).distinct()
        mine = prepared.join(F.broadcast(names), "neighbourhood_cleansed", "left_semi")
    row = mine.select(
        "id",
        "neighbourhood_cleansed",
        parse_money("price").alias("price"),
        "review_scores_rating",
        "reviews_per_month",
        *T.length_columns(PROFILE_FIELDS),
        *T.readability_columns(PROFILE_FIELDS),
    )
    if scored:
        scores = T.sentiment_table(mine, None, lexicon, scored)
        row = T.with_sentiment_defaults(row.join(scores, "id", "left"), scored)
    if weighted:
        sums = T.tfidf_sum_table(prepared, None, weighted)
        if chosen is not None:
            sums = sums.join(mine.select("id"), "id", "left_semi")
        row = row.join(sums, "id", "left").withColumns(
            {f"{f}_tf_idf_sum": F.coalesce(F.col(f"{f}_tf_idf_sum"), F.lit(0.0)) for f in weighted}
        )
    return row.select("id", "neighbourhood_cleansed", *features, *OUTCOMES)


def area_means(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per-neighbourhood means (nulls skipped) and listing counts."""
    return features.groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings"), *[exact_mean(c).alias(c) for c in columns]
    )


def neighbourhood_text_profile(
    current: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    chosen: DataFrame,
    features: Sequence[str] = PROFILE_FEATURES,
) -> DataFrame:
    """Wide profile: per chosen area the means of the features and 3 outcomes, min-max scaled."""
    columns = [*features, *OUTCOMES]
    means = area_means(profile_features(current, lexicon, stop_words, chosen, features), columns)
    return minmax_scale(means.select("neighbourhood", *columns), columns)


def profile_long(wide: DataFrame) -> DataFrame:
    """One row per (neighbourhood, metric) of the features in ``wide``; outcomes repeat on every row."""
    features = [c for c in PROFILE_FEATURES if c in wide.columns]
    long = wide.unpivot(["neighbourhood", *OUTCOMES], features, "metric", "value")
    return long.select(
        "neighbourhood", "metric", F.round(F.col("value"), 9).alias("value"), *OUTCOMES
    )


def _field_and_family(metric):
    field = F.when(metric == F.lit("length_of_listing_name"), F.lit("name"))
    family = F.when(metric.startswith("length_of_"), F.lit("length_of_"))
    for f in PROFILE_FIELDS:
        field = field.when(metric == F.lit(f"length_of_{f}"), F.lit(f))
    for key in ("_tf_idf_sum", "_ARI", "_polarity", "_subjectivity"):
        family = family.when(metric.endswith(key), F.lit(key))
        for f in PROFILE_FIELDS:
            field = field.when(metric == F.lit(f"{f}{key}"), F.lit(f))
    return field, family


def profile_by_field(long: DataFrame) -> DataFrame:
    """Splits metrics into (field, family key), labels them and adds score = value * 100."""
    field, family = _field_and_family(F.col("metric"))
    label = F.lit(None).cast("string")
    for key, text in METRIC_LABELS.items():
        label = F.when(family == F.lit(key), F.lit(text)).otherwise(label)
    return long.select(
        field.alias("field"),
        "neighbourhood",
        family.alias("metric"),
        label.alias("label"),
        "value",
        (F.col("value") * F.lit(100)).alias("score"),
        *OUTCOMES,
    )


def score_vs_outcome(by_field: DataFrame, field: str, metric: str, value_col: str, outcome: str,
                     value_name: str, outcome_name: str) -> DataFrame:
    """Per neighbourhood: the summed value and the summed outcome of one field's metric."""
    rows = by_field.filter((F.col("field") == F.lit(field)) & (F.col("metric") == F.lit(metric)))
    return rows.groupBy("neighbourhood").agg(
        F.sum(value_col).alias(value_name), F.sum(outcome).alias(outcome_name)
    )


def metric_bins(wide: DataFrame, size: float = 0.166, origin: float = 0.0) -> DataFrame:
    """Fixed-width bins of the scaled name and summary lengths (double arithmetic)."""

    def binned(c):
        return F.floor((F.col(c).cast("double") - F.lit(float(origin))) / F.lit(float(size))).cast("bigint")

    return wide.select(
        "neighbourhood",
        binned("length_of_listing_name").alias("name_length_bin"),
        binned("length_of_summary").alias("summary_length_bin"),
    )


def area_feature_means(current: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Unscaled means of the 15 profile features and outcomes, with listing counts, for every area."""
    return area_means(profile_features(current, lexicon, stop_words), PROFILE_FEATURES + OUTCOMES)


def text_outcome_correlations(features: DataFrame) -> DataFrame:
    """(feature, outcome, n, correlation) of every text feature with price, rating and reviews.

    ``features`` is the listing feature table with the three outcomes.  Each pair is summed
    over the listings that have both values, in one aggregate that combines in every task.
    """
    names = features.sparkSession.createDataFrame(
        [(f, o) for f in T.FEATURE_COLUMNS for o in OUTCOMES], "feature string, outcome string"
    )
    outcomes = F.array(*(F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("y")) for o in OUTCOMES))
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in T.FEATURE_COLUMNS))
    pairs = features.select(F.inline(outcomes), values.alias("values")).where("y IS NOT NULL")
    pairs = pairs.select("outcome", "y", F.inline("values")).where("x IS NOT NULL")
    found = pairs.groupBy("feature", "outcome").agg(
        F.count("*").alias("n"),
        F.round(F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")), 6).alias("correlation"),
    )
    return names.join(found, ["feature", "outcome"], "left").select(
        "feature", "outcome", F.coalesce("n", F.lit(0)).alias("n"), "correlation"
    )
