"""Per-listing text features of the seven prose fields.

Lengths, word and sentence counts, readability and sentiment are projections of
one listing row, so they never shuffle.  Only TF-IDF needs corpus statistics;
its per-listing sums are computed in long form over all fields at once and
joined back by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomlens.functions.text import (
    LENGTH_CAPS,
    LENGTH_NAMES,
    PIECE_PATTERN,
    PROSE_FIELDS,
    READABILITY_FIELDS,
    SENTENCE_FIELDS,
    any_word_pattern,
    capped,
    char_length,
    clean_text,
    phrases,
    readability,
    sentence_count,
    stop_word_pattern,
    text_pieces,
    whitespace_tokens,
    without_markup,
    word_count,
)
from roomlens.operators.bounded import collect_small, row_count_at_most
from roomlens.operators.joins import salted_join
from roomlens.operators.sentiment import sentiment_scores
from roomlens.operators.tfidf import DEFAULT_HOT_TERMS, term_weights, weight_sums
from roomlens.session import materialize

MAX_STOP_WORDS = 100_000


def stop_pattern(stop_words: DataFrame) -> str:
    """The stop-word deletion pattern built from a size-checked stop-word table."""
    rows = collect_small(stop_words.select("word"), MAX_STOP_WORDS, "stop word list")
    return stop_word_pattern(r["word"] for r in rows)


def with_stop_pattern(
    df: DataFrame, stop_words: DataFrame, fields: Sequence[str], key: Sequence[str] = ("id",)
) -> tuple[DataFrame, str | Column]:
    """``df`` and the stop-word pattern to clean its ``fields`` with.

    A short list becomes one pattern for all rows.  A longer one meets the words and phrases
    of each row in a join, and ``df`` gains a column with the pattern of the row's own stop
    words.  ``key`` identifies a row.
    """
    if row_count_at_most(stop_words, MAX_STOP_WORDS) is not None:
        return df, stop_pattern(stop_words)
    listed = stop_words.select("word").where("word != ''").distinct()
    longest = listed.agg(F.max(F.regexp_count("word", F.lit(PIECE_PATTERN)))).first()[0] or 1
    texts = df.select(*key, F.explode(F.array(*(text_pieces(without_markup(f)) for f in fields))).alias("pieces"))
    found = texts.select(*key, F.explode(phrases("pieces", longest)).alias("word"))
    # a common word occurs in most rows: it is spread over many tasks
    found = salted_join(found, listed, ["word"], "left_semi")
    patterns = found.groupBy(*key).agg(any_word_pattern(F.collect_set("word")).alias("_stop_pattern"))
    return df.join(patterns, list(key), "left"), F.col("_stop_pattern")


def clean_listing_text(current: DataFrame, stop_words: DataFrame, fields: Sequence[str] = PROSE_FIELDS) -> DataFrame:
    """id and the cleaned prose fields; null stays null and empty stays empty."""
    current, pattern = with_stop_pattern(current, stop_words, fields)
    return current.select("id", *[clean_text(f, pattern).alias(f) for f in fields])


def length_columns(fields: Sequence[str] = PROSE_FIELDS) -> list[Column]:
    return [capped(char_length(f), LENGTH_CAPS.get(f)).alias(LENGTH_NAMES[f]) for f in fields]


def word_columns(fields: Sequence[str] = PROSE_FIELDS) -> list[Column]:
    return [word_count(f).alias(f"nb_words_{f}") for f in fields]


def sentence_columns(fields: Sequence[str] = SENTENCE_FIELDS) -> list[Column]:
    return [sentence_count(f).alias(f"{f}_nb_sent") for f in fields]


def readability_columns(fields: Sequence[str] = READABILITY_FIELDS) -> list[Column]:
    out = []
    for f in fields:
        chars = capped(char_length(f), LENGTH_CAPS.get(f))
        sentences = F.lit(1) if f == "name" else sentence_count(f)
        out.append(readability(chars, word_count(f), sentences).alias(f"{f}_ARI"))
    return out


def listing_lengths(current: DataFrame) -> DataFrame:
    return current.select("id", *length_columns())


def listing_word_counts(current: DataFrame) -> DataFrame:
    return current.select("id", *word_columns())


def listing_sentence_counts(current: DataFrame) -> DataFrame:
    return current.select("id", *sentence_columns())


def listing_readability(current: DataFrame) -> DataFrame:
    return current.select("id", *readability_columns())


def overlong_names(current: DataFrame, limit: int = 50) -> DataFrame:
    """Listings whose raw name has more than ``limit`` characters (nothing is changed)."""
    return current.select("id", "name", char_length("name").alias("name_length")).filter(
        F.col("name_length") > F.lit(limit)
    )


def amenity_flags(current: DataFrame, amenity: str = "Air Conditioning") -> DataFrame:
    """1 when the raw amenities text contains ``amenity`` (case-sensitive), else 0."""
    has = F.coalesce(F.col("amenities").contains(amenity), F.lit(False))
    return current.select("id", F.when(has, 1).otherwise(0).cast("int").alias("has_amenity"))


def area_flags(current: DataFrame, names: Sequence[str]) -> DataFrame:
    """1 when the raw host-entered neighbourhood equals one of ``names`` exactly, else 0."""
    hit = F.coalesce(F.col("neighbourhood").isin(list(names)), F.lit(False))
    return current.select("id", "neighbourhood", F.when(hit, 1).otherwise(0).cast("int").alias("in_focus"))


SENTIMENT_COLUMNS = [f"{f}_polarity" for f in PROSE_FIELDS] + [f"{f}_subjectivity" for f in PROSE_FIELDS]


def _cleaned(f: str, pattern: str | Column | None) -> Column:
    """The cleaned field: cleaned here, or (``pattern`` None) already cleaned in column ``_clean_<f>``."""
    return F.col(f"_clean_{f}") if pattern is None else clean_text(f, pattern)


def token_documents(df: DataFrame, pattern: str | Column | None, fields: Sequence[str] = PROSE_FIELDS) -> DataFrame:
    """Long (id, field, tokens) table of cleaned, whitespace-split fields."""
    docs = F.array(
        *[F.struct(F.lit(f).alias("field"), whitespace_tokens(_cleaned(f, pattern)).alias("tokens")) for f in fields]
    )
    return df.select("id", F.inline(docs)).filter(F.col("tokens").isNotNull())


def sentiment_table(
    df: DataFrame, pattern: str | Column | None, lexicon: DataFrame, fields: Sequence[str] = PROSE_FIELDS
) -> DataFrame:
    """id and polarity/subjectivity per field for listings with matches (others absent).

    ``pattern`` None means ``df`` already holds the cleaned fields as ``_clean_<field>``.
    """
    return sentiment_scores(token_documents(df, pattern, fields), lexicon, list(fields))


def with_sentiment_defaults(df: DataFrame, fields: Sequence[str] = PROSE_FIELDS) -> DataFrame:
    names = [f"{f}_polarity" for f in fields] + [f"{f}_subjectivity" for f in fields]
    return df.withColumns({n: F.coalesce(F.col(n), F.lit(0.0)) for n in names})


def listing_sentiment(current: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Polarity and subjectivity of the seven cleaned fields, 0 without lexicon matches."""
    scores = sentiment_table(*with_stop_pattern(current, stop_words, PROSE_FIELDS), lexicon)
    joined = current.select("id").join(scores, "id", "left")
    return with_sentiment_defaults(joined).select("id", *SENTIMENT_COLUMNS)


def cleaned_documents(current: DataFrame, pattern: str | Column | None, fields: Sequence[str] = PROSE_FIELDS) -> DataFrame:
    """Long (id, field, text) table of cleaned fields, one row per listing and field."""
    docs = F.array(*[F.struct(F.lit(f).alias("field"), _cleaned(f, pattern).alias("text")) for f in fields])
    return current.select("id", F.inline(docs))


def cleaned_text_checkpoint(current: DataFrame, stop_words: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Current listings with raw and cleaned (``_clean_<field>``) text, written once.

    Several branches (row counts, sentiment, term and document frequencies) read
    the same deduplicated, cleaned text; writing it to the shared work folder means
    the feed is scanned, deduplicated and cleaned once instead of once per branch.
    """
    current, pattern = with_stop_pattern(current, stop_words, fields)
    prepared = current.select("id", *fields, *keep, *[clean_text(f, pattern).alias(f"_clean_{f}") for f in fields])
    return materialize(prepared, "cleaned_text")


def listing_tfidf_weights(
    current: DataFrame, stop_words: DataFrame, fields: Sequence[str] = PROSE_FIELDS, hot_terms: int = DEFAULT_HOT_TERMS
) -> DataFrame:
    prepared = cleaned_text_checkpoint(current, stop_words, fields)
    return term_weights(cleaned_documents(prepared, None, fields), hot_terms)


def tfidf_sum_table(
    current: DataFrame, pattern: str | Column | None, fields: Sequence[str] = PROSE_FIELDS, hot_terms: int = DEFAULT_HOT_TERMS
) -> DataFrame:
    """id and ``<field>_tf_idf_sum`` for listings with at least one term (others are absent).

    ``pattern`` None means ``current`` already holds the cleaned fields as ``_clean_<field>``.
    """
    docs = cleaned_documents(current, pattern, fields)
    return weight_sums(docs, list(fields), hot_terms)


def listing_tfidf_sums(
    current: DataFrame, stop_words: DataFrame, fields: Sequence[str] = PROSE_FIELDS, hot_terms: int = DEFAULT_HOT_TERMS
) -> DataFrame:
    prepared = cleaned_text_checkpoint(current, stop_words, fields)
    sums = tfidf_sum_table(prepared, None, fields, hot_terms)
    names = [f"{f}_tf_idf_sum" for f in fields]
    return (
        prepared.select("id")
        .join(sums, "id", "left")
        .select("id", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])
    )


FEATURE_COLUMNS = (
    [LENGTH_NAMES[f] for f in PROSE_FIELDS]
    + [f"nb_words_{f}" for f in PROSE_FIELDS]
    + [f"{f}_polarity" for f in PROSE_FIELDS]
    + [f"{f}_subjectivity" for f in PROSE_FIELDS]
    + [f"{f}_nb_sent" for f in SENTENCE_FIELDS]
    + [f"{f}_tf_idf_sum" for f in PROSE_FIELDS]
    + [f"{f}_ARI" for f in READABILITY_FIELDS]
)


def listing_text_features(
    current: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    keep: Sequence[str] = (),
    hot_terms: int = DEFAULT_HOT_TERMS,
) -> DataFrame:
    """The 45-feature table, one row per current listing (``keep`` adds listing columns).

    Counts come from one projection of each listing, and readability from the counts;
    sentiment and TF-IDF sums are aggregates by id joined back by id, where every side
    is already hash-partitioned by id.
    """
    base = cleaned_text_checkpoint(current, stop_words, PROSE_FIELDS, keep)
    row_features = base.select(
        "id",
        *keep,
        *length_columns(),
        *word_columns(),
        *sentence_columns(),
    )
    scores = sentiment_table(base, None, lexicon)
    sums = tfidf_sum_table(base, None, PROSE_FIELDS, hot_terms)
    tfidf_names = [f"{f}_tf_idf_sum" for f in PROSE_FIELDS]
    joined = with_sentiment_defaults(row_features.join(scores, "id", "left").join(sums, "id", "left")).withColumns(
        {n: F.coalesce(F.col(n), F.lit(0.0)) for n in tfidf_names}
    )
    return with_readability(joined).select("id", *FEATURE_COLUMNS, *keep)


SAVED_FEATURES = T.StructType([
    T.StructField(c, T.DoubleType() if c.endswith(("_polarity", "_subjectivity", "_sum")) else T.LongType())
    for c in ["id", *FEATURE_COLUMNS]
    if not c.endswith("_ARI")
])


def with_readability(counted: DataFrame) -> DataFrame:
    """Adds readability from columns of lengths, word counts and sentence counts."""
    sentences = {f: F.lit(1) if f == "name" else F.col(f"{f}_nb_sent") for f in READABILITY_FIELDS}
    return counted.withColumns(
        {f"{f}_ARI": readability(F.col(LENGTH_NAMES[f]), F.col(f"nb_words_{f}"), sentences[f]) for f in READABILITY_FIELDS}
    )


def finished_features(saved: DataFrame) -> DataFrame:
    """Adds readability to saved features."""
    return with_readability(saved).select("id", *FEATURE_COLUMNS)
