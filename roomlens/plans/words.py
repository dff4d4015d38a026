"""Word counts of cleaned listing text per neighbourhood, and word rankings.

Counting explodes the cleaned words of each listing and aggregates per
(word, neighbourhood).  Counts combine map-side, so a hot neighbourhood or a
very common word is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.text import clean_text, whitespace_tokens
from roomlens.operators.joins import join_dimension


def word_counts(
    current: DataFrame, pattern: str | Column, fields: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """(word, neighbourhood, count) over the cleaned ``fields`` of current listings.

    With a ``weight``, each word of a row counts that much, such as -1 for a row to take back.
    """
    words = F.flatten(
        F.array(*[F.coalesce(whitespace_tokens(clean_text(f, pattern)), F.array().cast("array<string>")) for f in fields])
    )
    weight = F.lit(1) if weight is None else weight
    exploded = current.select(
        F.col("neighbourhood_cleansed").alias("neighbourhood"), weight.alias("weight"), F.explode(words).alias("word")
    )
    return exploded.groupBy("word", "neighbourhood").agg(F.sum("weight").alias("count"))


def area_word_counts(current: DataFrame, pattern: str | Column) -> DataFrame:
    """Word counts of cleaned summaries per neighbourhood."""
    return word_counts(current, pattern, ["summary"])


def combined_word_counts(current: DataFrame, pattern: str | Column) -> DataFrame:
    """Word counts of cleaned summaries and descriptions together per neighbourhood."""
    return word_counts(current, pattern, ["summary", "description"])


def areas_with_words(current: DataFrame, pattern: str | Column, fields: Sequence[str]) -> DataFrame:
    """Distinct neighbourhoods with at least one cleaned word in ``fields`` (no word explode)."""
    has = F.lit(False)
    for f in fields:
        has = has | F.coalesce(F.size(whitespace_tokens(clean_text(f, pattern))) > 0, F.lit(False))
    return current.filter(has).select(F.col("neighbourhood_cleansed").alias("neighbourhood")).distinct()


def area_menu(current: DataFrame, pattern: str | Column) -> DataFrame:
    """Distinct neighbourhoods with summary words, numbered in binary name order."""
    return numbered_areas(areas_with_words(current, pattern, ["summary"]))


def numbered_areas(names: DataFrame) -> DataFrame:
    """The menu of distinct ``neighbourhood`` names: a window over one row per area."""
    w = Window.orderBy(F.col("neighbourhood").asc())
    return names.select(
        "neighbourhood", F.col("neighbourhood").alias("label"), F.row_number().over(w).cast("int").alias("position")
    )


def distinctive_area_words(current: DataFrame, pattern: str | Column, k: int = 45) -> DataFrame:
    """Ranks 1..k of the words that set an area's listings apart from all others (ties by word).

    The score is the log-likelihood ratio of the listings with and without the word, inside
    and outside the area; only words that are more usual inside count.  An area's counts
    and the city's follow from one count of listings for each word and area.
    """
    fields = ["summary", "description"]
    tokens = [F.coalesce(whitespace_tokens(clean_text(f, pattern)), F.array().cast("array<string>")) for f in fields]
    area = F.col("neighbourhood_cleansed").alias("neighbourhood")
    having = current.select(area, F.explode(F.array_distinct(F.concat(*tokens))).alias("word"))
    having = having.groupBy("neighbourhood", "word").agg(F.count("*").alias("listings"))
    having = having.withColumn("other_listings", F.sum("listings").over(Window.partitionBy("word")) - F.col("listings"))
    sizes = current.groupBy(area).agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("m", F.sum("n").over(Window.partitionBy()) - F.col("n"))
    a, b, n, m = (F.col(c).cast("double") for c in ("listings", "other_listings", "n", "m"))
    share = (a + b) / (n + m)

    def term(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    score = 2 * (term(a, n * share) + term(n - a, n * (1 - share)) + term(b, m * share) + term(m - b, m * (1 - share)))
    scored = join_dimension(having, sizes, ["neighbourhood"], "inner").where((m > 0) & (a * m > b * n))
    scored = scored.withColumn("score", F.round(score, 6))
    order = Window.partitionBy("neighbourhood").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("word_rank", F.row_number().over(order)).where(F.col("word_rank") <= k)
    return ranked.select("neighbourhood", "word_rank", "word", "listings", "other_listings", "score")


def top_words(counts: DataFrame, neighbourhood: str, k: int = 45) -> DataFrame:
    """One neighbourhood's counts for the ``k`` words most frequent over all neighbourhoods.

    The ranking is a global top-k (a bounded ``TakeOrderedAndProject``) taken before
    the neighbourhood is chosen, so fewer than ``k`` rows can come back.
    """
    ranked = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("_total"))
        .orderBy(F.col("_total").desc(), F.col("word").asc())
        .limit(k)
        .select("word")
    )
    mine = counts.filter(F.col("neighbourhood") == F.lit(neighbourhood))
    return mine.join(F.broadcast(ranked), "word", "left_semi").select("word", F.col("count").cast("bigint"))


def top_words_per_area(counts: DataFrame, k: int = 45) -> DataFrame:
    """Ranks 1..k of every neighbourhood's words by count (ties by word).

    ``row_number() <= k`` lets Spark keep at most k rows per neighbourhood in each
    task before the shuffle, so the hot neighbourhood never ships all its words.
    """
    w = Window.partitionBy("neighbourhood").orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.withColumn("word_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("word_rank") <= F.lit(k))
        .select("neighbourhood", "word_rank", "word", "count")
    )


def approx_top_words(counts: DataFrame, k: int = 45) -> DataFrame:
    """The k most frequent words with their counts.

    The totals are exact: per-word sums combine map-side and the ranking is a
    bounded top-k, which costs no more than a sketch would at this grain, so the
    estimate error is zero.
    """
    return (
        counts.groupBy("word")
        .agg(F.sum("count").cast("bigint").alias("count_est"))
        .orderBy(F.col("count_est").desc(), F.col("word").asc())
        .limit(k)
    )
