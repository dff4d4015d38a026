"""Streaming jobs over the listing feed.

Each job reads the feed folder as a stream (``files_per_batch`` files per
micro-batch, in arrival order), maintains its result with per-batch writes, runs
until the available feed is consumed (``availableNow``) and returns the
resulting table.  Running it again with the same checkpoint resumes after the
last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomlens.functions.text import capped, char_length, sentence_count, word_count
from roomlens.jobs.feed import current_listings_table
from roomlens.plans.text import with_stop_pattern
from roomlens.plans.words import word_counts
from roomlens.session import new_output_dir
from roomlens.sources.feed import LISTINGS_SCHEMA
from roomlens.sources.merged import MergedTable
from roomlens.streaming.versions import first_arrivals

ENTIRE_HOME = "Entire home/apt"


def read_feed_stream(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The listing feed folder as a stream with the declared schema."""
    return (
        spark.readStream.schema(LISTINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )


def _run(events: DataFrame, checkpoint: str, take: Callable[[DataFrame, int], None]) -> None:
    """Hands every batch of ``events`` and its number to ``take`` until the available feed is read."""
    query = (
        events.writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _append(table: str, per_batch: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Writes what ``per_batch`` makes of a batch to the batch's own folder, so a repeated batch replaces itself."""

    def take(batch: DataFrame, number: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{table}/batch_id={number}")

    return take


def _dirs(spark: SparkSession, name: str, output: str | None) -> tuple[str, str]:
    base = output or new_output_dir(spark, name)
    return f"{base}/table", f"{base}/_checkpoint"


CURRENT_COLUMNS = ["id", "scrape_id", "last_scraped", "ingested_at", "neighbourhood_cleansed", "host_id", "room_type", "price"]


def stream_current_listings(
    spark: SparkSession, feed_dir: str, output: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    """The current listings table with all columns of the feed; each batch of the stream is merged into it by id."""
    path, checkpoint = _dirs(spark, "stream_current_listings", output)
    table = current_listings_table(spark, path)
    _run(read_feed_stream(spark, feed_dir, files_per_batch), checkpoint, lambda batch, number: table.merge(batch, number))
    return table.read().select(*CURRENT_COLUMNS)


def _follow_changes(
    spark: SparkSession, feed_dir: str, name: str, output: str | None, files_per_batch: int, columns: Sequence[str],
    per_batch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merges the stream into a table of ``columns`` and keeps what ``per_batch`` makes of each merge's changes.

    Changes hold a ``sign``: -1 for a row that was replaced, 1 for the one in its place.  A new
    version that is the same in all ``columns`` changes nothing.
    """
    written, checkpoint = _dirs(spark, name, output)
    schema = T.StructType([LISTINGS_SCHEMA[c] for c in ("id", "scrape_id", *columns)])
    table = MergedTable(spark, f"{written}_current", schema, key=["id"], order="scrape_id")
    keep = _append(written, per_batch)

    def take(batch: DataFrame, number: int) -> None:
        keep(table.changes(table.merge(batch, number), columns), number)

    _run(read_feed_stream(spark, feed_dir, files_per_batch), checkpoint, take)
    return spark.read.parquet(written)


def stream_area_supply(spark: SparkSession, feed_dir: str, output: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Current listings and entire homes per neighbourhood, summed from the changes of each batch."""

    def deltas(changes: DataFrame) -> DataFrame:
        return changes.groupBy("neighbourhood_cleansed").agg(
            F.sum("sign").alias("listings"),
            F.sum(F.when(F.col("room_type") == F.lit(ENTIRE_HOME), F.col("sign")).otherwise(0)).alias("entire_homes"),
        )

    parts = _follow_changes(
        spark, feed_dir, "stream_area_supply", output, files_per_batch, ["neighbourhood_cleansed", "room_type"], deltas
    )
    totals = parts.groupBy("neighbourhood_cleansed").agg(
        F.sum("listings").cast("bigint").alias("listings"), F.sum("entire_homes").cast("bigint").alias("entire_homes")
    )
    return totals.filter("listings > 0")


def stream_word_counts(
    spark: SparkSession, feed_dir: str, stop_words: DataFrame, output: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    """Combined summary and description word counts per neighbourhood of current listings.

    A newer version adds its words and takes back those of the version it replaces.
    """
    fields = ["summary", "description"]

    def deltas(changes: DataFrame) -> DataFrame:
        texts, pattern = with_stop_pattern(changes, stop_words, fields, key=["id", "sign"])
        return word_counts(texts, pattern, fields, F.col("sign")).where("count != 0")

    parts = _follow_changes(
        spark, feed_dir, "stream_word_counts", output, files_per_batch, ["neighbourhood_cleansed", *fields], deltas
    )
    totals = parts.groupBy("word", "neighbourhood").agg(F.sum("count").cast("bigint").alias("count"))
    return totals.filter("count > 0")


def stream_text_features(
    spark: SparkSession, feed_dir: str, output: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    """Description length, word and sentence counts for every listing version, once per version."""
    table, checkpoint = _dirs(spark, "stream_text_features", output)
    events = first_arrivals(read_feed_stream(spark, feed_dir, files_per_batch), ["description"])

    def features(batch: DataFrame) -> DataFrame:
        return batch.select(
            "id",
            "scrape_id",
            capped(char_length("description"), 1000).alias("length_of_description"),
            word_count("description").alias("nb_words_description"),
            sentence_count("description").alias("description_nb_sent"),
        )

    _run(events, checkpoint, _append(table, features))
    return spark.read.parquet(table).drop("batch_id")


def stream_daily_arrivals(
    spark: SparkSession, feed_dir: str, output: str | None = None, files_per_batch: int = 1, late_days: int = 3
) -> DataFrame:
    """Versions first arriving per UTC day and scrape, and how many of them came late."""
    table, checkpoint = _dirs(spark, "stream_daily_arrivals", output)
    events = first_arrivals(read_feed_stream(spark, feed_dir, files_per_batch), ["ingested_at", "last_scraped"])

    def counts(batch: DataFrame) -> DataFrame:
        # the UTC calendar day, whatever the session time zone
        day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("ingested_at")) / F.lit(86400)).cast("int"))
        return batch.withColumn("arrival_day", day).groupBy("arrival_day", "scrape_id").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.datediff("arrival_day", "last_scraped") > late_days, 1)).alias("late_rows"),
        )

    _run(events, checkpoint, _append(table, counts))
    return spark.read.parquet(table).groupBy("arrival_day", "scrape_id").agg(
        F.sum("row_count").cast("bigint").alias("row_count"), F.sum("late_rows").cast("bigint").alias("late_rows")
    )
