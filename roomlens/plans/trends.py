"""Listing trends across scrapes and review profiles of current listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.values import parse_flag, parse_money
from roomlens.operators.aggregates import exact_mean
from roomlens.operators.joins import join_dimension

REVIEW_SCORES = [
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
]


def listing_price_changes(listings: DataFrame) -> DataFrame:
    """Per listing and scrape after its first: the nightly price change since its previous scrape.

    Versions are deduplicated per (id, scrape_id) first (combinable, so re-delivered
    copies never pile up), which bounds each listing's window by its scrape count.
    """
    versions = listings.select("id", "scrape_id", "neighbourhood_cleansed", "price").dropDuplicates(["id", "scrape_id"])
    w = Window.partitionBy("id").orderBy("scrape_id")
    priced = versions.withColumn("price", parse_money("price"))
    return (
        priced.select(
            "id",
            "scrape_id",
            "neighbourhood_cleansed",
            F.lag("scrape_id").over(w).alias("previous_scrape_id"),
            F.lag("price").over(w).alias("previous_price"),
            F.col("price"),
        )
        .filter(F.col("previous_scrape_id").isNotNull())
        .withColumn("price_change", F.col("price") - F.col("previous_price"))
    )


def review_score_profile(current: DataFrame) -> DataFrame:
    """Per neighbourhood: current listings, reviewed listings and mean review sub-scores."""
    return current.groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("review_scores_rating").alias("reviewed"),
        exact_mean("review_scores_rating").alias("review_scores_rating"),
        *[exact_mean(c).alias(c) for c in REVIEW_SCORES],
    )


def rate(c: str) -> Column:
    """A rate text such as '96%' as a number of percent; 'N/A', empty or null give null."""
    return F.regexp_replace(F.trim(F.col(c)), "%$", "").try_cast("double")


def host_response_stats(current: DataFrame) -> DataFrame:
    """Per neighbourhood: share of current listings whose host answers within an hour, and mean rates."""
    fast = F.when(F.col("host_response_time") == F.lit("within an hour"), 1).otherwise(0)
    return current.groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings"),
        (F.sum(fast) / F.count(F.lit(1))).cast("double").alias("within_hour_share"),
        F.avg(rate("host_response_rate")).alias("mean_response_rate"),
        F.avg(rate("host_acceptance_rate")).alias("mean_acceptance_rate"),
    )


def superhost_comparison(current: DataFrame) -> DataFrame:
    """Per neighbourhood and superhost status (unknown is null): listings, hosts, price, rating and reviews."""
    typed = current.withColumns({"superhost": parse_flag("host_is_superhost"), "price": parse_money("price")})
    groups = typed.groupBy("neighbourhood_cleansed", "superhost").agg(
        F.count("*").alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        exact_mean("price").alias("mean_price"),
        F.avg("review_scores_rating").alias("mean_rating"),
        F.avg("reviews_per_month").alias("mean_reviews_per_month"),
    )
    share = F.col("listings") / F.sum("listings").over(Window.partitionBy("neighbourhood_cleansed"))
    return groups.select(
        "neighbourhood_cleansed", "superhost", "listings", share.alias("share"), "hosts",
        "mean_price", "mean_rating", "mean_reviews_per_month",
    )


def amenity_names(text: str) -> Column:
    """The distinct entries of a braced list such as ``{TV,"Air Conditioning"}``; commas inside quotes don't split."""
    body = F.regexp_replace(F.trim(F.coalesce(F.col(text), F.lit(""))), r"^\{|\}$", "")
    entries = F.regexp_extract_all(body, F.lit(r'(?:[^,"]++|"[^"]*+"?)++'), F.lit(0))
    names = F.transform(entries, lambda entry: F.trim(F.replace(entry, F.lit('"'), F.lit(""))))
    return F.array_distinct(F.filter(names, lambda name: name != F.lit("")))


def amenity_breakdown(current: DataFrame) -> DataFrame:
    """Per neighbourhood and amenity: listings that offer it, and mean price with and without it.

    Each listing also counts once under no amenity, so that one aggregate gives the area's totals too.
    """
    offered = current.select(
        "neighbourhood_cleansed",
        parse_money("price").alias("price"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), amenity_names("amenities"))).alias("amenity"),
    )
    counts = offered.groupBy("neighbourhood_cleansed", "amenity").agg(
        F.count("*").alias("listings"), F.count("price").alias("priced"), F.sum("price").alias("total")
    )
    area = Window.partitionBy("neighbourhood_cleansed")

    def whole(column: str) -> Column:
        return F.max(F.when(F.col("amenity").isNull(), F.col(column))).over(area)

    sums = counts.withColumns({f"all_{c}": whole(c) for c in ("listings", "priced", "total")}).where("amenity IS NOT NULL")
    others = F.col("all_priced") - F.col("priced")
    rest = (F.col("all_total") - F.coalesce("total", F.lit(0))).cast("double")
    return sums.select(
        "neighbourhood_cleansed",
        "amenity",
        "listings",
        (F.col("listings") / F.col("all_listings")).alias("share"),
        (F.col("total").cast("double") / F.col("priced")).alias("mean_price_with"),
        F.when(others > 0, rest / others).alias("mean_price_without"),
    )


def listing_turnover(listings: DataFrame) -> DataFrame:
    """Per scrape and neighbourhood: listings that are new, stayed, came back or went since the scrape before."""
    seen = listings.select("id", "scrape_id", "neighbourhood_cleansed").dropDuplicates(["id", "scrape_id"])
    in_order = Window.orderBy("scrape_id")  # one row per scrape
    scrapes = listings.select("scrape_id").distinct().select(
        "scrape_id", F.lag("scrape_id").over(in_order).alias("previous"), F.lead("scrape_id").over(in_order).alias("next")
    )
    own = Window.partitionBy("id").orderBy("scrape_id")
    visits = seen.withColumns({"last_seen": F.lag("scrape_id").over(own), "next_seen": F.lead("scrape_id").over(own)})
    visits = join_dimension(visits, scrapes, ["scrape_id"])
    kind = F.when(F.col("last_seen").isNull(), "added").when(F.col("last_seen") == F.col("previous"), "stayed").otherwise("returned")
    leaves = F.col("next").isNotNull() & ~F.col("next_seen").eqNullSafe(F.col("next"))
    here = F.struct("scrape_id", kind.alias("kind"))
    gone = F.struct(F.col("next").alias("scrape_id"), F.lit("gone").alias("kind"))
    events = visits.select("neighbourhood_cleansed", F.inline(F.when(leaves, F.array(here, gone)).otherwise(F.array(here))))
    return events.groupBy("scrape_id", "neighbourhood_cleansed").agg(
        F.count_if(F.col("kind") != "gone").alias("present"),
        *(F.count_if(F.col("kind") == k).alias(k) for k in ("stayed", "returned", "added", "gone")),
    )
