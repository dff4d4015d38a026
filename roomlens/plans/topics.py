"""Topics of listings: k-means over the TF-IDF weights of their descriptions.

Vectors stay sparse: one row for each listing and term.  A centre's weights meet them by
term, and every topic's product with a listing comes from the same sums.  Each round writes
one small row a listing, so no machine holds more than its share of the terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.operators.joins import join_dimension
from roomlens.plans.text import listing_tfidf_weights
from roomlens.session import materialize

MAX_MOVED = 0.01
MAX_ROUNDS = 100


def first_members(weights: DataFrame, k: int) -> DataFrame:
    """(id, topic) of ``k`` listings with different vectors, or of as many as there are."""
    vectors = weights.groupBy("id").agg(F.sum(F.xxhash64("term", F.round("weight", 9)).cast("decimal(38,0)")).alias("vector"))
    chosen = vectors.groupBy("vector").agg(F.min("id").alias("id")).orderBy(F.xxhash64("vector"), "vector").limit(k)
    return chosen.select("id", (F.row_number().over(Window.orderBy("id")) - 1).alias("topic"))


def centres(weights: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """(term, centre): the mean weight of a term in each topic."""
    sizes = {r["topic"]: r["count"] for r in members.groupBy("topic").count().collect()}
    means = [F.sum(F.when(F.col("topic") == j, F.col("weight")).otherwise(0.0)) / sizes.get(j, 1) for j in range(k)]
    return weights.join(members, "id").groupBy("term").agg(F.array(*means).alias("centre"))


def distances(weights: DataFrame, centre: DataFrame, k: int) -> DataFrame:
    """(id, distances): how far each listing's vector is from every topic's centre."""
    lengths = centre.agg(*(F.sum(F.col("centre")[j] * F.col("centre")[j]) for j in range(k))).first()
    met = join_dimension(weights, centre, ["term"], "left")
    own = F.sum(F.col("weight") * F.col("weight"))
    squares = [own + F.lit(lengths[j]) - 2 * F.sum(F.coalesce(F.col("weight") * F.col("centre")[j], F.lit(0.0))) for j in range(k)]
    return met.groupBy("id").agg(F.array(*(F.sqrt(F.greatest(s, F.lit(0.0))) for s in squares)).alias("distances"))


def fit_topics(weights: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Groups sparse vectors (id, term, weight) into ``k`` topics.

    Returns (id, topic, distance) and the centres.  Rounds go on until at most 1 % of the
    listings are nearer to another topic's centre than to their own's.  A topic that lost
    all its listings starts anew from those farthest from their centres.
    """
    members = materialize(first_members(weights, k), "topic_members")
    k = members.count()
    centre = materialize(centres(weights, members, k), "topic_centres")
    members = None
    for _ in range(MAX_ROUNDS):
        found = distances(weights, centre, k).withColumn(
            "nearest", (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
        )
        if members is not None:
            found = found.join(members, "id")
            own = F.get("distances", F.col("topic"))
            found = found.withColumns({"distance": own, "moved": F.get("distances", F.col("nearest")) < own - 1e-12})
        found = materialize(found, "topic_distances")
        if members is not None:
            total, moved = found.agg(F.count("*"), F.count_if("moved")).first()
            if moved <= MAX_MOVED * total:
                return found.select("id", "topic", "distance"), centre
        members = materialize(_refilled(found, k), "topic_members")
        centre = materialize(centres(weights, members, k), "topic_centres")
    raise ArithmeticError(f"topics still change after {MAX_ROUNDS} rounds")


def _refilled(found: DataFrame, k: int) -> DataFrame:
    """(id, topic) by nearest centre, with one of the farthest listings moved to each empty topic."""
    nearest = found.select("id", F.col("nearest").alias("topic"))
    sizes = {r["topic"]: r["count"] for r in nearest.groupBy("topic").count().collect()}
    empty = sorted(set(range(k)) - set(sizes))
    if not empty:
        return nearest
    # never the last listing of its topic: at least one more listing than topics to fill is nearer to that centre
    far = found.select("id", "nearest", F.array_min("distances").alias("far")).withColumn(
        "place", F.row_number().over(Window.partitionBy("nearest").orderBy(F.desc("far"), "id"))
    ).where(F.col("place") <= len(empty)).orderBy(F.desc("far"), "id").limit(len(empty) + k).collect()
    left, moves = dict(sizes), {}
    for row in far:
        if len(moves) < len(empty) and left[row["nearest"]] > 1:
            left[row["nearest"]] -= 1
            moves[row["id"]] = empty[len(moves)]
    topic = F.col("topic")
    for id, target in moves.items():
        topic = F.when(F.col("id") == id, target).otherwise(topic)
    return nearest.withColumn("topic", topic)


def listing_topics(current: DataFrame, stop_words: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """(id, neighbourhood_cleansed, topic, distance) of all listings, and the model: (topic, term, weight).

    Listings whose descriptions have no terms have no topic.
    """
    weights = materialize(
        listing_tfidf_weights(current.select("id", "description"), stop_words, ["description"]).select("id", "term", "weight"),
        "topic_weights",
    )
    if weights.isEmpty():
        none = current.select("id", "neighbourhood_cleansed", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("distance"))
        return none, weights.select(F.lit(0).alias("topic"), "term", "weight")
    found, centre = fit_topics(weights, k)
    model = centre.select("term", F.posexplode("centre").alias("topic", "weight")).where("weight > 0")
    topics = current.select("id", "neighbourhood_cleansed").join(found, "id", "left")
    return topics.select("id", "neighbourhood_cleansed", "topic", "distance"), model.select("topic", "term", "weight")


def heaviest_words(model: DataFrame, words: int = 10) -> DataFrame:
    """(topic, position, term, weight): the words that weigh most in each topic."""
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    ranked = model.withColumn("position", F.row_number().over(order)).where(F.col("position") <= words)
    return ranked.select("topic", "position", "term", "weight")
