"""Topics are a settled k-means grouping of the description vectors."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from roomlens.jobs import text, words
from roomlens.plans.topics import _refilled, fit_topics


def check(vectors: dict, found: dict, k: int) -> None:
    """vectors: id -> {term: weight}; found: id -> (topic, distance)."""
    ids, terms = sorted(vectors), sorted({t for v in vectors.values() for t in v})
    matrix = np.array([[vectors[i].get(t, 0.0) for t in terms] for i in ids])
    topic = np.array([found[i][0] for i in ids])
    assert set(topic) == set(range(k))
    centres = np.array([matrix[topic == j].mean(axis=0) for j in range(k)])
    distance = np.sqrt(((matrix[:, None] - centres) ** 2).sum(axis=2)) if len(ids) * k * len(terms) < 1e8 else np.array(
        [np.sqrt(((row - centres) ** 2).sum(axis=1)) for row in matrix]
    )
    own = distance[np.arange(len(ids)), topic]
    assert np.allclose(own, [found[i][1] for i in ids], rtol=1e-6, atol=1e-7)
    assert (distance.min(axis=1) < own - 1e-9).mean() <= 0.02


def test_listing_topics(spark, data_root):
    data_dir, folder = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = words.listing_topics(spark, data_dir, output=folder).collect()
    vectors = defaultdict(dict)
    for r in text.listing_tfidf_weights(spark, data_dir).where("field = 'description'").collect():
        vectors[r["id"]][r["term"]] = r["weight"]
    assert {r["id"] for r in rows if r["topic"] is not None} == set(vectors)
    check(vectors, {r["id"]: (r["topic"], r["distance"]) for r in rows}, 10)
    assert spark.read.parquet(f"{folder}/words").groupBy("topic").count().where("count <= 10").count() == 10


@pytest.mark.parametrize("different", [3, 8])
def test_few_different_vectors(spark, different):
    rows = [(i, f"t{i % different}", 1.0) for i in range(20)]
    found, _ = fit_topics(spark.createDataFrame(rows, "id long, term string, weight double"), 5)
    check({i: {t: w} for i, t, w in rows}, {r["id"]: (r["topic"], r["distance"]) for r in found.collect()}, min(different, 5))


def test_an_empty_topic_takes_the_farthest_listing(spark):
    rows = [(1, 0, [0.1, 2.0, 2.0]), (2, 0, [0.7, 2.0, 2.0]), (3, 1, [2.0, 0.9, 2.0])]
    found = spark.createDataFrame(rows, "id long, nearest int, distances array<double>")
    assert {tuple(r) for r in _refilled(found, 3).collect()} == {(1, 0), (2, 2), (3, 1)}
