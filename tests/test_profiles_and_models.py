"""Neighbourhood profiles, the price model, approximate answers and the indexed CSV export."""

from __future__ import annotations

import csv
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomlens.jobs import feed, text, words
from roomlens.plans.profiles import OUTCOMES, PROFILE_FEATURES, metric_bins
from tests.compare import duck


def _dir(root, folder="sf0.01"):
    return os.path.join(root, folder)


@pytest.fixture(scope="module")
def wide(spark, data_root):
    return {r["neighbourhood"]: r.asDict() for r in words.neighbourhood_text_profile(spark, _dir(data_root)).collect()}


def test_profile_is_scaled_means_of_the_chosen_areas(spark, data_root, wide):
    assert len(wide) == 9
    means = {r["neighbourhood"]: r.asDict() for r in words.area_feature_means(spark, _dir(data_root)).collect()}
    for c in PROFILE_FEATURES + OUTCOMES:
        vals = {a: means[a][c] for a in wide}
        present = [v for v in vals.values() if v is not None]
        lo, hi = min(present), max(present)
        for a, v in vals.items():
            expected = None if v is None or hi == lo else (v - lo) / (hi - lo)
            got = wide[a][c]
            if expected is None:
                assert got is None
            else:
                assert got == pytest.approx(expected, abs=1e-9), (a, c)
                assert 0 <= got <= 1


def test_profile_long_and_by_field(spark, data_root, wide):
    long = words.profile_long(spark, _dir(data_root)).collect()
    assert len(long) == 15 * len(wide)
    for r in long:
        v = wide[r["neighbourhood"]][r["metric"]]
        assert (r["value"] is None) == (v is None)
        if v is not None:
            assert r["value"] == pytest.approx(round(v, 9), abs=1e-12)
        assert r["price"] == wide[r["neighbourhood"]]["price"]
    by_field = words.profile_by_field(spark, _dir(data_root)).collect()
    assert len(by_field) == len(long)
    labels = {"length_of_": "Length", "_tf_idf_sum": "Word Importance", "_ARI": "Readability",
              "_polarity": "Sentiment", "_subjectivity": "Subjectivity"}
    for r in by_field:
        assert r["field"] in ("name", "summary", "description")
        assert labels[r["metric"]] == r["label"]
        if r["value"] is not None:
            assert r["score"] == pytest.approx(r["value"] * 100)
    per_field = {}
    for r in by_field:
        per_field[r["field"]] = per_field.get(r["field"], 0) + 1
    assert per_field == {"name": 5 * len(wide), "summary": 5 * len(wide), "description": 5 * len(wide)}


def test_description_score_vs_reviews(spark, data_root, wide):
    got = {r["neighbourhood"]: r for r in words.description_score_vs_reviews(spark, _dir(data_root)).collect()}
    assert set(got) == set(wide)
    for a, r in got.items():
        v = wide[a]["length_of_description"]
        assert (r["score_sum"] is None) == (v is None)
        if v is not None:
            assert r["score_sum"] == pytest.approx(round(v, 9) * 100)


def test_metric_bins_small_case(spark):
    df = spark.createDataFrame([("a", 0.0, None), ("b", 0.166, 1.0), ("c", 1.0, 0.5)],
                               "neighbourhood string, length_of_listing_name double, length_of_summary double")
    got = {r["neighbourhood"]: (r["name_length_bin"], r["summary_length_bin"]) for r in metric_bins(df).collect()}
    assert got == {"a": (0, None), "b": (1, 6), "c": (6, 3)}


def test_price_model_matches_least_squares(spark, data_root):
    data_dir = _dir(data_root)
    rows = duck(data_dir).execute(r"""
        WITH cur AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1)
        SELECT TRY_CAST(trim(regexp_replace(price, '[$,]', '', 'g')) AS DOUBLE) AS y, bedrooms, bathrooms,
               accommodates, room_type, neighbourhood_cleansed
        FROM cur
        WHERE TRY_CAST(trim(regexp_replace(price, '[$,]', '', 'g')) AS DOUBLE) > 0
          AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND accommodates IS NOT NULL
    """).fetchall()
    rooms = sorted({r[4] for r in rows})
    areas = sorted({r[5] for r in rows})
    terms = ["intercept", "bedrooms", "bathrooms", "accommodates"] + [f"room_type={x}" for x in rooms[1:]] + [
        f"area={x}" for x in areas[1:]]
    x = np.array([[1.0, r[1], r[2], r[3]] + [1.0 if r[4] == k else 0.0 for k in rooms[1:]]
                  + [1.0 if r[5] == k else 0.0 for k in areas[1:]] for r in rows])
    y = np.array([r[0] for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r for r in feed.price_model(spark, data_dir).collect()}
    assert set(got) == set(terms)
    for t, b in zip(terms, beta):
        assert got[t]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-6), t
        assert got[t]["training_rows"] == len(rows)


def test_approx_distinct_counts_within_five_percent(spark, data_root):
    data_dir = _dir(data_root)
    exact = dict(((r[0]), (r[1], r[2])) for r in duck(data_dir).execute(
        "SELECT neighbourhood_cleansed, count(DISTINCT id), count(DISTINCT host_id) FROM listings GROUP BY 1").fetchall())
    got = feed.approx_area_distinct_counts(spark, data_dir).collect()
    assert {r["neighbourhood_cleansed"] for r in got} == set(exact)
    for r in got:
        ids, hosts = exact[r["neighbourhood_cleansed"]]
        assert abs(r["listings_est"] - ids) <= 0.05 * ids
        assert abs(r["hosts_est"] - hosts) <= 0.05 * hosts


def test_approx_price_quantiles_ranks(spark, data_root):
    data_dir = _dir(data_root)
    prices = {}
    for area, room, p in duck(data_dir).execute(r"""
        WITH cur AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1)
        SELECT neighbourhood_cleansed, room_type, TRY_CAST(trim(regexp_replace(price, '[$,]', '', 'g')) AS DECIMAL(12,2))
        FROM cur""").fetchall():
        if p is not None:
            prices.setdefault((area, room), []).append(float(p))
    got = feed.approx_price_quantiles(spark, data_dir).collect()
    assert {(r["neighbourhood_cleansed"], r["room_type"]) for r in got} == set(prices)
    for r in got:
        vals = sorted(prices[(r["neighbourhood_cleansed"], r["room_type"])])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_top_words_is_exact_top_k(spark, data_root):
    data_dir = _dir(data_root)
    counts = words.combined_word_counts(spark, data_dir).groupBy("word").agg(F.sum("count").alias("c")).collect()
    expected = sorted(((-r["c"], r["word"]) for r in counts))[:45]
    got = words.approx_top_words(spark, data_dir).collect()
    assert sorted((-r["count_est"], r["word"]) for r in got) == expected


def test_export_has_contiguous_index_in_id_order(spark, data_root):
    data_dir = _dir(data_root)
    rows = text.export_listing_features(spark, data_dir).collect()
    ids = sorted(r["id"] for r in rows)
    assert sorted(r["row_index"] for r in rows) == list(range(len(rows)))
    assert [r["id"] for r in sorted(rows, key=lambda r: r["row_index"])] == ids


def test_export_files_are_in_index_order(spark, data_root, tmp_path):
    text.export_listing_features(spark, _dir(data_root), output=str(tmp_path / "features"))
    index = []
    for part in sorted((tmp_path / "features").glob("part-*.csv")):
        with open(part, encoding="utf-8", newline="") as file:
            index += [int(row["row_index"]) for row in csv.DictReader(file)]
    assert index == list(range(len(index))) and index


def test_profile_on_odd_data_is_scaled_and_complete(spark, data_root):
    data_dir = _dir(data_root, "odd")
    wide_rows = words.neighbourhood_text_profile(spark, data_dir).collect()
    means = {r["neighbourhood"]: r.asDict() for r in words.area_feature_means(spark, data_dir).collect()}
    assert 0 < len(wide_rows) <= 9
    for c in PROFILE_FEATURES + OUTCOMES:
        present = [means[r["neighbourhood"]][c] for r in wide_rows if means[r["neighbourhood"]][c] is not None]
        got = [r[c] for r in wide_rows if r[c] is not None]
        assert all(0 <= v <= 1 for v in got)
        if len(set(present)) >= 2:
            assert min(got) == 0 and max(got) == 1
        else:
            assert got == []


@pytest.mark.parametrize(
    "job, field, metric, value, outcome",
    [
        (words.name_score_vs_reviews, "name", "length_of_", "score", "reviews_per_month"),
        (words.summary_score_vs_reviews, "summary", "_polarity", "score", "reviews_per_month"),
        (words.description_score_vs_reviews, "description", "_tf_idf_sum", "score", "reviews_per_month"),
        (words.name_metric_vs_price, "name", "_ARI", "value", "price"),
    ],
)
def test_single_metric_reports_agree_with_the_whole_profile(spark, data_root, job, field, metric, value, outcome):
    rows = words.profile_by_field(spark, _dir(data_root)).where(f"field = '{field}' AND metric = '{metric}'").collect()
    expected = {r["neighbourhood"]: (r[value], r[outcome]) for r in rows}
    got = {r[0]: (r[1], r[2]) for r in job(spark, _dir(data_root), metric=metric).collect()}
    assert len(expected) > 1 and got.keys() == expected.keys()
    for area, pair in expected.items():
        assert got[area] == pytest.approx(pair)
