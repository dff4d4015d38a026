"""Cleaning, sentiment, TF-IDF and word counts against plain-Python versions of the rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomlens.functions.text import PROSE_FIELDS, clean_text, stop_word_pattern
from roomlens.jobs import text, words
from roomlens.plans.listings import current_listings
from roomlens.sources.tables import Tables
from tests import plain_text as P

FOLDERS = ["sf0.01", "odd"]


def _dir(root, folder):
    return os.path.join(root, folder)


@pytest.fixture(scope="module")
def plain(spark, data_root):
    """Current listings and reference tables of each folder as plain Python rows."""
    out = {}
    for folder in FOLDERS:
        t = Tables(spark, _dir(data_root, folder))
        cur = current_listings(t.listings, ["id", "neighbourhood_cleansed", *PROSE_FIELDS]).collect()
        stop = {r["word"] for r in t.stop_words.collect()}
        lex = P.lexicon_entries(t.lexicon.collect())
        out[folder] = (cur, stop, lex)
    return out


def test_cleaning_example(spark):
    df = spark.createDataFrame([("The <b>well-lit</b> loft, 2 beds http://x.y",)], "t string")
    got = df.select(clean_text("t", stop_word_pattern(["the"])).alias("c")).first()["c"]
    assert got == " welllit loft  beds "


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_listing_text(spark, data_root, plain, folder):
    cur, stop, _ = plain[folder]
    got = {r["id"]: r for r in text.clean_listing_text(spark, _dir(data_root, folder)).collect()}
    assert set(got) == {r["id"] for r in cur}
    for r in cur:
        for f in PROSE_FIELDS:
            assert got[r["id"]][f] == P.clean(r[f], stop), (r["id"], f)


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_sentiment(spark, data_root, plain, folder):
    cur, stop, lex = plain[folder]
    got = {r["id"]: r for r in text.listing_sentiment(spark, _dir(data_root, folder)).collect()}
    assert set(got) == {r["id"] for r in cur}
    nonzero = 0
    for r in cur:
        for f in PROSE_FIELDS:
            pol, subj = P.sentiment(P.tokens(P.clean(r[f], stop)), lex)
            assert got[r["id"]][f"{f}_polarity"] == pytest.approx(pol, abs=1e-12), (r["id"], f)
            assert got[r["id"]][f"{f}_subjectivity"] == pytest.approx(subj, abs=1e-12), (r["id"], f)
            nonzero += pol != 0
    assert nonzero > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_tfidf_sums(spark, data_root, plain, folder):
    cur, stop, _ = plain[folder]
    got = {r["id"]: r for r in text.listing_tfidf_sums(spark, _dir(data_root, folder)).collect()}
    for f in PROSE_FIELDS:
        expected = P.tfidf_sums({r["id"]: P.clean(r[f], stop) for r in cur})
        for i, v in expected.items():
            assert got[i][f"{f}_tf_idf_sum"] == pytest.approx(v, rel=1e-9, abs=1e-12), (i, f)


def test_tfidf_small_corpus(spark):
    docs = spark.createDataFrame(
        [(1, "cozy cozy loft"), (2, "cozy room"), (3, "")], "id long, name string"
    ).select("id", *[F.lit(None).cast("string").alias(f) if f != "name" else F.col("name") for f in PROSE_FIELDS])
    stop = spark.createDataFrame([("the",)], "word string")
    from roomlens.plans.text import listing_tfidf_sums

    got = {r["id"]: r["name_tf_idf_sum"] for r in listing_tfidf_sums(docs, stop).collect()}
    assert got[1] == pytest.approx(1.384943, abs=1e-6)
    assert got[2] == pytest.approx(1.401309, abs=1e-6)
    assert got[3] == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_tfidf_weights_are_unit_length(spark, data_root, folder):
    w = text.listing_tfidf_weights(spark, _dir(data_root, folder))
    norms = w.groupBy("id", "field").agg(F.sum(F.col("weight") * F.col("weight")).alias("s")).collect()
    assert norms and all(abs(r["s"] - 1) < 1e-9 for r in norms)


@pytest.mark.parametrize("folder", FOLDERS)
def test_combined_word_counts(spark, data_root, plain, folder):
    cur, stop, _ = plain[folder]
    expected = Counter()
    for r in cur:
        for f in ("summary", "description"):
            for tok in P.tokens(P.clean(r[f], stop)):
                expected[(tok, r["neighbourhood_cleansed"])] += 1
    got = {(r["word"], r["neighbourhood"]): r["count"] for r in words.combined_word_counts(spark, _dir(data_root, folder)).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_words_per_area(spark, data_root, plain, folder):
    rows = words.top_words_per_area(spark, _dir(data_root, folder), k=5).collect()
    counts = {(r["word"], r["neighbourhood"]): r["count"] for r in words.combined_word_counts(spark, _dir(data_root, folder)).collect()}
    by_area = {}
    for (w, a), c in counts.items():
        by_area.setdefault(a, []).append((-c, w))
    expected = {(a, i + 1): (w, -c) for a, lst in by_area.items() for i, (c, w) in enumerate(sorted(lst)[:5])}
    assert {(r["neighbourhood"], r["word_rank"]): (r["word"], r["count"]) for r in rows} == expected
