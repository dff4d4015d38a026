"""A stop-word list of any length cleans texts as a short one does."""

from __future__ import annotations

import os

import pytest

from roomlens.functions.text import clean_text, stop_word_pattern
from roomlens.jobs import market, text, words
from roomlens.plans import text as T
from tests.compare import assert_same_rows

JOBS = [
    text.clean_listing_text, text.listing_sentiment, words.area_word_counts, words.combined_word_counts, words.area_menu,
    text.listing_tfidf_sums, market.profiled_price_map,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_do_not_depend_on_the_limit(spark, data_root, monkeypatch, job):
    data_dir = os.path.join(data_root, "odd")
    expected = job(spark, data_dir).collect()
    monkeypatch.setattr(T, "MAX_STOP_WORDS", 1)
    assert_same_rows(job(spark, data_dir).collect(), expected)


def test_phrases_and_marks_as_stop_words(spark, monkeypatch):
    """Entries of several words, with quotes, marks at their ends and letters of other scripts."""
    entries = ["the", "they're", "they", "of the day", "'tis", "c++", "\\E", "a.b", "и", "", "not", "no"]
    texts = ["The day of the day, they're they'r", "'tis c++ or xc++; \\E a.b axb и ии", None, "", "no\n\nnot nothing"]
    stop_words = spark.createDataFrame([(w,) for w in entries * 2], "word string")
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id int, name string, notes string")
    pattern = stop_word_pattern(entries)
    expected = rows.select("id", clean_text("name", pattern), clean_text("notes", pattern)).collect()
    monkeypatch.setattr(T, "MAX_STOP_WORDS", 1)
    found = T.clean_listing_text(rows, stop_words, ["name", "notes"])
    assert_same_rows(found.collect(), expected)
