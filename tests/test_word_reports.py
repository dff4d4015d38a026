"""Word menus and rankings against the counts they are drawn from."""

from __future__ import annotations

import os
from collections import Counter

from roomlens.jobs import words


def test_menu_and_top_words_follow_from_the_counts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    summaries = words.area_word_counts(spark, data_dir).collect()
    areas = sorted({r["neighbourhood"] for r in summaries}, key=str.encode)
    menu = {r["position"]: r["neighbourhood"] for r in words.area_menu(spark, data_dir).collect()}
    assert len(areas) > 1 and menu == dict(enumerate(areas, 1))

    counts = {(r["word"], r["neighbourhood"]): r["count"] for r in words.combined_word_counts(spark, data_dir).collect()}
    assert all(counts[r["word"], r["neighbourhood"]] >= r["count"] for r in summaries)
    totals = Counter()
    for (word, _), count in counts.items():
        totals[word] += count
    best = sorted(totals, key=lambda word: (-totals[word], word.encode()))[:10]
    expected = {word: counts[word, areas[0]] for word in best if (word, areas[0]) in counts}
    top = words.top_words(spark, data_dir, neighbourhood=areas[0], k=10).collect()
    assert {r["word"]: r["count"] for r in top} == expected
