"""Distinctive words and text correlations against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from roomlens.functions.text import PROSE_FIELDS
from roomlens.jobs import text, words
from roomlens.plans.listings import current_listings
from roomlens.plans.profiles import OUTCOMES
from roomlens.plans.text import FEATURE_COLUMNS
from roomlens.sources.tables import Tables
from tests import plain_text as P
from tests.compare import assert_same_rows


def plain_scores(rows: list, stop: set[str], k: int) -> list[tuple]:
    having, sizes = defaultdict(Counter), Counter(r["neighbourhood_cleansed"] for r in rows)
    for r in rows:
        having[r["neighbourhood_cleansed"]].update({w for f in ("summary", "description") for w in P.tokens(P.clean(r[f], stop))})
    city, out = sum(having.values(), Counter()), []
    for area, own in having.items():
        n, scored = sizes[area], []
        m = len(rows) - n
        for word, a in own.items():
            b, p = city[word] - a, city[word] / len(rows)
            if m and a / n > b / m:
                parts = [(a, n * p), (n - a, n * (1 - p)), (b, m * p), (m - b, m * (1 - p))]
                scored.append((round(2 * sum(c * math.log(c / e) for c, e in parts if c), 6), word, a, b))
        best = sorted(scored, key=lambda s: (-s[0], s[1].encode()))[:k]
        out += [(area, place, word, a, b, score) for place, (score, word, a, b) in enumerate(best, 1)]
    return out


def test_distinctive_area_words(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    t = Tables(spark, data_dir)
    rows = current_listings(t.listings, ["id", "neighbourhood_cleansed", *PROSE_FIELDS]).collect()
    stop = {r["word"] for r in t.stop_words.collect()}
    found = words.distinctive_area_words(spark, data_dir, k=20)
    assert_same_rows(found.collect(), plain_scores(rows, stop, 20), found.columns, rel=1e-5)


def test_text_outcome_correlations(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    features = {r["id"]: r for r in text.listing_text_features(spark, data_dir).collect()}
    listings = current_listings(Tables(spark, data_dir).listings, ["id", *OUTCOMES]).collect()
    found = {(r["feature"], r["outcome"]): r for r in words.text_outcome_correlations(spark, data_dir).collect()}
    assert set(found) == {(f, o) for f in FEATURE_COLUMNS for o in OUTCOMES}

    def number(value):
        try:
            return float(str(value).replace("$", "").replace(",", ""))
        except ValueError:
            return None

    for (feature, outcome), row in found.items():
        pairs = [(features[r["id"]][feature], number(r[outcome])) for r in listings]
        pairs = np.array([p for p in pairs if None not in p], float).reshape(-1, 2)
        assert row["n"] == len(pairs)
        if len(pairs) < 2 or (np.ptp(pairs, axis=0) == 0).any():
            assert row["correlation"] is None
        else:
            assert row["correlation"] == pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=2e-6)
