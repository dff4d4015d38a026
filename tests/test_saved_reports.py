"""Dashboards and features served from saved files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from roomlens.jobs import dashboards, words
from roomlens.jobs.common import busiest_neighbourhoods
from roomlens.sources.feed import write_csv
from roomlens.sources.reports import read_by_header, read_text_report, save_text_report
from tests.compare import assert_same_rows


def _files(folder: str) -> set[tuple[str, float]]:
    return {(path, os.path.getmtime(path)) for at, _, names in os.walk(folder) for path in (os.path.join(at, n) for n in names)}


def test_dashboard_views_come_from_the_files_alone(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dashboards.save_text_reports(spark, data_dir, folder)
    written = _files(folder)
    areas = busiest_neighbourhoods(spark, data_dir, 2)
    for area, metric in zip(areas, ("length_of_", "_polarity")):
        found = {}
        for row in dashboards.text_dashboard_from_reports(spark, folder, area, metric, k=20).collect():
            found.setdefault(row["view"], []).append((row["item"], row["value"], row["reviews"]))
        views = {"name": words.name_score_vs_reviews, "summary": words.summary_score_vs_reviews,
                 "description": words.description_score_vs_reviews}
        for view, job in views.items():
            assert_same_rows(found[view], job(spark, data_dir, metric=metric).collect(), rel=1e-8)
        assert_same_rows(found["words"], [(*r, None) for r in words.top_words(spark, data_dir, area, 20).collect()])
        menu = words.area_menu(spark, data_dir).collect()
        assert_same_rows(found["menu"], [(r["neighbourhood"], r["position"], None) for r in menu])
    assert _files(folder) == written


def test_names_and_words_survive(spark):
    """Made-up names with every mark that CSV treats specially."""
    rows = [("a,b", 'The "Old" Town', 1), (" \\ ", "Île-d'Œuvre, Süd", 2), ("слово", "", 3), (None, None, 4), ("x\r\ny", "#1\t", 5), ('"', "\\", 6)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = spark.createDataFrame(rows, "word string, neighbourhood string, count long")
    save_text_report(counts, folder, "area_word_counts")
    assert {tuple(r) for r in read_text_report(spark, folder, "area_word_counts").collect()} == set(rows)


def test_columns_are_found_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/saved"
    write_csv(spark.createDataFrame([(0, "1.5", "x", 7), (1, None, "", 8)], "row_index int, b string, c string, a int"), folder)
    schema = T.StructType.fromDDL("a bigint, b double, d string")
    assert [tuple(r) for r in read_by_header(spark, folder, schema, optional=["d"]).orderBy("a").collect()] == [(7, 1.5, None), (8, None, None)]
    with pytest.raises(ValueError, match="lacks the columns d"):
        read_by_header(spark, folder, schema)
