"""A merged table is the same for every split, order and repeat of its batches, and after a stop."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import types as T

from roomlens.jobs.calendar import current_calendar, current_calendar_table
from roomlens.jobs.feed import current_listings_table
from roomlens.plans.calendar import typed_nights
from roomlens.sources.feed import LISTINGS_SCHEMA
from roomlens.sources.merged import MergedTable
from roomlens.sources.tables import Tables
from tests.compare import assert_same_rows, duck

SCHEMA = T.StructType().add("k", "integer").add("v", "integer").add("name", "string")


def _table(spark, path: str | None = None) -> MergedTable:
    return MergedTable(spark, path or tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", SCHEMA, ["k"], "v")


@pytest.mark.parametrize("seed", range(3))
def test_any_split_and_order(spark, seed):
    draw = random.Random(seed)
    rows = [(draw.choice([None, *range(12)]), v, f"{v}") for v in range(40)]
    rows = [(k, v, f"{k}-{v}") for k, v, _ in rows] * 2
    draw.shuffle(rows)
    table, total = _table(spark), {}
    for start in range(0, len(rows), 27):
        version = table.merge(spark.createDataFrame(rows[start : start + 27], SCHEMA))
        for r in table.changes(version).collect():
            total[r["k"], r["v"]] = total.get((r["k"], r["v"]), 0) + r["sign"]
    newest = {k: v for k, v, _ in sorted(rows, key=lambda r: r[1])}
    assert_same_rows(table.read().collect(), [(k, v, f"{k}-{v}") for k, v in newest.items()])
    assert {key for key, count in total.items() if count} == set(newest.items())
    assert set(total.values()) <= {0, 1}


def test_a_stopped_merge_is_done_again(spark):
    table = _table(spark)
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([(1, 1, "a"), (2, 1, "a")], SCHEMA), 0)
    batch = spark.createDataFrame([(1, 2, "b"), (3, 1, "b")], SCHEMA)
    table.merge(batch, 1)
    os.remove(f"{table.path}/rows/000000001/_SUCCESS")  # as if the job had stopped before its end
    again = _table(spark, table.path)
    assert {tuple(r) for r in again.read().collect()} == {(1, 1, "a"), (2, 1, "a")}
    again.merge(batch, 1)
    expected = {(1, 2, "b"), (2, 1, "a"), (3, 1, "b")}
    assert {tuple(r) for r in again.read().collect()} == expected
    again.merge(spark.createDataFrame([(9, 9, "not merged: this batch is there already")], SCHEMA), 1)
    assert {tuple(r) for r in again.read().collect()} == expected


def test_superseded_versions_go_and_those_of_others_stay(spark):
    table = _table(spark)
    for version in range(4):
        table.merge(spark.createDataFrame([(1, version, "a")], SCHEMA))
    assert table.versions() == [2, 3]
    other = _table(spark, table.path)
    for version in range(4, 7):
        other.merge(spark.createDataFrame([(1, version, "a")], SCHEMA))
    assert other.versions() == [2, 3, 5, 6]


def test_rows_without_key_or_order(spark):
    table = _table(spark)
    table.merge(spark.createDataFrame([(1, None, "a"), (2, 5, "a"), (None, 1, None)], SCHEMA))
    version = table.merge(spark.createDataFrame([(1, None, "b"), (2, None, "b"), (None, 1, "b"), (3, None, None)], SCHEMA))
    assert_same_rows(table.read().collect(), [(1, None, "b"), (2, 5, "a"), (None, 1, None), (3, None, None)])
    assert_same_rows(table.changes(version).collect(), [(-1, 1, None, "a"), (1, 1, None, "b"), (1, 3, None, None)])
    version = table.merge(spark.createDataFrame([], SCHEMA))
    assert table.read().count() == 4 and table.changes(version).isEmpty()


def test_changes_of_some_columns(spark):
    table = _table(spark)
    version = table.merge(spark.createDataFrame([(1, 1, "a"), (2, 1, None), (3, 1, None), (4, 1, "a")], SCHEMA))
    assert table.changes(version, ["name"]).count() == 4
    version = table.merge(spark.createDataFrame([(1, 2, "a"), (2, 2, None), (3, 2, "b"), (4, 2, "b"), (5, 2, None)], SCHEMA))
    expected = [(-1, 3, 1, None), (1, 3, 2, "b"), (-1, 4, 1, "a"), (1, 4, 2, "b"), (1, 5, 2, None)]
    assert_same_rows(table.changes(version, ["name"]).collect(), expected)
    assert table.changes(version).count() == 9


def test_a_merge_reads_and_shuffles_the_table_once(spark):
    table = _table(spark)
    version = table.merge(spark.createDataFrame([(1, 1, "a"), (2, 1, "a")], SCHEMA))
    merged = table._merged(spark.createDataFrame([(1, 2, "b")], SCHEMA), version)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 2  # the table and the batch


def test_listings_and_calendars_by_scrape(spark, data_root):
    """Scrapes merged newest first, one of them twice, give the tables merged at once."""
    data_dir = os.path.join(data_root, "odd")
    t, folder = Tables(spark, data_dir), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    listings = current_listings_table(spark, f"{folder}/listings")
    nights = current_calendar_table(spark, f"{folder}/nights")
    scrapes = sorted((r[0] for r in t.listings.select("scrape_id").distinct().collect()), reverse=True)
    for scrape in [*scrapes[:3], scrapes[1]]:
        listings.merge(t.listings.where(f"scrape_id = {scrape}"))
        nights.merge(typed_nights(t.calendar.where(f"scrape_id = {scrape}")))
    listings.merge(t.listings)
    nights.merge(typed_nights(t.calendar))
    sql = "SELECT {} FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1"
    assert_same_rows(listings.read().collect(), duck(data_dir).execute(sql.format(", ".join(LISTINGS_SCHEMA.names))).fetchall())
    merged, once = nights.read(), current_calendar(spark, data_dir)
    assert merged.count() == once.count() and merged.exceptAll(once).isEmpty()
