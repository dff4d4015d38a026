"""Worksheet operators on small tables built here, including nulls and repeated keys."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomlens.operators import selection as S
from roomlens.operators.aggregates import minmax_scale, sole_value
from roomlens.sources.feed import read_encoded


def test_member_and_range_filters(spark):
    df = spark.createDataFrame([("a", 1), ("b", 5), (None, 7), ("c", None)], "name string, n int")
    assert S.filter_members(df, "name", None).count() == 4
    assert {r["name"] for r in S.filter_members(df, "name", ["a", "c"]).collect()} == {"a", "c"}
    assert {r["name"] for r in S.filter_member_range(df, "name", "a", "b", keep_null=True).collect()} == {"a", "b", None}
    assert [r["n"] for r in S.filter_range(df, "n", 5, None).orderBy("n").collect()] == [5, 7]


def test_keep_groups_and_selection(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, None)], "id long, w long")
    assert sorted(r["id"] for r in S.keep_groups(df, "id", "w").collect()) == [1, 1]
    sel = spark.createDataFrame([(2,), (2,)], "id long")
    assert [r["id"] for r in S.filter_by_selection(df, sel, ["id"]).collect()] == [2]


def test_records_less_one_differs_from_excess(spark):
    df = spark.createDataFrame([("k", 1), ("k", 1), ("k", 1)], "k string, number_of_records long")
    assert S.records_less_one(df, ["k"]).first()["records_less_one"] == 2
    assert S.excess_records(df, ["k"]).first()["excess_records"] == 0


def test_sort_manual_labels_and_constants(spark):
    df = spark.createDataFrame([("mean_price",), ("listings",), ("other",), ("hosts",)], "m string")
    order = [r["m"] for r in S.sort_manual(df, "m", ["listings", "hosts", "mean_price"]).collect()]
    assert order == ["listings", "hosts", "mean_price", "other"]
    labelled = S.label_values(df, "m", {"listings": "Listings"}).collect()
    assert {r["m_label"] for r in labelled} == {"Listings", "hosts", "mean_price", "other"}
    assert S.add_constants(df, {"number_of_records": 1}).first()["number_of_records"] == 1


def test_sole_value_and_scaling(spark):
    df = spark.createDataFrame([("x", "a"), ("x", "a"), ("y", "a"), ("y", None), ("z", "a"), ("z", "b")],
                               "g string, v string")
    got = {r["g"]: (r["v"], r["v_many"]) for r in df.groupBy("g").agg(*sole_value("v", "v")).collect()}
    assert got == {"x": ("a", False), "y": ("a", False), "z": (None, True)}
    nums = spark.createDataFrame([(10.0, 1.0), (20.0, 1.0), (40.0, None)], "a double, b double")
    scaled = sorted((r["a"], r["b"]) for r in minmax_scale(nums, ["a", "b"]).collect())
    assert scaled[0] == (0.0, None) and abs(scaled[1][0] - 1 / 3) < 1e-12 and scaled[2] == (1.0, None)


def test_measure_table_positions(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 4.0)], "id long, p double")
    rows = S.measure_table(df, [("n", F.count("id")), ("mean", F.avg("p"))]).collect()
    assert [(r["measure"], r["value"], r["position"]) for r in rows] == [("n", 2.0, 1), ("mean", 3.0, 2)]


def test_read_encoded_windows_1252(spark, tmp_path):
    path = tmp_path / "words.csv"
    # made-up word-count rows; the apostrophe is the Windows-1252 byte 0x92
    path.write_bytes(b"Word,Neighborhood,Count\r\ncaf\xe9,Lake \x92n Park,3\r\n")
    schema = T.StructType([T.StructField("Word", T.StringType()), T.StructField("Neighborhood", T.StringType()),
                           T.StructField("Count", T.LongType())])
    df = read_encoded(spark, str(path), schema, "windows-1252")
    assert df.collect()[0].asDict() == {"Word": "café", "Neighborhood": "Lake ’n Park", "Count": 3}


def test_drop_columns_and_stringify(spark):
    df = spark.createDataFrame([(1, None, 2.5)], "id long, a string, b double")
    assert S.drop_columns(df, ["a", "not_there"]).columns == ["id", "b"]
    row = S.stringify(df, ["a", "b"], missing="nan").first()
    assert (row["a"], row["b"]) == ("nan", "2.5")
    assert S.select_text(df, ["a"]).columns == ["id", "a"]


def test_read_report_kinds(spark, tmp_path):
    from roomlens.sources.feed import read_report

    path = tmp_path / "counts.csv"
    # made-up word-count report with a quoted comma and a newline inside a value
    path.write_text('Word,Count,Neighborhood\n"cozy",3,"North, ""Old""\nTown"\n', encoding="utf-8")
    row = read_report(spark, str(path), "summary_word_counts").first()
    assert row.asDict() == {"Word": "cozy", "Count": 3, "Neighborhood": 'North, "Old"\nTown'}


def test_filter_aggregated_linked_and_distinct(spark):
    df = spark.createDataFrame([("a", 1, 100.0), ("a", 1, 100.0), ("b", 0, 20.0), ("c", 3, 5000.0)],
                               "k string, beds long, price double")
    kept = S.filter_aggregated(df, ["k"], {"beds": F.max("beds"), "price": F.max("price")},
                               {"beds": (1, None), "price": (10, 4800)})
    assert [r["k"] for r in kept.collect()] == ["a"]
    a, b = S.filter_linked([df, df.select("k")], "k", "b")
    assert a.count() == 1 and b.count() == 1
    assert sorted(r["k"] for r in S.distinct_members(df, ["k"]).collect()) == ["a", "b", "c"]


def test_read_inferred(spark, tmp_path):
    from roomlens.sources.feed import read_inferred

    path = tmp_path / "metrics.csv"
    path.write_text('id,length_of_summary,summary\n1,12,"two\nlines"\n2,,x\n', encoding="utf-8")
    rows = {r["id"]: r for r in read_inferred(spark, str(path)).collect()}
    assert rows[1]["length_of_summary"] == 12 and rows[1]["summary"] == "two\nlines"
    assert rows[2]["length_of_summary"] is None
