"""Vector search, vector near-duplicates and page extraction, against plain numpy or expected text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomlens.llm.extract import extract_main_text, main_text
from roomlens.llm.hilbert import hilbert_keys
from roomlens.llm.neighbours import nearest_neighbours
from roomlens.llm.vector_graph import near_vectors


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    rows = draw.standard_normal((600, 16)) * draw.uniform(0.5, 2, (600, 1))
    rows[100:140] = rows[99] + 0.1 * draw.standard_normal((40, 16))
    rows[200:205] = rows[7]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")


def test_near_vectors(table, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = np.arange(len(unit))
    for _ in range(10):
        label = np.where(near, label, len(unit)).min(axis=1)
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    assert len(found) == 605 and found[900].n_links == 0 and found[902].component_id == 902
    links = np.array([found[i].n_links for i in range(600)])
    assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.98 * (near.sum() - 600)
    assert [found[i].component_id for i in range(600)] == label.tolist()


def test_lone_pairs_beside_a_dense_group_count_their_links(spark):
    draw = np.random.default_rng(6)
    lone = draw.standard_normal((1500, 24))
    lone /= np.linalg.norm(lone, axis=1)[:, None]
    aside = draw.standard_normal(lone.shape)
    aside -= (aside * lone).sum(axis=1)[:, None] * lone
    twins = 0.93 * lone + np.sqrt(1 - 0.93**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    dense = lone[0] + 0.02 * draw.standard_normal((1500, 24))
    rows = np.concatenate([lone, twins, dense]).tolist()
    found = near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).toPandas()
    size = found.groupby("component_id").vec_id.transform("size")
    assert ((found.n_links > 0) == (size > 1)).all()
    pairs = found.set_index("vec_id").component_id.sort_index()
    assert (pairs[:1500].to_numpy() == pairs[1500:3000].to_numpy()).mean() >= 0.97


def test_vector_operators_with_an_empty_table_and_repeated_ids(spark, table):
    assert near_vectors(table.limit(0)).count() == 0 and nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    twice = table.where("vec_id < 30").union(table.where("vec_id < 5"))
    assert near_vectors(twice).count() == 35
    assert nearest_neighbours(twice, F.lit(True), k=40).count() == 30 * 29


def test_nearest_neighbours(table, vectors):
    rows = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for query in range(0, 600, 20):
        own = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        scores = (vectors * vectors[query]).sum(axis=1)
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]], atol=1e-12)
        scores[query] = -np.inf
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(600), -scores))[:10]))
    assert hits >= 0.9 * 300


def test_neighbours_in_a_small_table_are_all_rows(spark):
    rows = np.random.default_rng(1).standard_normal((21, 16)).tolist()
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id int, embedding array<double>")
    assert nearest_neighbours(table, F.lit(True), k=20).count() == 21 * 20


@pytest.mark.parametrize("group", [0, 4950])
def test_neighbours_beside_a_long_vector_and_a_dense_group(spark, group):
    vectors = np.random.default_rng(2).standard_normal((5000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[50 : 50 + group] = vectors[50]
    vectors[1] *= 100
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>")
    rows = nearest_neighbours(table, F.col("vec_id") < 40, k=20).collect()
    assert len(rows) == 40 * 20
    scores = vectors[:40] @ vectors.T
    scores[np.arange(40), np.arange(40)] = -np.inf
    least = np.sort(scores, axis=1)[:, -20]
    assert sum(r.score >= least[r.query_id] - 1e-9 for r in rows) >= 0.95 * len(rows)


def test_hilbert_keys_step_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


PAGE = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie notice">We use cookies, sorry.</div>
<div id="content"><h1>News &amp; more</h1><p>The first paragraph is long,   has marks, and matters.<p>So does the second one; it follows here.<br>A line.</div>
<div class="comments"><p>Great post, thanks a lot, really.</p></div><form>Name</form><footer>&copy; all, of us.</footer><script>var a = "<p>no</p>";</script>"""


def test_main_text():
    assert main_text(PAGE) == "News & more\nThe first paragraph is long, has marks, and matters.\nSo does the second one; it follows here.\nA line."


TEXT = "<p>The first paragraph is long, has marks, and matters to all.</p><p>So does the second one; it follows here, as it should.</p>" * 3


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body><div>{}</div></body></html>",
    "<head><title>T</title><meta charset=utf-8>{}",
    "<body><div class='content has-sidebar'>{}</div><div class='sidebar'><p>Weather, and more.</p></div></body>",
    "<body><div class='sidebar-right comments-open'><h1>News</h1>{}<div class='comments'><p>Great post, thanks.</p></div></div><p>All, of us.</p></body>",
    "<body><form action='/'><div class='widget'>{}</div></form></body>",
    "<body><div><svg class='icon'/>{}</div></body>",
    "<body><div><svg><path d='M0'/><title>Icon</title></svg>{}</div></body>",
])
def test_articles_in_unusual_markup(page):
    text = main_text(page.format(TEXT))
    assert text.count("The first paragraph") == text.count("So does the second") == 3
    assert "Great post" not in text and "Weather" not in text


def test_linked_parts_and_heads_of_an_article_stay():
    head = "<div class='article-header'><h1><a href='/a'>A headline</a></h1><p>A lead, in short.</p></div>"
    page = f"<body><div class='links'><a href='/'>Home</a></div><div class='story'>{head}{TEXT}<ul><li><a href='/b'>A source</a></li></ul></div></body>"
    text = main_text(page)
    assert text.startswith("A headline\nA lead, in short.\nThe first") and text.endswith("\nA source")
    assert "Home" not in text


def test_long_comments_do_not_replace_a_short_article():
    page = "<body><div id='post'><h1>News</h1><p>A short one, but it counts.</p></div><div class='comments'>{}</div></body>"
    assert main_text(page.format(TEXT * 20)) == "News\nA short one, but it counts."


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "<p", "c"), (4, PAGE, "d")], "page_id long, html string, text string")
    found = {r.page_id: r for r in extract_main_text(pages.withColumn("_page", F.col("page_id"))).collect()}
    assert all(row._page == i for i, row in found.items())
    assert [found[i].n_chars for i in (1, 2)] == [0, 0] and found[4].n_chars == len(found[4].text) > 0
