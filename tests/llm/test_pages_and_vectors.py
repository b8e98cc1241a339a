"""Page texts, vector groups and the pipeline, on rows made up for the tests."""

import itertools
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import dom, embeddings, pages, queries
from encore.llm.components import connected_components

PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><div class="ad">Buy now, cheap.</div>
<article><h1>A  day at&nbsp;sea</h1><p>The <b>boat</b> left the harbour at dawn, with a crew of six &amp; one dog.<br>It rained.
<p>By noon the wind had turned, and they sailed home, tired but content with the day.</p></article>
<footer>&copy; The paper. All rights reserved.</footer>"""
TEXT = ("A day at sea\n\nThe boat left the harbour at dawn, with a crew of six & one dog. It rained.\n\n"
        "By noon the wind had turned, and they sailed home, tired but content with the day.")


def test_main_text_of_pages(spark):
    rows = [PAGE, None, "", "<", "<p", "<div>" * 3_000 + "deep", PAGE.replace("article", "div")]
    got = [r.t for r in spark.createDataFrame([(k, h) for k, h in enumerate(rows)], "k int, html string").coalesce(1)
           .select(pages.main_text(F.col("html"), pages.fit_pages()).alias("t")).collect()]
    assert got[0] == TEXT and got[1] == got[2] == "" and None not in got


def test_no_choice_contradicts_one_above():
    page = dom.read_page(PAGE)
    for seed in range(20):
        odds = np.random.default_rng(seed).normal(0, 4, len(page.tags))
        chosen = pages.main_elements(page, odds)
        for e in range(1, len(page.tags)):
            above = [page.parents[e]]
            while above[-1] > 0:
                above.append(page.parents[above[-1]])
            states = [chosen[a] for a in reversed(above)] + [chosen[e]]
            assert sum(a != b for a, b in zip(states, states[1:])) <= 2 - states[0]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(k, 0) for k in range(41)} | {(k, 100) for k in range(100, 160)}


@pytest.mark.parametrize("block_rows", [embeddings.BLOCK_ROWS, 16])
def test_vector_groups_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(12)
    rows = draw.normal(size=(200, 16))
    rows = np.concatenate([rows, rows[:60] + draw.normal(0, 0.05, (60, 16)), rows[:20], rows[:1] + draw.normal(0, 0.02, (80, 16))]).astype(np.float32)
    values = [r.tolist() for r in rows] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    table = spark.createDataFrame([(k, v, None) for k, v in enumerate(values)], "vec_id long, embedding array<float>, first int")
    got = {r.vec_id: r for r in embeddings.vector_groups(table).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = near.sum(axis=1) - 1
    found = np.array([got[k].n_links for k in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(len(rows), len(values)))
    assert embeddings.vector_groups(table.where("vec_id < 0")).count() == 0


def test_a_dense_group_keeps_its_links(spark):
    draw = np.random.default_rng(14)
    rows = np.concatenate([draw.normal(size=(1_000, 32)), draw.normal(size=32) + draw.normal(0, 0.2, (3_000, 32))]).astype(np.float32)
    table = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, embedding array<float>")
    found = np.array([r.n_links for r in embeddings.vector_groups(table).orderBy("vec_id").collect()])
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() > 1_000_000


def test_pipeline_stages_keep_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(10 ** 9, None, None, None, None), (10 ** 9 + 1, "", None, None, 0), (None, "one of a kind", None, None, None)], docs.schema)
    rows = docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, folder)
        assert kept.columns == docs.columns and kept.where("text = 'one of a kind'").count() == 1, name
        assert stage(spark, rows.limit(0), folder).count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert queries.held_out(F.lit(None)) is not None


def test_unclosed_tags_take_linear_time():
    start = time.perf_counter()
    page = dom.read_page("<b>" * 80_000 + "<p>x" * 80_000)
    assert time.perf_counter() - start < 20 and len(page.tags) == 160_001
    assert page.parents[-1] == page.parents[-2] == 80_000  # each paragraph ended the one before it


def test_vectors_that_lean_one_way_stay_in_many_cells():
    draw = np.random.default_rng(15)
    rows = draw.normal(size=(6_000, 64)) + draw.normal(size=64)  # cosines around 0.5
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    spread = embeddings.apart(rows, rows.mean(axis=0))
    centres = embeddings.spherical_kmeans(spread, 77)
    cells = embeddings.merged_cells(rows[embeddings.closest_rows(spread, centres)], 0.95)
    sizes = np.bincount(cells[(spread @ centres.T).argmax(axis=1)])
    assert len(sizes) > 60 and sizes.max() < 0.1 * len(rows)


def test_main_text_of_other_layouts():
    # Pages made up for the test: unnamed divs, a step that holds a link, and an article that lists links.
    model = pages.fit_pages()
    long = "The council voted on Tuesday to replace the old bridge over the river, after years of debate about its cost and safety."
    parts = ["New bridge approved", f"{long} {long}", long, "Yes.", f"{long} {long} {long}", f"{long} {long}"]
    news = (f"<div><div><a href='/'>Home</a> <a href='/w'>World</a> <a href='/s'>Sport</a></div><div>{''.join(f'<div>{p}</div>' for p in parts)}</div>"
            "<div>Related: <a href='/o'>Old bridge closes</a></div><div>Copyright 2026 The Paper</div></div>")
    steps = ["Turn off the water at the main valve.", "Buy a new washer from <a href='/shop'>a hardware shop</a> near you.", "Lift out the old washer."]
    how = ("<nav><a href='/'>Home</a><a href='/g'>Guides</a></nav><main><h1>How to fix a tap</h1><p>You need a few tools, and about an hour of time.</p>"
           f"<ol>{''.join(f'<li>{s}</li>' for s in steps)}</ol><p>Turn the water on again, and check for drips.</p></main><footer>Terms apply</footer>")
    books = [f"The long voyage, part {k}" for k in range(10)]
    listed = ("<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>Blog</a></li></ul></nav><article><h1>Ten good books about the sea</h1>"
              f"<p>These are the books that our readers liked most.</p><ul>{''.join(f'<li><a href=/b>{b}</a></li>' for b in books)}</ul></article>"
              "<footer><a href='/t'>Terms</a></footer>")
    want = [parts, ["How to fix a tap", "You need a few tools, and about an hour of time.", steps[0], "Buy a new washer from a hardware shop near you.",
                    steps[2], "Turn the water on again, and check for drips."],
            ["Ten good books about the sea", "These are the books that our readers liked most.", *books]]
    for source, blocks in zip((news, how, listed), want):
        page = dom.read_page(f"<html><body>{source}</body></html>")
        got = pages.text_of(page, pages.main_elements(page, model.log_odds(pages.element_features(page))))
        assert got.split("\n\n") == blocks


def test_best_labelling_equals_trying_all_of_them():
    draw = np.random.default_rng(16)
    for _ in range(40):
        n = int(draw.integers(2, 8))
        page = dom.Page(["div"] * n, [""] * n, [-1] + [int(draw.integers(0, e)) for e in range(1, n)])
        odds = draw.normal(0, 3, n)
        best = -np.inf
        for states in itertools.product(range(3), repeat=n - 1):  # outside, inside, cut out
            s = (0, *states)
            steps = [(s[page.parents[e]], s[e]) for e in range(1, n)]
            if all(step in {(0, 0), (0, 1), (1, 1), (1, 2), (2, 2)} for step in steps):
                best = max(best, sum(odds[e] if s[e] == 1 else -odds[e] for e in range(1, n)) - pages.TURN * steps.count((1, 2)))
        chosen = pages.main_elements(page, odds)
        above = lambda e: chosen[page.parents[e]] and not chosen[e]
        got = sum(odds[e] if chosen[e] else -odds[e] for e in range(1, n)) - pages.TURN * sum(above(e) for e in range(1, n))
        assert np.isclose(got, best)
