"""Main text extraction on pages made up for the tests."""

import random

import numpy as np
import pytest

from carelake.llm import main_text as mt


@pytest.fixture(scope="module")
def trees(spark):
    return mt.fit_trees(spark, pages=250)


def test_held_out_layouts(trees):
    rng, scores = random.Random(77), []
    for _ in range(80):
        nodes, pieces = mt.parse(mt.example_page(rng))
        parts = []
        for node in nodes:
            parts.append(node.part or (parts[node.parent] if node.parent >= 0 else ""))
        wanted = set(mt.article_text(pieces, np.array(parts) == "main").split("\n"))
        found = set(mt.article_text(pieces, mt.decode(nodes, trees.probabilities(mt.features(nodes, pieces)))).split("\n"))
        scores.append(2 * len(wanted & found) / (len(wanted) + len(found)))
    assert np.mean(scores) > 0.95


def test_text_of_a_page_and_odd_rows(spark, trees):
    page = (
        "<html><body><nav><ul><li><a href=/a>Home</a></li></ul></nav><article><h1>A &amp; B</h1><script>x('<p>')</script>"
        "<p>One\n  two&nbsp;three, four.<br>five<p>Six <b>sev</b>en.<!-- no --></article><footer>&copy; us</footer>"
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (1, "u", page), (None, "u", "<<<>"), (5, "u", "<div " * 50)]
    found = mt.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), trees).collect()
    assert len(found) == 6
    assert [r["text"] for r in found if r["page_id"] == 1] == ["A & B\nOne two three, four. five\nSix seven."] * 2
    assert [r["n_chars"] for r in found if r["page_id"] in (2, 3)] == [0, 0]


@pytest.mark.parametrize("begin", ["<body>", "", "</head><body>", "<noscript><img src=x><body>"])
@pytest.mark.parametrize("text", ["<p>One two.</p>", "One two.", "<custom-part>One two.</custom-part>"])
def test_a_head_ends_where_the_body_begins(begin, text):
    page = f"<html><head><meta charset=utf-8>\n<title>Name</title>\n<script>x()</script>{begin}{text}</html>"
    assert "".join(t for _, t in mt.parse(page)[1] if t).strip() == "One two."


def test_decoding_takes_nothing_back_below_a_cut():
    nodes = [mt.Node("html", -1), mt.Node("article", 0), mt.Node("div", 1), mt.Node("p", 2), mt.Node("p", 1)]
    chosen = mt.decode(nodes, np.array([0.01, 0.99, 0.001, 0.6, 0.9]))
    assert chosen.tolist() == [False, True, False, False, True]


@pytest.mark.parametrize(
    "page",
    [
        "<p title=it's>One don't stop.</p><p>Two.</p>",
        "<p title='a > b' lang=\">\">One don't stop.</p><p>Two.",
        '<p class="open>One don\'t stop.</p><p>Two.</p>',
        "</b></p><p =x / id = 'a'>One don't stop.</i><p>Two.</p><b class=x",
    ],
)
def test_quotes_and_broken_tags_take_no_text(page):
    assert [t for _, t in mt.parse(page)[1] if t] == ["One don't stop.", "Two."]


@pytest.mark.parametrize("part", ["<a ", '<a b="', "<!", "</b>", "<b><hr>", "<div></i>", "<head><body>"])
def test_reading_time_grows_with_length(part):
    """Made-up broken markup, which would take hours if every tag looked through the page or the open elements."""
    nodes, _ = mt.parse("<div>" * 100_000 + part * 100_000)
    assert len(nodes) > 100_000
