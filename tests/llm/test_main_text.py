"""Tests for HTML parsing, exact inference on DOM trees and extraction from held-out pages. All pages are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import generate_random_text
from wardmart.llm.dom import parse_pages
from wardmart.llm.main_text import extract_main_text, fit_extractor
from wardmart.llm.tree_model import NUM_FEATURES, STATES, TreeModel

LABELLED_PAGES_SCHEMA = "page_id long, url string, html string, text string"


def labelled_page(page_id: int, paragraphs: int | None = None) -> tuple:
    rng = random.Random(page_id)

    def render_section(tag: str, class_suffix: str, inner_html: str) -> str:
        return rng.choice(
            (
                f"<{tag}>{inner_html}</{tag}>",
                f"<div class='site-{class_suffix}'>{inner_html}</div>",
            )
        )

    def generate_sentence() -> str:
        return generate_random_text(rng, rng.choice((2, 15, 60))) + "."

    blocks = [
        generate_random_text(rng, 6),
        *(generate_sentence() for _ in range(paragraphs or rng.randint(1, 8))),
    ]
    body = [f"<p>{text}" for text in blocks[1:]]
    body.insert(
        rng.randrange(len(body)),
        render_section("aside", "ad", f"<p>{generate_sentence()}"),
    )
    comments = "".join(
        f"<div><b>{generate_random_text(rng, 1)}</b><p>{generate_sentence()}</div>"
        for _ in range(rng.randrange(5))
    )
    html = render_section("nav", "menu", "<li><a href=/>Home</a>" * 4) + render_section(
        "aside", "sidebar", f"<p>{generate_sentence()}"
    )
    html += render_section("article", "story", f"<h1>{blocks[0]}</h1>{''.join(body)}")
    html += f"<section>{comments}</section>" + render_section(
        "footer", "footer", generate_sentence()
    )
    return page_id, f"https://example.com/{page_id}", html, "\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    rows = [
        *map(labelled_page, range(400)),
        (None, None, "<p>x", "x"),
        (-1, None, None, ""),
        (-2, None, "<p>x", None),
    ]
    return fit_extractor(
        spark.createDataFrame(rows, LABELLED_PAGES_SCHEMA), max_pages=300
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<title>T</title><script>var t='</p>';</script><style>p{}</style><!-- <p>no --><p>a</p>",
            ["a"],
        ),
        (
            "<p>a &amp;lt; &#x1F600;\n\t b<b>c</b> <i title='>'>d<p><b>e<br>f<br> <br>g",
            ["a &lt; 😀 bc d", "e f", "g"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
            list("abcdefg"),
        ),
        (
            "</div>a<div hidden>b</div><p style='display: none'>c<p>d <button>e</button>",
            ["a", "d"],
        ),
        ("1 < 2 <![if x]>&#" + "9" * 5000 + ";", ["1 < 2 �"]),
        ("<div>" * 3000 + "deep", ["deep"]),
    ],
    ids=["unread", "inline", "implied ends", "hidden", "broken", "deep"],
)
def test_parses_html_into_text_blocks(html, texts):
    assert parse_pages([html, None, html]).texts == texts * 2


def test_marginals_match_brute_force_enumeration():
    forest = parse_pages(["<div><p>a</p>b</div>", "<p>c"]).forest
    rng = np.random.default_rng(7)
    model = TreeModel(
        rng.normal(size=(len(STATES), NUM_FEATURES)) / 3,
        rng.normal(size=(2, len(STATES), len(STATES))),
    )
    child_nodes = np.flatnonzero(forest.parent >= 0)
    expected = np.zeros((len(forest.parent), len(STATES)))
    for states in map(np.array, product(STATES, repeat=len(forest.parent))):
        score = model.node_weights[states[forest.feature_nodes], forest.features].sum()
        edges = (
            forest.is_text[child_nodes].astype(int),
            states[forest.parent[child_nodes]],
            states[child_nodes],
        )
        score += model.edge_weights[edges].sum()
        expected[np.arange(len(states)), states] += np.exp(score)
    assert model.marginals(forest)[0] == pytest.approx(expected / expected[0].sum())


def test_extracts_main_text_from_held_out_pages(spark, model):
    rows = [labelled_page(page_id) for page_id in range(1000, 1200)]
    actual = extract_main_text(
        spark.createDataFrame(rows, LABELLED_PAGES_SCHEMA), model
    ).collect()
    assert (
        len(
            {tuple(row) for row in actual}
            & {(page_id, url, text, len(text)) for page_id, url, _, text in rows}
        )
        >= 196
    )


def test_handles_long_duplicate_empty_and_null_pages(spark, model):
    long_page = labelled_page(1, paragraphs=6000)
    rows = [
        long_page,
        long_page,
        (2, None, None, "stale"),
        (3, "", "", None),
        (None, "", long_page[2], None),
    ]
    actual = extract_main_text(
        spark.createDataFrame(rows, LABELLED_PAGES_SCHEMA), model
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, long_page[1], long_page[3], len(long_page[3]))
    ] * 2 + [(2, None, "", 0), (3, "", "", 0)]


def test_fit_and_extract_handle_empty_input(spark):
    empty_df = spark.createDataFrame([], LABELLED_PAGES_SCHEMA)
    assert extract_main_text(empty_df, fit_extractor(empty_df)).collect() == []
