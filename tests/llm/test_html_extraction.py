"""Test main-text extraction on hand-written synthetic pages, and the underlying CRF model."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.crf import LinearChainCRF, compute_marginals
from tablewright.llm.dom_blocks import leaf_blocks
from tablewright.llm.html_extraction import (
    extract_main_text,
    main_text,
    train_extractor,
)
from tablewright.llm.page_layouts import generate_labelled_pages
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"
TITLE = "A walk by the river"
FIRST = f"{prose(1, 50)}."
LAST = f"{prose(2, 35)}."
ARTICLE_LINES = [TITLE, FIRST, "Yes.", LAST]
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}<p>Yes.</p><p>{LAST}</p>"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/n'>News</a></ul>"
COMMENT_HTML = f"<p>{prose(3, 45)}.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}</footer>",
    "classes": f"<div id='topNav'>{NAV_LINKS_HTML}</div><div class='cookie-bar'>{COMMENT_HTML}</div>"
    f"<div class='post-body'>{ARTICLE_HTML}</div>"
    f"<div id='comments'><div class='content'>{COMMENT_HTML}</div></div>",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>&copy; 2020 <a href='/'>Terms</a></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Someone</table>",
    "wrapped": f"<form><div class='has-sidebar'><div>{ARTICLE_HTML}</div><div class='sidebar'>{COMMENT_HTML}",
    "interrupted": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class='ad'>Buy."
    f"</div><p>Yes.<script>write('</p>')</script><p>{LAST}<form><label>Mail</label></form>"
    f"<section class='comments'><article>{COMMENT_HTML * 3}</article></section></article>",
    "unnamed furniture": f"<div>{COMMENT_HTML}</div><article>{ARTICLE_HTML}</article><div>{COMMENT_HTML * 3}</div>",
    "alone": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(frame):
    pages = frame(
        PAGES_SCHEMA,
        (0, None, None),
        *((n, "", f"<p>{prose(-n, 60)}") for n in range(1, 30)),
    )
    return train_extractor(generate_labelled_pages(pages))


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, name):
    assert (
        main_text(f"<title>{TITLE} | Site</title>{LAYOUTS[name]}", model).split("\n")
        == ARTICLE_LINES
    )


def test_extracts_expected_text_from_edge_case_pages(frame, model):
    long_page = f"<article><h1>{TITLE}</h1>{f'<p><b>{FIRST}<br>' * 3000}"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{NAV_LINKS_HTML}"),
        *[(3, "u", long_page)] * 2,
    ]
    pages = with_conflicting_columns(frame(PAGES_SCHEMA, *rows)).selectExpr(
        "*", "'extra' AS text"
    )
    expected_texts = ["", "", "", *["\n".join([TITLE, *[FIRST] * 3000])] * 2]
    assert_rows_equal(
        extract_main_text(pages, model),
        [(*row[:2], t) for row, t in zip(rows, expected_texts)],
    )


def test_handles_empty_input(frame):
    untrained_model = train_extractor(frame("html string, text string"))
    assert main_text(ARTICLE_HTML, untrained_model) == ""
    assert extract_main_text(frame(PAGES_SCHEMA), untrained_model).collect() == []
    assert generate_labelled_pages(frame(PAGES_SCHEMA), layouts=3).count() == 3


def test_leaf_blocks_contain_decoded_visible_text():
    html = (
        "<head><title>no</title><style>p{}</style><p> a&amp;b \n <i>c</i>d&#233;&nbsp;e<!-- no -->"
        "<span hidden><span>no</span> no</span>"
        "<br>f<div hidden>no</div><div style='display: none'><p>no</div>&lt;g&gt;<![bogus]></span>"
    )
    assert [block.text for block in leaf_blocks(html)] == ["a&b cdé e", "f", "<g>"]
    assert len(leaf_blocks("<div>x" * 20_000)) == 20_000


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!?[&#;=' x0-", "<p>", "</p>", "<a href", "<li>", "<title>"]
        )
    )
)
def test_leaf_blocks_handles_malformed_html(fragments):
    assert all(
        block.text and block.features for block in leaf_blocks("".join(fragments))
    )


@pytest.mark.parametrize("length", [1, 2, 7])
def test_crf_decoding_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(size=length)
    transitions = rng.normal(size=(2, 2, 2))
    edge_types = rng.integers(2, size=length)
    labellings = np.array([*product((0, 1), repeat=length)])
    weights = np.exp(
        [
            labels @ scores
            + sum(
                transitions[t][pair]
                for t, pair in zip(edge_types[1:], pairwise(labels))
            )
            for labels in labellings
        ]
    )
    model = LinearChainCRF(
        {str(n): score for n, score in enumerate(scores.tolist())}, transitions.tolist()
    )
    decoded = model.decode([[str(n)] for n in range(length)], edge_types)
    assert decoded == labellings[weights.argmax()].tolist()
    node_marginals, _ = compute_marginals(
        scores, transitions[edge_types], [np.array([n]) for n in range(1, length)]
    )
    assert node_marginals == pytest.approx(weights @ labellings / weights.sum())
