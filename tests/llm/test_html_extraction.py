"""Tests for the minimum cut solver and HTML boilerplate removal."""

from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseloom.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from caseloom.llm.min_cut import find_min_cut_source_side
from tests.helpers import assert_rows
from tests.llm.texts import add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = (
    "The river rose all night, and by the morning the lower town stood under a metre of brown water. "
    * 3
    + "End."
)
MENU_HTML = "<ul>" + "<li><a href=/>Home</a>" * 5 + "</ul>"

NODE_STRATEGY = st.integers(0, 5)


@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(st.tuples(NODE_STRATEGY, NODE_STRATEGY, st.integers(0, 9))),
)
def test_min_cut_minimizes_cost_then_source_side_size(node_weights, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(node_weights, labels)
            if (weight > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    best_labels = min(product([False, True], repeat=6), key=compute_cost)
    assert find_min_cut_source_side(node_weights, edges) == {
        node for node in range(6) if best_labels[node]
    }


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<article><h1>A &amp; B</h1><p>caf&eacute;\n\t <b>bo</b>ld<br>up<p>&#x31;&lt;2",
            "A & B café bold up 1<2",
        ),
        (
            '<title>T</title><script>x="</p>"</script><style>p{}</style><!-- c --><article><p><b>Kept',
            "Kept",
        ),
        (
            f"<header>Site</header><nav>{MENU_HTML}</nav><main><p>Short.</main><aside><p>{ARTICLE_TEXT}</aside><footer>c",
            "Short.",
        ),
        (
            f'<article><p>A</p><div class="ad-slot">{ARTICLE_TEXT}</div><p>B</p><form><p>{ARTICLE_TEXT}</form></article>',
            "A B",
        ),
        (
            f'<article><p>A</p><section id="comments"><article><p>{ARTICLE_TEXT}</article></section></article>',
            "A",
        ),
        (
            f'<div class="cookieNotice"><p>{ARTICLE_TEXT}</div><div class="post has-sidebar tag-social"><p>A</div>',
            "A",
        ),
        (
            '<article><header><h1>Title</h1><p>By us</header><p hidden>No<p style="display: none">No<p>Yes',
            "Title Yes",
        ),
        (
            '<article><pre>x <span class="comment"># one</span></pre><table><tr><td>1<td>2</table>',
            "x # one 1 2",
        ),
        (
            f"<form><div>{MENU_HTML}</div><article><p>In a form</article></form>",
            "In a form",
        ),
        (
            f"<div>{MENU_HTML}</div><div><div>{ARTICLE_TEXT}</div><div>{ARTICLE_TEXT}</div></div><div>Imprint</div>",
            f"{ARTICLE_TEXT} {ARTICLE_TEXT}",
        ),
        ("</div></p><![odd]><article>" + "<div>" * 5000 + "deep", "deep"),
        (MENU_HTML, ""),
        ("<article><p>a<div>b</div>c</p>d</br>e</article>", "a b c d e"),
        (
            f'<article><p>A</p><div role="alert"><p>{ARTICLE_TEXT}</div><div class="notices">{ARTICLE_TEXT}</div><p>B',
            "A B",
        ),
    ],
    ids=range(14),
)
def test_extracts_main_text(html, expected):
    assert extract_page_text(html) == expected


def test_ambiguous_block_takes_label_of_neighbours():
    link = "<p><a href=/x>Source</a></p>"
    assert (
        extract_page_text(f"<article><p>A</p>{link}<p>B</p></article>") == "A Source B"
    )
    assert (
        extract_page_text(f"<article><p>A</p><div>{link * 4}</div><p>B</p></article>")
        == "A B"
    )


def test_handles_edge_case_rows(frame):
    long_html = "<article>" + "<p>word" * 30_000
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "v", "<main>x"),
        (3, "w", long_html),
        (1, "u", None),
    ]
    pages = add_conflicting_columns(frame(rows, PAGE_SCHEMA), "text features ticket")
    expected = [
        (1, "u", ""),
        (2, None, ""),
        (None, "v", "x"),
        (3, "w", " ".join(["word"] * 30_000)),
        (1, "u", ""),
    ]
    assert_rows(extract_main_text(pages, fit_block_classifier(pages)), expected)


def test_classifier_generalizes_to_pages_without_semantic_tags(frame):
    verse = "<p>The night is long.</p>" * 3
    weights = fit_block_classifier(
        frame(
            [(n, None, f"<nav>{MENU_HTML}</nav><article>{verse}") for n in range(5)],
            PAGE_SCHEMA,
        )
    )
    assert extract_page_text(MENU_HTML + verse) == ""
    assert extract_page_text(MENU_HTML + verse, weights) == " ".join(
        ["The night is long."] * 3
    )


def test_empty_input_returns_prior_weights_and_no_rows(frame):
    assert fit_block_classifier(frame([], PAGE_SCHEMA)) == PRIOR_WEIGHTS
    assert extract_main_text(frame([], PAGE_SCHEMA)).isEmpty()
