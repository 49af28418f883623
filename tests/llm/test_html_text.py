"""Tests for main content extraction from HTML. All pages are synthetic."""

import time
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df
from tripgauge.llm.html_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from tripgauge.llm.min_cut import solve_min_cut

FIRST = generate_text(1, 60) + "."
SECOND = generate_text(2, 40) + "."
TALK = generate_text(3, 45) + "."
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Yes</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title {FIRST} Yes {SECOND}"
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5)) + "</ul>"
)
FRAGMENTS = [*"<>/='\" &px", "<p>", "</p>", "<div", "<!--", "<a href>", "</a>"]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{TALK * 9}</article></section></main>
        <aside><p>{TALK}</aside><footer>&copy; Site</footer>""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookie-notice"><p>{TALK}</div>
        <div id="mainContent">{ARTICLE_HTML}<div class="ad">Buy.</div></div>
        <div class="sidebar"><p>{TALK}</div><form><label>Name <input></label></form>""",
    "nameless boxes": f"""<div class="x1">{MENU}</div><div><div>{ARTICLE_HTML}</div>
        <div><h3>Readers</h3>{f"<div><b>Kim</b><p>{TALK}</p></div>" * 4}</div></div>
        <div>All rights reserved.</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    "page-wide form": f"<form><div>{MENU}</div><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "no boxes": f"<body><div>{MENU}</div>{ARTICLE_HTML}<div><div><div>Imprint</div></div></div>",
    "sections": f"""<main><header><h1>Title</h1></header><div><p>{FIRST}<p>Yes</div>
        <div><p>{SECOND}</div></main><div><p>{TALK}</div>""",
    "long side text": f"""<title>Title - Site</title><div><h1>Site</h1></div><div>{ARTICLE_HTML}</div>
        <div><p>{TALK * 9}</div>""",
    "links in the article": f"<article>{ARTICLE_HTML}{MENU}</article>",
    "title in a header": f"<article><header>{ARTICLE_HTML.replace('<p>', '</header><p>', 1)}</article>",
}

OPENING = f"<h1>Title</h1><p>{FIRST}<p>Yes</p>"
ENDING = f"<p>{SECOND}</p>"
ADVERT = "<div class='ad'>Buy.</div>"
SPLIT_LAYOUTS = {
    "two articles": f"<article>{OPENING}</article><article>{ENDING}</article>",
    "wrapped articles": f"<div><article>{OPENING}</article></div><div><article>{ENDING}</div>",
    "around an advert": f"<div>{OPENING}</div>{ADVERT}<div>{ENDING}</div>",
    "around a picture": f"<div>{OPENING}</div><div><img src='x'></div><div>{ENDING}</div>",
}


@given(st.data())
def test_min_cut_finds_minimum_cost_labelling(data):
    unary_scores = data.draw(st.lists(st.integers(-9, 9), min_size=2, max_size=7))
    node_strategy = st.integers(0, len(unary_scores) - 1)
    edge_strategy = st.tuples(node_strategy, node_strategy, st.integers(0, 6)).filter(
        lambda edge: edge[0] != edge[1]
    )
    edges = data.draw(st.lists(edge_strategy, max_size=12))

    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(unary_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    optimal_labels = min(
        product([False, True], repeat=len(unary_scores)), key=compute_cost
    )
    assert solve_min_cut(unary_scores, edges) == list(optimal_labels)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("title", ["", "<title>Title - Site</title>"])
@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_across_two_containers(layout, title):
    page = f"{title}<div>{MENU}</div>{SPLIT_LAYOUTS[layout]}<div>All rights reserved.</div>"
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("between", ["", ADVERT])
def test_keeps_high_scoring_prose_outside_main_container(between):
    page = f"<article>{ARTICLE_HTML}</article><div><p>{TALK}{between}<p>{FIRST}</div><div>{MENU}</div>"
    assert extract_page_text(page) == f"{ARTICLE_TEXT} {TALK} {FIRST}"


def test_paragraph_biased_weights_keep_prose_outside_article_but_drop_boilerplate():
    weights = (-3.0, 0.2, -1.5, -1.5, 10.0, 7.5)
    boilerplate = "<div><p>All rights reserved.<p>Imprint</div>"
    page = (
        f"<article>{ARTICLE_HTML}</article><div><p>{TALK}<p>{FIRST}</div>{boilerplate}"
    )
    assert extract_page_text(page, weights) == f"{ARTICLE_TEXT} {TALK} {FIRST}"


def test_keeps_link_between_content_blocks_but_drops_isolated_link():
    link = "<p><a href='/x'>See this</a></p>"
    assert extract_page_text(f"<article>{link}</article>") == ""
    assert "See this" in extract_page_text(
        f"<article><p>{FIRST}{link}<p>{SECOND}</article>"
    )


def test_strips_markup_and_decodes_character_references():
    page = """<title>T</title><style>p{}</style><article><script>x="</p><p>no"</script>
        <!-- <p>no --><p title="a>b">Fish &amp;\n <b>ch</b>ips&#33;<br>1 < 2&nbsp;&eacute;
        <span hidden>no</span>"""
    assert extract_page_text(page) == "Fish & chips! 1 < 2 é"


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<div>x", "<p>Word.", "<b>", "<a x='", "<!--", "</i>", "<"]
)
def test_long_and_deeply_nested_pages_take_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 30_000)
    assert time.process_time() - start_time < 20


def test_handles_very_long_numeric_character_references():
    assert (
        extract_page_text(f"<article><p>a &#{'9' * 5000}; &#{'0' * 5000}65;") == "a � A"
    )


def test_fitted_classifier_extracts_split_articles_in_full(spark):
    pages_df = make_df(
        spark, "layout string, html string", (LAYOUTS | SPLIT_LAYOUTS).items()
    )
    assert_rows(
        extract_main_text(pages_df),
        [(name, ARTICLE_TEXT) for name in LAYOUTS | SPLIT_LAYOUTS],
    )


def test_fitted_classifier_handles_edge_case_rows(spark):
    rows = [(n, html, ARTICLE_TEXT) for n, html in enumerate(LAYOUTS.values())]
    rows += [rows[0], (None, None, ""), (20, "", ""), (21, f"<nav>{MENU}</nav>", "")]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string, text string", rows)
    )
    assert fit_block_classifier(pages_df) != list(PRIOR_WEIGHTS)
    result_df = extract_main_text(pages_df.withColumn("text", pages_df.page_id)).select(
        "page_id", "text"
    )
    assert_rows(result_df, [(page_id, text) for page_id, _, text in rows])
