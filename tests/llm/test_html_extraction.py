"""Test HTML extraction on synthetic pages with known main text, and the minimum cut against brute force."""

import html
import itertools
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    assert_extra_columns_preserved,
    with_extra_columns,
    make_documents_df,
    records,
)
from tickloom.llm import html_extraction, jobs
from tickloom.llm.html_blocks import parse_blocks
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.min_cut import min_cut_source_side
from tickloom.llm.starters.pages import generate_labelled_pages

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower meadows had turned into a lake."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, as their parents had done, and waited for the water to fall."
UNRELATED_PARAGRAPH = "This sentence reads like any other prose, but it is no part of what the page is about at all."
ARTICLE_HTML = (
    f"<h1>The flood</h1><p>{FIRST_PARAGRAPH}</p><p>Again.</p><p>{SECOND_PARAGRAPH}</p>"
)
COMMENT_HTML = f"<article><p>{UNRELATED_PARAGRAPH}</p></article>"
NAV_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">Latest news</a></ul>'
FUZZ_FRAGMENTS = [
    *"<>/&#;=\"' x",
    "<![",
    "<!--",
    "<p>",
    "</p>",
    "<li>",
    "<a href>",
    "</a>",
    "<br/>",
    "<div",
    "9" * 5000,
]
LAYOUTS = {
    "landmarks": f"<header><h1>The Daily</h1>{NAV_HTML}</header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{UNRELATED_PARAGRAPH}</p></aside></main><footer>{UNRELATED_PARAGRAPH}</footer>",
    "classes": f'<div id="top-menu">{NAV_HTML}</div><div class="cookieBar"><p>{UNRELATED_PARAGRAPH}</p></div>'
    f'<div class="entry tag-social">{ARTICLE_HTML}</div><div class="sidebar"><p>{UNRELATED_PARAGRAPH}</p></div>',
    "comments": f'<article>{ARTICLE_HTML}<section id="comments">{COMMENT_HTML * 9}</section></article>',
    "insets": f'<article><header><h1>The flood</h1></header><p>{FIRST_PARAGRAPH}</p><div class="ad-slot"><p>{UNRELATED_PARAGRAPH}</p></div>'
    f"<p>Again.</p><form><p>{UNRELATED_PARAGRAPH}</p><button>Go</button></form><p>{SECOND_PARAGRAPH}</p><p hidden>{UNRELATED_PARAGRAPH}</p></article>",
    "wrapped": f'<form><div class="layout-sidebar"><div>{ARTICLE_HTML}</div><nav>{NAV_HTML}</nav></div></form>',
    "bare": f"<div>{NAV_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_HTML}</div><div>&copy; 2024 The Daily</div>",
    "table": f"<table><tr><td>{NAV_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    "sections": f"<main><header><h2>The flood</h2></header><section><p>{FIRST_PARAGRAPH}</p></section><div>Again.</div>"
    f"<section><p>{SECOND_PARAGRAPH}</p></section><section><h2>3 comments</h2>{COMMENT_HTML * 3}</section></main>",
    "outside": f"<div><p>{UNRELATED_PARAGRAPH}</p></div><article>{ARTICLE_HTML}</article><div><p>{UNRELATED_PARAGRAPH}</p><p>{UNRELATED_PARAGRAPH}</p></div>",
}


@pytest.fixture(scope="module")
def model(spark):
    return html_extraction.train(generate_labelled_pages(spark))


@given(
    st.lists(st.integers(-5, 5), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=12),
)
def test_min_cut_finds_lowest_cost_labelling(node_scores, edges):
    def cost(source_side):
        cut_capacity = sum(
            capacity
            for src, dst, capacity in edges
            if (src in source_side) != (dst in source_side)
        )
        return cut_capacity - sum(node_scores[node] for node in source_side), len(
            source_side
        )

    labellings = (
        set(itertools.compress(range(7), mask))
        for mask in itertools.product([0, 1], repeat=7)
    )
    assert min_cut_source_side(node_scores, edges) == min(labellings, key=cost)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(model, layout):
    assert (
        extract_main_text(LAYOUTS[layout], model)
        == f"The flood\n{FIRST_PARAGRAPH}\nAgain.\n{SECOND_PARAGRAPH}"
    )


def test_parser_strips_markup_decodes_entities_and_collapses_whitespace():
    page = """<title>No</title><script>a = "</p>";</script><style>p {}</style><!-- <p>No --><p title="a > b"><b>R&amp;D
        &lt;b&gt;&nbsp;caf&#233;<br>un<i>split</i><p>1 < 2<br> <br>Next</h2><div>Open"""
    assert [block.text for block in parse_blocks(page)[0]] == [
        "R&D <b> café unsplit",
        "1 < 2",
        "Next",
        "Open",
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_handles_malformed_html(model, fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_main_text("".join(fragments), model).split("\n")
    )


def test_smoothing_reduces_classifier_errors_on_held_out_pages(spark, model):
    pages = generate_labelled_pages(spark, 300, seed=5).collect()

    def count_errors(model):
        return sum(
            len(
                set(extract_main_text(page.html, model).splitlines())
                ^ set(page.text.splitlines())
            )
            for page in pages
        )

    assert count_errors(model) < count_errors(replace(model, adjacency=0, kinship=0))
    assert count_errors(model) < 0.02 * sum(
        len(parse_blocks(page.html)[0]) for page in pages
    )


def test_extracts_edge_case_pages_without_truncation(spark, model):
    lines = [f"{FIRST_PARAGRAPH} Part {number}." for number in range(15_000)]
    nested_html = "<article>" + "".join(f"<div><p>{line}</span>" for line in lines)
    pages_df = with_extra_columns(
        make_documents_df(
            spark,
            [nested_html, nested_html, "", f"<nav>{NAV_HTML}</nav>", None],
            [1, 1, 2, 3, None],
        )
    )
    rows = records(html_extraction.extract_content(pages_df, model, html="text"))
    assert [row["text"] for row in rows] == ["\n".join(lines)] * 2 + [""] * 3
    assert_extra_columns_preserved(rows)
    assert html_extraction.extract_content(
        pages_df.limit(0), model, html="text"
    ).isEmpty()


def test_job_extracts_article_element_from_sample_pages(spark, sample_dir):
    pages = (
        pq.read_table(f"{sample_dir}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    for row, page in zip(
        records(jobs.page_texts(spark, sample_dir)), pages, strict=True
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected_text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        assert (row["text"], row["n_chars"]) == (expected_text, len(expected_text))
