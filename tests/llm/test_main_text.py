"""Tests for main text extraction. All inline HTML pages are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.main_text import extract_main_text, extract_page_text
from starmart.llm.queries import page_texts
from tests.comparison import make_df
from tests.llm.corpora import sort_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields were under water. Nobody was hurt, the mayor said."
SECOND_PARAGRAPH = "Repairs will take a month; until then, the old bridge stays closed, and buses take the road over the hill."
ARTICLE = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Next</h2><ul><li>Pumps<li>Sand</ul><p>{SECOND_PARAGRAPH}<p>Yes."
EXPECTED = f"Flood\n{FIRST_PARAGRAPH}\nNext\nPumps\nSand\n{SECOND_PARAGRAPH}\nYes."
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Another story, which is also long and has commas.</a></li>" * 8
    + "</ul>"
)
USER_COMMENTS = "<p>I think, frankly, that this is wrong. And I will explain why, at length, in several sentences. Really!</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<section id='comments'>{USER_COMMENTS * 20}</section></main><aside>{USER_COMMENTS}</aside><footer>{USER_COMMENTS}</footer>",
    "named": f"<div class='cookie-notice'>{USER_COMMENTS}</div>"
    f"<div class='page has-sidebar'><div id='content'>{ARTICLE}</div>"
    f"<div class='sideBar widget'>{USER_COMMENTS}</div><div class='userComments'>{USER_COMMENTS * 20}</div></div>",
    "nameless": f"<div>{LINKS}</div><div><p>We use cookies.</p><p>Agree?</p></div><div>{ARTICLE}</div>"
    f"<div>{f'<div>{USER_COMMENTS}</div>' * 4}</div><div>Copyright 2020, all rights reserved.</div>",
    "meaningless names": f"<div class='a'><div class='b'>{LINKS}</div><div class='c'>{ARTICLE}</div>"
    f"<div class='d'>{USER_COMMENTS * 3}</div></div>",
    "numbered names": f"<div class='c1'>{LINKS}</div><div class='c2'>{ARTICLE}</div>"
    f"<div class='c3'>{USER_COMMENTS * 3}</div>",
    "table": f"<table><tr><td>{LINKS}<p>Call us.<td>{ARTICLE}</table>",
    "form around all": f"<form><div>{ARTICLE}</div><div><form><p>Sign up, it is free.</p></form></div></form>",
    "clutter inside": f"<article><div class='share'>Share this.</div>{ARTICLE}<div class='ad'>{USER_COMMENTS}</div>{LINKS}"
    f"<form>{USER_COMMENTS}</form><p hidden>No.</p><script>a = '</p>x'</script><button>Go</button></article>",
    "split article": f"<div class='x'><h1>Flood</h1>"
    f"<div class='y'>{ARTICLE.removeprefix('<h1>Flood</h1>')}</div></div>",
    "wrapped": f"<div class='wrap with-ads'><div class='top'><h1>Site</h1></div><div class='header'>{USER_COMMENTS}</div>"
    f"<div class='text tag-cookies'>{ARTICLE}</div><div class='end'>{USER_COMMENTS * 9}</div></div>",
    "header in main": f"<header><p>Site</p></header><main><header><h1>Flood</h1></header>"
    f"{ARTICLE.removeprefix('<h1>Flood</h1>')}</main>",
    "misnamed article": f"<article class='comments-enabled'>{ARTICLE}</article><div id='comments'>{USER_COMMENTS * 20}</div>",
    "misnamed frame": f"<div class='layout-sidebar'><main>{ARTICLE}</main></div><div id='replies'>{USER_COMMENTS * 20}</div>",
    "nested comments": f"<article>{ARTICLE}<section>{f'<article>{USER_COMMENTS}</article>' * 9}</section>"
    f"<ol class='commentlist'><li>{USER_COMMENTS}</ol><div id='respond'><h3>Leave a reply</h3></div></article>",
    "bare": f"<title>Tab</title>{LINKS}{ARTICLE}",
}
MARKUP_FRAGMENTS = [
    *re.findall("<[^>]*>|[^<]{1,9}", " ".join(LAYOUTS.values())),
    "<",
    "&#",
    "<!",
    "<![",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><body class='comments-open'>{LAYOUTS[layout]}"
        )
        == EXPECTED
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b\n\t&lt;i&gt; &#233;&#x1F642;&nbsp;c<br>d<b>e</b><!-- <p>no -->f </p>",
            "a&b <i> é🙂 c def",
        ),
        (
            "<div>One, two.<p>Three.</p>Four, five.</div>",
            "One, two.\nThree.\nFour, five.",
        ),
        ("<pre>x = 1 <span class='comment'># one</span></pre>", "x = 1 # one"),
        (
            "<p>See <a href='/a'>this</a>, please.<p><a href='/b'>Source</a>",
            "See this, please.\nSource",
        ),
        (
            "<p>The <b class='search-hit'>sea</b> <i class='ad'>Buy</i> rose. <a class='share'>Send",
            "The sea rose.",
        ),
        ("just text </b></div><![if x]>", "just text"),
        (
            f"<nav>{LINKS}</nav>{LINKS}<div class='ad'>Buy, now.</div><footer>Bye.</footer>",
            "",
        ),
        ("<div>" * 5000 + "Deep.", "Deep."),
    ],
    ids=range(8),
)
def test_extracts_expected_text_blocks(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n")
    )


def test_preserves_null_empty_duplicate_and_large_rows(spark):
    long_page = f"<p>{FIRST_PARAGRAPH}" * 20000
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, "<p>Hi.", "old"),
        (2, "<p>Hi.", "old"),
        (3, long_page, "old"),
    ]
    pages_df = make_df(spark, "page_id bigint, html string, text string", *rows)
    expected = [
        (1, ""),
        (None, ""),
        (2, "Hi."),
        (2, "Hi."),
        (3, "\n".join([FIRST_PARAGRAPH] * 20000)),
    ]
    assert sort_rows(extract_main_text(pages_df).collect()) == sort_rows(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, data_folder):
    def build_expected_row(page: dict) -> tuple:
        blocks = re.split(
            "<(?:h1|p)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{data_folder}/sf0.01/pages.parquet").to_pylist()
    assert sort_rows(page_texts(spark, f"{data_folder}/sf0.01").collect()) == sort_rows(
        map(build_expected_row, pages)
    )
