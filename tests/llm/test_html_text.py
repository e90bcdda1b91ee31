"""Test text layout, visibility and malformed HTML recovery on synthetic pages."""

import html
import re
import time

import pytest

from fleetloom.llm.html_text import extract_text, render
from fleetloom.llm.queries import page_texts
from tests.llm.corpus import generate_fuzz_texts, read_sample_rows
from tests.support import collect_sorted_rows

LAYOUT_CASES = [
    (
        "<h1>A</h1><p>b  <i>c</i>\nd<br>e<div>f</div><div>g</div>",
        "A\n\nb c d\ne\n\nf\ng",
    ),
    ("<p><b>one<p>two</b> more", "one\n\ntwo more"),
    ("<b><p>one</b> line</p>after", "one line\n\nafter"),
    (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>",
        "- a\n  9. b\n  10. c\n      d\n- e",
    ),
    ("<ol><li value=4>a<li hidden>b<li>c", "4. a\n5. c"),
    ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>", "a\n  b\nc\n\n  d"),
    ("x<pre>\n a  b\n\n  <b>c</b>\n</pre>y", "x\n\n a  b\n\n  c\n\ny"),
    (
        "<table><th>Name<th>N<tr><td>中文字<td>1<tr><td><td>22",
        "Name    N\n中文字  1\n        22",
    ),
    (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>d<br>e",
        "a  b  c\n   d\n   e",
    ),
    (
        "<table>stray<caption>T<tfoot><td>z<tbody><td>a</table>b",
        "stray\n\nT\na\nz\n\nb",
    ),
    ("<table><td><table><td>a<td>b</table><td>c</table>", "a  b  c"),
    (
        "1 < 2 &amp;&nbsp;&#x1F600; &copy <a title='>'>x</a></p>y<a href='",
        "1 < 2 & 😀 © x\n\ny",
    ),
    ("<td>no</td> table</div></li>", "no table"),
]
HIDDEN_MARKUP = [
    "<script>'</p>x'</SCRIPT >",
    "<style>p{}</style><!-- <p>x --><!DOCTYPE x><?x?>",
    "<template><table><td>x</template><noscript><p>x</noscript>",
    "<span hidden>x<b>y</b></span>",
    "<span style='color:red; DISPLAY : none'>x</span>",
    "<span style='visibility:hidden'>x<b>y</b></span>",
    "<svg><title>x</title><path/></svg><svg/><dialog>x</dialog>",
]


@pytest.mark.parametrize("page, text", LAYOUT_CASES)
def test_layout(page, text):
    assert render(page) == (None, text)


@pytest.mark.parametrize("hidden", HIDDEN_MARKUP)
def test_hidden_content_is_omitted(hidden):
    assert render(f"a{hidden}b") == (None, "ab")


def test_visibility_is_scoped_to_element():
    page = "<p hidden>x<p>a<i style=visibility:hidden>y<b style=visibility:visible>b"
    assert render(page) == (None, "ab")


def test_random_markup_does_not_drop_or_duplicate_text():
    tags = "p div ul ol li dl dd table tr td th tbody caption b a pre h1 h2 select option button"
    fragments = [
        f"<{slash}{tag}>" for tag in tags.split() for slash in ("", "", "/")
    ] + ["w"] * 15
    for page in generate_fuzz_texts(fragments, 4000, 40):
        assert render(page)[1].count("w") == page.count("w"), page
    hidden_tags = ["<template>", "</template>", "<svg>", "<tr/>", "<td hidden>"]
    for page in generate_fuzz_texts(fragments + hidden_tags, 4000, 40):
        assert render(page)[1].count("w") <= page.count("w"), page


@pytest.mark.parametrize(
    "piece",
    [
        "<div>w",
        "<ul><li>w",
        "<table><td>w",
        "<b>w</i>",
        "<table>w",
        "<dd><blockquote>w",
        "w&#1",
    ],
)
def test_deeply_nested_and_long_pages_render_fully_within_time_limit(piece):
    start_time = time.process_time()
    assert render(piece * 5_000 + "1" * 5_000 + "<a " * 50_000)[1].count("w") == 5_000
    assert time.process_time() - start_time < 10


def test_extract_text_handles_null_empty_and_duplicate_rows(spark):
    page = "<title> A &amp; B </title>x"
    rows = [
        (0, None, "old"),
        (1, "", "old"),
        (2, page, "old"),
        (2, page, None),
        (None, "y", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    expected = [
        (None, None, "y"),
        (0, None, ""),
        (1, None, ""),
        *[(2, "A & B", "x")] * 2,
    ]
    assert collect_sorted_rows(extract_text(pages).drop("html")) == expected
    assert extract_text(pages.limit(0)).isEmpty()


def test_page_texts_preserves_all_visible_words(spark, sample_dir):
    texts = {row.page_id: row.text for row in page_texts(spark, sample_dir).collect()}
    for page in read_sample_rows(sample_dir, "pages"):
        body = html.unescape(
            re.sub("<[^>]*>", " ", page["html"].partition("<body>")[2])
        )
        assert re.sub("(?m)^- ", "", texts[page["page_id"]]).split() == body.split()
