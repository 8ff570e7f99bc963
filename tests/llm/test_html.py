"""Tests for HTML-to-text rendering against manually derived expected output."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import jobs
from tallymill.llm.html_text import extract_text, render
from tests.llm.support import read_rows, with_clashing_columns
from tests.support import assert_rows, get_query_plan

LAYOUT_CASES = {
    "<h1>Title</h1><p>one <b> two</b>\n three<p>four<div>five</div>six": "Title\n\none two three\n\nfour\n\nfive\nsix",
    "<p><b>bold<br><p>next": "bold\n\nnext",
    "un<i>broken</i><br>line<br><br>gap</br>end": "unbroken\nline\n\ngap\nend",
    "a</p>b</div>c<hr>d": "a\n\nbc\n\nd",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "&lt;p&gt; &amp; &#233;&nbsp;x 1 < 2": "<p> & é\xa0x 1 < 2",
    "x<pre>\n a  b\n\n\tc</pre>y": "x\n\n a  b\n\n\tc\n\ny",
    "<div style='white-space: pre-line'>a   b\n c</div>": "a b\nc",
    "<span style='display:block'>a</span><div style='display: inline'>b</div>c": "a\nbc",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li></li><li>f</ul>": "* a\n* b\n  9. c\n     d\n  10. e\n* f",
    "<ol reversed><li>a<li hidden>b<li>c</ol><ol><li value=5>d<li>e": "2. a\n1. c\n\n5. d\n6. e",
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote><p>a<p>b": "term\n  sense\nnext\n\n  a\n\n  b",
    "<select><option>a<option>b</select>": "a\nb",
    "<table><tr><th>name<th>n<tr><td>a<td>100<tr><td><td>7</table>": "name  n\na     100\n      7",
    "<table><td>漢字<td>x<tr><td>abc<td>y": "漢字  x\nabc   y",
    "<table><tr><td>a<br>bb<td>c<tr><td>d<td>e": "a   c\nbb\nd   e",
    "<table><tr><td colspan=2>wide head<td>z<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e": (
        "wide head  z\na  b       c\n   d       e"
    ),
    "<table><caption>cap</caption>stray<tfoot><td>f<thead><td>h<tbody><td>b</table>z": "cap\nstray\nh\nb\nf\n\nz",
    "<b><p>one</b> line</p>": "one line",
    "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e": "a  b  c  e\n   d",
    "<table><td>a</div></p><td>b</table><td>c<td>d": "a  b\n\ncd",
    "<head><style>p{}</style><script>x = '</p>'</script><!-- no --></head><noscript><p>no</noscript>yes": "yes",
    "a<p hidden>no<p>b<span style='COLOR:red; Display : None !important'>no</span><template><p>no</template>": "a\n\nb",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b><i>no</i></div>": "yes",
    "<details>no<summary>a</summary><p>no</details><details open>b</details><dialog>no</dialog>": "a\nb",
    "<svg><title>no</title><path/></svg>a<svg/>b<![if x]>c<![CDATA[no]]><img alt=no>": "abc",
    "cut <a href='x": "cut",
}

STYLED_PAGE = (
    "<b class='x y'>a</b><b class=x id=z>b</b><i class=Y style='display:inline'>c</i>"
)
STYLE_SHEET_CASES = {
    ".x { color: red; display: none }": "c",
    ".x.y, .other { display: none }": "bc",
    "B#z { visibility: hidden }": "ac",
    ".y { display: none } /* .x { display: none } */": "bc",
    "#z { display: inline } .x { display: none }": "bc",
    ".x { display: none } .y { display: block }": "a\nc",
    ".x { display: none !important } .x { display: inline }": "c",
    ".x { display: none } .x { display: inline }": "abc",
    "* { display: none }": "c",
    "i { display: none !important }": "ab",
    "@import 'other.css'; b { display: none }": "c",
    "@media print { b { display: none } } .y { display: none }": "bc",
    "p .x, .x:hover, b[title], .x::after, :not(p, b) { display: none }": "abc",
    "b { display: none } body > .y { display: inline }": "ac",
    "b { display: none } @media (min-width: 9em) { #z { display: inline } }": "bc",
    "} { display: none } , { display: none } b { display: none": "abc",
}

TAGS = "b blockquote caption dd div h1 li ol p pre table tbody td th tr ul".split()
TAG_SOUP = st.lists(
    st.sampled_from(
        [
            "x",
            "y z",
            "<br>",
            *(f"<{tag}>" for tag in TAGS),
            *(f"</{tag}>" for tag in TAGS),
        ]
    )
)


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_renders_expected_layout(page):
    assert render(page) == (None, LAYOUT_CASES[page])


@pytest.mark.parametrize("sheet", STYLE_SHEET_CASES)
def test_style_sheet_applies_regardless_of_position(sheet):
    assert render(f"<style>{sheet}</style>{STYLED_PAGE}")[1] == STYLE_SHEET_CASES[sheet]
    assert (
        render(f"{STYLED_PAGE}<STYLE media='screen'>{sheet}</STYLE>")[1]
        == STYLE_SHEET_CASES[sheet]
    )


@pytest.mark.parametrize(
    "place",
    [
        "<!-- <style>%s</style> -->",
        "<script>'<style>%s</style>'</script>",
        "<noscript><style>%s</style></noscript>",
        "<style media=print>%s</style>",
    ],
)
def test_inactive_style_sheet_is_ignored(place):
    assert render(place % "b { display: none }" + STYLED_PAGE)[1] == "abc"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"{}[]();:,.#*@> b", "/*", "*/", "display:inline", "visibility:visible"]
        )
    )
)
def test_malformed_style_sheets_do_not_drop_text(parts):
    assert render(f"<style>{''.join(parts)}</style>{STYLED_PAGE}")[1] == "abc"


def test_uses_first_title_outside_templates():
    assert render(
        "<template><title>no</title></template><title>a &amp; b</title><title>no</title>c"
    ) == ("a & b", "c")


@settings(deadline=None, max_examples=500)
@given(TAG_SOUP, st.sampled_from([0, 147, 148, 149, 150]))
def test_arbitrary_nesting_does_not_drop_or_duplicate_text(parts, depth):
    text = render("<span>" * depth + "".join(parts))[1]
    assert [text.count(letter) for letter in "xyz"] == [
        parts.count("x"),
        parts.count("y z"),
        parts.count("y z"),
    ]


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deeply_nested_pages_preserve_text_order(opening):
    text = render("".join(f"{opening} w{i} " for i in range(3000)) + "<i hidden>w0")[1]
    assert re.findall(r"w\d+", text) == [f"w{i}" for i in range(3000)]


def test_sample_pages_preserve_all_visible_characters(spark, sample_dir):
    result = jobs.page_texts(spark, sample_dir)
    texts = {row.page_id: row.text for row in result.collect()}
    for page_id, page in read_rows(sample_dir, "pages", "page_id", "html"):
        visible_text = html.unescape(
            re.sub(r"(?s)<(script|style|title)\b.*?</\1>|<!--.*?-->|<[^>]*>", "", page)
        )
        assert re.sub(r"[\s*]", "", texts[page_id]) == re.sub(
            r"[\s*]", "", visible_text
        )


def test_extract_text_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A\n b </title>c"),
        (4, "x"),
        (4, "x"),
        (5, "<p>" + "long " * 100_000),
    ]
    pages = spark.createDataFrame(
        [(*row, 0) for row in rows], "page long, html string, text int"
    )
    result = extract_text(with_clashing_columns(pages))
    expected = [
        (1, None, None),
        (2, None, ""),
        (None, "A b", "c"),
        (4, None, "x"),
        (4, None, "x"),
    ]
    assert_rows(
        result.filter("row = 'mine'").select("page", "title", "text"),
        [*expected, (5, None, rows[-1][1][3:-1])],
    )
    assert get_query_plan(result).count("_render_pages") == 1
