"""Test the web jobs against a pure Python reference implementation built on the standard library's HTML parser."""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement, tostring

import pytest
from pyspark.sql.functions import lit

from tallymill.functions.markup import element_texts
from tallymill.plans import web
from tallymill.streaming.books import stream_book_page_counts
from tests.odd_tables import SITE
from tests.support import assert_rows, read_table_rows


class HtmlTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [Element("page")]
        self.root = self.path[0]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag != "script":
            SubElement(self.path[-1], "text").text = data


def extract_links(html, marker):
    anchors = [
        anchor
        for anchor in HtmlTreeParser(html).root.iter("a")
        if "href" in anchor.attrib
    ]
    return [
        SITE + anchor.get("href")
        for anchor in anchors
        if marker in tostring(anchor, "unicode")
    ]


def fragments(html, tag):
    first_div = HtmlTreeParser(html).root.find(".//div")
    return (
        []
        if first_div is None
        else ["".join(element.itertext()) for element in first_div.iter(tag.lower())]
    )


def clean_text(html, tag):
    joined = "".join(
        text for text in fragments(html, tag) if not set(text) & set("<>&/")
    )
    return re.sub("[^a-z0-9 ]", "", joined.lower())


def get_latest_downloads(data_dir):
    return {
        url: (fetch_id, html)
        for fetch_id, url, _, html in sorted(read_table_rows(data_dir, "book_pages"))
    }


def filter_noun_counts(counts, data_dir):
    nouns = {
        name.split(".")[0]
        for name, pos_tag in read_table_rows(data_dir, "synsets")
        if pos_tag == "n"
    }
    return {
        author: {word: n for word, n in words.items() if word in nouns}
        for author, words in counts.items()
    }


def section(name, counts, k=None):
    return [
        (author, name, rank, entry, entry_counts[entry])
        for author, entry_counts in counts.items()
        for rank, (_, entry) in enumerate(
            sorted((-n, entry) for entry, n in entry_counts.items())[:k], 1
        )
    ]


def build_expected_report(data_dir, n_links=None):
    downloads = get_latest_downloads(data_dir)
    counts = defaultdict(Counter)
    for _, author, tag, html in read_table_rows(data_dir, "author_pages"):
        books = [
            downloads[url][1]
            for url in extract_links(html, "online")[:n_links]
            if url in downloads
        ]
        counts[author].update(
            word for book in books for word in clean_text(book, tag).split()
        )
    totals = [
        (author, "total", 1, None, words.total()) for author, words in counts.items()
    ]
    return counts, totals + section("word", counts, 10) + section(
        "noun", filter_noun_counts(counts, data_dir), 3
    )


def test_book_links(spark, data_dir):
    expected = [
        (page_url, marker, position, author, url)
        for page_url, author, _, html in read_table_rows(data_dir, "author_pages")
        for marker in ("online", "pdf")
        for position, url in enumerate(extract_links(html, marker), 1)
    ]
    assert_rows(web.book_links(spark, data_dir), expected)


def test_book_link_coverage(spark, data_dir):
    linked = Counter(
        url
        for *_, html in read_table_rows(data_dir, "author_pages")
        for url in extract_links(html, "online")
    )
    fetched = Counter(row[1] for row in read_table_rows(data_dir, "book_pages"))
    downloads = get_latest_downloads(data_dir)
    expected = []
    for url in linked | fetched:
        fetch_id, html = downloads.get(url, (None, None))
        status_flags = {
            "unlinked": not linked[url],
            "missing": not fetched[url],
            "failed": html is None,
            "fetched": True,
        }
        expected.append(
            (
                url,
                linked[url],
                fetched[url],
                fetch_id,
                next(filter(status_flags.get, status_flags)),
            )
        )
    assert_rows(web.book_link_coverage(spark, data_dir), expected)


def test_book_fragments(spark, data_dir):
    expected = [
        (fetch_id, tag, position, text, not set(text) & set("<>&/"))
        for fetch_id, _, _, html in read_table_rows(data_dir, "book_pages")
        for tag in ("span", "a")
        for position, text in enumerate(fragments(html, tag), 1)
    ]
    assert_rows(web.book_fragments(spark, data_dir), expected)


def test_web_book_texts_overwrites_existing_corpus(spark, data_dir, tmp_path):
    downloads = get_latest_downloads(data_dir)
    expected = [
        (page_url, url, author, downloads[url][0], clean_text(downloads[url][1], tag))
        for page_url, author, tag, html in read_table_rows(data_dir, "author_pages")
        for url in set(extract_links(html, "online")) & set(downloads)
    ]
    spark.range(3).write.parquet(f"{tmp_path}/corpus")
    assert_rows(web.web_book_texts(spark, data_dir, out_dir=str(tmp_path)), expected)


def test_pdf_corpus_report(spark, data_dir):
    words_by_url = defaultdict(list)
    counts = defaultdict(Counter)
    for url, _, text in set(read_table_rows(data_dir, "pdf_pages")):
        words_by_url[url] += [
            word for word in (text or "").split() if "www.books.example" not in word
        ]
    for _, author, _, html in read_table_rows(data_dir, "author_pages"):
        counts[author].update(
            word for url in extract_links(html, "pdf") for word in words_by_url[url]
        )
    expected = section("word", counts, 11) + section(
        "noun", filter_noun_counts(counts, data_dir), 3
    )
    assert_rows(web.pdf_corpus_report(spark, data_dir), expected)


def test_web_corpus_report(spark, data_dir):
    assert_rows(
        web.web_corpus_report(spark, data_dir), build_expected_report(data_dir)[1]
    )


def test_web_corpus_report_with_shuffle_joins(spark, odd_dir, without_broadcasts):
    assert_rows(
        web.web_corpus_report(spark, odd_dir), build_expected_report(odd_dir)[1]
    )


def test_web_corpus_profile(spark, data_dir):
    counts, expected = build_expected_report(data_dir, n_links=5)
    labels = ["Tiny"] + ["Small"] * 3 + ["Medium"] * 5 + ["Big"]
    category_counts = {
        author: Counter(
            labels[len(word[:10]) - 1] for word in counts[author].elements()
        )
        for author in counts
    }
    letter_counts = {
        author: Counter("".join(counts[author].elements())) for author in counts
    }
    for author in counts:
        top_letters = [
            row[3] for row in section("letter", {author: letter_counts[author]}, 6)
        ]
        en_distance, pl_distance = (
            sum(map(str.__ne__, top_letters, reference))
            for reference in ("etaoin", "iaeozn")
        )
        expected.append(
            (
                author,
                "language",
                1,
                "English" if en_distance < pl_distance else "Polish",
                None,
            )
        )
    expected += section("category", category_counts) + section("letter", letter_counts)
    assert_rows(web.web_corpus_profile(spark, data_dir), expected)


def test_stream_book_page_counts(spark, data_dir):
    expected = [
        (url, tag, fetch_id, len(clean_text(html, tag).split()))
        for url, (fetch_id, html) in get_latest_downloads(data_dir).items()
        for tag in ("span", "a")
    ]
    assert_rows(stream_book_page_counts(spark, data_dir), expected)


def test_report_for_single_index_page_with_tag_override(spark, odd_dir):
    report = web.web_corpus_report(
        spark, odd_dir, page_url=SITE + "ann2.htm", text_tag="span"
    )
    expected = [
        ("total", 1, None, 2),
        ("word", 1, "hat", 1),
        ("word", 2, "x", 1),
        ("noun", 1, "hat", 1),
    ]
    assert_rows(report, [("Ann", *row) for row in expected])


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<div><span>a<span>b</span>c</span></div>", ["abc", "b"]),
        ("<div><span/>a<span id=x/>b</div>", ["", "b"]),
        ("<div><span>&amp;lt; &am<b>p; 1 < 2</span></div>", ["&lt; &amp; 1 < 2"]),
        ("<body><div><span>a</body><span>b</span>", ["a"]),
        ("<div><span it's>a</span><span>isn't<!-- open", ["a", "isn't"]),
        (
            "<div><span>a<style>b</style><scripture>c</span><span>cut<spa",
            ["abc", "cut"],
        ),
        ("<div>" + "<span>" * 2000 + "deep", ["deep"] * 2000),
    ],
    ids=[
        "nested",
        "self-closing",
        "entities",
        "parent closed",
        "stray quote",
        "cut off",
        "deep",
    ],
)
def test_element_texts_handles_malformed_html(spark, html, expected):
    actual = spark.range(1).select(element_texts(lit(html), lit(["span"]))).first()[0]
    assert actual == [("span", expected)]
