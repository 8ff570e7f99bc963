"""Tests that compare the corpus tables with a pure Python reference implementation."""

import re
from collections import defaultdict

from tallymill.plans import corpus
from tests.support import assert_rows, read_table_rows
from tests.test_files import members
from tests.test_web import HtmlTreeParser, clean_text, fragments, get_latest_downloads


def expected_page_result(html):
    tag = max(("span", "a"), key=lambda tag: len(clean_text(html, tag).split()))
    text = clean_text(html, tag)
    n_dropped = sum(
        bool(set(fragment) & set("<>&/")) for fragment in fragments(html, tag)
    )
    checks = {
        "failed": html is None,
        "no_div": HtmlTreeParser(html).root.find(".//div") is None,
        "no_words": not text.split(),
    }
    return (
        next((status for status, condition in checks.items() if condition), "ok"),
        tag,
        len(text.split()),
        n_dropped,
        text,
    )


def expected_book_words(content: bytes):
    return [
        word
        for word in b"\n".join(content.splitlines()[8:])
        .decode(errors="replace")
        .split()
        if "=" not in word
    ]


def test_saved_page_corpus(spark, data_dir):
    expected = [
        (fetch_id, url, *expected_page_result(html))
        for fetch_id, url, _, html in read_table_rows(data_dir, "book_pages")
    ]
    assert_rows(corpus.saved_page_corpus(spark, data_dir), expected)


def test_library_build(spark, data_dir, tmp_path):
    words_by_book = defaultdict(list)
    archives = {
        row[0]: members(row[2]) for row in read_table_rows(data_dir, "text_archives")
    }
    files = [
        ("archive", f"{archive_id}/{file[0]}", *file)
        for archive_id, archive in archives.items()
        for file in archive or []
    ]
    files += [
        ("text", str(row[0]), row[2], (row[5] or "").encode())
        for row in read_table_rows(data_dir, "book_texts")
    ]
    for source, book_key, name, content in files:
        if name.endswith(".txt") and "/" not in name:
            words_by_book[source, book_key] = expected_book_words(content)
    for url, _, text in sorted(set(read_table_rows(data_dir, "pdf_pages"))):
        words_by_book["pdf", url] += [
            word for word in (text or "").split() if "www.books.example" not in word
        ]
    for url, (_, html) in get_latest_downloads(data_dir).items():
        words_by_book["web", url] = expected_page_result(html)[-1].split()
    normalized = {
        book: re.sub("[^a-z0-9 ]", "", " ".join(words).lower()).split()
        for book, words in words_by_book.items()
    }
    expected = [
        (*book, len(words), len(set(words)), " ".join(words))
        for book, words in normalized.items()
    ]
    assert_rows(corpus.library_build(spark, data_dir, out_dir=str(tmp_path)), expected)
    quarantined_df = (
        spark.read.parquet(f"{tmp_path}/library")
        .filter("status = 'quarantined'")
        .select("book_key")
    )
    assert_rows(
        quarantined_df,
        [
            (str(archive_id),)
            for archive_id, archive in archives.items()
            if archive is None
        ],
    )
