"""Extract book links from crawled index pages, and text from the linked books."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallymill.functions.markup import anchors, element_texts, fragments_by_tag, is_text
from tallymill.functions.text import normalize_text, split_words
from tallymill.operators.joins import skew_join, lookup_join
from tallymill.sources.workspace import measure

# Default base URL for the links on an index page.
SITE_ROOT = "https://books.example/"

# HTML tags that contain the text of web books.
TEXT_TAGS = ("span", "a")

# Watermark that the site adds to every page of a PDF book.
WATERMARK = "www.books.example"


def extract_links(
    index_pages: DataFrame, markers: Sequence[str], site_root: str = SITE_ROOT
) -> DataFrame:
    """Return one row per page, ``marker`` and anchor whose markup contains that marker.

    Adds a 1-based ``link_no`` and the ``book_url``, which is the site root followed by the unmodified ``href``. Page
    columns other than ``html`` are preserved, with ``url`` renamed to ``page_url``.
    """
    pages = index_pages.withColumnRenamed("url", "page_url")
    page_columns = [name for name in pages.columns if name != "html"]
    parsed = pages.select(*page_columns, anchors(col("html")).alias("anchors"))
    with_markers = parsed.withColumn("marker", explode(lit(list(markers))))
    matching = F.filter(
        "anchors", lambda anchor: anchor["markup"].contains(col("marker"))
    )
    links = with_markers.select(
        *page_columns, "marker", posexplode(matching["href"]).alias("place", "href")
    )
    return links.select(
        *page_columns,
        "marker",
        (col("place") + 1).alias("link_no"),
        concat(lit(site_root), "href").alias("book_url"),
    )


def extract_elements(
    downloads: DataFrame, tags: Column, container: str = "div"
) -> DataFrame:
    """Replace ``html`` with one row per ``tag`` in the ``tags`` array, holding its elements' text ``fragments``."""
    return downloads.select(
        "*", inline(element_texts(col("html"), tags, container))
    ).drop("html")


def clean_book_text(fragments: Column) -> Column:
    """Drop fragments that look like markup, then normalize the rest and concatenate them in order."""
    return array_join(
        transform(
            F.filter(fragments, is_text), lambda fragment: normalize_text(fragment)
        ),
        "",
    )


def read_saved_pages(pages: DataFrame) -> DataFrame:
    """Extract each page's text from the tag that yields the most words, breaking ties by ``TEXT_TAGS`` order.

    Replaces ``html`` with ``status``, ``text_tag``, ``n_words``, ``n_dropped`` (fragments that look like markup) and
    ``clean_text``. The status is ``failed``, ``no_div``, ``no_words`` or ``ok``.
    """

    def build_candidate(fragments: Column, tag_index: Column) -> Column:
        n_dropped = size(
            F.filter(fragments, lambda fragment: ~is_text(fragment))
        ).alias("n_dropped")
        return struct(
            tag_index.alias("place"),
            n_dropped,
            clean_book_text(fragments).alias("text"),
        )

    def add_sort_key(candidate: Column) -> Column:
        return struct(
            (-size(split_words(candidate["text"]))).alias("lack"),
            candidate.alias("reading"),
        )

    parsed = pages.withColumn("fragments", fragments_by_tag(col("html"), TEXT_TAGS))
    with_best_tag = parsed.withColumn(
        "best",
        array_min(transform(transform("fragments", build_candidate), add_sort_key)),
    )
    status = when(isnull("html"), "failed").when(isnull("best"), "no_div")
    return with_best_tag.select(
        *pages.drop("html").columns,
        status.when(col("best.lack") == 0, "no_words").otherwise("ok").alias("status"),
        lit(list(TEXT_TAGS))[expr("coalesce(best.reading.place, 0)")].alias("text_tag"),
        expr("coalesce(-best.lack, 0L) AS n_words"),
        expr("coalesce(best.reading.n_dropped, 0L) AS n_dropped"),
        expr("coalesce(best.reading.text, '') AS clean_text"),
    )


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the download with the highest ``fetch_id`` for each URL."""
    return lookup_join(
        downloads,
        _get_latest_fetch_ids(downloads).select("fetch_id"),
        ["fetch_id"],
        "left_semi",
    )


def join_links_to_downloads(links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the links whose ``book_url`` was downloaded, with the ``fetch_id`` of the latest download.

    Joining only the IDs attaches authors to a page before it is parsed, which avoids shuffling its text afterwards.
    """
    return lookup_join(
        links, _get_latest_fetch_ids(downloads), ["book_url"], costly=True
    )


def add_downloaded_text(links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add ``clean_text`` to the output of ``join_links_to_downloads``, extracted using each row's ``text_tag``."""
    pages = skew_join(
        downloads.select("fetch_id", "html"), measure(links), ["fetch_id"]
    )
    books = extract_elements(pages, array("text_tag"))
    return books.select(
        *links.columns, clean_book_text(col("fragments")).alias("clean_text")
    )


def assemble_text(pages: DataFrame, separator: str = " ") -> DataFrame:
    """Concatenate each ``url``'s pages in order into ``book_text``, and count its ``n_pages`` and ``n_gaps``.

    Rows are deduplicated before the shuffle, so a task holds no more of a book than its single output value.
    """
    page = struct("page_no", coalesce("page_text", lit("")).alias("page_text"))
    books = pages.groupBy("url").agg(sort_array(collect_set(page)).alias("pages"))
    page_numbers = F.filter("pages.page_no", lambda page_no: page_no >= 1)
    return books.select(
        "url",
        size("pages").cast("bigint").alias("n_pages"),
        (coalesce(array_max(page_numbers), lit(0)) - size(page_numbers))
        .cast("bigint")
        .alias("n_gaps"),
        array_join("pages.page_text", separator).alias("book_text"),
    )


def _get_latest_fetch_ids(downloads: DataFrame) -> DataFrame:
    return downloads.groupBy(col("url").alias("book_url")).agg(
        F.max("fetch_id").alias("fetch_id")
    )
