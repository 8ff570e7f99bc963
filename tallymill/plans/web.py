"""Jobs for books linked from author index pages. Links marked ``online`` point to web books, ``pdf`` to PDF books."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, posexplode, when

from tallymill.functions.letters import ALPHABET, letter_signature
from tallymill.functions.markup import is_text
from tallymill.functions.text import LENGTH_CLASSES, drop_tokens, split_words, tokenize
from tallymill.operators.joins import skew_join
from tallymill.operators.language import (
    count_letters_of_words,
    detect_language,
    collect_letter_counts,
)
from tallymill.operators.ranking import top_per_group
from tallymill.operators.web import (
    SITE_ROOT,
    TEXT_TAGS,
    WATERMARK,
    assemble_text,
    add_downloaded_text,
    extract_elements,
    extract_links,
    join_links_to_downloads,
)
from tallymill.operators.words import (
    count_by_length_category,
    count_words,
    filter_by_lexicon,
    frequency_order,
)
from tallymill.sources.lexicon import read_nouns
from tallymill.sources.tables import read_repartitioned, read_table, write_table
from tallymill.sources.workspace import materialize, measure, resolve_output_folder


def book_links(
    spark: SparkSession, data_dir: str, *, site_root: str = SITE_ROOT
) -> DataFrame:
    """List the web and PDF book links of every index page in page order."""
    links_df = extract_links(
        read_repartitioned(spark, data_dir, "author_pages"),
        ["online", "pdf"],
        site_root,
    )
    return links_df.select("page_url", "marker", "link_no", "author", "book_url")


def book_link_coverage(
    spark: SparkSession, data_dir: str, *, site_root: str = SITE_ROOT
) -> DataFrame:
    """Reconcile web book links with downloads: each URL is ``unlinked``, ``missing``, ``failed`` or ``fetched``."""
    links_df = extract_links(
        read_repartitioned(spark, data_dir, "author_pages"), ["online"], site_root
    )
    link_counts_df = links_df.groupBy(col("book_url").alias("url")).agg(
        count("*").alias("n_links")
    )
    downloads_df = read_table(spark, data_dir, "book_pages")
    fetch_stats_df = downloads_df.groupBy("url").agg(
        count("*").alias("n_fetches"),
        F.max("fetch_id").alias("last_fetch_id"),
        max_by(isnull("html"), "fetch_id").alias("last_failed"),
    )
    status = (
        when(col("n_links") == 0, "unlinked")
        .when(col("n_fetches") == 0, "missing")
        .when(col("last_failed"), "failed")
        .otherwise("fetched")
    )
    urls_df = link_counts_df.join(fetch_stats_df, "url", "full").fillna(
        0, ["n_links", "n_fetches"]
    )
    return urls_df.select(
        "url", "n_links", "n_fetches", "last_fetch_id", status.alias("status")
    )


def book_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the text elements of every download in order, with ``is_text`` false for those that look like markup."""
    elements_df = extract_elements(
        read_repartitioned(spark, data_dir, "book_pages"), lit(list(TEXT_TAGS))
    )
    fragments_df = elements_df.select(
        "fetch_id", "tag", posexplode("fragments").alias("place", "fragment")
    )
    numbered_df = fragments_df.selectExpr(
        "fetch_id", "tag", "place + 1 AS fragment_no", "fragment"
    )
    return numbered_df.withColumn("is_text", is_text(col("fragment")))


def web_book_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    site_root: str = SITE_ROOT,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``corpus``: the normalized text of each downloaded web book, once per index page that links to it."""
    links_df = extract_links(
        read_repartitioned(spark, data_dir, "author_pages"), ["online"], site_root
    )
    corpus_df = _read_linked_books(
        spark,
        data_dir,
        links_df.select("page_url", "author", "book_url", "text_tag").distinct(),
    )
    corpus_df = corpus_df.select(
        "page_url", "book_url", "author", "fetch_id", "clean_text"
    )
    return write_table(corpus_df, f"{resolve_output_folder(spark, out_dir)}/corpus")


def pdf_book_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each PDF book's text from its pages and count the missing pages."""
    return assemble_text(read_table(spark, data_dir, "pdf_pages"))


def pdf_corpus_report(
    spark: SparkSession,
    data_dir: str,
    *,
    page_url: str | None = None,
    site_root: str = SITE_ROOT,
    watermark: str = WATERMARK,
    n_words: int = 11,
    n_nouns: int = 3,
    nouns_dir: str | None = None,
) -> DataFrame:
    """Report the most frequent words and nouns in each author's PDF books, preserving case and punctuation.

    ``page_url`` limits the report to one index page. Each book is weighted by its number of links.
    """
    links_df = extract_links(
        _read_index_pages(spark, data_dir, page_url), ["pdf"], site_root
    )
    links_df = measure(
        links_df.groupBy("author", col("book_url").alias("url")).agg(
            count("*").alias("n_links")
        )
    )
    pages_df = read_repartitioned(spark, data_dir, "pdf_pages", distinct=True)
    pages_df = skew_join(
        pages_df, links_df, ["url"], left_keys=read_table(spark, data_dir, "pdf_pages")
    )
    words = drop_tokens(tokenize(col("page_text")), watermark)
    word_counts_df = materialize(
        count_words(pages_df, words, ["author"], weight="n_links")
    )
    noun_counts_df = filter_by_lexicon(
        word_counts_df, read_nouns(spark, data_dir, nouns_dir)
    )
    return _build_report(
        word=(word_counts_df, n_words), noun=(noun_counts_df, n_nouns)
    ).withColumnRenamed("entry", "word")


def web_corpus_report(
    spark: SparkSession,
    data_dir: str,
    *,
    page_url: str | None = None,
    text_tag: str | None = None,
    site_root: str = SITE_ROOT,
    n_words: int = 10,
    n_nouns: int = 3,
    nouns_dir: str | None = None,
) -> DataFrame:
    """Report the total word count and the most frequent words and nouns in each author's web books.

    ``page_url`` limits the report to one index page, and ``text_tag`` overrides the HTML tag that contains the text.
    Each book is weighted by its number of links; broken links and pages without text are ignored.
    """
    pages_df = _read_index_pages(spark, data_dir, page_url, text_tag)
    word_counts_df = _count_linked_words(
        spark, data_dir, extract_links(pages_df, ["online"], site_root)
    )
    noun_counts_df = filter_by_lexicon(
        word_counts_df, read_nouns(spark, data_dir, nouns_dir)
    )
    report_df = _build_report(
        total=(_totals(pages_df, word_counts_df), 1),
        word=(word_counts_df, n_words),
        noun=(noun_counts_df, n_nouns),
    )
    return report_df.withColumnRenamed("entry", "word")


def web_corpus_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    page_url: str | None = None,
    text_tag: str | None = None,
    site_root: str = SITE_ROOT,
    n_links: int = 5,
    n_words: int = 10,
    n_nouns: int = 3,
    nouns_dir: str | None = None,
) -> DataFrame:
    """Profile each author from the first ``n_links`` web books of every index page.

    Extends the sections of ``web_corpus_report`` with word length categories, letter counts and the detected language.
    """
    pages_df = _read_index_pages(spark, data_dir, page_url, text_tag)
    links_df = extract_links(pages_df, ["online"], site_root).filter(
        col("link_no") <= n_links
    )
    word_counts_df = _count_linked_words(spark, data_dir, links_df)
    noun_counts_df = filter_by_lexicon(
        word_counts_df, read_nouns(spark, data_dir, nouns_dir)
    )
    letter_counts_df = materialize(count_letters_of_words(word_counts_df, ["author"]))
    return _build_report(
        total=(_totals(pages_df, word_counts_df), 1),
        word=(word_counts_df, n_words),
        noun=(noun_counts_df, n_nouns),
        category=(
            count_by_length_category(word_counts_df, ["author"]),
            len(LENGTH_CLASSES) + 1,
        ),
        letter=(letter_counts_df, len(ALPHABET)),
        language=(_detect_author_languages(pages_df, letter_counts_df), 1),
    )


def _read_index_pages(
    spark: SparkSession,
    data_dir: str,
    page_url: str | None,
    text_tag: str | None = None,
) -> DataFrame:
    pages_df = read_repartitioned(spark, data_dir, "author_pages")
    if page_url is not None:
        pages_df = pages_df.filter(col("url") == page_url)
    return (
        pages_df if text_tag is None else pages_df.withColumn("text_tag", lit(text_tag))
    )


def _read_linked_books(
    spark: SparkSession, data_dir: str, links: DataFrame
) -> DataFrame:
    linked_downloads_df = join_links_to_downloads(
        links, read_table(spark, data_dir, "book_pages")
    )
    return add_downloaded_text(
        linked_downloads_df, read_repartitioned(spark, data_dir, "book_pages")
    )


def _count_linked_words(
    spark: SparkSession, data_dir: str, links: DataFrame
) -> DataFrame:
    links = links.groupBy("author", "book_url", "text_tag").agg(
        count("*").alias("n_links")
    )
    books_df = _read_linked_books(spark, data_dir, links)
    return materialize(
        count_words(
            books_df, split_words(col("clean_text")), ["author"], weight="n_links"
        )
    )


def _totals(pages_df: DataFrame, word_counts_df: DataFrame) -> DataFrame:
    all_authors_df = word_counts_df.select("author", "n").union(
        pages_df.selectExpr("author", "0L")
    )
    totals_df = all_authors_df.groupBy("author").agg(F.sum("n").alias("n"))
    return totals_df.selectExpr("*", "CAST(NULL AS string) AS entry")


def _detect_author_languages(
    pages_df: DataFrame, letter_counts_df: DataFrame
) -> DataFrame:
    all_authors_df = letter_counts_df.unionByName(
        pages_df.select("author"), allowMissingColumns=True
    )
    author_letters_df = all_authors_df.groupBy("author").agg(
        collect_letter_counts().alias("letters")
    )
    languages_df = detect_language(
        author_letters_df.withColumn("signature", letter_signature(col("letters")))
    )
    return languages_df.selectExpr("author", "guess", "CAST(NULL AS bigint) AS n")


def _build_report(**sections: tuple[DataFrame, int]) -> DataFrame:
    """Union all sections and keep the top ``k`` rows per author and section.

    Each section is a ``(df, k)`` pair, where ``df`` has ``author``, ``n`` and exactly one entry column.
    """
    section_dfs = []
    for name, (df, k) in sections.items():
        (entry_col,) = set(df.columns) - {"author", "n"}
        section_dfs.append(
            df.selectExpr(
                "author",
                f"'{name}' AS section",
                f"{entry_col} AS entry",
                "n",
                f"{k} AS k",
            )
        )
    max_k = max(k for _, k in sections.values())
    ranked_df = top_per_group(
        reduce(DataFrame.union, section_dfs),
        ["author", "section"],
        frequency_order("entry"),
        max_k,
    )
    return ranked_df.filter("rank <= k").select(
        "author", "section", "rank", "entry", "n"
    )
