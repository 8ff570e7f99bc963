"""Benchmark contamination detection for training documents, using winnowing with only built-in DataFrame functions.

A window of words contains several k-grams, and its fingerprint is the one with the smallest hash. The choice depends
only on the window itself, so a document containing a benchmark window selects the same k-gram and there are no false
negatives. Adjacent windows usually share a fingerprint, so only about a fifth of a document's k-grams enter the join,
without their text. Each candidate match (seed) is then extended to the full window and compared word for word, so hash
collisions cannot cause false positives.
"""

from collections.abc import Collection
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    translate,
    when,
)

from tallymill.llm.tables import select_document_texts, exclude_documents
from tallymill.operators.joins import lookup_join
from tallymill.sources.workspace import measure

# A word is a run of digits, ASCII letters and non-ASCII characters. The separators are listed explicitly because Java
# matches such a class with a table lookup, whereas it checks ranges sequentially, which is several times slower.
_WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]++"
)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    gram_words: int = 5,
    max_words_per_hit: int = 20,
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, with ASCII letters lowercased. A shorter item forms a
    single window, and an item with no words has none. A hit is a document word inside any occurrence of a window.
    The result has ``doc_id``, ``n_words``, ``n_hit``, the maximal ``hit_spans`` as ``(start, length)`` in words, the
    distinct ``item_ids`` sorted as strings, and ``contaminated``, which is true if the hit ratio is at least
    ``1 / max_words_per_hit``.

    A document with no words is never contaminated. Duplicate items are allowed. Items with a null id produce hits but
    are omitted from ``item_ids``. ``gram_words`` only affects performance.
    """
    matches = _find_matches(docs, benchmark, window_words, gram_words).drop("n_words")
    word_counts = select_document_texts(docs).select(
        "doc_id", regexp_count("text", lit(_WORD)).cast("long").alias("n_words")
    )
    overlap = lookup_join(word_counts, matches, ["doc_id"], "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(hit_spans, array()) AS hit_spans",
        "coalesce(item_ids, array()) AS item_ids",
    )
    return overlap.withColumn("contaminated", _is_contaminated(max_words_per_hit))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    gram_words: int = 5,
    max_words_per_hit: int = 20,
) -> DataFrame:
    """Drop the documents that ``benchmark_overlap`` flags as contaminated, preserving all input columns."""
    contaminated_ids = (
        _find_matches(docs, benchmark, window_words, gram_words)
        .filter(_is_contaminated(max_words_per_hit))
        .select("doc_id")
    )
    return exclude_documents(docs, contaminated_ids)


def _is_contaminated(max_words_per_hit: int) -> Column:
    return (col("n_hit") > 0) & (max_words_per_hit * col("n_hit") >= col("n_words"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, hit_spans, item_ids)`` for documents that contain a benchmark window."""
    windows = measure(
        _build_benchmark_windows(benchmark, window_words), spans=collect_set("span")
    )
    texts = select_document_texts(docs)
    seeds = _find_seeds(
        texts,
        windows.rows,
        sorted(windows.totals["spans"] or [window_words]),
        gram_words,
    )
    matches = lookup_join(_extend_seeds(texts, seeds), windows, ["phrase"], costly=True)
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        expr(
            "sort_array(array_distinct(flatten(collect_list(sequence(start, start + length - 1))))) AS places"
        ),
        expr("sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"),
    )
    spans_expr = """zip_with(
        filter(places, (place, i) -> NOT get(places, i - 1) <=> place - 1),
        filter(places, (place, i) -> NOT get(places, i + 1) <=> place + 1),
        (first, last) -> named_struct('start', bigint(first), 'length', bigint(last - first + 1)))"""
    n_hit_expr = "bigint(size(places)) AS n_hit"
    return matches_by_doc.selectExpr(
        "doc_id", "n_words", n_hit_expr, f"{spans_expr} AS hit_spans", "item_ids"
    )


def _words() -> Column:
    text = col("text")
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    lowercased = when(length(text) == octet_length(text), lower(text))
    lowercased = lowercased.otherwise(translate(text, ascii_uppercase, ascii_lowercase))
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window as ``phrase``, with its ``item_ids`` and ``span`` (number of leading words to winnow).

    Documents are winnowed for every distinct span, so short items round theirs down to a power of two to keep the
    number of spans small.
    """
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), _words().alias("words")
    )
    start_expr = (
        f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS start"
    )
    windows = (
        items.filter("size(words) > 0")
        .selectExpr("*", start_expr)
        .selectExpr(
            "item_id",
            f"array_join(slice(words, start, {window_words}), ' ') AS phrase",
            f"if(size(words) >= {window_words}, {window_words}, shiftleft(1, length(bin(size(words))) - 1)) AS span",
        )
    )
    return windows.groupBy("phrase", "span").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _find_seeds(
    texts: DataFrame, windows: DataFrame, spans: Collection[int], gram_words: int
) -> DataFrame:
    """Join document and benchmark fingerprints to get the ``start`` and ``length`` of each candidate match."""
    phrases = windows.select("span", split("phrase", " ").alias("words"))
    prefixes = phrases.selectExpr(
        "span", "size(words) AS length", "slice(words, 1, span) AS words"
    )
    window_fingerprints = reduce(
        DataFrame.union,
        (
            winnow(prefixes.filter(f"span = {span}"), [span], gram_words)
            for span in spans
        ),
    )
    # Deduplicating bounds the join fan-out: a fingerprint has few possible offsets, however many windows share it.
    fingerprint_offsets = window_fingerprints.selectExpr(
        "fingerprint", "place AS lead", "length"
    ).distinct()
    doc_fingerprints = winnow(
        texts.select("doc_id", _words().alias("words")), spans, gram_words
    )
    candidates = lookup_join(
        doc_fingerprints, fingerprint_offsets, ["fingerprint"], costly=True
    )
    return candidates.filter("place >= lead").selectExpr(
        "doc_id", "place - lead AS start", "length"
    )


def _extend_seeds(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract the ``phrase`` at each seed position. Only documents with seeds are tokenized again."""
    seeds_by_doc = seeds.groupBy("doc_id").agg(
        expr("collect_set(struct(start, length)) AS seeds")
    )
    candidate_docs = lookup_join(texts, seeds_by_doc, ["doc_id"]).select(
        "doc_id", "seeds", _words().alias("words")
    )
    phrases_expr = """transform(filter(seeds, seed -> seed.start + seed.length <= size(words)), seed -> named_struct(
        'start', seed.start, 'length', seed.length, 'phrase', array_join(slice(words, seed.start + 1, seed.length), ' ')
    ))"""
    return candidate_docs.selectExpr(
        "doc_id", "size(words) AS n_words", f"inline({phrases_expr})"
    )


def winnow(df: DataFrame, spans: Collection[int], gram_words: int) -> DataFrame:
    """Explode ``words`` into one row per distinct ``fingerprint`` (a span's minimum k-gram hash) and its ``place``.

    All ``spans`` are processed in one pass. A span shorter than ``gram_words`` is treated as a single k-gram. Ties go
    to the leftmost hash, and rows with fewer words than the shortest span produce no output.
    """
    other_cols = [col_name for col_name in df.columns if col_name != "words"]
    # The shortest span per width is enough: a span's minimum k-gram is also the minimum of a shorter span within it.
    min_span_by_width = {
        min(gram_words, span): span for span in sorted(spans, reverse=True)
    }
    gram_exprs, fingerprint_exprs = [], []
    for width, span in min_span_by_width.items():
        # Pack the hash into the high 32 bits and the position into the low 32 bits, so a single min selects both.
        gram_expr = f"shiftleft(bigint(hash(slice(words, i + 1, {width}))), 32) + i"
        hashes_expr, col_name = (
            f"transform(sequence(0, size(words) - {width}), i -> {gram_expr})",
            f"grams_{width}",
        )
        gram_exprs.append(
            f"if(size(words) >= {span}, {hashes_expr}, NULL) AS {col_name}"
        )
        n_grams = span - width + 1
        minima_expr = f"transform(sequence(1, size({col_name}) - {n_grams - 1}), i -> array_min(slice({col_name}, i, {n_grams})))"
        fingerprint_exprs.append(
            f"if({col_name} IS NULL, array(), {f'array_distinct({minima_expr})' if n_grams > 1 else col_name})"
        )
    # Use explode_outer so the optimizer doesn't duplicate these expressions in an inferred filter.
    exploded = df.selectExpr(*other_cols, *gram_exprs).selectExpr(
        *other_cols, f"explode_outer(concat({', '.join(fingerprint_exprs)})) AS gram"
    )
    unpack_exprs = (
        "shiftright(gram, 32) AS fingerprint",
        "int(gram & 4294967295) AS place",
    )
    return exploded.filter("gram IS NOT NULL").selectExpr(*other_cols, *unpack_exprs)
