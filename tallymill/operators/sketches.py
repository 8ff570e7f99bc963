"""Approximate vocabulary statistics, using sketches whose memory does not grow with the vocabulary."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    hll_sketch_agg,
    lit,
    posexplode_outer,
    size,
)

from tallymill.sources.workspace import measure

_SUMMARY_SCHEMA = pa.schema({"word": pa.string(), "n": pa.int64()})


def build_vocabulary_sketches(
    df: DataFrame, words: Column, group_col: str, precision: int = 14
) -> DataFrame:
    """Compute each group's exact ``n_words`` and a mergeable HyperLogLog ``sketch`` of its distinct words.

    At the default precision, a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    word_arrays = df.select(group_col, words.alias("words")).withColumn(
        "n_words", size("words")
    )
    exploded = word_arrays.select(
        group_col,
        "n_words",
        posexplode_outer(array_distinct("words")).alias("place", "word"),
    )
    return exploded.groupBy(group_col).agg(
        expr("sum(if(place = 0, n_words, 0)) AS n_words"),
        hll_sketch_agg("word", precision).alias("sketch"),
    )


def find_frequent_words(
    df: DataFrame, clean_text: Column, support: float, error: float
) -> DataFrame:
    """Find all words with a relative frequency of at least ``support``, and none below ``support - error``.

    In a single pass, each task builds a Misra-Gries summary of ``1 / error`` counters. Their sum ``approx_n``
    underestimates the true count by at most ``error`` times the exact number of words ``n_total``.
    """
    capacity = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = _SUMMARY_SCHEMA.empty_table()
        n_words = 0
        for batch in batches:
            words = pc.split_pattern(batch["text"], " ").flatten()
            words = words.filter(pc.not_equal(words, ""))
            n_words += len(words)
            summary = _merge_summary(
                summary,
                pa.table(words.value_counts().flatten(), schema=_SUMMARY_SCHEMA),
                capacity,
            )
        yield from summary.to_batches()
        yield pa.record_batch({"word": [None], "n": [n_words]}, schema=_SUMMARY_SCHEMA)

    summaries = df.select(clean_text.alias("text")).mapInArrow(
        summarize_partition, "word string, n bigint"
    )
    merged = measure(
        summaries.groupBy("word").agg(F.sum("n").alias("approx_n")),
        n_total=expr("coalesce(sum(if(word IS NULL, approx_n, 0)), 0)"),
    )
    n_total = merged.totals["n_total"]
    frequent_words = merged.rows.filter(
        col("word").isNotNull() & (col("approx_n") >= (support - error) * n_total)
    )
    return frequent_words.withColumn("n_total", lit(n_total).cast("bigint"))


def _merge_summary(summary: pa.Table, counts: pa.Table, capacity: int) -> pa.Table:
    """Merge the counts into the summary, then decrement all counters equally until at most ``capacity`` are positive."""
    totals = (
        pa.concat_tables([summary, counts])
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    counters = totals["n_sum"].to_numpy()
    if len(counters) > capacity:
        counters = counters - np.partition(counters, -capacity - 1)[-capacity - 1]
    return pa.table([totals["word"], counters], schema=_SUMMARY_SCHEMA).filter(
        counters > 0
    )
