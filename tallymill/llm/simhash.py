"""SimHash near-duplicate detection: texts that share most shingles get fingerprints with a small Hamming distance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, struct

from tallymill.llm.arrays import lengths_to_offsets, concat_ranges, split_text_batches
from tallymill.llm.components import connected_components
from tallymill.llm.pigeonhole import find_hamming_edges
from tallymill.llm.tables import select_document_texts, exclude_documents
from tallymill.llm.words import Words
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import first_per_group
from tallymill.sources.workspace import materialize, measure

_SEED = 42
_BATCH_BYTES = 1 << 20


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` per document, using the bitwise strict majority of its XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams joined by single spaces, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            hashes, counts = _shingle_hashes(
                Words(batch["text"], lower=True), shingle_words
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _majority_bits(hashes, counts),
                }
            )

    return select_document_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, fingerprint, component_id)`` for each document.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the smallest ``doc_id``
    in the connected component. Identical fingerprints, such as those of empty documents, count as a single node.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    labels = connected_components(find_hamming_edges(fingerprints, max_distance))
    labelled = lookup_join(
        fingerprints,
        labels.selectExpr("node AS fingerprint", "label"),
        ["fingerprint"],
        "left",
    )
    labelled = labelled.withColumn("label", coalesce("label", "fingerprint"))
    groups = labelled.groupBy("label").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined = lookup_join(
        labelled,
        groups.filter("first < last").drop("last"),
        ["label"],
        "left",
        costly=True,
    )
    return joined.selectExpr(
        "doc_id", "fingerprint", "coalesce(first, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id`` and preserving all columns."""
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    id_stats = groups.groupBy("doc_id").agg(
        expr("any(component_id = doc_id) AS leads"), count("*").alias("n")
    )
    duplicates = measure(
        id_stats.filter("n > 1 OR NOT leads").drop("n"),
        repeated_leaders=count_if("leads"),
    )
    deduplicated = exclude_documents(docs, duplicates.select("doc_id"))
    if duplicates.totals["repeated_leaders"]:
        tied_rows = lookup_join(
            docs,
            duplicates.rows.filter("leads").select("doc_id"),
            ["doc_id"],
            "left_semi",
        )
        nested = tied_rows.select("doc_id", "text", struct("*").alias("row"))
        deduplicated = deduplicated.union(
            first_per_group(nested, ["doc_id"], ["text"]).select("row.*")
        )
    return deduplicated


def _shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count for each text."""
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    start_words = concat_ranges(words.firsts[:-1], counts)
    end_words = start_words + np.repeat(np.minimum(words.counts, width), counts)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.values()), b" "
    )[0].as_py()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(offsets[start_words].tolist(), (offsets[end_words] - 1).tolist())
    return (
        np.array([digest(joined[start:end], _SEED) for start, end in spans], "<u8"),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using byte histograms to count eight bits per pass."""
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
