"""Cross-document passage deduplication using an index of fixed-size word blocks.

Each document is split into non-overlapping blocks of half the minimum passage length, so any passage of the minimum
length contains a full block of the earliest document it appears in. The algorithm has three stages:

1. *Probe.* Index the blocks and look up every block-sized sliding window in the index. A block that matches anywhere
   other than its own position is an anchor.
2. *Extend.* Expand each anchor occurrence into all minimum-length windows that contain it (its extensions). Group the
   extensions by hash to find the minimum document id for each. Occurrences are never compared pairwise, so a passage
   in a million documents costs a million lookups.
3. *Cut.* Merge overlapping extensions that also occur in an earlier document into maximal spans and remove them.

Texts are shuffled once, into shards of bounded size. Each shard deduplicates its hashes and batches them into one
request packet per hash bucket, so frequent passages do not cause bucket skew. The response holds one flag per hash,
which the shard matches up by recomputing its requests. Extensions are considered equal if both their bucket and an
independent 64-bit hash match. Because bucket size is bounded, the false positive probability is below 1e-12 per
extension at any corpus size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.types import ArrayType, StructType

from tallymill.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    unpack_bytes,
)
from tallymill.llm.tables import column_names
from tallymill.llm.words import Words, window_hashes
from tallymill.session import get_shuffle_partitions

_RESULT_SCHEMA = (
    StructType()
    .add("text", "string")
    .add("n_words", "long")
    .add("n_removed", "long")
    .add(
        "removed_spans",
        ArrayType(StructType().add("start", "long").add("length", "long")),
    )
)
_RESPONSE_SCHEMA = "shard int, bucket int, flags binary"
_MIN_SHARD_BYTES = 3 << 20
_MAX_SHARD_BYTES = 48 << 20
_ROW_BYTES = 64
_SHARDS_PER_BUCKET = 4
_ROUTING_BASE = 0xD1342543DE82EF95


def remove_duplicate_passages(
    docs: DataFrame, *, min_words: int = 50, shard_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are compared without normalization, ignoring the whitespace between them, and always against the original
    input. Duplicates within a document, or between rows with the same id, are kept. Removed words and their trailing
    whitespace are deleted from ``text``; null text stays null. Adds the columns ``n_words``, ``n_removed`` and
    ``removed_spans`` (the maximal runs of removed words as ``(start, length)``). Other columns pass through.

    Each task needs about 40 times ``shard_bytes`` of memory. By default, ``shard_bytes`` scales from 3 to 48 MB with
    the square root of the corpus size, which keeps roughly a dozen hashes in each packet.
    """
    return _remove_duplicate_spans(docs, min_words, shard_bytes).select(
        "others.*", *_RESULT_SCHEMA.names
    )


def drop_duplicate_passages(
    docs: DataFrame, *, min_words: int = 50, shard_bytes: int | None = None
) -> DataFrame:
    """Like ``remove_duplicate_passages``, but return only the input columns and drop fully duplicated documents."""
    nested_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    deduped_df = _remove_duplicate_spans(nested_df, min_words, shard_bytes).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped_df.select("others.row.*", "text").select(column_names(docs))


def _remove_duplicate_spans(
    docs: DataFrame, min_words: int, shard_bytes: int | None
) -> DataFrame:
    others_expr = (
        f"struct({', '.join(column_names(docs.drop(*_RESULT_SCHEMA.names)))}) AS others"
    )
    df = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", others_expr
    )
    total_bytes = (
        df.selectExpr(f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES})").first()[0]
        or 0
    )
    shard_bytes = shard_bytes or min(
        max(math.sqrt(50 * total_bytes), _MIN_SHARD_BYTES), _MAX_SHARD_BYTES
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_shards = max(n_partitions, math.ceil(total_bytes / shard_bytes))
    plan = _DedupPlan(
        min_words, n_buckets=max(n_partitions, n_shards // _SHARDS_PER_BUCKET)
    )

    def group_by(key: str, input_df: DataFrame) -> GroupedData:
        return input_df.repartition(n_partitions, key).groupBy(key)

    # Keep all three stages in one query plan so they reuse the same shuffle of the texts.
    sharded_df = df.withColumn(
        "shard", pmod(xxhash64("doc_id"), lit(n_shards)).cast("int")
    )
    shards = group_by("shard", sharded_df)
    probes_df = shards.applyInArrow(
        lambda table: _Shard(table, plan).probe(),
        "shard int, bucket int, probes binary, blocks binary",
    )
    anchors_df = group_by("bucket", probes_df).applyInArrow(
        _find_anchors, _RESPONSE_SCHEMA
    )
    extensions_df = shards.cogroup(group_by("shard", anchors_df)).applyInArrow(
        lambda table, anchors: _Shard(table, plan).extend(anchors),
        "shard int, bucket int, hashes binary, holders binary",
    )
    duplicates_df = group_by("bucket", extensions_df).applyInArrow(
        _find_earlier_occurrences, _RESPONSE_SCHEMA
    )
    responses_df = anchors_df.withColumn("extended", lit(False)).union(
        duplicates_df.withColumn("extended", lit(True))
    )
    return shards.cogroup(group_by("shard", responses_df)).applyInArrow(
        lambda table, responses: _Shard(table, plan).cut(responses),
        StructType([df.schema["others"], *_RESULT_SCHEMA]),
    )


@dataclass(frozen=True)
class _DedupPlan:
    min_words: int
    n_buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2


@dataclass(frozen=True)
class _Extensions:
    """A shard's distinct extensions, sorted by bucket, and their occurrences.

    ``holders`` is each extension's minimum document id within the shard. The occurrence at word offset ``starts[i]``
    belongs to the extension at index ``numbers[i]``.
    """

    buckets: np.ndarray
    hashes: np.ndarray
    holders: np.ndarray
    starts: np.ndarray
    numbers: np.ndarray


class _Shard:
    """The documents in one shard. Its requests depend only on its rows, regardless of row order."""

    def __init__(self, table: pa.Table, plan: _DedupPlan):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.plan = plan
        self.words = Words(self.table["text"])
        self.hashes = self.words.hashes()
        self.doc_ids = np.repeat(self.table["doc_id"].to_numpy(), self.words.counts)
        self.windows = self.words.window_starts(plan.block_words)
        # Each key packs a bucket id and a 32-bit hash. Collisions are harmless because their extensions won't match.
        rolling_hashes = window_hashes(self.hashes, self.windows, plan.block_words)
        self.keys = (
            rolling_hashes >> 32
        ) % plan.n_buckets << 32 | rolling_hashes & 0xFFFFFFFF
        # Keep at most two occurrences of each key, which is enough to detect an anchor.
        sorted_keys = np.sort(self.keys)
        self.probes = np.concatenate(
            [sorted_keys[:2], sorted_keys[2:][sorted_keys[2:] != sorted_keys[:-2]]]
        )

    def probe(self) -> pa.Table:
        positions = concat_ranges(0, self.words.counts)[self.windows]
        blocks = np.sort(
            pc.unique(self.keys[positions % self.plan.block_words == 0]).to_numpy()
        )
        return self._packets(
            probes=(self.probes >> 32, self.probes.astype(np.uint32)),
            blocks=(blocks >> 32, blocks.astype(np.uint32)),
        )

    def extend(self, anchors: pa.Table) -> pa.Table:
        extensions = self._extensions(anchors)
        return self._packets(
            hashes=(extensions.buckets, extensions.hashes),
            holders=(extensions.buckets, extensions.holders),
        )

    def cut(self, responses: pa.Table) -> pa.Table:
        words, width = self.words, self.plan.min_words
        extensions = self._extensions(
            responses.filter(pc.invert(responses["extended"]))
        )
        is_cross_shard_dup = _unpack_response_flags(
            responses.filter(responses["extended"])
        )[extensions.numbers]
        dup_starts = extensions.starts[
            is_cross_shard_dup
            | (extensions.holders[extensions.numbers] < self.doc_ids[extensions.starts])
        ]
        doc_idx = np.searchsorted(words.firsts, dup_starts, "right") - 1
        is_span_start = (np.diff(dup_starts, prepend=0) > width) | (
            np.diff(doc_idx, prepend=-1) > 0
        )
        starts = dup_starts[is_span_start]
        ends = dup_starts[np.roll(is_span_start, -1)] + width
        doc_idx = doc_idx[is_span_start]
        span_offsets = np.searchsorted(doc_idx, np.arange(len(self.table) + 1))
        spans = pa.StructArray.from_arrays(
            [starts - words.firsts[doc_idx], ends - starts], ["start", "length"]
        )
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.text_offsets[doc_idx + 1],
        )
        return pa.table(
            {
                "others": self.table["others"],
                "text": self._texts_without(
                    words.starts[starts], byte_ends, span_offsets
                ),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "removed_spans": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
            }
        )

    def _extensions(self, anchors: pa.Table) -> _Extensions:
        width = self.plan.min_words
        is_hit = np.zeros(len(self.words), bool)
        is_hit[self.windows] = pc.is_in(
            self.keys, pa.array(self.probes[_unpack_response_flags(anchors)])
        )
        cumulative_hits = lengths_to_offsets(is_hit)
        starts = self.words.window_starts(width)
        starts = starts[
            cumulative_hits[starts + width - self.plan.block_words + 1]
            > cumulative_hits[starts]
        ]
        encoded = pa.array(
            window_hashes(self.hashes, starts, width)
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Dictionary codes are assigned in order of first occurrence, and documents are sorted by id.
        first_starts = starts[np.diff(np.maximum.accumulate(codes), prepend=-1) > 0]
        buckets = (
            window_hashes(self.hashes, first_starts, width, _ROUTING_BASE)
            % self.plan.n_buckets
        )
        order = np.argsort(buckets, kind="stable")
        hashes = encoded.dictionary.to_numpy()[order]
        min_doc_ids = self.doc_ids[first_starts[order]]
        return _Extensions(
            buckets[order], hashes, min_doc_ids, starts, np.argsort(order)[codes]
        )

    def _packets(self, **columns: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        """Build one row per bucket present in the first column. Each column is a (sorted bucket ids, values) pair."""
        buckets = pc.unique(next(iter(columns.values()))[0]).to_numpy()
        packed_columns = {
            name: pack_bytes(
                values, np.append(np.searchsorted(bucket_ids, buckets), len(bucket_ids))
            )
            for name, (bucket_ids, values) in columns.items()
        }
        key_columns = {
            "shard": pa.repeat(self.table["shard"][0], len(buckets)),
            "bucket": buckets.astype(np.int32),
        }
        return pa.table(key_columns | packed_columns)

    def _texts_without(
        self, starts: np.ndarray, ends: np.ndarray, span_offsets: np.ndarray
    ) -> pa.Array:
        data = self.words.data
        original = self.table["text"]
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        texts = pack_bytes(
            retained_bytes,
            self.words.text_offsets - lengths_to_offsets(ends - starts)[span_offsets],
        ).view(pa.string())
        return pc.if_else(original.is_valid(), texts, original)


def _find_anchors(packets: pa.Table) -> pa.Table:
    """Flag probes that match a block with more than one hit, since a block always matches its own window."""
    probes, offsets = unpack_bytes(packets["probes"], np.uint32)
    block_index = pc.unique(unpack_bytes(packets["blocks"], np.uint32)[0])
    hits = pc.index_in(probes, block_index).fill_null(len(block_index)).to_numpy()
    is_anchor = np.bincount(hits, minlength=len(block_index) + 1) > 1
    is_anchor[-1] = False
    return packets.select(["shard", "bucket"]).append_column(
        "flags", pack_bytes(is_anchor[hits], offsets)
    )


def _find_earlier_occurrences(packets: pa.Table) -> pa.Table:
    """Flag extensions that also occur in another shard, in a document with a smaller id."""
    hashes, offsets = unpack_bytes(packets["hashes"], np.uint64)
    doc_ids = unpack_bytes(packets["holders"], np.int64)[0]
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return packets.select(["shard", "bucket"]).append_column(
        "flags", pack_bytes(min_doc_ids[codes] < doc_ids, offsets)
    )


def _unpack_response_flags(responses: pa.Table) -> np.ndarray:
    """Return the response flags for a shard's packets, in request order."""
    return unpack_bytes(responses.sort_by("bucket")["flags"], bool)[0]
