"""Pack token ids with best-fit decreasing and write them as NumPy files that a trainer can memory-map.

Each task packs its own partition, a bounded number of tokens at a time, so tokens are never shuffled. Each matrix is
stored as three files in ``matrices``:

- ``<matrix>.input_ids.npy``: padded ids of shape ``(n_sequences, capacity)``; 16-bit if all ids fit, otherwise 32-bit.
- ``<matrix>.position_ids.npy.zst``: compressed positions of the same shape, reset to 0 at every segment.
- ``<matrix>.cu_seqlens.npy``: cumulative segment lengths of the flattened matrix, starting at 0.

A segment is either one piece of a document or the padding at the end of a sequence.

Tasks cannot write these files to a filesystem that only Spark can access. In that case, or on request, ``matrices`` is
an equivalent Parquet table with one row per sequence: ``matrix``, ``sequence``, ``input_ids`` and ``position_ids``
(both little-endian bytes), ``segment_ends`` (cumulative segment lengths) and ``pieces`` (the sequence's index rows).
"""

import hashlib
import io
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.arrays import lengths_to_offsets, pack_bytes, unpack_bytes
from tallymill.llm.tables import select_document_texts
from tallymill.llm.tokens import Encoder, Pieces, broadcast_tokenizer
from tallymill.sources.filesystem import resolve_arrow_path
from tallymill.sources.tables import write_table

_SUFFIXES = {"input_ids": "npy", "position_ids": "npy.zst", "cu_seqlens": "npy"}
_INDEX_SCHEMA = "doc_id long, piece int, start long, length long, matrix string, sequence long, offset long"
_SEQUENCES_SCHEMA = (
    "matrix string, sequence long, input_ids binary, position_ids binary, segment_ends array<int>, "
    f"pieces array<struct<{_INDEX_SCHEMA}>>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    capacity: int = 1024,
    end_id: int = 2,
    pad_id: int = 0,
    matrix_tokens: int = 1 << 22,
    tokenizer_file: str | None = None,
    as_table: bool = False,
) -> DataFrame:
    """Write the token matrices and the ``index`` Parquet table under ``folder``, and return the index.

    The index has one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, and the ``matrix``, ``sequence`` and
    ``offset`` that locate its ids. Documents are split as in ``tokenize_into_pieces``, without truncation; an empty
    text yields only ``end_id``. A matrix is flushed once it reaches ``matrix_tokens`` ids.

    Files are content-addressed and published by rename, so task retries are idempotent. The index is committed last,
    and only the matrices it references are part of the result. If ``as_table`` is set or Arrow cannot access the
    filesystem, the matrices are written as a Parquet table instead.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_file)
    location = None if as_table else _prepare_output_folder(spark, f"{folder}/matrices")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value)
        dtype = (
            "<u2"
            if max(encoder.n_ids - 1, end_id, pad_id, capacity - 1) < 1 << 16
            else "<u4"
        )
        for group in _batch_pieces(
            encoder.pieces(batches, capacity, end_id), matrix_tokens
        ):
            matrix = _Matrix.pack(group, capacity, pad_id, dtype)
            yield matrix.save(*location) if location else matrix.sequences()

    if location:
        index = texts.mapInArrow(pack_partition, _INDEX_SCHEMA)
    else:
        index = write_table(
            texts.mapInArrow(pack_partition, _SEQUENCES_SCHEMA), f"{folder}/matrices"
        ).selectExpr("inline(pieces)")
    return write_table(index, f"{folder}/index")


def load_matrix(folder: str, matrix: str) -> dict[str, np.ndarray]:
    """Load the three arrays of an indexed matrix from NumPy files or Parquet. No Spark session is required."""
    filesystem, root = fs.FileSystem.from_uri(f"{folder}/matrices")
    if not filesystem.get_file_info(f"{root}/{matrix}.input_ids.npy").is_file:
        return _sequences_to_arrays(
            pq.read_table(
                root, filesystem=filesystem, filters=pc.field("matrix") == matrix
            )
        )
    arrays = {}
    for key, suffix in _SUFFIXES.items():
        with filesystem.open_input_stream(f"{root}/{matrix}.{key}.{suffix}") as stream:
            arrays[key] = np.load(io.BytesIO(stream.read()))
    return arrays


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces longest first into the smallest gap that fits, and return each piece's sequence and offset."""
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    gaps, n_sequences = GapTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        gap, sequence = gaps.take(length) or (capacity, n_sequences)
        n_sequences = max(n_sequences, sequence + 1)
        sequences[piece], offsets[piece] = sequence, capacity - gap
        if gap > length:
            gaps.add(gap - length, sequence)
    return sequences, offsets


class GapTree:
    """A segment tree with one leaf per gap size, where each node stores the largest available gap in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def add(self, gap: int, sequence: int) -> None:
        """Record that ``sequence`` has space for ``gap`` more tokens."""
        self._sequences[gap].append(sequence)
        self._refresh(gap)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the best-fitting ``(gap, sequence)`` for ``length``, or None if no gap is large enough."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        gap = node - self._leaves
        sequence = self._sequences[gap].pop()
        self._refresh(gap)
        return gap, sequence

    def _refresh(self, gap: int) -> None:
        node = self._leaves + gap
        largest = gap if self._sequences[gap] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])


@dataclass(frozen=True)
class _Matrix:
    """A packed token matrix, with its three arrays and its index rows."""

    name: str
    arrays: dict[str, np.ndarray]
    index: pa.RecordBatch

    @classmethod
    def pack(
        cls, group: list[Pieces], capacity: int, pad_id: int, dtype: str
    ) -> "_Matrix":
        rows = (
            pa.Table.from_batches(pieces.rows for pieces in group)
            .combine_chunks()
            .to_batches()[0]
        )
        ids = [
            piece_ids
            for pieces in group
            for piece_ids in np.split(pieces.ids, pieces.offsets[1:-1])
        ]
        sequences, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        input_ids = np.full((sequences.max() + 1, capacity), pad_id, dtype)
        arrays = _fill_matrix(input_ids, ids, sequences * capacity + offsets)
        name = _content_hash(arrays)
        locations = {
            "matrix": pa.repeat(name, len(rows)),
            "sequence": sequences,
            "offset": offsets,
        }
        return cls(
            name,
            arrays,
            pa.record_batch(dict(zip(rows.column_names, rows.columns)) | locations),
        )

    def save(self, filesystem: fs.FileSystem, root: str) -> pa.RecordBatch:
        """Write the array files and return the index rows."""
        for key, array in self.arrays.items():
            temp_path = f"{root}/_{uuid.uuid4().hex}.{_SUFFIXES[key]}"
            with filesystem.open_output_stream(temp_path) as stream:
                np.save(stream, array)
            filesystem.move(temp_path, f"{root}/{self.name}.{key}.{_SUFFIXES[key]}")
        return self.index

    def sequences(self) -> pa.RecordBatch:
        """Convert the matrix to a record batch with one row per sequence."""
        n, capacity = self.arrays["input_ids"].shape
        offsets = np.arange(n + 1) * capacity
        ends = self.arrays["cu_seqlens"][1:]
        pieces = self.index.sort_by("sequence")
        return pa.record_batch(
            {
                "matrix": pa.repeat(self.name, n),
                "sequence": np.arange(n),
                "input_ids": pack_bytes(self.arrays["input_ids"].ravel(), offsets),
                "position_ids": pack_bytes(
                    self.arrays["position_ids"].ravel(), offsets
                ),
                "segment_ends": pa.ListArray.from_arrays(
                    np.searchsorted(ends, offsets, "right"), (ends - 1) % capacity + 1
                ),
                "pieces": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(pieces["sequence"])),
                    pieces.to_struct_array(),
                ),
            }
        )


def _sequences_to_arrays(rows: pa.Table) -> dict[str, np.ndarray]:
    """Rebuild a matrix's arrays from its rows, deduplicating first since repeated input can write a matrix twice."""
    rows = rows.take(np.unique(rows["sequence"].to_numpy(), return_index=True)[1])
    ends, row_indices = (
        fn(rows["segment_ends"]).to_numpy()
        for fn in (pc.list_flatten, pc.list_parent_indices)
    )
    capacity = int(ends[-1])
    dtype = f"<u{len(rows['input_ids'][0].as_py()) // capacity}"
    arrays = {
        key: unpack_bytes(rows[key], dtype)[0].reshape(-1, capacity)
        for key in ("input_ids", "position_ids")
    }
    return arrays | {
        "cu_seqlens": np.append(0, row_indices * capacity + ends).astype("<i4")
    }


def _prepare_output_folder(
    spark: SparkSession, folder: str
) -> tuple[fs.FileSystem, str] | None:
    """Create the folder and return its ``(filesystem, path)`` for tasks to use, or None if Arrow cannot access it."""
    try:
        filesystem, root = resolve_arrow_path(spark, folder)
        filesystem.create_dir(root)
    except (OSError, pa.ArrowException):
        return None
    return filesystem, root


def _batch_pieces(batches: Iterable[Pieces], n_tokens: int) -> Iterator[list[Pieces]]:
    group = []
    for pieces in batches:
        group.append(pieces)
        if sum(len(batch.ids) for batch in group) >= n_tokens:
            yield group
            group = []
    if group:
        yield group


def _fill_matrix(
    input_ids: np.ndarray, pieces: list[np.ndarray], offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Copy the pieces into ``input_ids`` at their flat offsets, and derive ``position_ids`` and ``cu_seqlens``."""
    flat = input_ids.reshape(-1)
    capacity = input_ids.shape[1]
    ends = offsets + [len(ids) for ids in pieces]
    for ids, start, end in zip(pieces, offsets.tolist(), ends.tolist()):
        flat[start:end] = ids
    cu_seqlens = np.union1d(ends, np.arange(0, flat.size + 1, capacity)).astype("<i4")
    positions = np.arange(flat.size, dtype=np.int32)
    positions -= np.repeat(cu_seqlens[:-1], np.diff(cu_seqlens))
    position_ids = positions.astype(input_ids.dtype).reshape(input_ids.shape)
    return dict(zip(_SUFFIXES, (input_ids, position_ids, cu_seqlens)))


def _content_hash(arrays: dict[str, np.ndarray]) -> str:
    digest = hashlib.sha256(repr(arrays["input_ids"].shape).encode())
    digest.update(arrays["input_ids"])
    digest.update(arrays["cu_seqlens"])
    return digest.hexdigest()[:32]
