"""Task-local helpers for ragged arrays in Arrow layout: a flat NumPy array of values plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices whose total size, excluding each slice's last row, is below ``limit``."""
    slice_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(sizes)])
    ]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``max_bytes`` of ``text``, so task memory is independent of batch size."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def unpack_bytes(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack string or binary values into a flat ``dtype`` array and row offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def pack_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array and its row offsets into an Arrow binary array. Inverse of ``unpack_bytes``."""
    byte_offsets = pa.array(offsets * content.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(content)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which each output bit depends on all input bits."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
