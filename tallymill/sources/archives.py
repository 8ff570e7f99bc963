"""Extract ZIP archives into a DataFrame of their member files.

Members are streamed and emitted in chunks, so they can be any size. Every archive produces at least one row: an empty
or unreadable archive yields a single row with null member columns, with ``error`` set if it could not be read.
"""

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.functions.text import BOOK_FILE, HEADER_LINES

# Parquet writers and readers buffer thousands of values at once, so each value must be small.
CHUNK_BYTES = 64 * 1024

_BATCH_BYTES = 8 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 256
_CHUNK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_path": pa.string(),
        "error": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "content_sha256": pa.string(),
        "chunk_no": pa.int32(),
        "content": pa.binary(),
    }
)
# Exceptions that zipfile and its codecs raise for corrupt, encrypted or unsupported input.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MemberSelector = Callable[[list[zipfile.ZipInfo]], set[zipfile.ZipInfo]]
_Chunker = Callable[[IO[bytes]], Iterator[bytes]]


def unpack_archives(
    archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Extract every file's ``content`` into rows numbered by ``chunk_no``, each with the whole file's size and SHA-256."""
    return _unpack(archives_df, set, partial(_iter_fixed_size_chunks, size=chunk_bytes))


def unpack_books(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Like ``unpack_archives``, but extract only books, skipping their headers and chunking on word boundaries.

    Books are the top-level ``.txt`` members. For duplicate names the last member is kept, as when extracting to disk.
    Other members are only checked for integrity.
    """
    return _unpack(
        archives_df, _select_book_members, partial(_iter_body_chunks, size=chunk_bytes)
    )


def _unpack(
    archives_df: DataFrame, member_selector: _MemberSelector, chunker: _Chunker
) -> DataFrame:
    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive in batch.to_pylist():
                for chunk in _iter_archive_chunks(
                    archive.pop("zip_bytes"), member_selector, chunker
                ):
                    rows.append(archive | chunk)
                    buffered_bytes += _ROW_OVERHEAD_BYTES + len(
                        chunk.get("content", b"")
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    return archives_df.select("archive_id", "file_path", "zip_bytes").mapInArrow(
        unpack_batches, from_arrow_schema(_CHUNK_SCHEMA)
    )


def _iter_archive_chunks(
    zip_bytes: bytes | None, member_selector: _MemberSelector, chunker: _Chunker
) -> Iterator[dict]:
    digests = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
        # Verify all checksums before yielding any member, so a corrupt archive produces no partial output.
        for entry in archive.infolist():
            with archive.open(entry) as stream:
                digests[entry] = hashlib.file_digest(stream, "sha256").hexdigest()
    except _ARCHIVE_READ_ERRORS as error:
        yield {"error": f"{type(error).__name__}: {error}"}
        return
    files = [
        entry for entry in archive.infolist() if not entry.orig_filename.endswith("/")
    ]
    selected_files = member_selector(files)
    for member_no, entry in enumerate(files, 1):
        if entry in selected_files:
            member = {
                "member_no": member_no,
                "member_name": entry.orig_filename,
                "size_bytes": entry.file_size,
            }
            with archive.open(entry) as stream:
                for chunk_no, content in enumerate(chunker(stream), 1):
                    yield member | {
                        "content_sha256": digests[entry],
                        "chunk_no": chunk_no,
                        "content": content,
                    }
    if not selected_files:
        yield {}


def _select_book_members(files: list[zipfile.ZipInfo]) -> set[zipfile.ZipInfo]:
    return set(
        {
            entry.orig_filename: entry
            for entry in files
            if re.fullmatch(BOOK_FILE, entry.orig_filename)
        }.values()
    )


def _iter_fixed_size_chunks(stream: IO[bytes], size: int) -> Iterator[bytes]:
    yield stream.read(size)
    yield from iter(partial(stream.read, size), b"")


def _iter_body_chunks(stream: IO[bytes], size: int) -> Iterator[bytes]:
    reader = io.TextIOWrapper(stream, "utf-8", "replace")
    for _ in range(HEADER_LINES):
        while (line := reader.readline(size)) and not line.endswith("\n"):
            pass
    buffer = [reader.read(size)]
    while block := reader.read(size):
        word_suffix, *remainder = re.split(r"\s", block, maxsplit=1)
        buffer.append(word_suffix)
        if remainder:
            yield "".join(buffer).encode()
            buffer = remainder
    yield "".join(buffer).encode()
