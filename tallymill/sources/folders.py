"""Read folders of landed files into the schema of the matching input table. Subfolders are not traversed.

Spark's file scan skips empty files and names that start with ``.`` or ``_``, but empty downloads must be reported and
a book can have any file name. Each folder is therefore listed once into a DataFrame of paths, which executors read
through Arrow. Filesystems that only Spark supports fall back to its scan, raising an error if it would skip a file.
"""

import io
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode, split, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.functions.text import BOOK_FILE, decode_utf8
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import rank_rows
from tallymill.session import get_shuffle_partitions
from tallymill.sources.filesystem import resolve_arrow_path, list_folder

_CSV_FILE = r"(?i).*\.csv"
_FILE_NAME = "substring_index(path, '/', -1)"
_BLOCK_BYTES = 8 * 1024 * 1024
_FILES = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "content": pa.binary(),
        "lines_before": pa.int64(),
    }
)

# Takes a file opener and yields the content in one or more blocks, each with the number of preceding lines.
_FileLoader = Callable[[Callable[[], pa.NativeFile]], Iterator[tuple[bytes, int]]]


def read_raw_documents(
    spark: SparkSession, folder: str, pattern: str = ".*"
) -> DataFrame:
    """Return ``(path, modificationTime, length, content)`` for each file whose name fully matches the regex."""
    return _read(spark, folder, pattern, _load_whole_file).drop("lines_before")


def read_lines(spark: SparkSession, folder: str, pattern: str = ".*") -> DataFrame:
    """Return ``(file_name, line_no, line)`` for each non-empty line. Files are streamed, so they can be any size."""
    blocks = _read(
        spark, folder, pattern, partial(_load_line_blocks, size=_BLOCK_BYTES)
    )
    lines = posexplode(split(decode_utf8(col("content")), r"\r\n?|\n")).alias(
        "place", "line"
    )
    indexed_lines = blocks.select("path", "lines_before", lines).where("line != ''")
    return indexed_lines.selectExpr(
        f"{_FILE_NAME} AS file_name", "lines_before + place + 1 AS line_no", "line"
    )


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.zip`` files as ``text_archives`` rows. The ID is a hash of the path, so it is stable across reruns."""
    return read_raw_documents(spark, folder, r"(?i).*\.zip").selectExpr(
        "xxhash64(path) AS archive_id", "path AS file_path", "content AS zip_bytes"
    )


def read_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.txt`` files as ``(book_id, file_name, book_text)``."""
    return _read_text_files(spark, folder, BOOK_FILE).toDF(
        "book_id", "file_name", "book_text"
    )


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved HTML and MHT pages as ``(fetch_id, url, html)``, using the file name as the ``url``."""
    return _read_text_files(spark, folder, r"(?i).*\.(html?|mht|mhtml)").toDF(
        "fetch_id", "url", "html"
    )


def read_feed_folder(
    spark: SparkSession, folder: str, *, lasting_ids: bool = False
) -> DataFrame:
    """Read ``.csv`` files as ``(feed_id, csv_text)``, numbered from 1 by modification time, then path.

    ``lasting_ids`` prefixes each ID with the modification time, so IDs also order files across deliveries.
    """
    ranked = rank_rows(
        _read(spark, folder, _CSV_FILE, _skip_content).drop("content"),
        ["modificationTime", "path"],
    )
    feed_id_sql = (
        "unix_millis(modificationTime) * 1000000 + rank" if lasting_ids else "rank"
    )
    feed_ids = ranked.selectExpr("path", f"{feed_id_sql} AS feed_id")
    feeds = lookup_join(
        read_raw_documents(spark, folder, _CSV_FILE), feed_ids, ["path"], costly=True
    )
    return feeds.select("feed_id", decode_utf8(col("content")).alias("csv_text"))


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of ``.csv`` files with any number of columns as ``(line_id, file_name, line_no, csv_line)``.

    The ID is a hash of the file name and the line number, so it does not change when other files are added.
    """
    lines = read_lines(spark, folder, _CSV_FILE)
    return lines.selectExpr(
        "xxhash64(file_name, line_no) AS line_id",
        "file_name",
        "line_no",
        "line AS csv_line",
    )


def _read_text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = read_raw_documents(spark, folder, pattern)
    return files.select(xxhash64("path"), expr(_FILE_NAME), decode_utf8(col("content")))


def _read(
    spark: SparkSession, folder: str, pattern: str, load: _FileLoader
) -> DataFrame:
    paths = list_folder(spark, folder).where(
        expr(_FILE_NAME).rlike(rf"(?s)\A(?:{pattern})\z")
    )
    try:
        filesystem, root = resolve_arrow_path(spark, folder)
    except (OSError, pa.ArrowException) as error:
        scanned_files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        if skipped_file := paths.join(scanned_files, "path", "left_anti").first():
            raise OSError(
                f"Spark passes over {skipped_file.path}, and Arrow cannot open that store."
            ) from error
        return lookup_join(scanned_files, paths, ["path"], "left_semi").selectExpr(
            "*", "0L AS lines_before"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for path in batch["path"].to_pylist():
                file_info = filesystem.get_file_info(
                    f"{root}/{path.rpartition('/')[2]}"
                )
                if file_info.type == fs.FileType.Directory:
                    continue
                for block in load(partial(filesystem.open_input_file, file_info.path)):
                    rows.append(
                        dict(
                            zip(
                                _FILES.names,
                                (path, file_info.mtime, file_info.size, *block),
                            )
                        )
                    )
                    buffered_bytes += len(block[0])
                    if buffered_bytes >= _BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _FILES)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _FILES)

    return paths.repartition(get_shuffle_partitions(spark), "path").mapInArrow(
        read_partition, from_arrow_schema(_FILES)
    )


def _skip_content(
    open_file: Callable[[], pa.NativeFile],
) -> Iterator[tuple[bytes, int]]:
    yield b"", 0


def _load_whole_file(
    open_file: Callable[[], pa.NativeFile],
) -> Iterator[tuple[bytes, int]]:
    with open_file() as file:
        yield file.read(), 0


def _load_line_blocks(
    open_file: Callable[[], pa.NativeFile], size: int
) -> Iterator[tuple[bytes, int]]:
    with io.TextIOWrapper(open_file(), "utf-8", "replace") as reader:
        line_offset = 0
        while lines := reader.readlines(size):
            yield "".join(lines).encode(), line_offset
            line_offset += len(lines)
