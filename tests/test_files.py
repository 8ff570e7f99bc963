"""Tests for archive, folder and CSV I/O. The corrupted files are synthetic."""

import hashlib
import io
import os
import uuid
import zipfile
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from tallymill.plans import archives, feeds, sheets
from tallymill.sources import folders
from tallymill.sources.archives import unpack_archives, unpack_books
from tallymill.sources.csv_files import read_csv_typed, read_csv_strict, write_csv
from tallymill.sources.tables import read_table, write_table
from tests.odd_tables import HEADER, EDGE_CASE_ROWS
from tests.support import assert_rows, read_table_rows


def members(content):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (entry.filename, archive.read(entry))
                for entry in archive.infolist()
                if not entry.is_dir()
            ]
    except zipfile.BadZipFile:
        return None


def count_words(content):
    body = b"\n".join(content.splitlines()[8:]).decode(errors="replace")
    return sum("=" not in token for token in body.split())


def test_expand_archives(spark, data_dir, tmp_path):
    members_by_archive = {
        archive_id: members(content)
        for archive_id, _, content in read_table_rows(data_dir, "text_archives")
    }
    expected = [
        (archive_id, member_no, name, len(content), hashlib.sha256(content).hexdigest())
        for archive_id, files in members_by_archive.items()
        for member_no, (name, content) in enumerate(files or [], 1)
    ]
    assert_rows(
        archives.expand_archives(spark, data_dir, out_dir=str(tmp_path)), expected
    )
    quarantined_df = (
        spark.read.parquet(f"{tmp_path}/members")
        .filter("status = 'quarantined'")
        .select("archive_id")
    )
    assert_rows(
        quarantined_df,
        [
            (archive_id,)
            for archive_id, files in members_by_archive.items()
            if files is None
        ],
    )


def test_archive_word_total(spark, data_dir, tmp_path):
    expected = []
    for archive_id, _, content in read_table_rows(data_dir, "text_archives"):
        files = members(content)
        books = [
            text
            for name, text in dict(files or []).items()
            if name.endswith(".txt") and "/" not in name
        ]
        counts = (
            (None, None)
            if files is None
            else (len(books), sum(map(count_words, books)))
        )
        expected.append((archive_id, files is not None, *counts))
    assert_rows(
        archives.archive_word_total(spark, data_dir, out_dir=str(tmp_path)), expected
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select("archive_id")
    assert_rows(quarantined_df, [row[:1] for row in expected if not row[1]])


def test_archive_folder_totals_match_table_input(spark, odd_dir, tmp_path):
    for archive_id, _, content in EDGE_CASE_ROWS["text_archives"]:
        (tmp_path / f"{'_' * (archive_id == 1)}{archive_id}.zip").write_bytes(
            content or b""
        )
    assert archives.archive_word_sum(
        spark, odd_dir, folder=str(tmp_path)
    ).collect() == [(9, 5, 8, 22)]


def test_text_folder_includes_hidden_and_empty_books_but_no_subfolders(spark, tmp_path):
    folder = tmp_path / "my books"
    book_names = ["a b.txt", "żółw.txt", "_b.txt", "_b=c.txt", ".c.txt"]
    for name in [
        *book_names,
        "d.TXT",
        "e.txt.bak",
        "sub/f.txt",
        "year=1/g.txt",
        "h.txt/i.txt",
    ]:
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(HEADER + "one two ===")
    (folder / "empty.txt").touch()
    counts_df = archives.text_folder_word_counts(
        spark, "unused", folder=str(folder)
    ).drop("book_id")
    assert_rows(
        counts_df, [("empty.txt", 0, 0), *((name, 2, 1) for name in book_names)]
    )


def test_feed_folder_results_match_table_input(spark, odd_dir, tmp_path):
    for feed_id, _, text in EDGE_CASE_ROWS["state_feeds"]:
        path = tmp_path / f"{100 - feed_id}.csv"
        path.write_bytes((text or "").encode())
        os.utime(path, (feed_id, feed_id))
    for job in (feeds.state_feed_store, feeds.feed_schema_inference):
        assert_rows(
            job(spark, "unused", folder=str(tmp_path)), job(spark, odd_dir).collect()
        )


def test_feed_store_quarantines_invalid_rows_rejects_overwrite_and_is_reused_by_report(
    spark, odd_dir, empty_dir, tmp_path
):
    out_dir = str(tmp_path)
    report_rows = feeds.state_metric_report(
        spark, odd_dir, out_dir=out_dir, write=True
    ).collect()
    assert (
        1,
        "positive",
        10.0,
        "CC",
        100.0,
        "AA",
        50.0,
        37.42,
        1400.0,
        "BB",
        5.0,
    ) in report_rows
    with pytest.raises(AnalysisException, match="already exists"):
        feeds.state_feed_store(spark, empty_dir, out_dir=out_dir)
    assert_rows(
        feeds.state_metric_report(spark, empty_dir, out_dir=out_dir), report_rows
    )
    quarantined_df = (
        spark.read.parquet(f"{out_dir}/quarantine")
        .filter("feed_id = 2")
        .select("line_no", "problem")
    )
    assert_rows(
        quarantined_df, [(3, "no_state"), (4, "wrong_width"), (7, "wrong_width")]
    )


def test_sheet_folder_unpivots_to_long_format_csv_and_overwrites_previous_run(
    spark, odd_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(
        '\ufeffu1,"Beta, Two",6\r\n u2 ,Żółw,10,007,x,1984,3\r\n'.encode()
    )
    out_dir = str(tmp_path / "out")
    sheets.rating_sheet_unpivot(spark, odd_dir, out_dir=out_dir)
    sheets.rating_sheet_unpivot(
        spark, "unused", folder=str(tmp_path / "in"), out_dir=out_dir
    )
    (output_file,) = (tmp_path / "out" / "long_ratings").glob("*.csv")
    assert (
        output_file.read_text("utf-8")
        == 'Osoba,Tytuł,Ocena\nu1,"beta, two",6\n u2 ,żółw,10\n u2 ,1984,3\n'
    )
    quarantined_df = spark.read.parquet(f"{out_dir}/pairs/status=quarantined")
    quarantined_df = quarantined_df.select(
        "file_name", "line_no", "pair_no", "title", "problem"
    )
    assert quarantined_df.collect() == [("a.csv", 2, 2, "007", "bad_grade")]


def test_sheet_reader_includes_hidden_files_and_preserves_line_numbers_across_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_BLOCK_BYTES", 5)
    file_names = ["_x.csv", ".x.csv", "X.CSV"]
    for name in file_names:
        (tmp_path / name).write_bytes(b"one\r\n\nthree and more\rfour\xff\nfive")
    expected_lines = [(1, "one"), (3, "three and more"), (4, "four\ufffd"), (5, "five")]
    lines_df = folders.read_sheet_folder(spark, str(tmp_path))
    assert_rows(
        lines_df.drop("line_id"),
        [(name, *line) for name in file_names for line in expected_lines],
    )
    assert lines_df.select("line_id").distinct().count() == 12


@pytest.mark.parametrize(("name", "content"), [("_b.txt", "hidden"), ("b.txt", "")])
def test_hadoop_only_filesystem_raises_instead_of_skipping_files(
    spark, tmp_path, name, content
):
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri()
    )
    (tmp_path / "a.txt").write_text("plain")
    assert_rows(
        folders.read_text_corpus(spark, f"viewfs://{mount_table}/in").drop("book_id"),
        [("a.txt", "plain")],
    )
    (tmp_path / name).write_text(content)
    with pytest.raises(OSError, match=name):
        folders.read_text_corpus(spark, f"viewfs://{mount_table}/in")


def test_member_larger_than_two_gigabytes_is_streamed(spark, tmp_path):
    with zipfile.ZipFile(
        tmp_path / "a.zip", "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        archive.writestr("a.txt", HEADER + "three words here")
        with archive.open("scan.bin", "w", force_zip64=True) as member:
            for _ in range(129):
                member.write(bytes(2**24))
    assert archives.archive_word_sum(
        spark, "unused", folder=str(tmp_path)
    ).collect() == [(1, 0, 1, 3)]
    members_df = archives.expand_archives(spark, "unused", folder=str(tmp_path))
    assert_rows(
        members_df.filter("member_no = 2").select("member_name", "size_bytes"),
        [("scan.bin", 129 * 2**24)],
    )


def test_chunking_preserves_member_content_and_word_boundaries(spark, odd_dir):
    archive_df = read_table(spark, odd_dir, "text_archives").filter("archive_id = 1")
    files = members(archive_df.first().zip_bytes)
    reassembled = defaultdict(bytes)
    word_counts = defaultdict(int)
    for chunk in (
        unpack_archives(archive_df, chunk_bytes=7)
        .orderBy("member_no", "chunk_no")
        .collect()
    ):
        reassembled[chunk.member_no] += chunk.content
    assert list(reassembled.values()) == [content for _, content in files]
    for chunk in unpack_books(archive_df, chunk_bytes=3).collect():
        word_counts[chunk.member_name] += len(chunk.content.decode().split())
    book_names = ("a.txt", ".hidden.txt", "empty.txt", "żółw.txt")
    assert word_counts == {name: count_words(dict(files)[name]) for name in book_names}


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        'a,"b"',
        '"',
        '""',
        " pad ",
        " ",
        "\ttab",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\r",
        "#hash",
        "\\",
        '\\"',
        "null",
    ]
    texts += ["\ufeffmark", "nul\0", "\0", "NaN", "text", "😀", None]
    rows = [(text, 16_777_217.1 * i, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, number double, last string")
    write_csv(df, f"{tmp_path}/csv")
    assert_rows(read_csv_strict(spark, f"{tmp_path}/csv", df.schema), rows)


def test_inferred_types_are_limited_to_bigint_double_and_string(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,x,day,flag\n1,16777217.5,2024-03-01,true\n,2,2024-03-02,false\n"
    )
    typed_df = read_csv_typed(spark, str(tmp_path))
    assert typed_df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("day", "string"),
        ("flag", "string"),
    ]
    assert_rows(
        typed_df,
        [(1, 16777217.5, "2024-03-01", "true"), (None, 2.0, "2024-03-02", "false")],
    )


def test_overwrite_replaces_table_only_on_success_and_keeps_backup(spark, tmp_path):
    table_dir = f"{tmp_path}/table"
    write_table(spark.range(1), table_dir)
    with pytest.raises(Exception, match="simulated crash"):
        write_table(
            spark.range(2).filter("raise_error('simulated crash') IS NULL"), table_dir
        )
    assert spark.read.parquet(table_dir).count() == 1
    assert write_table(spark.range(3), table_dir).count() == 3
    (backup_dir,) = tmp_path.glob("_replaced/*/table")
    assert spark.read.parquet(str(backup_dir)).count() == 1
