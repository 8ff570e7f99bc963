"""Tests that run jobs on small synthetic tables and compare the output with hand-computed results."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallymill.cli import discover_jobs
from tests.odd_tables import HEADER, NOON, build_zip
from tests.support import add_rows, assert_rows

MAR_1 = date(2024, 3, 1)
MAR_8 = date(2024, 3, 8)
MAR_9 = date(2024, 3, 9)

TABLES = {
    "state_reports": [
        (1, "AA", MAR_1, 10, 90, 1, 100, "A", datetime(2024, 3, 1, 20)),
        (2, "BB", MAR_1, 20, 80, 2, 100, "A+", datetime(2024, 3, 1, 23, 59)),
        (3, "AA", MAR_8, 50, 150, 5, 200, "A", datetime(2024, 3, 8)),
        (4, "BB", MAR_8, 10, 390, 4, 400, "B", datetime(2024, 3, 9)),
        (5, "AA", MAR_1, 40, 60, 1, 100, "A", datetime(2024, 3, 9)),
        (6, None, MAR_1, 1, 1, 1, 2, "A", datetime(2024, 3, 20)),
    ],
    "state_feeds": [
        (1, NOON, "state,beds,note,beds\nBB,1,x,7.5\nAA,1,,\nCC,4,1e3,y\n,9,9,9\nDD,9")
    ],
    "ratings": [
        (1, "Ann", "alpha", 3, NOON),
        (2, "Ann", "alpha", 8, NOON),
        (3, "Ann", "gamma ray", 4, NOON),
        (4, "Bo", "alpha", 5, NOON),
        (5, "Bo", "gamma ray", 8, NOON),
        (6, "Bo", " alhpa", 8, NOON),
        (7, "Cy", "other, 1", 2, NOON),
        (8, "Cy", "alpha", None, NOON),
    ],
    "movies": [
        (1, "Alpha", "7.5", "Drama, War", None, None),
        (2, "ALPHA", "1.0", "Comedy", None, None),
        (3, "Gamma Ray", "N/A", "Drama", None, None),
    ],
    "viewer_requests": [
        (1, "Ann", "Bo", NOON),
        (2, "Cy", "Nobody", NOON),
        (3, "Ann", None, NOON),
    ],
    "book_texts": [
        (1, "Ann", "a.doc", None, NOON, "A cat, a cat."),
        (2, "Ann", "b.doc", None, NOON, "A"),
        (3, "Bo", "c.doc", None, NOON, "a tacca"),
        (4, None, "d.txt", None, NOON, HEADER + "The\nEnd == the ?"),
    ],
    "synsets": [("cat.n.01", "n"), ("tacca.v.01", "v")],
    "text_archives": [
        (1, "a.zip", build_zip(("a.txt", HEADER + "Żar\tx=y it's"), ("b.txt", ""))),
        (2, "b.zip", b"cut"),
    ],
    "pdf_pages": [
        ("p", 2, "two=2"),
        ("p", 1, "One www.books.example"),
        ("p", 1, "One www.books.example"),
    ],
    "book_pages": [
        (1, "u", NOON, None),
        (2, "u", NOON, "<div><span>x</span><a>One  Two</a><a>1/2</a></div>"),
        (3, "v", NOON, "<div><a>tie</a><span> Wins</span></div>"),
        (4, "v", NOON, "<!-- <div> --><span>x</span>"),
        (5, "w", NOON, "<div><span>? </span><span>&lt;</span></div>"),
    ],
}

EXPECTED = {
    "state_report_validation": [
        (4, "total_fell", "BB", MAR_8),
        (6, "no_state", None, MAR_1),
    ],
    "state_risk_ranking": [("AA", MAR_8, 2.5, 10.0, 25.0, 1)],
    "daily_lowest_risk": [(MAR_1, "BB", 20.0, 2), (MAR_8, "AA", 25.0, 1)],
    "state_weekly_trend": [
        ("AA", MAR_8, 10, 4, 100, 10.0),
        ("BB", MAR_8, -10, 2, 300, -10 / 3),
    ],
    "state_snapshot_replay": [
        (MAR_1, "AA", 1, MAR_1, 10.0, True),
        (MAR_1, "BB", 2, MAR_1, 20.0, False),
        (MAR_8, "AA", 3, MAR_8, 25.0, False),
        (MAR_8, "BB", 2, MAR_1, 20.0, True),
        (MAR_9, "AA", 3, MAR_8, 25.0, True),
        (MAR_9, "BB", 4, MAR_8, 2.5, False),
    ],
    "feed_column_statistics": [
        (1, 2, "beds", 3, 1.0, "AA", 4.0, "CC", 2.0, math.sqrt(3), 3.0),
        (1, 4, "beds", 1, 7.5, "BB", 7.5, "BB", 7.5, None, None),
    ],
    "pair_common_titles": [(1, "alpha", 8, 5), (1, "gamma ray", 4, 8)],
    "pair_differing_titles": [(1, " alhpa", "other", 8), (2, "other, 1", "person", 2)],
    "pair_similarity": [(1, 2, 1 / 6), (2, 0, 0.0)],
    "person_similarities": [("Bo", "Ann", 2, 1 / 6), ("Bo", "Cy", 0, 0.0)],
    "person_rating_profile": [
        ("Ann", 2, 4, 8, 6.0, math.sqrt(8), 1),
        ("Bo", 3, 5, 8, 7.0, math.sqrt(3), 0),
        ("Cy", 1, 2, 2, 2.0, None, 0),
    ],
    "title_rating_summary": [
        ("alpha", 2, 6.5, math.sqrt(4.5), 1, "Drama, War", 7.5),
        ("gamma ray", 2, 6.0, math.sqrt(8), 3, "Drama", None),
        (" alhpa", 1, 8.0, None, None, None, None),
        ("other, 1", 1, 2.0, None, None, None, None),
    ],
    "ratings_title_repair": [
        ("Ann", "alpha", 1, 8, 1),
        ("Ann", "gamma ray", 3, 4, 1),
        ("Bo", "alpha", 1, 8, 2),
        ("Bo", "gamma ray", 3, 8, 1),
        ("Cy", "other, 1", None, 2, 1),
    ],
    "author_word_totals": [("Ann", 2, 5), ("Bo", 1, 2)],
    "author_top_words": [
        ("Ann", 1, "a", 3),
        ("Ann", 2, "cat", 2),
        ("Bo", 1, "a", 1),
        ("Bo", 2, "tacca", 1),
    ],
    "author_top_nouns": [("Ann", 1, "cat", 2)],
    "author_top_word_pairs": [
        ("Ann", 1, "a", "cat", 2),
        ("Ann", 2, "cat", "a", 1),
        ("Bo", 1, "a", "tacca", 1),
    ],
    "author_vocabulary": [("Ann", 2, 5, 2, 0, 1.8, 0.4), ("Bo", 1, 2, 2, 2, 3.0, 0.0)],
    "author_keywords": [
        ("Ann", 1, "cat", 2, 1, 2 * math.log(2)),
        ("Bo", 1, "tacca", 1, 1, math.log(2)),
    ],
    "similar_authors": [
        ("Ann", "Bo", 1 / (1 + math.sqrt(0.42))),
        ("Bo", "Ann", 1 / (1 + math.sqrt(0.42))),
    ],
    "saved_page_corpus": [
        (1, "u", "failed", "span", 0, 0, ""),
        (2, "u", "ok", "a", 2, 1, "one  two"),
        (3, "v", "ok", "span", 1, 0, " wins"),
        (4, "v", "no_div", "span", 0, 0, ""),
        (5, "w", "no_words", "span", 0, 1, " "),
    ],
    "library_build": [
        ("archive", "1/a.txt", 2, 2, "ar its"),
        ("archive", "1/b.txt", 0, 0, ""),
        ("text", "4", 3, 2, "the end the"),
        ("pdf", "p", 2, 2, "one two2"),
        ("web", "u", 2, 2, "one two"),
        ("web", "v", 0, 0, ""),
        ("web", "w", 0, 0, ""),
    ],
}

EXPECTED_FOR_DEATHS = {
    "daily_measure_statistics": [
        (MAR_1, 2, 1, 2, 1.5, 0.71, 0.5),
        (MAR_8, 2, 4, 5, 4.5, 0.71, 0.5),
    ],
    "daily_extreme_holders": [
        (MAR_1, "min", 1, "AA", 1),
        (MAR_1, "max", 2, "BB", 1),
        (MAR_8, "min", 4, "BB", 1),
        (MAR_8, "max", 5, "AA", 1),
    ],
    "statistics_by_grade": [
        ("all", "", 2, 4, 5, 4.5, 0.71, 0.5),
        ("grade", "A", 1, 5, 5, 5.0, None, None),
        ("grade", "B", 1, 4, 4, 4.0, None, None),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for table_name, rows in TABLES.items():
        add_rows(data_dir, table_name, rows)
    return lambda job, **options: discover_jobs()[job](spark, str(data_dir), **options)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(run, job):
    assert_rows(run(job), EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED_FOR_DEATHS)
def test_job_returns_expected_rows_for_death_measure(run, job):
    assert_rows(
        run(job).filter("measure = 'death'").drop("measure"), EXPECTED_FOR_DEATHS[job]
    )


def test_validation_writes_valid_reports_to_accepted_partition(spark, run, tmp_path):
    run("state_report_validation", out_dir=str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/reports/status=accepted").drop(
        "problems"
    )
    assert_rows(
        accepted_df, [row for row in TABLES["state_reports"] if row[0] in (1, 2, 3, 5)]
    )


def test_frequencies_are_written_in_rank_order(spark, sample_dir, tmp_path):
    discover_jobs()["word_frequencies"](spark, sample_dir, out_dir=str(tmp_path))
    files = sorted((tmp_path / "frequencies").glob("*.parquet"))
    ranks = [rank for file in files for rank in pq.read_table(file)["rank"].to_pylist()]
    assert ranks == list(range(1, len(ranks) + 1)) and ranks


def test_statistics_for_selected_columns_of_stored_snapshots(spark, run, tmp_path):
    assert (
        run(
            "feed_column_statistics", measures=["note"], out_dir=str(tmp_path)
        ).collect()
        == []
    )
    stats_df = discover_jobs()["feed_column_statistics"](
        spark, "unused", measures=["beds"], out_dir=str(tmp_path), stored=True
    )
    assert_rows(stats_df, EXPECTED["feed_column_statistics"])


def test_jobs_accept_explicit_persons_and_pairs(run):
    assert_rows(
        run("best_match_all", persons=["Bo", "Nobody"]), [("Bo", "Ann", 2, 1 / 6)]
    )
    assert_rows(run("pair_similarity", pair=["Bo", "Ann"]), [(1, 2, 1 / 6)])
    assert_rows(
        run("pair_common_titles", pair=["Bo", "Ann"]),
        [(1, "alpha", 5, 8), (1, "gamma ray", 8, 4)],
    )
    assert_rows(
        run("pair_differing_titles", pair=["Bo", "Ann"]), [(1, " alhpa", "person", 8)]
    )


def test_saved_page_corpus_reads_folder_and_quarantines_invalid_pages(
    spark, run, tmp_path
):
    for (fetch_id, _, _, html), suffix in zip(
        TABLES["book_pages"][1:], ("html", "MHT", "htm", "mhtml")
    ):
        (tmp_path / f"{fetch_id}.{suffix}").write_text(html)
    pages_df = run("saved_page_corpus", folder=str(tmp_path), out_dir=f"{tmp_path}/out")
    assert_rows(
        pages_df.drop("fetch_id", "url"),
        [row[2:] for row in EXPECTED["saved_page_corpus"][1:]],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/corpus/status=quarantined")
    assert_rows(
        quarantined_df.select("url", "page_status"),
        [("4.htm", "no_div"), ("5.mhtml", "no_words")],
    )


def test_title_repair_and_recommendations_accept_long_format_csv(run, tmp_path):
    lines = [
        "\ufeffOsoba,Tytuł,Ocena",
        "Ann,alpah,5",
        "Bo,alpha,5",
        'Bo," 007, ""x""",9',
        "Bo,gamma ray,many",
    ]
    (tmp_path / "long.csv").write_bytes("\r\n".join(lines).encode())
    expected = [
        ("Ann", "alpha", 1, 5, 1),
        ("Bo", "alpha", 1, 5, 1),
        ("Bo", ' 007, "x"', None, 9, 1),
    ]
    assert_rows(
        run(
            "ratings_title_repair",
            ratings_csv=f"{tmp_path}/long.csv",
            out_dir=str(tmp_path),
        ),
        expected,
    )
    repaired_path = f"{tmp_path}/long_ratings"
    assert_rows(run("ratings_title_repair", ratings_csv=repaired_path), expected)
    for job in ("recommend_all", "recommendation_report"):
        assert_rows(
            run(job, ratings_csv=repaired_path).select("person", "title"),
            [("Ann", ' 007, "x"')],
        )
