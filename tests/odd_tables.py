"""Small tables of edge-case rows. All names and texts, including the corrupted ones, are synthetic."""

import io
import random
import warnings
import zipfile
from datetime import date, datetime, timedelta

from tests.support import add_rows

HEADER = "".join(f"header {i}\n" for i in range(8))
SITE = "https://books.example/"
NOON = datetime(2024, 6, 1, 12)


def build_zip(*members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _make_text_archives():
    book = HEADER + "ACT 1\n=====\nThe cat, the a=b hat"
    valid_zip = build_zip(
        ("a.txt", book),
        ("folder/", ""),
        ("folder/b.txt", book),
        ("C.TXT", book),
        (".hidden.txt", HEADER.replace("\n", "\r") + "one\x1ctwo\u2003three"),
        ("a.txt", HEADER + "replaced text"),
        ("empty.txt", ""),
        (
            "żółw.txt",
            HEADER.encode() + b"bad\xff \xe2\x80 bytes\xc2 \x85 \xf0\x9f\xc2\xa0end",
        ),
    )
    bad_crc_zip = build_zip(
        ("a.txt", "fine"), ("b.txt", "payload"), compression=zipfile.ZIP_STORED
    ).replace(b"payl", b"PAYL")
    contents = [
        valid_zip,
        valid_zip,
        None,
        b"",
        b"<html>",
        valid_zip[:-30],
        build_zip(),
        build_zip(("x.bin", b"\0")),
        bad_crc_zip,
    ]
    return [
        (archive_id, f"downloads/{archive_id}.zip", content)
        for archive_id, content in enumerate(contents, 1)
    ]


def _make_book_texts():
    books = [
        (
            "Ann",
            "a.txt",
            "English",
            (1, 1),
            HEADER + "ACT 1\n=====\nThe cat, the a=b hat",
        ),
        (
            "Ann",
            "a.txt",
            "English",
            (9, 30),
            "the the the cat cat hat cats Cat eeeeeetttttaaaaoooiin",
        ),
        (
            "ANN",
            "_b.txt",
            None,
            (10, 1),
            "\ufeff"
            + HEADER.replace("\n", "\r\n")
            + "İstanbul \u212aelvin  x\x85y\xa0z",
        ),
        (
            "Bo",
            "sub/c.txt",
            "Polish",
            (12, 31),
            "Zażółć gęślą jaźń iiiiaaaeeozn extraordinarily the cat",
        ),
        ("Bo", "d.TXT", "Polish", (3, 5), None),
        ("Cy", "e.txt", "Greek", (4, 5), "ΟΔΟΣ …"),
        ("Cy", ".f.txt", "Greek", (11, 2), ""),
        (None, "g.txt", "", (12, 1), "\r" * 8 + "nobody's hat 42"),
        ("", "h.txt", "English", (12, 2), "the"),
        ("Di", "i.txt", "English", (1, 31), "the"),
        ("\U0001d538l", "j.txt", "English", (1, 31), "the"),
        ("Ａl", "k.txt", "English", (1, 31), "\r\n" * 7 + "the"),
    ]
    return [
        (book_id, *book[:3], datetime(2024, *book[3]), book[4])
        for book_id, book in enumerate(books, 1)
    ]


def _make_author_pages():
    listing_html = """<script>var a = '<a href="ad.htm">online</a>';</script><!-- <a href="old.htm">online</a> -->
        <a href="a.pdf">A</a><a href="dead.htm">read online</a><a href="c.htm">Online</a><a name="online">x</a>
        <A TITLE="a > b" data-href="no" HREF = 'one.htm?a=1&amp;b=2'><img src="online.gif"></A><abbr>online</abbr>
        <a href=two.htm>online or pdf</a><a href=two.htm>online</a><a href="a.pdf">again</a>
        <td><a href="null.htm">online</td> pdf <a href="three.htm">online</a><a href="bare.htm">online"""
    return [
        (SITE + "ann.htm", "Ann", "span", listing_html),
        (
            SITE + "ann2.htm",
            "Ann",
            "a",
            '<a href="two.htm">online</a><a href="b.pdf">b</a>',
        ),
        (
            SITE + "bo.htm",
            "Bo",
            "SPAN",
            f'<a href="three.htm">online</a><a href="{SITE}two.htm">online</a>',
        ),
        (SITE + "cy.htm", "Cy", "span", None),
        (SITE + "di.htm", "Di", "span", '<a href="bare.htm">online</a>'),
    ]


def _make_book_pages():
    pages = [
        ("one.htm?a=1&b=2", "<div><span>outdated</span></div>"),
        ("null.htm", "<div><span>lost</span></div>"),
        (
            "one.htm?a=1&b=2",
            "<span>no</span><div><span>The Cat's </span><span>a&amp;b</span><span>hat\nsat <span>on </span></span>"
            "</div><div><span>ignored</span></div>",
        ),
        (
            "two.htm",
            '<DIV><div><a>cat&#32;&#69;</a></div><p><SPAN title="a > b">hat <br>x<!-- y --></p>z<span></span>',
        ),
        (
            "three.htm",
            "<script>'<div>'</script><div><span>cat </i><script>no</script>cat&nbsp;<span>cut off",
        ),
        ("null.htm", None),
        ("bare.htm", "<p><span>no container</span></p>"),
        ("unlinked.htm", ""),
    ]
    return [
        (fetch_id, SITE + url, NOON - timedelta(fetch_id), html)
        for fetch_id, (url, html) in enumerate(pages, 1)
    ]


def _make_pdf_pages():
    pages = [
        ("a.pdf", 4, "cat Cat cat,www.books.example WWW.BOOKS.EXAMPLE"),
        ("a.pdf", 1, "www.books.example\nhat\xa0cat"),
        ("a.pdf", 1, "www.books.example\nhat\xa0cat"),
        ("a.pdf", 2, None),
        ("b.pdf", 0, " ".join("abcdefghijklm")),
        ("c.pdf", 3, ""),
    ]
    return [(SITE + url, page_no, text) for url, page_no, text in pages]


def _make_state_feeds():
    default_header = (
        "date,state,positive,negative,totalTestResults,death,dataQualityGrade,notes"
    )
    csv_texts = [
        f"{default_header}\n20240302,AA,100,900,1000,2,A,\n20240302,BB,50,950,1000,5,A+,\n\n20240302,CC,10,990,1000,1,B,\n"
        "20240302,DD,40,960,1000,0,A,\n",
        f'\ufeff{default_header}\r\n20240230," A,""A ",12.0,"1,234",unknown,-3,A ,"open\r\n20240301,,1,1,1,1,A,\r\n'
        "20240301,AA,1,2,3,4,A,x,too wide\r\n20240301,AA,1,2,3,4,A,\r\n20240301,AA,10,90,100,1,A,\r\n2024031,#\\,1.25",
        'state,death,state,positive\nZZ,1.5,YY,+1\nnull,0.125,,1e3\n\\N, 2,x,.5\n"",1,1,1\na"b,3,,7',
        default_header,
        "<html>\n<body>Not found</body>",
        "\n",
        "",
        None,
    ]
    return [(feed_id, NOON, text) for feed_id, text in enumerate(csv_texts, 1)]


def _make_state_reports():
    reports = [
        ("AA", 1, 999, 90, 1, 100, "A"),
        ("AA", 1, 10, 90, 1, 100, "A"),
        ("AA", 2, 8, None, 0, 100, "A+"),
        ("AA", 8, 30, 170, 3, 200, "A"),
        ("AA", 9, None, 180, 3, 90, "a"),
        ("BB", 1, 3200, -5, 1, 80000, "A+"),
        ("BB", 8, 3200, 0, 1, 80000, "A+"),
        ("CC", 3, 5, 5, 5, 5, "A"),
        ("CC", 3, None, None, None, None, None),
        ("DD", 4, 7, 7, 7, 0, ""),
        (None, 5, 1, 1, 1, 1, "A"),
        *((f"E{i}", 1, 10, 90, 1, 100, "A ") for i in range(7)),
        ("FF", 1, 95, 5, 3, 100, "A"),
        *((f"G{i}", 6, 1, 2, 1, 3, "A") for i in range(11)),
    ]
    rows = [
        (report_id, state, date(2024, 3, day), *rest, NOON)
        for report_id, (state, day, *rest) in enumerate(reports, 1)
    ]
    return rows + rows[1:4]


def _make_rating_sheets():
    lines = [
        '\ufeffu1,Alpha,8,"Beta, Two",6,Gamma,3',
        'u2,ALPHA,8,"Beta, Two",7,Delta,9,Żółw,10',
        "u3,Alpha,5,Gamma,7,Omega,10",
        "u4,Solo,4,Solo,4",
        ' u5 ,"Say ""hi""", +7 ,6" tall,-3,007,000000009,1/2/2020,5,,4,Ten,1234567890,Half,7.5,Wide,７,Last',
        'u5, alpha ,1,Alpha,999999999,Gamma,-999999999,Omega,999999999,"Open, 5',
        ",Alpha,3",
        "#u6,null,1,back\\slash,2,t0,10",
        "p1,T0,99,T1,0,New,5",
        "u7",
        "",
        None,
    ]
    return [
        (line_id, f"sheet-{line_id % 2}.csv", NOON, line)
        for line_id, line in enumerate(lines, 1)
    ]


def _make_ratings():
    rng = random.Random(1)
    ratings = [
        (f"p{rng.randrange(14)}", f"t{rng.randrange(18)}", rng.randint(5, 10))
        for _ in range(170)
    ]
    ratings += [("Everyone", f"t{i}", 8) for i in range(25)]
    ratings += [
        ("loner", "own one", 9),
        ("loner", "own two", 0),
        ("t1", "p1", 9),
        ("P1", "t1 ", 20),
        ("", "", -1),
    ]
    ratings += [(None, "t1", 5), ("p1", None, 5), ("ghost", "t1", None)]
    ratings += [("far", "t2", 2**31 - 1), ("low", "t2", -(2**31))]
    timestamps = [
        None,
        datetime(2024, 11, 1),
        datetime(2024, 12, 25),
        datetime(2024, 12, 29, 23, 59),
        *[NOON] * 8,
    ]
    rows = [
        (rating_id, *rating, rng.choice(timestamps))
        for rating_id, rating in enumerate(ratings, 1)
    ]
    return rows + rows[::9]


def _make_movies():
    movies = [
        ("T0", "7.4", "Drama, Comedy,Drama", "A plot.", "Ann, Bo"),
        ("t0", "1", "Horror", None, None),
        ("T1", "N/A", " , N/A,drama", "N/A", "N/A"),
        ("T2", "-3", None, None, None),
        ("T3", "8", "Comedy", None, None),
        ("ŻÓŁW", "7.", "Nature", None, None),
        ("Gamma", None, "", None, None),
        (None, "5.0", "Drama", None, None),
    ]
    return [(movie_id, *movie) for movie_id, movie in enumerate(movies, 1)]


def _make_viewer_requests():
    pairs = [
        ("p1", "p2"),
        ("p2", "p1"),
        ("p1", "p2"),
        ("p3", "p3"),
        ("Everyone", "p4"),
        ("p5", "nobody"),
    ]
    pairs += [("far", "low")]
    pairs += [
        ("nobody", "nobody"),
        ("loner", "p1"),
        ("ghost", None),
        (None, "p6"),
        (None, None),
        ("", "p7"),
    ]
    return [(request_id, *pair, NOON) for request_id, pair in enumerate(pairs, 1)]


EDGE_CASE_ROWS = {
    "documents": [(book[0], book[5], None, None, None) for book in _make_book_texts()],
    "text_archives": _make_text_archives(),
    "book_texts": _make_book_texts(),
    "author_pages": _make_author_pages(),
    "book_pages": _make_book_pages(),
    "pdf_pages": _make_pdf_pages(),
    "synsets": [
        (name, "n") for name in ("cat.n.01", "cat.n.02", "hat", ".22.n.01", "The.n.01")
    ]
    + [("on.v.01", "v")],
    "state_feeds": _make_state_feeds(),
    "state_reports": _make_state_reports(),
    "rating_sheets": _make_rating_sheets(),
    "ratings": _make_ratings(),
    "movies": _make_movies(),
    "viewer_requests": _make_viewer_requests(),
}


def write_tables(data_dir, tables) -> str:
    for table_name, rows in tables.items():
        add_rows(data_dir, table_name, rows)
    return str(data_dir)
