"""DuckDB reference queries for the final results of ``streaming.books``, over views named after the input tables."""

from tallymill.plans.authors_sql import AUTHOR_WORD_TOTALS
from tallymill.plans.library_sql import LANGUAGE_GUESSES_CTE, WORDS_CTE

STREAM_WORD_COUNTS = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS n, count(DISTINCT book_id) AS n_books, min(added_at)::DATE AS first_added
FROM words GROUP BY word"""

STREAM_AUTHOR_LANGUAGE = f"""
WITH {WORDS_CTE},
counts AS (SELECT author, letter, count(*) AS n FROM letters GROUP BY ALL),
signatures AS (
    SELECT author, n_words, coalesce(left(string_agg(letter, '' ORDER BY n DESC, letter), 6), '') AS signature
    FROM ({AUTHOR_WORD_TOTALS}) LEFT JOIN counts USING (author) GROUP BY author, n_words),
{LANGUAGE_GUESSES_CTE}
SELECT author, n_words, signature, guess FROM guesses"""
