"""DuckDB reference queries for ``plans.authors``, run against views named after the input tables."""

from tallymill.plans.library_sql import NOUN_LEXICON, WORDS_CTE

_COUNTS_CTE = f"{WORDS_CTE}, counts AS (SELECT author, word, count(*) AS n FROM words WHERE author IS NOT NULL GROUP BY ALL)"

AUTHOR_WORD_TOTALS = f"""
WITH {WORDS_CTE}
SELECT author, count(*) AS n_books, coalesce(sum(len(list)), 0)::BIGINT AS n_words
FROM cleaned WHERE author IS NOT NULL GROUP BY author"""

AUTHOR_TOP_WORDS = f"""
WITH {_COUNTS_CTE}
SELECT author, row_number() OVER (PARTITION BY author ORDER BY n DESC, word)::INT AS rank, word, n
FROM counts QUALIFY rank <= 10"""

AUTHOR_TOP_NOUNS = f"""
WITH {_COUNTS_CTE}
SELECT author, row_number() OVER (PARTITION BY author ORDER BY n DESC, word)::INT AS rank, word, n
FROM counts JOIN ({NOUN_LEXICON}) USING (word) QUALIFY rank <= 3"""

AUTHOR_TOP_WORD_PAIRS = f"""
WITH {WORDS_CTE},
pairs AS (
    SELECT author, word AS first_word, lead(word) OVER (PARTITION BY book_id ORDER BY place) AS second_word
    FROM words WHERE author IS NOT NULL)
SELECT author, row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, first_word, second_word)::INT AS rank,
    first_word, second_word, count(*) AS n
FROM pairs WHERE second_word IS NOT NULL GROUP BY author, first_word, second_word QUALIFY rank <= 10"""

AUTHOR_VOCABULARY = f"""
WITH {_COUNTS_CTE}, authors AS (SELECT author, count(*) AS n_books FROM book_texts WHERE author IS NOT NULL GROUP BY ALL)
SELECT author, n_books, coalesce(sum(n), 0)::BIGINT AS n_words, count(word) AS n_distinct,
    count(*) FILTER (n = 1) AS n_once, sum(n * length(word)) / sum(n) AS mean_length,
    sum(if(n_senses IS NULL, 0, n)) / sum(n) AS noun_share
FROM authors LEFT JOIN counts USING (author) LEFT JOIN ({NOUN_LEXICON}) USING (word) GROUP BY author, n_books"""

LETTER_FREQUENCIES = f"""
WITH {WORDS_CTE}
SELECT author, letter, count(*) AS n, n / sum(n) OVER (PARTITION BY author) AS share,
    row_number() OVER (PARTITION BY author ORDER BY n DESC, letter)::INT AS rank
FROM letters WHERE author IS NOT NULL GROUP BY author, letter"""

WORD_LENGTH_CLASSES = f"""
WITH {WORDS_CTE}
SELECT author,
    CASE WHEN length(word) = 1 THEN 'Tiny' WHEN length(word) < 5 THEN 'Small' WHEN length(word) < 10 THEN 'Medium'
        ELSE 'Big' END AS category,
    count(*) AS n, n / sum(n) OVER (PARTITION BY author) AS share,
    row_number() OVER (PARTITION BY author ORDER BY n DESC, category)::INT AS rank
FROM words WHERE author IS NOT NULL GROUP BY author, category"""

AUTHOR_KEYWORDS = f"""
WITH {_COUNTS_CTE},
spread AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_authors, (SELECT count(DISTINCT author) FROM counts) AS everyone
    FROM counts),
scored AS (SELECT *, n * ln(everyone / n_authors) AS score FROM spread WHERE n_authors < everyone)
SELECT author, row_number() OVER (PARTITION BY author ORDER BY round(score, 6) DESC, word)::INT AS rank,
    word, n, n_authors, score
FROM scored QUALIFY rank <= 10"""

SIMILAR_AUTHORS = f"""
WITH {_COUNTS_CTE},
commonest AS (SELECT word FROM counts GROUP BY word ORDER BY sum(n) DESC, word LIMIT 50),
totals AS (SELECT author, sum(n) AS total FROM counts GROUP BY author),
profiles AS (
    SELECT author, list(coalesce(n, 0) / total ORDER BY word) AS shares
    FROM (SELECT * FROM totals, commonest) LEFT JOIN counts USING (author, word) GROUP BY author),
distances AS (
    SELECT a.author, b.author AS nearest_author, list_distance(a.shares, b.shares) AS distance
    FROM profiles a JOIN profiles b ON a.author != b.author)
SELECT author, nearest_author, 1 / (1 + distance) AS score
FROM distances QUALIFY row_number() OVER (PARTITION BY author ORDER BY round(distance, 10), nearest_author) = 1"""
