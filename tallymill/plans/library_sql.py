"""DuckDB SQL equivalents of the ``plans.library`` jobs, run against views named after the input tables."""

WHITE_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"

WORDS_CTE = """
cleaned AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(book_text), '[^a-z0-9 ]', '', 'g'), '[^ ]+') AS list
    FROM book_texts),
words AS (SELECT book_id, author, added_at, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM cleaned),
letters AS (SELECT book_id, author, unnest(string_split(word, '')) AS letter FROM words)"""

NOUN_LEXICON = """
SELECT split_part(synset_name, '.', 1) AS word, count(*) AS n_senses FROM synsets WHERE pos = 'n' GROUP BY 1"""

# Requires a `signatures` table with a `signature` column.
LANGUAGE_GUESSES_CTE = """
distances AS (
    SELECT *,
        len([i FOR i IN range(1, length(signature) + 1) IF signature[i] != 'iaeozn'[i]])::INT AS polish_distance,
        len([i FOR i IN range(1, length(signature) + 1) IF signature[i] != 'etaoin'[i]])::INT AS english_distance
    FROM signatures),
guesses AS (SELECT *, if(english_distance < polish_distance, 'English', 'Polish') AS guess FROM distances)"""

TOP_WORDS = """
WITH words AS (
    SELECT unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z0-9 ]', '', 'g'), '[^ ]+')) AS word
    FROM documents)
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, word, count(*) AS n
FROM words GROUP BY word QUALIFY rank <= 10"""

NORMALIZE_BOOK_TEXTS = f"""
SELECT book_id,
    regexp_replace(lower(book_text), '[^a-z0-9 ]', '', 'g') AS clean_text,
    regexp_replace(regexp_replace(lower(book_text), '[{WHITE_SPACE}]', ' ', 'g'), '[^a-z0-9 ]', '', 'g') AS spaced_text
FROM book_texts"""

WORD_FREQUENCIES = f"""
WITH {WORDS_CTE}, counts AS (SELECT word, count(*) AS n, count(DISTINCT book_id) AS n_books FROM words GROUP BY word)
SELECT *, row_number() OVER ranking AS rank, sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM counts WINDOW ranking AS (ORDER BY n DESC, word)"""

NOUN_FREQUENCIES = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
FROM words JOIN ({NOUN_LEXICON}) USING (word) GROUP BY word"""

NOUN_BOOK_INDEX = f"""
WITH {WORDS_CTE}
SELECT word, row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, book_id)::INT AS rank, book_id,
    count(*) AS n, min(place)::INT AS first_position, count(*) OVER (PARTITION BY word) AS n_books
FROM words JOIN ({NOUN_LEXICON}) USING (word) GROUP BY word, book_id QUALIFY rank <= 5"""

BOOK_LANGUAGE = f"""
WITH {WORDS_CTE},
counts AS (SELECT book_id, letter, count(*) AS n FROM letters GROUP BY ALL),
signatures AS (
    SELECT book_id, coalesce(left(string_agg(letter, '' ORDER BY n DESC, letter), 6), '') AS signature
    FROM book_texts LEFT JOIN counts USING (book_id) GROUP BY book_id),
{LANGUAGE_GUESSES_CTE}
SELECT * FROM guesses"""

LANGUAGE_GUESS_AUDIT = f"""
SELECT lang, guess, count(*) AS n_books, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM book_texts JOIN ({BOOK_LANGUAGE}) USING (book_id) WHERE lang IS NOT NULL GROUP BY lang, guess"""

VOCABULARY_GROWTH = f"""
WITH {WORDS_CTE},
months AS (
    SELECT date_trunc('month', added_at)::DATE AS month_start, count(*) AS n_books,
        coalesce(sum(len(list)), 0)::BIGINT AS n_words
    FROM cleaned GROUP BY 1),
debuts AS (SELECT word, date_trunc('month', min(added_at))::DATE AS month_start FROM words GROUP BY word)
SELECT month_start, n_books, n_words, count(word) AS n_new,
    (sum(count(word)) OVER (ORDER BY month_start))::BIGINT AS n_known
FROM months LEFT JOIN debuts USING (month_start) GROUP BY month_start, n_books, n_words"""

WORD_COUNT_MERGE = f"""
WITH {WORDS_CTE}
SELECT word, count(*) FILTER (added_at < '2024-10-01') AS n_before, count(*) AS n, count(DISTINCT book_id) AS n_books
FROM words GROUP BY word"""
