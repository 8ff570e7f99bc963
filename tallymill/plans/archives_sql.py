"""DuckDB reference queries for the ``plans.archives`` jobs that can be expressed in SQL."""

from tallymill.plans.library_sql import WHITE_SPACE

TEXT_FOLDER_WORD_COUNTS = rf"""
WITH bodies AS (
    SELECT *, regexp_extract(coalesce(book_text, ''), '(?s)^(?:[^\n]*\n){{8}}(.*)', 1) AS body
    FROM (SELECT * REPLACE (regexp_replace(book_text, '\r\n?', chr(10), 'g') AS book_text) FROM book_texts)
    WHERE file_name LIKE '%.txt' AND file_name NOT LIKE '%/%'),
tokens AS (SELECT *, regexp_extract_all(body, '[^{WHITE_SPACE}]+') AS list FROM bodies)
SELECT book_id, file_name,
    len([token FOR token IN list IF NOT contains(token, '=')]) AS n_words, len(list) - n_words AS n_dropped
FROM tokens"""
