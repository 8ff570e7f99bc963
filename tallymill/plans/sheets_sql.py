"""DuckDB SQL equivalents of the ``plans.sheets`` jobs, run against views named after the input tables."""

from tallymill.plans.feeds_sql import CSV_FIELDS_EXPR
from tallymill.plans.matches_sql import MATCHES_CTE
from tallymill.plans.titles_sql import CATALOGUE_CTE, GRADES_CTE

SHEET_PAIRS_CTE = rf"""
records AS (
    SELECT *, {CSV_FIELDS_EXPR} AS fields
    FROM (SELECT *, regexp_replace(csv_line, '^\x{{feff}}', '') AS line FROM rating_sheets)),
pairs AS (
    SELECT line_id, file_name, pair_no::INT AS pair_no, fields[1] AS person, lower(fields[2 * pair_no]) AS title,
        if(regexp_full_match(fields[2 * pair_no + 1], ' *[+-]?[0-9]{{1,9}} *'),
            try_cast(fields[2 * pair_no + 1] AS INT), NULL) AS grade
    FROM (SELECT *, unnest(range(1, len(fields) // 2 + 1)) AS pair_no FROM records)),
good AS (SELECT * EXCLUDE (file_name) FROM pairs WHERE person != '' AND title != '' AND grade IS NOT NULL)"""

RATING_SHEET_UNPIVOT = f"WITH {SHEET_PAIRS_CTE} SELECT * FROM good"

RATING_SHEET_QUALITY = f"""
WITH {SHEET_PAIRS_CTE}
SELECT file_name,
    count(grade) FILTER (person != '' AND title != '') AS n_good,
    count(*) FILTER (person != '' AND title != '' AND (grade < 1 OR grade > 10)) AS n_off_scale,
    count(*) FILTER (person = '') AS n_no_person,
    count(*) FILTER (person != '' AND title = '') AS n_no_title,
    count(*) FILTER (person != '' AND title != '' AND grade IS NULL) AS n_bad_grade
FROM pairs GROUP BY file_name"""

RECOMMENDATION_REPORT = f"""
WITH {SHEET_PAIRS_CTE}, grades AS (SELECT person, title, max(grade) AS grade FROM good GROUP BY ALL), {MATCHES_CTE}, {CATALOGUE_CTE}
SELECT recommended.*, upper(movie_title) AS display_title, site_rating, genre, plot, actors
FROM recommended LEFT JOIN catalogue USING (title)"""

RATING_UPSERT = f"""
WITH {SHEET_PAIRS_CTE}, {GRADES_CTE}, incoming AS (SELECT person, title, max(grade) AS sent FROM good GROUP BY ALL)
SELECT person, title, greatest(g.grade, sent) AS grade,
    CASE WHEN g.grade IS NULL THEN 'inserted' WHEN sent > g.grade THEN 'raised' ELSE 'kept' END AS outcome
FROM grades g FULL JOIN incoming USING (person, title)"""
