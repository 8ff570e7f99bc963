"""DuckDB SQL equivalents of ``plans.titles``, run against views named after the input tables."""

COMPLETE_RATINGS_CTE = "complete AS (SELECT * FROM ratings WHERE person IS NOT NULL AND title IS NOT NULL AND grade IS NOT NULL)"

GRADES_CTE = f"{COMPLETE_RATINGS_CTE}, grades AS MATERIALIZED (SELECT person, title, max(grade) AS grade FROM complete GROUP BY ALL)"

CATALOGUE_CTE = """
catalogue AS (
    SELECT * REPLACE (lower(title) AS title), title AS movie_title FROM movies WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(movies.title) ORDER BY movie_id) = 1),
genres AS (
    SELECT DISTINCT title, trim(piece, ' ') AS genre
    FROM (SELECT title, unnest(string_split(genre, ',')) AS piece FROM catalogue) WHERE genre NOT IN ('', 'N/A'))"""

PERSON_RATING_PROFILE = f"""
WITH {COMPLETE_RATINGS_CTE}
SELECT person, count(*) AS n_titles, min(grade) AS min_grade, max(grade) AS max_grade, avg(grade) AS mean_grade,
    stddev_samp(grade) AS stddev_grade, count(*) FILTER (n_ids > 1) AS n_regraded
FROM (SELECT person, title, max(grade) AS grade, count(DISTINCT rating_id) AS n_ids FROM complete GROUP BY ALL)
GROUP BY person"""

TITLE_RATING_SUMMARY = rf"""
WITH {GRADES_CTE}, {CATALOGUE_CTE}
SELECT title, count(*) AS n_raters, avg(grade) AS mean_grade, stddev_samp(grade) AS stddev_grade, movie_id, genre,
    if(regexp_full_match(site_rating, '[0-9]+(\.[0-9]+)?'), try_cast(site_rating AS DOUBLE), NULL) AS site_rating
FROM grades LEFT JOIN catalogue USING (title) GROUP BY ALL"""

GENRE_TOP_TITLES = f"""
WITH {GRADES_CTE}, {CATALOGUE_CTE},
titles AS (SELECT title, count(*) AS n_raters, avg(grade) AS mean_grade FROM grades GROUP BY title HAVING n_raters >= 5)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY mean_grade DESC, n_raters DESC, title)::INT AS rank,
    title, n_raters, mean_grade
FROM titles JOIN genres USING (title) QUALIFY rank <= 10"""

PERSON_FAVOURITE_GENRES = f"""
WITH {GRADES_CTE}, {CATALOGUE_CTE}
SELECT person, row_number() OVER (PARTITION BY person ORDER BY count(*) DESC, avg(grade) DESC, genre)::INT AS rank,
    genre, count(*) AS n_titles, avg(grade) AS mean_grade
FROM grades JOIN genres USING (title) GROUP BY person, genre QUALIFY rank <= 3"""

TITLE_INFLUENCE = f"""
WITH RECURSIVE {GRADES_CTE},
links AS (
    SELECT unnest(['p' || person, 't' || title]) AS node, unnest(['t' || title, 'p' || person]) AS target
    FROM grades WHERE grade >= 8),
walk AS (
    SELECT 0 AS step, node, count(*) AS degree, 1 / count(*) OVER () AS value, count(*) OVER () AS n
    FROM links GROUP BY node
    UNION ALL
    SELECT step + 1, target, count(*), 0.15 / n + 0.85 * sum(value / degree), n
    FROM walk JOIN links USING (node) WHERE step < 10 GROUP BY step, target, n)
SELECT node[2:] AS title, degree AS n_fans, value AS influence FROM walk WHERE step = 10 AND node LIKE 't%'"""

BIAS_ADJUSTED_GRADES = f"""
WITH RECURSIVE {GRADES_CTE},
links AS (
    SELECT unnest(['p' || person, 't' || title]) AS node, unnest(['t' || title, 'p' || person]) AS target,
        grade - (SELECT avg(grade) FROM grades) AS excess
    FROM grades),
fit AS (
    SELECT DISTINCT 0 AS step, 'p' || person AS node, 0::BIGINT AS n_ratings, 0::DOUBLE AS bias FROM grades
    UNION ALL
    SELECT step + 1, target, count(*), sum(excess - bias) / (5 + count(*))
    FROM fit JOIN links USING (node) WHERE step < 20 GROUP BY step, target)
SELECT if(step = 19, 'title', 'person') AS kind, node[2:] AS name, n_ratings,
    bias + (SELECT avg(grade) FROM grades) AS adjusted_grade
FROM fit WHERE step >= 19"""
