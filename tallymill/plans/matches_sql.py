"""DuckDB SQL equivalents of the ``plans.matches`` jobs. These compare all pairs, so use them on small inputs only."""

from tallymill.plans.titles_sql import COMPLETE_RATINGS_CTE, GRADES_CTE

# Requires a `grades` table.
MATCHES_CTE = """
distances AS (
    SELECT a.person, b.person AS other, count(*) AS n_common,
        sum((a.grade::HUGEINT - b.grade) * (a.grade::HUGEINT - b.grade)) AS distance, 1 / (1 + sqrt(distance)) AS score
    FROM grades a JOIN grades b ON a.title = b.title AND a.person != b.person GROUP BY a.person, b.person),
matches AS (
    SELECT person, other AS best_match, n_common, score FROM distances
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY distance, n_common DESC, other) = 1),
neighbours AS (
    SELECT person, row_number() OVER (PARTITION BY person ORDER BY distance, n_common DESC, other)::INT AS rank,
        other AS neighbour, n_common, score
    FROM distances WHERE n_common >= 3 QUALIFY rank <= 10),
recommended AS (
    SELECT m.person, row_number() OVER (PARTITION BY m.person ORDER BY g.grade DESC, g.title)::INT AS rank,
        best_match, g.title, g.grade
    FROM matches m JOIN grades g ON g.person = best_match
    ANTI JOIN grades seen ON seen.person = m.person AND seen.title = g.title
    QUALIFY rank <= 5)"""

BEST_MATCH_ALL = f"WITH {GRADES_CTE}, {MATCHES_CTE} SELECT * FROM matches"

NEAREST_NEIGHBOURS = f"WITH {GRADES_CTE}, {MATCHES_CTE} SELECT * FROM neighbours"

RECOMMEND_ALL = f"WITH {GRADES_CTE}, {MATCHES_CTE} SELECT * FROM recommended"

SIMILAR_TITLES = f"""
WITH {COMPLETE_RATINGS_CTE},
grades AS (SELECT c.title AS person, c.person AS title, max(grade) AS grade FROM complete c GROUP BY ALL), {MATCHES_CTE}
SELECT person AS title, rank, neighbour AS other_title, n_common, score FROM neighbours WHERE rank <= 5"""

NEIGHBOUR_WEIGHTED_RECOMMENDATIONS = f"""
WITH {GRADES_CTE}, {MATCHES_CTE},
candidates AS (
    SELECT n.person, title, sum(score * grade) / sum(score) AS predicted_grade, count(*) AS n_neighbours
    FROM neighbours n JOIN grades ON grades.person = neighbour GROUP BY ALL)
SELECT person,
    row_number() OVER (PARTITION BY person ORDER BY round(predicted_grade, 6) DESC, n_neighbours DESC, title)::INT
        AS rank,
    title, predicted_grade, n_neighbours
FROM candidates ANTI JOIN grades USING (person, title) QUALIFY rank <= 5"""

COLD_START_RECOMMENDATIONS = f"""
WITH {GRADES_CTE},
titles AS (SELECT title, count(*) AS n_raters FROM grades GROUP BY title),
unmatched AS (
    SELECT person FROM viewer_requests WHERE person IS NOT NULL
    EXCEPT SELECT person FROM grades JOIN titles USING (title) WHERE n_raters > 1)
SELECT person, row_number() OVER (PARTITION BY person ORDER BY n_raters DESC, title)::INT AS rank, title, n_raters
FROM (SELECT * FROM unmatched, titles) ANTI JOIN grades USING (person, title) QUALIFY rank <= 5"""

RECOMMENDATION_BACKTEST = f"""
WITH {COMPLETE_RATINGS_CTE},
grades AS (SELECT person, title, max(grade) AS grade FROM complete WHERE rated_at < '2024-11-01' GROUP BY ALL),
{MATCHES_CTE},
later AS (SELECT person, title FROM complete WHERE rated_at >= '2024-11-01' EXCEPT SELECT person, title FROM grades)
SELECT person, count(*) AS n_new,
    (SELECT count(*) FROM recommended r WHERE r.person = later.person) AS n_recommended, count(rank) AS n_hits
FROM later LEFT JOIN recommended USING (person, title)
WHERE person IN (SELECT person FROM grades) GROUP BY person"""

BEST_MATCH_REFRESH = f"""
WITH stored AS (
    WITH {COMPLETE_RATINGS_CTE},
    grades AS (SELECT person, title, max(grade) AS grade FROM complete WHERE rated_at < '2024-12-25' GROUP BY ALL),
    {MATCHES_CTE}
    SELECT person, best_match AS old_match FROM matches)
SELECT person, old_match, best_match AS new_match, score
FROM ({BEST_MATCH_ALL}) LEFT JOIN stored USING (person) WHERE old_match IS DISTINCT FROM best_match"""

TASTE_GROUPS = f"""
WITH RECURSIVE {GRADES_CTE}, {MATCHES_CTE},
links AS MATERIALIZED (
    SELECT unnest([person, best_match]) AS member, unnest([best_match, person]) AS next FROM matches),
reached AS (
    SELECT DISTINCT person, person AS member FROM grades
    UNION SELECT person, next FROM reached JOIN links USING (member))
SELECT person, min(member) AS group_name, count(*) AS group_size FROM reached GROUP BY person"""
