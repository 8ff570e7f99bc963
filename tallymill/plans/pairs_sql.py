"""DuckDB SQL equivalents of the ``plans.pairs`` jobs, run against views named after the input tables."""

from tallymill.plans.titles_sql import GRADES_CTE

_COMPARED_CTE = f"""{GRADES_CTE},
requests AS (SELECT * FROM viewer_requests WHERE person IS NOT NULL AND other_person IS NOT NULL),
compared AS (
    SELECT * FROM (SELECT request_id, title, grade FROM requests JOIN grades USING (person))
    FULL JOIN (SELECT request_id, title, grade AS other_grade FROM requests JOIN grades ON other_person = grades.person)
    USING (request_id, title))"""

REQUESTED_RATINGS = """
SELECT DISTINCT rating_id, person, title, grade FROM ratings
WHERE person IN (SELECT person FROM viewer_requests UNION SELECT other_person FROM viewer_requests)"""

PAIR_COMMON_TITLES = f"WITH {_COMPARED_CTE} SELECT * FROM compared WHERE grade IS NOT NULL AND other_grade IS NOT NULL"

PAIR_DIFFERING_TITLES = f"""
WITH {_COMPARED_CTE}
SELECT request_id, title, if(c.grade IS NULL, 'other', 'person') AS rated_by, coalesce(c.grade, other_grade) AS grade
FROM compared c WHERE c.grade IS NULL OR other_grade IS NULL"""

PAIR_SIMILARITY = f"""
WITH {_COMPARED_CTE}
SELECT request_id, count(grade::BIGINT - other_grade) AS n_common,
    coalesce(1 / (1 + sqrt(sum((grade::BIGINT - other_grade) ** 2))), 0) AS score
FROM requests LEFT JOIN compared USING (request_id) GROUP BY request_id"""

PERSON_SIMILARITIES = f"""
WITH {GRADES_CTE},
chosen AS (SELECT person FROM grades GROUP BY person ORDER BY count(*) DESC, person LIMIT 1)
SELECT chosen.person, b.person AS other_person, count(a.grade) AS n_common,
    coalesce(1 / (1 + sqrt(sum((a.grade::BIGINT - b.grade) ** 2))), 0) AS score
FROM chosen JOIN grades b ON b.person != chosen.person
LEFT JOIN grades a ON a.person = chosen.person AND a.title = b.title GROUP BY ALL"""
