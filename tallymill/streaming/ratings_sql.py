"""DuckDB reference queries for the final results of ``streaming.ratings``, over views named after the input tables."""

from tallymill.plans.matches_sql import RECOMMEND_ALL
from tallymill.plans.sheets_sql import SHEET_PAIRS_CTE

STREAM_SHEET_RATINGS = f"""
WITH {SHEET_PAIRS_CTE} SELECT person, title, max(grade) AS grade, count(*) AS n_pairs FROM good GROUP BY ALL"""

STREAM_TITLE_ACTIVITY = """
SELECT date_trunc('week', rated_at)::DATE AS week_start, title, count(*) AS n_ratings, avg(grade) AS mean_grade
FROM (SELECT DISTINCT * FROM ratings)
WHERE title IS NOT NULL AND grade IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL"""

STREAM_REQUEST_RECOMMENDATIONS = f"""
SELECT request_id, rank, best_match, title, grade FROM viewer_requests JOIN ({RECOMMEND_ALL}) USING (person)"""
