"""DuckDB reference queries for the final results of ``streaming.states``, over views named after the input tables."""

from tallymill.plans.states_sql import UNPIVOT_MEASURES_EXPRS, REPORTS_CTE, RISK_EXPRS

STREAM_STATE_RISK = f"""
WITH {REPORTS_CTE}
SELECT state_code, report_id, report_date, score, coalesce(data_quality_grade IN ('A', 'A+'), false) AS well_graded
FROM (SELECT *, {RISK_EXPRS} FROM latest)"""

STREAM_DAILY_TOTALS = f"""
WITH {REPORTS_CTE}
SELECT report_date, measure, count(value) AS n_values, sum(value)::BIGINT AS total_value, avg(value) AS mean_value
FROM (SELECT *, {UNPIVOT_MEASURES_EXPRS} FROM daily) GROUP BY ALL"""
