"""DuckDB SQL equivalents of ``plans.states``, run against views named after the input tables."""

REPORTS_CTE = """
daily AS (
    SELECT * FROM state_reports WHERE state_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_code, report_date ORDER BY report_id DESC) = 1),
latest AS (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY report_date DESC) = 1)"""

UNPIVOT_MEASURES_EXPRS = """
    unnest(['positive', 'negative', 'death', 'total_test_results']) AS measure,
    unnest([positive, negative, death, total_test_results]) AS value"""

# Scale percentages by 10,000 before rounding, so that ties (x.5) are exactly representable as doubles.
RISK_EXPRS = """
    round(1e6 * death / nullif(total_test_results, 0)) / 1e4 AS death_per_test,
    round(1e6 * death / nullif(positive, 0)) / 1e4 AS death_per_positive,
    round(1e6 * round(death_per_test * 1e4) / nullif(round(death_per_positive * 1e4), 0)) / 1e4 AS score"""

# Compute the variance from exact integer sums of values scaled by 1,000, because var_samp can just miss a rounding tie.
_SCALED_VALUE_EXPR = "(value * 1000)::HUGEINT"
MOMENT_EXPRS = f"""
    round(100 * sum(value) / count(value)) / 100 AS mean_value, round(stddev_samp(value), 2) AS stddev_value,
    (2 * (count(value) * sum({_SCALED_VALUE_EXPR} * {_SCALED_VALUE_EXPR}) - sum({_SCALED_VALUE_EXPR}) * sum({_SCALED_VALUE_EXPR}))
        // nullif(10000 * count(value) * (count(value) - 1), 0) + 1) // 2 / 100 AS variance_value"""

_STATISTICS_EXPRS = f"count(value) AS n_values, min(value) AS min_value, max(value) AS max_value, {MOMENT_EXPRS}"

STATE_REPORT_VALIDATION = f"""
WITH {REPORTS_CTE},
compared AS (
    SELECT r.*, previous.positive AS previous
    FROM (SELECT DISTINCT * FROM state_reports) r
    ASOF LEFT JOIN daily previous ON r.state_code = previous.state_code AND r.report_date > previous.report_date),
checked AS (
    SELECT report_id,
        unnest([
            if(state_code IS NULL, 'no_state', NULL),
            if(list_count([positive, negative, death, total_test_results]) < 4, 'null_measure', NULL),
            if(least(positive, negative, death, total_test_results) < 0, 'negative_measure', NULL),
            if(positive = 0 OR death = 0 OR total_test_results = 0, 'zero_divisor', NULL),
            if(positive < previous, 'total_fell', NULL)]) AS problem,
        state_code, report_date
    FROM compared)
SELECT * FROM checked WHERE problem IS NOT NULL"""

DAILY_MEASURE_STATISTICS = f"""
WITH {REPORTS_CTE}
SELECT report_date, measure, {_STATISTICS_EXPRS} FROM (SELECT *, {UNPIVOT_MEASURES_EXPRS} FROM daily) GROUP BY ALL"""

DAILY_EXTREME_HOLDERS = f"""
WITH {REPORTS_CTE},
stacked AS (SELECT *, {UNPIVOT_MEASURES_EXPRS} FROM daily),
extremes AS (
    SELECT report_date, measure, unnest(['min', 'max']) AS extreme, unnest([min(value), max(value)]) AS value
    FROM stacked GROUP BY report_date, measure)
SELECT report_date, measure, extreme, value AS extreme_value, min(state_code) AS state_code, count(*) AS n_holders
FROM extremes JOIN stacked USING (report_date, measure, value) GROUP BY ALL"""

STATISTICS_BY_GRADE = f"""
WITH {REPORTS_CTE},
stacked AS (SELECT data_quality_grade AS grade, {UNPIVOT_MEASURES_EXPRS} FROM latest),
scoped AS (
    SELECT if(grade IS NULL, 'ungraded', 'grade') AS scope, coalesce(grade, '') AS data_quality_grade, measure, value
    FROM stacked
    UNION ALL SELECT 'all', '', measure, value FROM stacked)
SELECT scope, data_quality_grade, measure, {_STATISTICS_EXPRS} FROM scoped GROUP BY ALL"""

STATE_RISK_RANKING = f"""
WITH {REPORTS_CTE}
SELECT *, row_number() OVER (ORDER BY score, state_code) AS rank
FROM (SELECT state_code, report_date, {RISK_EXPRS} FROM latest WHERE data_quality_grade IN ('A', 'A+'))
WHERE score IS NOT NULL"""

DAILY_LOWEST_RISK = f"""
WITH {REPORTS_CTE}
SELECT report_date, first(state_code ORDER BY score, state_code) AS state_code, min(score) AS score,
    count(*) AS n_candidates
FROM (SELECT *, {RISK_EXPRS} FROM daily WHERE data_quality_grade IN ('A', 'A+'))
WHERE score IS NOT NULL GROUP BY report_date"""

STATE_OUTLIERS = f"""
WITH {REPORTS_CTE},
rates AS (
    SELECT report_date, state_code, 100 * positive::DOUBLE / total_test_results AS positivity
    FROM daily WHERE positive IS NOT NULL AND total_test_results > 0)
SELECT *, (positivity - avg(positivity) OVER same_day) / nullif(stddev_samp(positivity) OVER same_day, 0) AS z_score
FROM rates WINDOW same_day AS (PARTITION BY report_date) QUALIFY abs(z_score) > 2"""

STATE_WEEKLY_TREND = f"""
WITH {REPORTS_CTE}
SELECT a.state_code, a.report_date, a.positive - b.positive AS new_positive, a.death - b.death AS new_death,
    a.total_test_results - b.total_test_results AS new_tests,
    if(new_tests > 0, 100 * new_positive::DOUBLE / new_tests, NULL) AS positivity
FROM daily a JOIN daily b ON a.state_code = b.state_code AND a.report_date = b.report_date + 7"""

STATE_SNAPSHOT_REPLAY = f"""
WITH reports AS (SELECT * FROM state_reports WHERE state_code IS NOT NULL),
known AS (
    SELECT * FROM (SELECT DISTINCT received_at::DATE AS known_on FROM reports)
    JOIN reports ON received_at < known_on + 1
    QUALIFY row_number() OVER (PARTITION BY known_on, state_code ORDER BY report_date DESC, report_id DESC) = 1),
scored AS (SELECT *, {RISK_EXPRS}, score IS NOT NULL AND coalesce(data_quality_grade, '') IN ('A', 'A+') AS ranks FROM known)
SELECT known_on, state_code, report_id, report_date, score,
    ranks AND row_number() OVER (PARTITION BY known_on, ranks ORDER BY score, state_code) = 1 AS is_lowest
FROM scored"""
