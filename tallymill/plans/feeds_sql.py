"""DuckDB SQL equivalents of the ``plans.feeds`` jobs, run against views named after the input tables."""

from tallymill.plans.states_sql import (
    UNPIVOT_MEASURES_EXPRS,
    MOMENT_EXPRS,
    REPORTS_CTE,
    RISK_EXPRS,
)

# Parses the CSV record in the `line` column into a list of fields.
CSV_FIELDS_EXPR = r"""[
    if(field LIKE '"%',
        replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
        field)
    FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)]"""

_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"

_LINES_CTE = rf"""
files AS (
    SELECT feed_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{{feff}}', ''), '\r?\n') AS list
    FROM state_feeds WHERE csv_text != ''),
records AS (
    SELECT *, {CSV_FIELDS_EXPR} AS fields
    FROM (SELECT feed_id, generate_subscripts(list, 1)::INT AS line_no, unnest(list) AS line FROM files)),
headers AS (SELECT feed_id, fields AS names FROM records WHERE line_no = 1),
lines AS (
    SELECT *, len(fields) = len(names) AS fits,
        [nullif(fields[list_position(names, name)], '')
            FOR name IN ['state', 'date', 'dataQualityGrade', 'positive', 'negative', 'death', 'totalTestResults']
        ] AS v,
        [if(regexp_full_match(text, {_NUMBER_PATTERN}), try_cast(text AS DOUBLE), NULL) FOR text IN v] AS numbers
    FROM records JOIN headers USING (feed_id) WHERE line_no > 1 AND line != ''),
typed AS (
    SELECT feed_id, line_no, v[1] AS state_code,
        if(regexp_full_match(v[2], '[0-9]{{8}}') AND v[2] >= '0001', try_strptime(v[2], '%Y%m%d')::DATE, NULL)
            AS report_date,
        numbers[4] AS positive, numbers[5] AS negative, numbers[6] AS death, numbers[7] AS total_test_results,
        v[3] AS data_quality_grade, fits, line
    FROM lines),
snapshots AS (SELECT * EXCLUDE (fits, line) FROM typed WHERE fits AND state_code IS NOT NULL)"""

STATE_FEED_STORE = f"WITH {_LINES_CTE} SELECT * FROM snapshots"

FEED_REJECTED_LINES = f"""
WITH {_LINES_CTE}
SELECT feed_id, line_no,
    CASE WHEN NOT fits THEN 'wrong_width' WHEN state_code IS NULL THEN 'no_state' ELSE 'no_date' END AS problem, line
FROM typed WHERE NOT fits OR state_code IS NULL OR report_date IS NULL"""

FEED_LAYOUT_DRIFT = f"""
WITH {_LINES_CTE}
SELECT array_to_string(names, ',') AS header,
    coalesce(array_to_string([
        name FOR name IN ['state', 'date', 'positive', 'negative', 'death', 'totalTestResults', 'dataQualityGrade']
        IF NOT list_contains(names, name)], ','), '') AS missing,
    count(*) AS n_feeds, min(feed_id) AS first_feed_id, max(feed_id) AS last_feed_id
FROM headers GROUP BY names"""

FEED_SCHEMA_INFERENCE = f"""
WITH {_LINES_CTE},
named AS (SELECT feed_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM headers),
cells AS (SELECT feed_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell FROM lines WHERE fits)
SELECT feed_id, named.column_no, column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'bigint'
        WHEN bool_and(cell = '' OR regexp_full_match(cell, {_NUMBER_PATTERN})) THEN 'double' ELSE 'string' END AS data_type,
    count(*) FILTER (cell = '') AS n_empty
FROM named LEFT JOIN cells USING (feed_id, column_no) GROUP BY ALL"""

STATE_METRIC_REPORT = f"""
WITH {_LINES_CTE},
best AS (
    SELECT feed_id, first(state_code ORDER BY score, state_code) AS best_state, min(score) AS best_score
    FROM (SELECT *, {RISK_EXPRS} FROM snapshots WHERE data_quality_grade IN ('A', 'A+'))
    WHERE score IS NOT NULL GROUP BY feed_id),
statistics AS (
    SELECT feed_id, replace(measure, 'total_test_results', 'totalTestResults') AS measure,
        min(value) AS min_value, first(state_code ORDER BY value, state_code) FILTER (value IS NOT NULL) AS min_state,
        round(max(value), 2) AS max_value,
        first(state_code ORDER BY value DESC, state_code) FILTER (value IS NOT NULL) AS max_state, {MOMENT_EXPRS}
    FROM (SELECT *, {UNPIVOT_MEASURES_EXPRS} FROM snapshots) GROUP BY ALL)
SELECT * FROM statistics LEFT JOIN best USING (feed_id)"""

STATE_REPORT_UPSERT = f"""
WITH {_LINES_CTE}, {REPORTS_CTE},
versions AS (
    SELECT false AS incoming, state_code, report_date, positive::DOUBLE AS positive, negative::DOUBLE AS negative,
        death::DOUBLE AS death, total_test_results::DOUBLE AS total_test_results, data_quality_grade
    FROM daily
    UNION ALL
    SELECT true, * EXCLUDE (feed_id, line_no) FROM snapshots WHERE report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_code, report_date ORDER BY feed_id DESC, line_no DESC) = 1),
compared AS (SELECT *, to_json([positive, negative, death, total_test_results]) AS measures FROM versions)
SELECT * EXCLUDE (incoming, measures),
    CASE WHEN NOT incoming THEN 'kept' WHEN row_number() OVER day_of_state = 1 THEN 'inserted'
        WHEN lag(measures) OVER day_of_state = measures
            AND lag(data_quality_grade) OVER day_of_state IS NOT DISTINCT FROM data_quality_grade THEN 'kept'
        ELSE 'updated' END AS outcome
FROM compared WINDOW day_of_state AS (PARTITION BY state_code, report_date ORDER BY incoming)
QUALIFY lead(incoming) OVER day_of_state IS NULL"""

FEED_COLUMN_STATISTICS = f"""
WITH {_LINES_CTE},
cells AS (
    SELECT feed_id, v[1] AS state, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name,
        unnest(fields) AS text
    FROM lines WHERE fits AND v[1] IS NOT NULL)
SELECT feed_id, column_no, column_name, count(*) AS n_values,
    min(value) AS min_value, first(state ORDER BY value, state) AS min_state,
    max(value) AS max_value, first(state ORDER BY value DESC, state) AS max_state,
    avg(value) AS mean_value, stddev_samp(excess) AS stddev_value, var_samp(excess) AS variance_value
FROM (
    SELECT *, try_cast(text AS DOUBLE) AS value, value - min(value) OVER (PARTITION BY feed_id, column_no) AS excess
    FROM cells WHERE regexp_full_match(text, {_NUMBER_PATTERN}))
GROUP BY ALL"""
