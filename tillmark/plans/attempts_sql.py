"""DuckDB reference queries for the attempt reports that do not parse launch parameters."""

CREATED_AT = r"""CASE
    WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
    THEN try_cast(created_at AS TIMESTAMP) END"""

_BAD_TYPE = "(attempt_type IS NULL OR attempt_type NOT IN ('submit', 'run', 'test'))"
_BAD_GRADE = "(is_correct NOT IN (0, 1) AND NOT isnan(is_correct))"
_COLUMNS = "pulled_at, created_at, user_id, attempt_type, is_correct, passback_params"

NUMBERED_DELIVERIES = f"""
    SELECT row_number() OVER (ORDER BY {_COLUMNS}) - 1 AS id, {_COLUMNS} FROM attempts_raw"""

PULL_CHECKS = f"""
    SELECT pulled_at, count(*) AS row_count,
           count(*) - count(DISTINCT ({_COLUMNS})) AS duplicate_rows,
           count(*) = count(DISTINCT (user_id, created_at, attempt_type)) AS key_unique,
           count(*) FILTER ({_BAD_TYPE}) AS invalid_types,
           count(*) FILTER ({_BAD_GRADE}) AS invalid_grades,
           count(*) - count(created) AS unreadable_times,
           count(*) FILTER (created > pulled_at) AS future_rows, max(created) AS max_created_at
    FROM (SELECT *, {CREATED_AT} AS created FROM attempts_raw) GROUP BY pulled_at"""

DOMAIN_VIOLATIONS = f"""
    SELECT 'attempt_type' AS column_name, attempt_type AS bad_type, NULL::DOUBLE AS bad_grade,
           count(*) AS row_count
    FROM attempts_raw WHERE {_BAD_TYPE} GROUP BY attempt_type
    UNION ALL
    SELECT 'is_correct', NULL, is_correct, count(*)
    FROM attempts_raw WHERE {_BAD_GRADE} GROUP BY is_correct"""

DAILY_METRICS = f"""
    SELECT ({CREATED_AT})::DATE AS day, count(*) AS attempts,
           count(*) FILTER (is_correct = 1) AS successes, count(DISTINCT user_id) AS unique_users
    FROM attempts_raw WHERE day IS NOT NULL GROUP BY day"""
