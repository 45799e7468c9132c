"""The results of :mod:`liftgate.queries.loading` in DuckDB SQL."""

from liftgate.queries.shared_sql import (
    COUNT_LIST,
    FEATURE_LIST,
    FLAG_SUMS,
    NUMBERED_TRIAL,
    REVISED_USERS,
    STAGED_FLAGS,
    USERS,
    utc_day,
)
from liftgate.sources.schemas import FEATURES

READ_RAW = "SELECT * FROM experiment_users"

ASSIGN_USER_IDS = f"SELECT * FROM {NUMBERED_TRIAL}"

STAGE_EXPERIMENT = f"""
SELECT 'trial' AS experiment_id, user_id, {STAGED_FLAGS}, {FEATURE_LIST} FROM {NUMBERED_TRIAL}"""

STAGE_USERS = f"SELECT experiment_id, user_id, {STAGED_FLAGS}, {FEATURE_LIST} FROM experiment_users"

SAVE_TABLE = f"SELECT experiment_id, {FLAG_SUMS} FROM {USERS} GROUP BY ALL"

EXTRACT_AND_EXPORT = f"""
SELECT user_id, {", ".join(f"if(isnan({f}), NULL, {f}) AS {f}" for f in FEATURES)},
    treatment, conversion, visit, exposure, if(user_id <= count(*) OVER () // 2, 1, 2) AS half
FROM {NUMBERED_TRIAL}"""

SPLIT_EXPORT = f"""
SELECT half, count(*) AS row_count, min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM ({EXTRACT_AND_EXPORT}) GROUP BY ALL"""

RAW_TABLE_LOAD = """
SELECT experiment_id, count(*) AS row_count,
    min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM experiment_users GROUP BY ALL"""

# Parse integer fields from their digit strings: shift the decimal point, then round half up.
LANDING_INGEST = rf"""
WITH fields AS (
    SELECT line_id, file_name, unnest(range(17)) AS place,
        trim(unnest(string_split(line, ',')), E' \t\r') AS field
    FROM landing_lines WHERE len(string_split(line, ',')) = 17
), parts AS (
    SELECT *, regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS is_number,
        regexp_extract(field, '\.([0-9]+)', 1) AS fraction,
        ltrim(regexp_extract(field, '[0-9]+') || fraction, '0') AS digits,
        coalesce(try_cast(regexp_extract(field, '[eE](.+)', 1) AS DOUBLE), 0) AS exponent,
        greatest(-1, least(30, len(digits) - len(fraction) + exponent))::INTEGER AS point
    FROM fields
), typed AS (
    SELECT *, try_cast(field AS DOUBLE) AS real_value,
        rpad(digits, 31, '0') AS padded,
        try_cast(if(field LIKE '-%', -1, 1) * if(point < 0, 0,
            ('0' || left(padded, point))::HUGEINT + (substr(padded, point + 1, 1) >= '5')::INTEGER)
            AS BIGINT) AS nearest,
        if(field = '', NULL, nearest) AS integer_value
    FROM parts
)
SELECT line_id, file_name, max(integer_value) FILTER (place = 0) AS user_id,
    max(integer_value) FILTER (place = 13) AS treatment_flag,
    max(integer_value) FILTER (place = 16) AS exposure_flag,
    max(integer_value) FILTER (place = 15) AS visit_flag,
    max(integer_value) FILTER (place = 14) AS conversion_flag,
    {", ".join(f"max(real_value) FILTER (place = {i}) AS {f}" for i, f in enumerate(FEATURES, 1))}
FROM typed GROUP BY line_id, file_name
HAVING bool_and(field = '' OR (is_number AND
    if(place BETWEEN 1 AND 12, coalesce(isfinite(real_value), false), nearest IS NOT NULL)))"""

ONE_ROW_PER_USER = """
SELECT experiment_id, user_id, if(treatment = 1, 'Treatment', 'Control') AS variant,
    conversion, visit, exposure, loaded_at, count(*) OVER same AS source_rows
FROM experiment_users WHERE user_id IS NOT NULL AND treatment IS NOT NULL
WINDOW same AS (PARTITION BY experiment_id, user_id)
QUALIFY min(treatment = 1) OVER same = max(treatment = 1) OVER same
    AND row_number() OVER (PARTITION BY experiment_id, user_id
        ORDER BY loaded_at DESC, conversion DESC, visit DESC, exposure DESC) = 1"""

APPLY_USER_REVISIONS = f"SELECT * FROM {REVISED_USERS}"

INCREMENTAL_ARM_COUNTS = f"""
SELECT experiment_id, assigned_day, {COUNT_LIST}, last_loaded_at FROM (
    SELECT experiment_id, {utc_day("coalesce(assigned_at, loaded_at)")} AS assigned_day,
        {FLAG_SUMS}, max(loaded_at) AS last_loaded_at
    FROM {USERS} GROUP BY ALL)"""

REVISED_EXPERIMENT_COUNTS = f"""
SELECT experiment_id, {FLAG_SUMS} FROM {USERS}
WHERE experiment_id IN (SELECT experiment_id FROM user_revisions) GROUP BY ALL"""
