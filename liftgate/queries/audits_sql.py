"""The results of :mod:`liftgate.queries.audits` in DuckDB SQL."""

from liftgate.queries.shared_sql import IS_EXCLUDED, ARM_SIZES, USERS

TABLE_PROFILE = """
SELECT name AS column_name, (cid + 1)::INTEGER AS column_no, lower(type) AS data_type,
    (SELECT count(*) FROM source_extract) AS row_count, (count(*) OVER ())::INTEGER AS column_count
FROM pragma_table_info('source_extract')"""

MISSING_PROFILE = """
SELECT *, (row_number() OVER (ORDER BY missing_count DESC, column_name))::INTEGER AS missing_rank
FROM (
    SELECT name AS column_name, count(holder) AS missing_count
    FROM pragma_table_info('source_extract')
    LEFT JOIN (FROM source_extract UNPIVOT INCLUDE NULLS (stored FOR holder IN (COLUMNS(*))))
        ON holder = name AND (stored IS NULL OR isnan(stored))
    GROUP BY ALL)
QUALIFY missing_rank <= 20"""

LOAD_CHECK = """
SELECT count(*) AS row_count, min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM experiment_users"""

NOT_NULL_CHECK = """
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM (
    SELECT 'user_id' AS column_name, count(*) - count(user_id) AS failures FROM experiment_users
    UNION ALL SELECT 'treatment_flag', count(*) - count(treatment) FROM experiment_users)"""

DUPLICATE_USERS = f"""
SELECT experiment_id, user_id, count(*) AS row_count, count(DISTINCT t) = 2 AS in_both_arms
FROM {USERS} WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

UNIQUE_CHECK = f"SELECT experiment_id, user_id, row_count FROM ({DUPLICATE_USERS})"

SOURCE_TESTS = """
SELECT experiment_id, test_name, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT experiment_id, count(*) - count(user_id) AS not_null_user_id,
        count(*) - count(treatment) AS not_null_treatment_flag,
        count(DISTINCT user_id) FILTER (copies > 1) AS unique_user_id
    FROM (SELECT *, count(*) OVER (PARTITION BY experiment_id, user_id) AS copies
          FROM experiment_users)
    GROUP BY ALL)
UNPIVOT (failures FOR test_name IN (not_null_user_id, not_null_treatment_flag, unique_user_id))"""

ROW_EXPANSION_CHECK = f"""
SELECT experiment_id, 2 * count(*) FILTER (NOT excluded) AS analysis_view_rows,
    count(*) AS population_rows, analysis_view_rows / population_rows AS ratio
FROM (SELECT experiment_id, {IS_EXCLUDED} AS excluded FROM experiment_users u)
GROUP BY experiment_id"""

FLAG_CONSISTENCY_AUDIT = f"""
SELECT u.experiment_id, count(e.experiment_id) > 0 AS is_registered, count(*) AS n_rows,
    count(*) FILTER (list_count([treatment, conversion, visit, exposure]) < 4) AS null_flag_rows,
    count(*) FILTER (least(treatment, conversion, visit, exposure) < 0
        OR greatest(treatment, conversion, visit, exposure) > 1) AS non_binary_rows,
    count(*) FILTER (exposure = 1 AND NOT t) AS exposed_control_rows,
    count(*) FILTER (conversion = 1 AND visit = 0) AS conversion_without_visit_rows,
    count(*) FILTER (assigned_at < started_at OR assigned_at >= ended_at) AS outside_period_rows
FROM {USERS} u LEFT JOIN experiments e ON e.experiment_id = u.experiment_id GROUP BY ALL"""

EXCLUSION_BALANCE = f"""
SELECT experiment_id, {ARM_SIZES}, count(*) FILTER (gone = 1 AND NOT t) AS excluded_control,
    count(*) FILTER (gone = 1 AND t) AS excluded_treatment,
    if(count(DISTINCT gone) = 2, corr(gone, t::INTEGER) * sqrt(count(*)), NULL) AS z_score,
    if(z_score ** 2 > 10.828, 'fail', 'pass') AS status
FROM (SELECT *, {IS_EXCLUDED}::INTEGER AS gone FROM {USERS} u)
GROUP BY experiment_id HAVING count(DISTINCT t) = 2"""
