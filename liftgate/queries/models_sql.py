"""The results of :mod:`liftgate.queries.models` in DuckDB SQL."""

from liftgate.queries.gates_sql import BALANCE_SUMMARY, VALIDITY_CHECKS
from liftgate.queries.shared_sql import (
    FEATURE_LIST,
    FLAG_SUMS,
    IS_EXCLUDED,
    STAGED_FLAGS,
    USERS,
    VARIANT,
    tertile_counts,
)

EXPERIMENT_POPULATION = f"""
SELECT experiment_id, user_id, {VARIANT} AS variant,
    true AS is_in_analysis, NULL::VARCHAR AS exclude_reason
FROM experiment_users"""

POPULATION_WITH_EXCLUSIONS = f"""
SELECT experiment_id, user_id, {VARIANT} AS variant, NOT {IS_EXCLUDED} AS is_in_analysis, (
    SELECT coalesce(nullif(lower(trim(x.exclude_reason, ' ')), ''), 'unspecified') AS reason
    FROM user_exclusions x
    WHERE x.user_id = u.user_id AND (x.experiment_id IS NULL OR x.experiment_id = u.experiment_id)
    ORDER BY flagged_at NULLS LAST, reason LIMIT 1) AS exclude_reason
FROM experiment_users u"""

USER_FACT = f"""
SELECT experiment_id, user_id, {VARIANT} AS variant, {STAGED_FLAGS}, {FEATURE_LIST},
    true AS is_in_analysis, NULL::VARCHAR AS exclude_reason
FROM experiment_users"""

ITT_VIEW = f"""
SELECT experiment_id, user_id, 'ITT' AS analysis_type, {VARIANT} AS variant,
    exposure, visit, conversion
FROM experiment_users"""

EXPOSURE_VIEW = """
SELECT experiment_id, user_id, 'Exposure View' AS analysis_type,
    if(exposure = 1, 'Exposed', 'Not Exposed') AS variant, exposure, visit, conversion
FROM experiment_users"""

ANALYSIS_VIEWS = f"{ITT_VIEW} UNION ALL {EXPOSURE_VIEW}"

ARM_COUNTS = f"SELECT experiment_id, {FLAG_SUMS} FROM {USERS} GROUP BY ALL"

KPIS_BY_VARIANT = f"""
SELECT experiment_id, analysis_type, variant, metric_name, count(DISTINCT user_id) AS users,
    sum(flag)::BIGINT AS metric_numerator, users AS metric_denominator,
    metric_numerator / nullif(users, 0) AS metric_value
FROM ({ANALYSIS_VIEWS}) UNPIVOT INCLUDE NULLS (
    flag FOR metric_name IN (conversion AS 'conversion_rate', visit AS 'visit_rate'))
GROUP BY experiment_id, analysis_type, variant, metric_name"""

MODEL_BUILD = f"""
SELECT 'stage_users' AS model_name, 'staging' AS layer, count(*) AS row_count FROM experiment_users
UNION ALL SELECT 'population', 'intermediate', count(*) FROM ({EXPERIMENT_POPULATION})
UNION ALL SELECT 'user_fact', 'intermediate', count(*) FROM ({USER_FACT})
UNION ALL SELECT 'analysis_views', 'intermediate', count(*) FROM ({ANALYSIS_VIEWS})
UNION ALL SELECT 'balance_summary', 'intermediate', count(*) FROM ({BALANCE_SUMMARY})
UNION ALL SELECT 'kpis_by_variant', 'marts', count(*) FROM ({KPIS_BY_VARIANT})
UNION ALL SELECT 'validity_checks', 'marts', count(*) FROM ({VALIDITY_CHECKS})
UNION ALL SELECT 'results_input', 'marts', count(*) FROM ({ARM_COUNTS})
UNION ALL SELECT 'segment_counts', 'marts', count(*) FROM {tertile_counts()}"""
