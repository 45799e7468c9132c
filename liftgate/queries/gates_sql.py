"""The results of :mod:`liftgate.queries.gates` in DuckDB SQL."""

from liftgate.queries.shared_sql import (
    FEATURE_LIST,
    CONVERSION_COUNTS,
    CONVERSION_RATES,
    ARM_SIZES,
    UNPOOLED_STANDARD_ERROR,
    USERS,
    VARIANT,
    balance_gate,
    feature_gaps,
    feature_values,
    inference_input,
    normal_tail,
    setting_or_default,
)

FEATURE_VALUES_LONG = f"""
SELECT experiment_id, user_id, {VARIANT} AS variant, feature_name, feature_value
FROM {feature_values()}"""

UNPIVOT_FEATURES = f"""
SELECT experiment_id, user_id, {VARIANT} AS variant, feature_name,
    if(isfinite(stored), stored, NULL) AS feature_value
FROM experiment_users UNPIVOT INCLUDE NULLS (stored FOR feature_name IN ({FEATURE_LIST}))"""

BALANCE_SUMMARY = f"""
SELECT *, mean_value - max(mean_value) FILTER (variant = 'Control')
    OVER (PARTITION BY experiment_id, feature_name) AS difference_vs_control
FROM (
    SELECT experiment_id, feature_name, variant, count(*) AS n_users,
        avg(feature_value) AS mean_value,
        stddev_samp(feature_value) * (count(DISTINCT feature_value) > 1)::INTEGER AS std_value,
        0::DOUBLE AS missing_rate
    FROM ({FEATURE_VALUES_LONG}) GROUP BY experiment_id, feature_name, variant)"""

BALANCE_DIAGNOSTIC = f"""
SELECT *, row_number() OVER (PARTITION BY experiment_id
    ORDER BY round(abs(treatment_diff), 8) DESC NULLS FIRST, feature_name)::INTEGER AS diff_rank
FROM (
    SELECT experiment_id, feature_name, max(0::DOUBLE) FILTER (NOT t) AS control_diff,
        avg(feature_value) FILTER (t) - avg(feature_value) FILTER (NOT t) AS treatment_diff,
        max(0::DOUBLE) FILTER (NOT t) AS control_missing_rate,
        max(0::DOUBLE) FILTER (t) AS treatment_missing_rate
    FROM {feature_values()} GROUP BY ALL)"""

STANDARDIZED_DIFFERENCES = f"SELECT * FROM {feature_gaps()}"

BALANCE_CHECK = f"""
SELECT experiment_id, 'ITT' AS analysis_type, 'BALANCE' AS check_name, status,
    max_abs_std_diff AS signal_value, 0.1::DOUBLE AS threshold, worst_feature, max_abs_std_diff,
    0.1::DOUBLE AS pass_threshold, 0.25::DOUBLE AS fail_threshold, scored_features
FROM {balance_gate()}"""

SRM_CHECK = f"""
SELECT experiment_id, 'ITT' AS analysis_type, 'SRM' AS check_name,
    if(abs(share - 0.5) <= 0.005::DOUBLE, 'pass', 'fail') AS status,
    abs(share - 0.5) AS signal_value, 0.005::DOUBLE AS threshold,
    n_control + n_treatment AS n_total, n_control, n_treatment, share AS treatment_share
FROM (SELECT experiment_id, {ARM_SIZES}, n_treatment / count(*) AS share
      FROM {USERS} GROUP BY experiment_id)"""

VALIDITY_CHECKS = f"""
{SRM_CHECK} UNION ALL BY NAME SELECT * EXCLUDE (scored_features) FROM ({BALANCE_CHECK})"""

RESULTS_INPUT = f"SELECT * FROM {inference_input()}"

VALIDITY_STATUS = (
    f"SELECT experiment_id, srm_status, balance_status FROM {inference_input()}"
)

SRM_CHI_SQUARE = f"""
SELECT experiment_id, n_control, n_treatment, s AS expected_share, chi_square,
    {normal_tail("sqrt(chi_square)")} AS p_value,
    CASE WHEN chi_square IS NULL THEN 'untestable'
        WHEN {normal_tail("sqrt(chi_square)")} < 0.001 THEN 'fail' ELSE 'pass' END AS status
FROM (
    SELECT *, {setting_or_default("expected_share", 0.5)} AS s,
        if(s > 0 AND s < 1, (n_treatment - n * s) ** 2 / (n * s * (1 - s)), NULL) AS chi_square
    FROM (SELECT experiment_id, {ARM_SIZES}, count(*) AS n FROM {USERS} GROUP BY ALL)
    LEFT JOIN experiments USING (experiment_id))"""

MISSINGNESS_BALANCE = f"""
SELECT experiment_id, feature_name, n_control, n_treatment, pc AS control_missing_rate,
    pt AS treatment_missing_rate, (pt - pc) / nullif({UNPOOLED_STANDARD_ERROR}, 0) AS z_score
FROM (SELECT *, {CONVERSION_RATES} FROM (
    SELECT experiment_id, feature_name, {CONVERSION_COUNTS}
    FROM (SELECT *, variant = 'Treatment' AS t, (feature_value IS NULL)::INTEGER AS y
          FROM ({UNPIVOT_FEATURES}))
    GROUP BY ALL))"""

FEATURE_DISTRIBUTION_DISTANCE = f"""
SELECT experiment_id, feature_name, {ARM_SIZES}, max(abs(gap)) AS ks_distance
FROM (
    SELECT *, count(*) FILTER (t) OVER below / count(*) FILTER (t) OVER whole
        - count(*) FILTER (NOT t) OVER below / count(*) FILTER (NOT t) OVER whole AS gap
    FROM {feature_values()}
    WINDOW whole AS (PARTITION BY experiment_id, feature_name),
        below AS (PARTITION BY experiment_id, feature_name ORDER BY feature_value))
GROUP BY ALL HAVING count(DISTINCT t) = 2"""

AA_SPLIT_TESTS = f"""
SELECT experiment_id, split_no::INTEGER AS split_no, n_control AS n_a, n_treatment AS n_b,
    conv_control AS conv_a, conv_treatment AS conv_b,
    (pt - pc) / nullif({UNPOOLED_STANDARD_ERROR}, 0) AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS false_alarm
FROM (SELECT *, {CONVERSION_RATES} FROM (
    SELECT experiment_id, split_no, {CONVERSION_COUNTS}
    FROM (SELECT *, digest[split_no] >= '8' AS t FROM (
        SELECT experiment_id, y, sha256(experiment_id || ':' || user_id) AS digest,
            unnest(range(1, 65)) AS split_no
        FROM {USERS} WHERE user_id IS NOT NULL AND NOT t))
    GROUP BY ALL))"""
