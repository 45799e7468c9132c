"""The results of :mod:`liftgate.queries.reported` in DuckDB SQL."""

from liftgate.queries.shared_sql import (
    COUNT_LIST,
    VALID_COUNTS,
    rollout_decisions,
    exploratory_results,
    normal_tail,
    overall_results,
)
from liftgate.sources.schemas import COUNTS

_CHECKED_REPORTS = f"""(
    SELECT * REPLACE (
            coalesce(nullif(analysis_type, ''), 'ITT') AS analysis_type,
            coalesce(nullif(segment_name, ''), 'ALL') AS segment_name,
            if(isnan(practical_threshold_abs), NULL, coalesce(practical_threshold_abs, 0.001))
                AS practical_threshold_abs,
            if(isnan(guardrail_visit_floor_abs), NULL, coalesce(guardrail_visit_floor_abs, -0.002))
                AS guardrail_visit_floor_abs),
        CASE WHEN count(*) OVER (PARTITION BY experiment_id) > 1 THEN 'repeated_experiment'
            WHEN list_count([{COUNT_LIST}]) < 6 THEN 'missing_count'
            WHEN least(n_control, n_treatment) <= 0 THEN 'empty_arm'
            WHEN NOT ({VALID_COUNTS}) THEN 'count_out_of_range'
            WHEN isnan(practical_threshold_abs) OR isnan(guardrail_visit_floor_abs)
                THEN 'bad_threshold' END AS problem
    FROM reported_counts)"""
_ACCEPTED_REPORTS = f"(SELECT * FROM {_CHECKED_REPORTS} WHERE problem IS NULL)"

COUNT_VALIDATION = f"""
SELECT report_id, experiment_id, analysis_type, segment_name, practical_threshold_abs,
    guardrail_visit_floor_abs, problem IS NULL AS accepted, problem
FROM {_CHECKED_REPORTS}"""

VALIDATE_COUNTS = (
    f"SELECT experiment_id, * EXCLUDE (experiment_id, problem) FROM {_ACCEPTED_REPORTS}"
)

EXPERIMENT_RESULTS = f"SELECT * FROM {overall_results(_ACCEPTED_REPORTS)}"

SEGMENT_RESULTS = f"""
SELECT * FROM {exploratory_results("reported_segments", "segment_row_id, experiment_id")}"""

PROPORTION_LIFT = f"""
SELECT experiment_id, control_conversion_rate, treatment_conversion_rate, conversion_lift,
    conversion_lift_relative
FROM ({EXPERIMENT_RESULTS})"""

PROPORTION_ZTEST = f"""
SELECT experiment_id, standard_error, z_score, ci_lower, ci_upper, p_value, significant
FROM ({EXPERIMENT_RESULTS})"""

SEGMENT_ZTEST = f"""
SELECT segment_row_id, standard_error,
    if(conversion_lift = 0, 0, conversion_lift / nullif(standard_error, 0)) AS z_score,
    ci_lower, ci_upper, p_value, significant
FROM ({SEGMENT_RESULTS})"""

GUARDRAIL_CHECK = f"""
SELECT experiment_id, visit_lift, visit_lift_relative, guardrail_pass FROM ({EXPERIMENT_RESULTS})"""

PRACTICAL_CHECK = f"""
SELECT experiment_id, conversion_lift, practical_pass FROM ({EXPERIMENT_RESULTS})"""

ROLLOUT_DECISION = f"""
SELECT experiment_id, rule_no, decision, decision_reason FROM {rollout_decisions(_ACCEPTED_REPORTS)}"""

_REPORTS_BY_POLICY = f"""(
    SELECT experiment_id, {COUNT_LIST}, srm_status, balance_status, policy_no,
        min_practical_lift AS practical_threshold_abs,
        min_visit_lift_floor AS guardrail_visit_floor_abs
    FROM (SELECT *, unnest(range(1, 25)) AS policy_no FROM {_ACCEPTED_REPORTS})
    JOIN policies USING (policy_no))"""
THRESHOLD_SENSITIVITY = f"""
WITH policies AS (
    SELECT (i + 1)::INTEGER AS policy_no,
        [0, 0.0005, 0.001, 0.002, 0.005, 0.01][i // 4 + 1]::DOUBLE AS min_practical_lift,
        [0, -0.001, -0.002, -0.005][i % 4 + 1]::DOUBLE AS min_visit_lift_floor
    FROM range(24) AS numbers(i)
)
SELECT policies.*, count(*) FILTER (other.decision = 'Roll Out') AS roll_out,
    count(*) FILTER (other.decision = 'Do Not Roll Out') AS do_not_roll_out,
    count(*) FILTER (other.decision = 'Run Follow-up') AS run_follow_up,
    count(*) FILTER (other.decision = 'Investigate Data') AS investigate_data,
    count(*) FILTER (other.decision <> own.decision) AS changed
FROM policies
LEFT JOIN {rollout_decisions(_REPORTS_BY_POLICY)} other ON other.policy_no = policies.policy_no
LEFT JOIN ({ROLLOUT_DECISION}) own USING (experiment_id)
GROUP BY ALL"""

FOLLOWUP_SAMPLE_SIZE = f"""
SELECT experiment_id, lift - practical_threshold_abs AS margin, 2.8016 * se AS detectable_margin,
    if(margin < 1e-9, NULL, 2.8016 ** 2 * (pt * (1 - pt) + pc * (1 - pc)) / margin ** 2)
        AS users_per_arm
FROM {rollout_decisions(_ACCEPTED_REPORTS)} WHERE rule_no = 6"""

# Compute the chi-square tail as a finite sum (Abramowitz and Stegun, 26.4.4 and 26.4.5).
SEGMENT_HETEROGENEITY = f"""
WITH weighted AS (
    SELECT experiment_id, conversion_lift AS lift, 1 / standard_error ** 2 AS w
    FROM ({SEGMENT_RESULTS}) WHERE is_exploratory AND standard_error > 0
), pooled AS (
    SELECT experiment_id, count(*) AS segments, sum(w * lift) / sum(w) AS pooled_lift
    FROM weighted GROUP BY ALL HAVING count(*) > 1
), spread AS (
    SELECT pooled.*, sum(w * (lift - pooled_lift) ** 2) AS q
    FROM pooled JOIN weighted USING (experiment_id) GROUP BY ALL
)
SELECT experiment_id, segments, pooled_lift, q AS q_statistic,
    if(segments % 2 = 0, {normal_tail("sqrt(q)")}, 0) + coalesce(list_sum(list_transform(
        range(segments - 3, -1, -2),
        lambda k: exp(k / 2 * ln(greatest(q, 1e-300) / 2) - q / 2 - lgamma(k / 2 + 1)))), 0)
        AS p_value,
    if(q > segments - 1, 1 - (segments - 1) / q, 0) AS i_squared
FROM spread"""

SEGMENT_FALSE_DISCOVERY = f"""
SELECT segment_row_id, experiment_id, p_value,
    min(own) OVER (PARTITION BY experiment_id ORDER BY p_value DESC) AS q_in_experiment,
    min(overall) OVER (ORDER BY p_value DESC) AS q_overall, q_overall <= 0.05 AS discovery
FROM (
    SELECT *, p_value * count(*) OVER () / row_number() OVER (ORDER BY p_value) AS overall,
        p_value * count(*) OVER (PARTITION BY experiment_id)
            / row_number() OVER (PARTITION BY experiment_id ORDER BY p_value) AS own
    FROM ({SEGMENT_RESULTS}) WHERE is_exploratory AND p_value IS NOT NULL)"""

SEGMENT_TOTAL_RECONCILIATION = f"""
WITH parts AS (
    SELECT experiment_id, count(*) AS size, bool_or(list_count([{COUNT_LIST}]) < 6) AS incomplete,
        {", ".join(f"sum({count}) AS {count}" for count in COUNTS)}
    FROM reported_segments WHERE upper(segment_name) IS DISTINCT FROM 'ALL' GROUP BY experiment_id
)
SELECT experiment_id, coalesce(size, 0) AS segment_rows,
    CASE WHEN t.report_id IS NULL THEN 'no_valid_total'
        WHEN size IS NULL THEN 'no_segments'
        WHEN incomplete THEN 'missing_count'
        WHEN {" OR ".join(f"p.{count} > t.{count}" for count in COUNTS)} THEN 'exceeds'
        WHEN {" OR ".join(f"p.{count} < t.{count}" for count in COUNTS)} THEN 'falls_short'
        ELSE 'matches' END AS status,
    if(incomplete, NULL, t.n_control - p.n_control + t.n_treatment - p.n_treatment)::BIGINT
        AS unsegmented_users
FROM (SELECT experiment_id FROM reported_counts UNION SELECT experiment_id FROM reported_segments)
LEFT JOIN {_ACCEPTED_REPORTS} t USING (experiment_id)
LEFT JOIN parts p USING (experiment_id)"""
