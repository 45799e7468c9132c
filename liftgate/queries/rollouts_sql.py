"""The results of :mod:`liftgate.queries.rollouts` in DuckDB SQL."""

from liftgate.queries.gates_sql import BALANCE_SUMMARY, RESULTS_INPUT, VALIDITY_CHECKS
from liftgate.queries.models_sql import ANALYSIS_VIEWS, KPIS_BY_VARIANT
from liftgate.queries.shared_sql import (
    COUNT_LIST,
    FEATURE_LIST,
    IS_EXCLUDED,
    NUMBERED_TRIAL,
    REVISED_USERS,
    USERS,
    balance_gate,
    rollout_decisions,
    exploratory_results,
    inference_input,
    overall_results,
    setting_or_default,
    treatment_share_deviation,
    tertile_counts,
    utc_day,
)
from liftgate.queries.subgroups_sql import SEGMENT_COUNTS

EXPERIMENT_READOUT = f"SELECT * FROM {overall_results(inference_input())}"

SEGMENT_READOUT = f"SELECT * FROM {exploratory_results(tertile_counts())}"

_TRIAL = f"(SELECT 'trial' AS experiment_id, * FROM {NUMBERED_TRIAL})"
SINGLE_TRIAL_READOUT = f"""
SELECT segment, segment <> 'ALL' AS is_exploratory, control_users, treatment_users,
    control_conversions, treatment_conversions, conversion_lift, ci_lower, ci_upper, p_value,
    visit_lift, srm_status, balance_status, decision, decision_reason
FROM ({overall_results(inference_input(_TRIAL))}
      UNION ALL BY NAME {exploratory_results(tertile_counts(_TRIAL))})"""

PUBLISH_READOUT = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, count(*) AS row_count,
        count(DISTINCT experiment_id) AS experiment_count FROM ({query})"""
    for dataset, query in {
        "kpis_by_variant": KPIS_BY_VARIANT,
        "validity_checks": VALIDITY_CHECKS,
        "results_input": RESULTS_INPUT,
        "segment_counts": SEGMENT_COUNTS,
        "experiment_readout": EXPERIMENT_READOUT,
        "segment_readout": SEGMENT_READOUT,
    }.items()
)

_ALL_TRIAL_USERS = "(FROM experiment_users UNION ALL BY NAME FROM targeting_users)"
PUBLISH_FROM_CATALOG = f"""
WITH inputs AS MATERIALIZED {inference_input(_ALL_TRIAL_USERS)}, whole AS {overall_results("inputs")}
SELECT experiment_id, shown.segment, shown.segment <> 'ALL' AS is_exploratory, shown.control_users,
    shown.treatment_users, shown.control_conversions, shown.treatment_conversions,
    shown.conversion_lift, shown.ci_lower, shown.ci_upper, shown.visit_lift, shown.decision,
    inputs.srm_status, inputs.balance_status, whole.decision AS overall_decision
FROM (FROM whole UNION ALL BY NAME {exploratory_results(tertile_counts(_ALL_TRIAL_USERS))}) shown
JOIN inputs USING (experiment_id) LEFT JOIN whole USING (experiment_id)"""

FOLLOWUP_ASSIGNMENT = f"""
WITH users AS (
    SELECT experiment_id, user_id,
        if(count(*) FILTER (treatment = 1) > 0, 'Treatment', 'Control') AS previous_variant,
        min(f0) FILTER (isfinite(f0)) AS f0
    FROM experiment_users u
    WHERE user_id IS NOT NULL AND NOT {IS_EXCLUDED} AND experiment_id IN (
        SELECT experiment_id FROM ({EXPERIMENT_READOUT}) WHERE decision = 'Run Follow-up')
    GROUP BY experiment_id, user_id
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY experiment_id, previous_variant ORDER BY f0 NULLS LAST, user_id) AS place
    FROM users
)
SELECT experiment_id, user_id, previous_variant, f0, (place + 1) // 2 AS pair_no,
    if((sha256(concat_ws(':', 0, previous_variant, pair_no, experiment_id)) < '8')
        = (place % 2 = 1), 'Treatment', 'Control') AS variant
FROM placed"""

_INPUT_WITH_REGISTERED_SETTINGS = f"""(
    SELECT experiment_id, {COUNT_LIST}, {setting_or_default("expected_share", 0.5)} AS share,
        if(abs(n_treatment / (n_control + n_treatment) - share)
            <= {setting_or_default("srm_abs_share_tolerance", 0.005)}, 'pass', 'fail') AS srm_status,
        CASE WHEN scored_features IS NULL THEN ''
            WHEN max_abs_std_diff <= {setting_or_default("balance_std_diff_pass", 0.1)} THEN 'pass'
            WHEN max_abs_std_diff >= {setting_or_default("balance_std_diff_fail", 0.25)} THEN 'fail'
            ELSE 'warn' END AS balance_status,
        {setting_or_default("e.practical_threshold_abs", 0.001)} AS practical_threshold_abs,
        {setting_or_default("e.guardrail_visit_floor_abs", -0.002)} AS guardrail_visit_floor_abs
    FROM {inference_input()}
    LEFT JOIN {balance_gate()} USING (experiment_id)
    LEFT JOIN experiments e USING (experiment_id))"""
POLICY_READOUT = f"""
SELECT experiment_id, share AS expected_share, practical_threshold_abs AS min_practical_lift,
    guardrail_visit_floor_abs AS min_visit_lift_floor, own.srm_status, own.balance_status,
    conversion_lift, ci_lower, visit_lift, own.decision, usual.decision AS default_decision
FROM {rollout_decisions(_INPUT_WITH_REGISTERED_SETTINGS)} own JOIN ({EXPERIMENT_READOUT}) usual USING (experiment_id)"""

_ELIGIBLE_USERS = f"(SELECT * FROM experiment_users u WHERE NOT {IS_EXCLUDED})"
READOUT_AFTER_EXCLUSIONS = f"""
SELECT sizes.*, srm_status, balance_status,
    conversion_lift, ci_lower, ci_upper, visit_lift, decision
FROM (
    SELECT experiment_id,
        count(*) FILTER (gone AND NOT t) AS excluded_control,
        count(*) FILTER (gone AND t) AS excluded_treatment,
        count(*) FILTER (NOT gone AND NOT t) AS control_users,
        count(*) FILTER (NOT gone AND t) AS treatment_users
    FROM (SELECT *, {IS_EXCLUDED} AS gone FROM {USERS} u) GROUP BY ALL) sizes
LEFT JOIN {overall_results(inference_input(_ELIGIBLE_USERS))} USING (experiment_id)"""

GATED_SEGMENT_DECISIONS = f"""
SELECT experiment_id, part.segment, gates.srm_status, gates.balance_status,
    part.decision AS ungated_decision,
    if(gates.srm_status = 'fail' OR gates.balance_status = 'fail', 'Investigate Data',
        part.decision) AS gated_decision,
    whole.decision AS overall_decision,
    whole.decision IS NOT NULL AND whole.decision <> gated_decision AS disagrees
FROM ({SEGMENT_READOUT}) part
JOIN {inference_input()} gates USING (experiment_id)
LEFT JOIN ({EXPERIMENT_READOUT}) whole USING (experiment_id)"""

PORTFOLIO_SUMMARY = f"""
WITH owned AS (
    SELECT experiment_id,
        unnest([coalesce(nullif(lower(trim(team, ' ')), ''), 'unassigned'), 'ALL']) AS team
    FROM (SELECT DISTINCT experiment_id FROM experiment_users)
    LEFT JOIN experiments USING (experiment_id)
), reach AS (
    SELECT team, count(DISTINCT user_id) AS distinct_users
    FROM owned JOIN experiment_users USING (experiment_id) GROUP BY ALL
)
SELECT team, count(*) AS experiment_count, distinct_users,
    count(*) FILTER (decision = 'Roll Out') AS roll_out,
    count(*) FILTER (decision = 'Do Not Roll Out') AS do_not_roll_out,
    count(*) FILTER (decision = 'Run Follow-up') AS run_follow_up,
    count(*) FILTER (decision = 'Investigate Data') AS investigate_data,
    count(*) FILTER (decision IS NULL) AS set_aside,
    sum(if(decision = 'Roll Out', conversion_lift * treatment_users, 0)) AS gained_conversions
FROM owned JOIN reach USING (team) LEFT JOIN ({EXPERIMENT_READOUT}) USING (experiment_id)
GROUP BY ALL
UNION ALL SELECT 'ALL', 0, 0, 0, 0, 0, 0, 0, 0 WHERE NOT EXISTS (FROM experiment_users)"""

REFRESH_REVISED_RESULTS = f"""
SELECT experiment_id, now.control_users, now.treatment_users, now.conversion_lift, now.ci_lower,
    now.srm_status, now.balance_status, now.decision, earlier.decision AS previous_decision,
    experiment_id IN (SELECT experiment_id FROM user_revisions) AS refreshed
FROM {overall_results(inference_input(REVISED_USERS))} now
LEFT JOIN ({EXPERIMENT_READOUT}) earlier USING (experiment_id)"""

PUBLISH_FOR_POPULATION = f"""
WITH population AS (
    SELECT experiment_id, user_id, first(t ORDER BY assigned_at NULLS LAST, t)::BIGINT AS treatment
    FROM {USERS} u WHERE user_id IS NOT NULL AND NOT {IS_EXCLUDED} GROUP BY ALL
), fact AS (
    SELECT u.* REPLACE (p.treatment AS treatment)
    FROM experiment_users u JOIN population p USING (experiment_id, user_id)
), whole AS {inference_input("fact", "population")},
parts AS {tertile_counts("fact")},
decisions AS (
    SELECT experiment_id, segment AS segment_name, conversion_lift, decision
    FROM ({overall_results("whole")} UNION ALL BY NAME {exploratory_results("parts")})
), exposed AS (
    SELECT experiment_id, count(DISTINCT user_id) FILTER (exposure = 1) AS exposed_users
    FROM fact GROUP BY ALL
)
SELECT experiment_id, segment_name, {COUNT_LIST}, conversion_lift, decision,
    share_gap AS srm_signal, max_abs_std_diff AS balance_signal, exposed_users
FROM (FROM whole UNION ALL BY NAME FROM parts)
LEFT JOIN decisions USING (experiment_id, segment_name)
JOIN {treatment_share_deviation("population")} USING (experiment_id)
LEFT JOIN {balance_gate("fact")} USING (experiment_id)
JOIN exposed USING (experiment_id)"""

_DATASET_TOTALS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, experiment_id, count(*) AS row_count,
        {f"coalesce(sum({conversions_expr}), 0)" if conversions_expr else "NULL"}::BIGINT AS conversions
    FROM ({query}) GROUP BY experiment_id"""
    for dataset, query, conversions_expr in [
        ("stage_users", "FROM experiment_users", "conversion"),
        ("population", "FROM experiment_users", None),
        ("user_fact", "FROM experiment_users", "conversion"),
        ("analysis_views", ANALYSIS_VIEWS, "if(analysis_type = 'ITT', conversion, 0)"),
        ("balance_summary", BALANCE_SUMMARY, None),
        (
            "kpis_by_variant",
            KPIS_BY_VARIANT,
            "if(analysis_type = 'ITT' AND metric_name = 'conversion_rate', metric_numerator, 0)",
        ),
        ("validity_checks", VALIDITY_CHECKS, None),
        ("results_input", RESULTS_INPUT, "conv_control + conv_treatment"),
        ("segment_counts", SEGMENT_COUNTS, "conv_control + conv_treatment"),
        (
            "experiment_readout",
            EXPERIMENT_READOUT,
            "control_conversions + treatment_conversions",
        ),
        (
            "segment_readout",
            SEGMENT_READOUT,
            "control_conversions + treatment_conversions",
        ),
    ]
)
REOPEN_AND_RECONCILE = f"""
WITH totals AS ({_DATASET_TOTALS})
SELECT totals.*, staged.conversions - totals.conversions AS conversion_gap
FROM totals JOIN totals staged USING (experiment_id) WHERE staged.dataset = 'stage_users'"""

# Each (experiment, cutoff date) pair is analysed as a separate experiment, keyed by <id>@<date>.
DECISION_HISTORY = f"""
WITH cutoffs AS (
    SELECT DISTINCT date_trunc('week', {utc_day("instant")})::DATE + 7 AS as_of
    FROM (SELECT loaded_at AS instant FROM experiment_users
          UNION SELECT revised_at FROM user_revisions UNION SELECT flagged_at FROM user_exclusions)
    WHERE instant IS NOT NULL
), loaded AS (
    FROM experiment_users JOIN cutoffs ON {utc_day("loaded_at")} < as_of
), in_force AS (
    FROM user_revisions JOIN cutoffs ON {utc_day("revised_at")} < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, experiment_id, user_id ORDER BY revised_at DESC, revision_id DESC) = 1
), revised AS (
    SELECT as_of, experiment_id, user_id, {FEATURE_LIST}, treatment, conversion, visit, exposure
    FROM loaded ANTI JOIN in_force USING (as_of, experiment_id, user_id)
    UNION ALL
    SELECT as_of, experiment_id, user_id, {FEATURE_LIST},
        r.treatment, r.conversion, r.visit, r.exposure
    FROM in_force r LEFT JOIN loaded USING (as_of, experiment_id, user_id)
    WHERE r.is_deleted IS NOT TRUE
), known AS (
    SELECT * REPLACE (experiment_id || '@' || as_of AS experiment_id) FROM revised u
    WHERE NOT EXISTS (
        SELECT 1 FROM user_exclusions x
        WHERE x.user_id = u.user_id AND coalesce(x.experiment_id = u.experiment_id, true)
          AND coalesce({utc_day("flagged_at")} < as_of, true))
), weekly AS (
    SELECT experiment_id[:-12] AS experiment_id, experiment_id[-10:]::DATE AS as_of, control_users,
        treatment_users, conversion_lift, ci_lower, visit_lift, srm_status, balance_status, decision
    FROM {overall_results(inference_input("known"))}
)
SELECT *, lag(decision) OVER (PARTITION BY experiment_id ORDER BY as_of) AS previous_decision,
    coalesce(previous_decision <> decision, false) AS flipped
FROM weekly"""
