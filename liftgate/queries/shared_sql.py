"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each is a relation or an expression."""

from liftgate.sources.schemas import COUNTS, FEATURES

FEATURE_LIST = ", ".join(FEATURES)
COUNT_LIST = ", ".join(COUNTS)
VARIANT = "CASE WHEN treatment = 1 THEN 'Treatment' ELSE 'Control' END"
STAGED_FLAGS = """treatment AS treatment_flag, exposure AS exposure_flag,
    visit AS visit_flag, conversion AS conversion_flag"""
UNPOOLED_STANDARD_ERROR = (
    "sqrt(pt * (1 - pt) / n_treatment + pc * (1 - pc) / n_control)"
)

ARM_SIZES = "count(*) FILTER (NOT t) AS n_control, count(*) FILTER (t) AS n_treatment"
CONVERSION_COUNTS = f"""{ARM_SIZES},
    count(*) FILTER (NOT t AND y = 1) AS conv_control,
    count(*) FILTER (t AND y = 1) AS conv_treatment"""
CONVERSION_RATES = "conv_control / nullif(n_control, 0) AS pc, conv_treatment / nullif(n_treatment, 0) AS pt"
FLAG_SUMS = f"""{ARM_SIZES},
    coalesce(sum(conversion) FILTER (NOT t), 0)::BIGINT AS conv_control,
    coalesce(sum(conversion) FILTER (t), 0)::BIGINT AS conv_treatment,
    coalesce(sum(visit) FILTER (NOT t), 0)::BIGINT AS visit_control,
    coalesce(sum(visit) FILTER (t), 0)::BIGINT AS visit_treatment,
    avg(exposure) FILTER (t) AS exposure_rate_treatment"""
VALID_COUNTS = """n_control > 0 AND n_treatment > 0
    AND conv_control BETWEEN 0 AND n_control AND conv_treatment BETWEEN 0 AND n_treatment
    AND visit_control BETWEEN 0 AND n_control AND visit_treatment BETWEEN 0 AND n_treatment"""
DEFAULT_THRESHOLDS = "0.001::DOUBLE AS practical_threshold_abs, -0.002::DOUBLE AS guardrail_visit_floor_abs"
IS_EXCLUDED = """EXISTS (
    SELECT 1 FROM user_exclusions x
    WHERE x.user_id = u.user_id
      AND (x.experiment_id IS NULL OR x.experiment_id = u.experiment_id))"""

NUMBERED_TRIAL = """(
    SELECT row_number() OVER (ORDER BY source_pos) AS user_id, * FROM source_extract)"""
EVENTS = """(
    SELECT DISTINCT * REPLACE (lower(trim(event_type, ' ')) AS event_type) FROM outcome_events
    WHERE experiment_id IS NOT NULL AND user_id IS NOT NULL AND occurred_at IS NOT NULL
      AND lower(trim(event_type, ' ')) IN ('exposure', 'visit', 'conversion'))"""
MEMBERS = """(
    SELECT experiment_id, user_id, count(*) FILTER (treatment = 1) > 0 AS t,
        count(*) FILTER (exposure = 1) > 0 AS exposed, count(*) FILTER (visit = 1) > 0 AS visited,
        count(*) FILTER (conversion = 1) > 0 AS converted, min(assigned_at) AS first_assigned_at
    FROM experiment_users WHERE user_id IS NOT NULL GROUP BY ALL)"""
LATEST_REVISIONS = """(
    SELECT experiment_id, user_id, revision_id, revised_at,
        coalesce(is_deleted, false) AS is_deleted, treatment, conversion, visit, exposure
    FROM user_revisions
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, user_id ORDER BY revised_at DESC, revision_id DESC) = 1)"""
REVISED_USERS = f"""(
    SELECT experiment_id, user_id, {FEATURE_LIST}, treatment, conversion, visit, exposure,
        'unchanged' AS row_state
    FROM experiment_users ANTI JOIN user_revisions USING (experiment_id, user_id)
    UNION ALL
    SELECT experiment_id, user_id, {FEATURE_LIST}, r.treatment, r.conversion, r.visit, r.exposure,
        CASE WHEN u.loaded_at IS NULL THEN 'inserted' ELSE 'updated' END
    FROM {LATEST_REVISIONS} r LEFT JOIN experiment_users u USING (experiment_id, user_id)
    WHERE NOT r.is_deleted)"""


def labelled_users(users: str = "experiment_users") -> str:
    """Return a subquery that adds treatment (``t``) and conversion (``y``) indicators."""
    return f"""(SELECT *, coalesce(treatment = 1, false) AS t,
        coalesce(conversion = 1, false)::INTEGER AS y FROM {users})"""


USERS = labelled_users()


def utc_day(timestamp_col: str) -> str:
    """Return an expression for the UTC date of a timestamp column."""
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"


def setting_or_default(setting_col: str, default: float) -> str:
    """Return an expression for a registry setting, using ``default`` if it is null or NaN."""
    return f"CASE WHEN NOT isnan({setting_col}) THEN {setting_col} ELSE {default}::DOUBLE END"


def normal_tail(z_score: str) -> str:
    """Return an expression for the two-sided p-value of a z-score.

    Uses a series expansion or a continued fraction (Abramowitz and Stegun, 7.1).
    """
    x = f"(abs({z_score}) / sqrt(2))"
    term_indices = "range(80, 0, -1)::DOUBLE[]"
    series = f"list_reduce({term_indices}, lambda a, k: 1 + a * 2 * {x} * {x} / (2 * k + 1), 1::DOUBLE)"
    continued_fraction = (
        f"list_reduce({term_indices}, lambda a, k: {x} + k / 2 / a, {x})"
    )
    return f"""CASE WHEN {x} < 2 THEN 1 - 2 / sqrt(pi()) * {x} * exp(-{x} * {x}) * {series}
        ELSE exp(-{x} * {x}) / (sqrt(pi()) * {continued_fraction}) END"""


def feature_values(users: str = "experiment_users") -> str:
    """Return a subquery that unpivots the feature columns and keeps only finite values."""
    return f"""(SELECT * FROM {labelled_users(users)}
        UNPIVOT (feature_value FOR feature_name IN ({FEATURE_LIST}))
        WHERE isfinite(feature_value))"""


def feature_gaps(users: str = "experiment_users") -> str:
    """Return a subquery for each feature's raw and standardized mean difference between arms."""
    return f"""(SELECT *, diff_vs_control / nullif(control_std, 0) AS std_diff FROM (
        SELECT experiment_id, feature_name,
            stddev_samp(feature_value) FILTER (NOT t)
                * (count(DISTINCT feature_value) FILTER (NOT t) > 1)::INTEGER AS control_std,
            avg(feature_value) FILTER (t) - avg(feature_value) FILTER (NOT t) AS diff_vs_control
        FROM {feature_values(users)} GROUP BY ALL))"""


def balance_gate(users: str = "experiment_users") -> str:
    """Return a subquery for each experiment's covariate balance status.

    The status is based on the largest absolute standardized mean difference.
    """
    return f"""(SELECT experiment_id, count(std_diff) AS scored_features, top AS max_abs_std_diff,
            min(feature_name) FILTER (abs(std_diff) >= top - 1e-9) AS worst_feature,
            CASE WHEN top <= 0.1 THEN 'pass' WHEN top >= 0.25 THEN 'fail' ELSE 'warn' END AS status
        FROM (SELECT *, max(abs(std_diff)) OVER (PARTITION BY experiment_id) AS top
              FROM {feature_gaps(users)})
        GROUP BY experiment_id, top)"""


def treatment_share_deviation(population: str) -> str:
    """Return a subquery for each experiment's absolute deviation from a 50% treatment share."""
    return f"""(
        SELECT experiment_id, abs(count(*) FILTER (treatment = 1) / count(*) - 0.5) AS share_gap
        FROM {population} GROUP BY ALL)"""


def inference_input(
    users: str = "experiment_users", population: str | None = None
) -> str:
    """Return a subquery for each experiment's counts, validity check statuses and thresholds."""
    return f"""(SELECT experiment_id, 'ITT' AS analysis_type, 'ALL' AS segment_name, {COUNT_LIST},
            exposure_rate_treatment,
            if(share_gap <= 0.005::DOUBLE, 'pass', 'fail') AS srm_status,
            status AS balance_status, {DEFAULT_THRESHOLDS}
        FROM (SELECT experiment_id, {FLAG_SUMS} FROM {labelled_users(users)} GROUP BY ALL)
        JOIN {treatment_share_deviation(population or users)} USING (experiment_id)
        LEFT JOIN {balance_gate(users)} USING (experiment_id))"""


def tertiles(users: str = "experiment_users") -> str:
    """Return a subquery that assigns users with a finite ``f0`` to tertiles per experiment."""
    return f"""(SELECT *, ['f0_low', 'f0_mid', 'f0_high'][tile] AS segment_name FROM (
        SELECT *, ntile(3) OVER (PARTITION BY experiment_id
            ORDER BY f0, user_id, treatment, conversion, visit, exposure)::INTEGER AS tile
        FROM {labelled_users(users)} WHERE isfinite(f0)))"""


def tertile_counts(users: str = "experiment_users") -> str:
    """Return a subquery for the per-arm counts in each ``f0`` tertile."""
    return f"""(SELECT experiment_id, 'ITT' AS analysis_type, segment_name, {FLAG_SUMS}
        FROM {tertiles(users)} GROUP BY experiment_id, segment_name)"""


def rollout_decisions(counts: str) -> str:
    """Return a subquery that keeps rows with valid counts and adds rates, z-test and decision."""
    return f"""(SELECT *,
            ['Investigate Data', 'Investigate Data', 'Do Not Roll Out', 'Do Not Roll Out',
             'Roll Out', 'Run Follow-up'][rule_no] AS decision,
            ['Degenerate variance detected (SE=0 with non-zero lift).',
             'Validity check failed (SRM or balance).',
             'Visit rate guardrail breached.',
             'Below minimum practical lift.',
             'Confident lift clears minimum practical threshold.',
             'Uncertain impact; recommend follow-up experiment.'][rule_no] AS decision_reason
        FROM (SELECT *, lift / nullif(se, 0) AS z,
                lift - 1.96 * nullif(se, 0) AS low, lift + 1.96 * nullif(se, 0) AS high,
                CASE WHEN se = 0 AND lift <> 0 THEN 1
                    WHEN lower(srm_status) = 'fail' OR lower(balance_status) = 'fail' THEN 2
                    WHEN vt - vc < guardrail_visit_floor_abs THEN 3
                    WHEN lift < practical_threshold_abs THEN 4
                    WHEN se > 0 AND lift - 1.96 * se >= practical_threshold_abs THEN 5
                    ELSE 6 END AS rule_no
            FROM (SELECT *, pt - pc AS lift,
                    CASE WHEN {VALID_COUNTS} THEN {UNPOOLED_STANDARD_ERROR} END AS se
                FROM (SELECT *, {CONVERSION_RATES}, visit_control / n_control AS vc,
                        visit_treatment / n_treatment AS vt
                    FROM {counts} WHERE {VALID_COUNTS}))))"""


def overall_results(counts: str) -> str:
    """Return a subquery that builds the overall experiment readout from aggregated counts."""
    return f"""(SELECT experiment_id, analysis_type, segment_name AS segment,
            'Conversion Rate' AS metric, n_control AS control_users, n_treatment AS treatment_users,
            conv_control AS control_conversions, conv_treatment AS treatment_conversions,
            visit_control AS control_visits, visit_treatment AS treatment_visits,
            pc AS control_conversion_rate, pt AS treatment_conversion_rate,
            vc AS control_visit_rate, vt AS treatment_visit_rate,
            exposure_rate_treatment AS treatment_exposure_rate,
            lift AS conversion_lift, lift / nullif(pc, 0) AS conversion_lift_relative,
            vt - vc AS visit_lift, (vt - vc) / nullif(vc, 0) AS visit_lift_relative,
            se AS standard_error, z AS z_score, low AS ci_lower, high AS ci_upper,
            {normal_tail("z")} AS p_value, low > 0 OR high < 0 AS significant,
            lower(coalesce(srm_status, '')) AS srm_status,
            lower(coalesce(balance_status, '')) AS balance_status,
            practical_threshold_abs AS min_practical_lift,
            guardrail_visit_floor_abs AS min_visit_lift_floor,
            lift >= practical_threshold_abs AS practical_pass,
            vt - vc >= guardrail_visit_floor_abs AS guardrail_pass, decision, decision_reason
        FROM {rollout_decisions(counts)})"""


def exploratory_results(segment_counts: str, key_cols: str = "experiment_id") -> str:
    """Return a subquery for the segment readout, without applying SRM or balance checks."""
    ungated_counts = f"""(
        SELECT *, '' AS srm_status, '' AS balance_status, {DEFAULT_THRESHOLDS} FROM {segment_counts})"""
    zero_se_and_lift = "se = 0 AND lift = 0"
    return f"""(SELECT {key_cols}, coalesce(nullif(analysis_type, ''), 'ITT') AS analysis_type,
            segment_name AS segment, 'Conversion Rate' AS metric,
            coalesce(upper(segment_name) <> 'ALL', true) AS is_exploratory,
            n_control AS control_users, n_treatment AS treatment_users,
            conv_control AS control_conversions, conv_treatment AS treatment_conversions,
            pc AS control_conversion_rate, pt AS treatment_conversion_rate,
            lift AS conversion_lift, lift / nullif(pc, 0) AS conversion_lift_relative,
            se AS standard_error, if({zero_se_and_lift}, 0, low) AS ci_lower, if({zero_se_and_lift}, 0, high) AS ci_upper,
            if({zero_se_and_lift}, 1, {normal_tail("z")}) AS p_value,
            if({zero_se_and_lift}, false, low > 0 OR high < 0) AS significant,
            vt - vc AS visit_lift, exposure_rate_treatment AS exposure_rate,
            practical_threshold_abs AS min_practical_lift,
            guardrail_visit_floor_abs AS min_visit_lift_floor, decision,
            if(rule_no = 1, 'Degenerate variance detected; investigate data quality.',
                decision_reason) AS decision_reason
        FROM {rollout_decisions(ungated_counts)})"""
