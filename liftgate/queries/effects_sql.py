"""The results of :mod:`liftgate.queries.effects` in DuckDB SQL."""

from liftgate.queries.shared_sql import (
    CONVERSION_COUNTS,
    MEMBERS,
    CONVERSION_RATES,
    UNPOOLED_STANDARD_ERROR,
    USERS,
    VARIANT,
    normal_tail,
    utc_day,
)

_METRICS = f"""(SELECT *, {CONVERSION_RATES} FROM (
    SELECT experiment_id, metric_name, {CONVERSION_COUNTS}
    FROM (SELECT experiment_id, t, unnest(['conversion_rate', 'visit_rate']) AS metric_name,
              unnest([conversion, visit]) AS y FROM {USERS})
    GROUP BY ALL HAVING count(DISTINCT t) = 2))"""

RELATIVE_LIFT_INTERVALS = f"""
SELECT experiment_id, metric_name, conv_control AS control_hits, conv_treatment AS treatment_hits,
    (pt - pc) / nullif(pc, 0) AS relative_lift,
    pt / pc * exp(-1.96 * s) - 1 AS ci_lower, pt / pc * exp(1.96 * s) - 1 AS ci_upper
FROM (SELECT *,
          sqrt((1 - pt) / nullif(conv_treatment, 0) + (1 - pc) / nullif(conv_control, 0)) AS s
      FROM {_METRICS})"""

GUARDRAIL_NONINFERIORITY = f"""
SELECT experiment_id, pt - pc AS visit_lift,
    visit_lift - 1.96 * nullif({UNPOOLED_STANDARD_ERROR}, 0) AS ci_lower,
    visit_lift + 1.96 * nullif({UNPOOLED_STANDARD_ERROR}, 0) AS ci_upper,
    visit_lift >= -0.002::DOUBLE AS guardrail_pass,
    CASE WHEN ci_lower >= -0.002::DOUBLE THEN 'safe' WHEN ci_upper < -0.002::DOUBLE THEN 'breached'
        ELSE 'inconclusive' END AS verdict
FROM {_METRICS} WHERE metric_name = 'visit_rate'"""

EXPOSURE_FUNNEL = f"""
SELECT experiment_id, {VARIANT} AS variant, count(*) AS assigned,
    count(*) FILTER (exposure = 1) AS exposed,
    count(*) FILTER (exposure = 1 AND visit = 1) AS exposed_visited,
    count(*) FILTER (exposure = 1 AND visit = 1 AND conversion = 1) AS exposed_converted,
    count(*) FILTER (conversion = 1) - exposed_converted AS other_converted,
    exposed / assigned AS exposure_rate, exposed_visited / nullif(exposed, 0) AS visit_step_rate,
    exposed_converted / nullif(exposed_visited, 0) AS conversion_step_rate
FROM experiment_users GROUP BY experiment_id, variant"""


def _lift(expr: str) -> str:
    return f"avg({expr}) FILTER (t) - avg({expr}) FILTER (NOT t)"


def _standard_error(expr: str) -> str:
    return f"""sqrt(var_pop({expr}) FILTER (t) / count(*) FILTER (t)
        + var_pop({expr}) FILTER (NOT t) / count(*) FILTER (NOT t))"""


COMPLIER_EFFECT = f"""
WITH users AS (SELECT *, coalesce(exposure = 1, false)::INTEGER AS d FROM {USERS}),
lifts AS (
    SELECT experiment_id, {_lift("y")} AS conversion_lift, {_lift("d")} AS exposure_lift,
        conversion_lift * count(*) FILTER (t) AS extra_conversions,
        conversion_lift / nullif(exposure_lift, 0) AS effect_per_exposed
    FROM users GROUP BY experiment_id HAVING count(DISTINCT t) = 2
)
SELECT lifts.*, {_standard_error("y - effect_per_exposed * d")} / max(abs(exposure_lift)) AS standard_error
FROM lifts JOIN users USING (experiment_id) GROUP BY ALL"""

COVARIATE_ADJUSTED_LIFT = f"""
WITH centred AS (
    SELECT *, coalesce(v - avg(v) OVER (PARTITION BY experiment_id), 0) AS x
    FROM (SELECT *, if(isfinite(f0), f0, NULL) AS v FROM {USERS})
), slopes AS (
    SELECT experiment_id, if(count(DISTINCT v) > 1, sum(x * y) / sum(x * x), 0) AS theta
    FROM centred GROUP BY ALL HAVING count(DISTINCT t) = 2
)
SELECT experiment_id, theta, {_lift("y")} AS raw_lift, {_standard_error("y")} AS raw_se,
    {_lift("y - theta * x")} AS adjusted_lift, {_standard_error("y - theta * x")} AS adjusted_se
FROM slopes JOIN centred USING (experiment_id) GROUP BY ALL"""

_CUMULATIVE_DAILY_COUNTS = f"""(SELECT *, {CONVERSION_RATES} FROM (
    SELECT experiment_id, assigned_day, {CONVERSION_COUNTS}
    FROM (SELECT DISTINCT experiment_id, {utc_day("assigned_at")} AS assigned_day
          FROM experiment_users)
    JOIN {USERS} USING (experiment_id) WHERE {utc_day("assigned_at")} <= assigned_day
    GROUP BY ALL))"""

CUMULATIVE_DAILY_LIFT = f"""
SELECT * EXCLUDE (pc, pt), pt - pc AS conversion_lift,
    conversion_lift - 1.96 * nullif({UNPOOLED_STANDARD_ERROR}, 0) AS ci_lower,
    conversion_lift + 1.96 * nullif({UNPOOLED_STANDARD_ERROR}, 0) AS ci_upper
FROM {_CUMULATIVE_DAILY_COUNTS}"""

SEQUENTIAL_TEST = f"""
SELECT experiment_id, count(score) AS looks, least(min(score), 1) AS always_valid_p,
    min(assigned_day) FILTER (score <= 0.05) AS first_stop_day
FROM (SELECT DISTINCT experiment_id FROM experiment_users)
LEFT JOIN (
    SELECT *, nullif({UNPOOLED_STANDARD_ERROR} ** 2, 0) AS v,
        sqrt((v + 0.001) / v) * exp(-0.001 * (pt - pc) ** 2 / (2 * v * (v + 0.001))) AS score
    FROM {_CUMULATIVE_DAILY_COUNTS}) USING (experiment_id)
GROUP BY ALL"""

EXPERIMENT_OVERLAP = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY experiment_id) AS size FROM {MEMBERS})
SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, count(*) AS shared_users,
    count(*) FILTER (a.t AND b.t) AS treated_in_both,
    count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.experiment_id < b.experiment_id
GROUP BY ALL"""

EXPERIMENT_INTERACTIONS = f"""
SELECT experiment_id, other_experiment_id, sum(n)::BIGINT AS shared_users,
    max(p) FILTER (t AND NOT other) - max(p) FILTER (NOT t AND NOT other) AS lift_other_control,
    max(p) FILTER (t AND other) - max(p) FILTER (NOT t AND other) AS lift_other_treated,
    lift_other_treated - lift_other_control AS interaction,
    sqrt(sum(p * (1 - p) / n)) AS standard_error
FROM (
    SELECT a.experiment_id, b.experiment_id AS other_experiment_id, a.t, b.t AS other,
        count(*) AS n, avg(a.converted::INTEGER) AS p
    FROM {MEMBERS} a JOIN {MEMBERS} b
        ON a.user_id = b.user_id AND a.experiment_id <> b.experiment_id
    GROUP BY ALL)
GROUP BY experiment_id, other_experiment_id HAVING count(*) = 4"""

LIFT_TREND = f"""
WITH arms AS (
    SELECT experiment_id, t, regr_slope(y, x) AS slope, var_pop(y) / regr_sxx(y, x) AS noise
    FROM (SELECT *, {utc_day("assigned_at")} - DATE '2025-01-01' AS x FROM {USERS})
    WHERE x IS NOT NULL GROUP BY ALL HAVING count(DISTINCT x) > 1
)
SELECT *, {normal_tail("z_score")} AS p_value FROM (
    SELECT experiment_id, a.slope - b.slope AS lift_per_day,
        sqrt(a.noise + b.noise) AS standard_error,
        lift_per_day / nullif(standard_error, 0) AS z_score
    FROM arms a JOIN arms b USING (experiment_id) WHERE a.t AND NOT b.t)"""

MISSING_OUTCOME_BOUNDS = f"""
SELECT experiment_id, count(*) FILTER (seen IS NULL AND NOT t) AS unknown_control,
    count(*) FILTER (seen IS NULL AND t) AS unknown_treatment, {_lift("y")} AS conversion_lift,
    {_lift("coalesce(seen, if(t, 0, 1))")} AS lowest_lift,
    {_lift("coalesce(seen, if(t, 1, 0))")} AS highest_lift,
    (lowest_lift >= 0.001::DOUBLE) = (highest_lift >= 0.001::DOUBLE) AS is_robust
FROM (SELECT *, if(conversion IN (0, 1), y, NULL) AS seen FROM {USERS})
GROUP BY experiment_id HAVING count(DISTINCT t) = 2"""
