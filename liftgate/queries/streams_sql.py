"""The results of :mod:`liftgate.queries.streams` in DuckDB SQL, over all rows at once."""

from liftgate.queries.shared_sql import (
    COUNT_LIST,
    EVENTS,
    LATEST_REVISIONS,
    MEMBERS,
    ARM_SIZES,
    USERS,
    balance_gate,
    inference_input,
    overall_results,
    setting_or_default,
    utc_day,
)

STREAM_USER_STAGING = """
SELECT experiment_id,
    count(*) FILTER (user_id IS NOT NULL AND treatment IS NOT NULL) AS staged_rows,
    count(*) FILTER (user_id IS NULL) AS null_user_id_rows,
    count(*) FILTER (user_id IS NOT NULL AND treatment IS NULL) AS null_treatment_rows
FROM experiment_users GROUP BY ALL"""

STREAM_EVENT_INGEST = f"""
SELECT event_id, experiment_id, user_id, event_type, occurred_at, page_path,
    epoch_us(received_at) - epoch_us(occurred_at) > 3600000000 AS is_late
FROM {EVENTS}"""

STREAM_REVISION_UPSERT = f"SELECT * FROM {LATEST_REVISIONS}"

STREAM_LIVE_LIFT = f"""
SELECT experiment_id, {COUNT_LIST}, conversion_lift, ci_lower, ci_upper, visit_lift, guardrail_pass
FROM {inference_input()} LEFT JOIN {overall_results(inference_input())} USING (experiment_id)"""

STREAM_BALANCE_MONITOR = f"SELECT * FROM {balance_gate()}"

STREAM_SRM_WINDOWS = f"""
SELECT experiment_id, assigned_day, n_control, n_treatment, n_treatment / n AS treatment_share,
    s AS expected_share,
    (n_treatment - n * s) ** 2 > 10.828::DOUBLE * n * s * (1 - s)
        AND abs(n_treatment / n - s) > 0.005::DOUBLE AS alarm
FROM (
    SELECT *, {setting_or_default("expected_share", 0.5)} AS s
    FROM (SELECT experiment_id, {utc_day("assigned_at")} AS assigned_day, {ARM_SIZES}, count(*) AS n
          FROM {USERS} WHERE assigned_at IS NOT NULL GROUP BY ALL)
    LEFT JOIN experiments USING (experiment_id))"""

STREAM_CONVERSION_ATTRIBUTION = f"""
SELECT c.event_id, c.experiment_id, c.user_id, c.occurred_at,
    first(e.event_id ORDER BY e.occurred_at DESC, e.event_id DESC) AS exposure_event_id,
    max(e.occurred_at) AS exposed_at, count(e.event_id) AS exposures
FROM {EVENTS} c LEFT JOIN (SELECT * FROM {EVENTS} WHERE event_type = 'exposure') e
    ON e.experiment_id = c.experiment_id AND e.user_id = c.user_id
    AND epoch_us(e.occurred_at)
        BETWEEN epoch_us(c.occurred_at) - 72 * 3600000000 AND epoch_us(c.occurred_at)
WHERE c.event_type = 'conversion' GROUP BY ALL"""

STREAM_GUARDRAIL_WINDOWS = f"""
SELECT experiment_id, window_start, count(DISTINCT user_id) FILTER (NOT t) AS control_visitors,
    count(DISTINCT user_id) FILTER (t) AS treatment_visitors,
    treatment_visitors / nullif(n_treatment, 0) - control_visitors / nullif(n_control, 0)
        AS visit_lift,
    visit_lift < -0.002::DOUBLE AS breached
FROM (
    SELECT experiment_id, user_id,
        to_timestamp((floor(epoch_us(occurred_at) / 21600e6) - unnest(range(4))) * 21600)
            AS window_start
    FROM {EVENTS} WHERE event_type = 'visit')
JOIN {MEMBERS} USING (experiment_id, user_id)
JOIN (SELECT experiment_id, {ARM_SIZES} FROM {MEMBERS} GROUP BY ALL) USING (experiment_id)
GROUP BY experiment_id, window_start, n_control, n_treatment"""
