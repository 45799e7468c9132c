"""The results of :mod:`liftgate.queries.tracking` in DuckDB SQL."""

from liftgate.queries.shared_sql import (
    EVENTS,
    CONVERSION_COUNTS,
    MEMBERS,
    CONVERSION_RATES,
    ARM_SIZES,
)


def _logged(event_type: str, window_hours: str) -> str:
    return f"""EXISTS (
        SELECT 1 FROM {EVENTS} e
        WHERE e.experiment_id = m.experiment_id AND e.user_id = m.user_id
          AND event_type = '{event_type}' AND occurred_at >= first_assigned_at
          AND epoch_us(occurred_at) - epoch_us(first_assigned_at) < {window_hours} * 3600000000)::BIGINT"""


OUTCOME_FLAGS_FROM_EVENTS = f"""
SELECT experiment_id, user_id, if(t, 'Treatment', 'Control') AS variant, first_assigned_at,
    {_logged("exposure", "168")} AS exposure, {_logged("visit", "168")} AS visit,
    {_logged("conversion", "168")} AS conversion
FROM {MEMBERS} m WHERE first_assigned_at IS NOT NULL"""

FLAG_EVENT_RECONCILIATION = f"""
SELECT experiment_id, variant, flag_name, count(*) FILTER (kept AND logged = 1) AS in_both,
    count(*) FILTER (kept AND logged = 0) AS stored_only,
    count(*) FILTER (NOT kept AND logged = 1) AS logged_only,
    count(*) FILTER (NOT kept AND logged = 0) AS in_neither,
    avg(logged) FILTER (kept) AS logged_share
FROM (
    SELECT experiment_id, variant, unnest(['exposure', 'visit', 'conversion']) AS flag_name,
        unnest([exposed, visited, converted]) AS kept,
        unnest([exposure, visit, conversion]) AS logged
    FROM ({OUTCOME_FLAGS_FROM_EVENTS}) JOIN {MEMBERS} USING (experiment_id, user_id))
GROUP BY ALL"""

CONVERSION_LAG_CURVE = f"""
SELECT * EXCLUDE (pc, pt), pt - pc AS conversion_lift
FROM (SELECT *, {CONVERSION_RATES} FROM (
    SELECT experiment_id, window_days::INTEGER AS window_days, {CONVERSION_COUNTS}
    FROM (SELECT *, {_logged("conversion", "window_days * 24")} AS y
          FROM (SELECT *, unnest(range(1, 15)) AS window_days FROM {MEMBERS}
                WHERE first_assigned_at IS NOT NULL) m)
    GROUP BY ALL))"""

SESSION_METRIC_LIFTS = f"""
WITH counted AS (
    SELECT experiment_id, user_id, event_type, epoch_us(occurred_at) - lag(epoch_us(occurred_at))
        OVER (PARTITION BY experiment_id, user_id ORDER BY occurred_at) AS pause
    FROM {EVENTS} JOIN {MEMBERS} USING (experiment_id, user_id)
    WHERE event_type <> 'exposure' AND occurred_at >= first_assigned_at
      AND epoch_us(occurred_at) - epoch_us(first_assigned_at) < 168 * 3600000000
), activity AS (
    SELECT experiment_id, user_id, t, count(*) FILTER (event_type = 'visit') AS visits,
        count(*) FILTER (event_type = 'conversion') AS conversions,
        count(event_type) FILTER (pause IS NULL OR pause > 1800000000) AS sessions
    FROM {MEMBERS} LEFT JOIN counted USING (experiment_id, user_id)
    WHERE first_assigned_at IS NOT NULL GROUP BY ALL
), metrics AS (
    SELECT experiment_id, t,
        unnest(['visits_per_user', 'sessions_per_user', 'conversions_per_session']) AS metric_name,
        unnest([visits, sessions, conversions]) AS y, unnest([1, 1, sessions]) AS x
    FROM activity
), ratios AS (
    SELECT *, nullif(sum(x) OVER arm, 0) AS total, sum(y) OVER arm / total AS r FROM metrics
    WINDOW arm AS (PARTITION BY experiment_id, metric_name, t)
)
SELECT experiment_id, metric_name, {ARM_SIZES},
    max(r) FILTER (NOT t) AS control_value, max(r) FILTER (t) AS treatment_value,
    treatment_value - control_value AS lift,
    CASE WHEN lift IS NOT NULL THEN sqrt(sum(((y - r * x) / total) ** 2)) END AS standard_error
FROM ratios GROUP BY experiment_id, metric_name HAVING n_control > 0 AND n_treatment > 0"""
