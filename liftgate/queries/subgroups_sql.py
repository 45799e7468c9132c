"""The results of :mod:`liftgate.queries.subgroups` in DuckDB SQL."""

from liftgate.queries.shared_sql import (
    CONVERSION_COUNTS,
    CONVERSION_RATES,
    UNPOOLED_STANDARD_ERROR,
    USERS,
    VARIANT,
    feature_values,
    tertile_counts,
    tertiles,
)

QUANTILE_SEGMENTS = f"""
SELECT experiment_id, user_id, {VARIANT} AS variant, f0, tile, segment_name FROM {tertiles()}"""

SEGMENT_COUNTS = f"SELECT * FROM {tertile_counts()}"

ALL_FEATURE_SEGMENT_SCAN = f"""
SELECT * EXCLUDE (pc, pt), pt - pc AS conversion_lift, {UNPOOLED_STANDARD_ERROR} AS standard_error
FROM (SELECT *, {CONVERSION_RATES} FROM (
    SELECT experiment_id, feature_name || ['_low', '_mid', '_high'][tile] AS segment, {CONVERSION_COUNTS}
    FROM (SELECT *, ntile(3) OVER (PARTITION BY experiment_id, feature_name
              ORDER BY feature_value, user_id, treatment, conversion) AS tile
          FROM {feature_values()})
    GROUP BY ALL))"""

POST_STRATIFIED_LIFT = f"""
WITH strata AS (
    SELECT experiment_id, {CONVERSION_COUNTS} FROM {tertiles()} GROUP BY experiment_id, tile
    UNION ALL
    SELECT experiment_id, {CONVERSION_COUNTS} FROM {USERS} WHERE isfinite(f0) IS NOT TRUE GROUP BY ALL
)
SELECT experiment_id, count(*) AS strata, sum(n)::BIGINT AS n_rows,
    sum(w * (pt - pc)) AS stratified_lift, sqrt(sum((w * {UNPOOLED_STANDARD_ERROR}) ** 2)) AS standard_error
FROM (SELECT *, {CONVERSION_RATES}, n_control + n_treatment AS n,
          n / sum(n_control + n_treatment) OVER (PARTITION BY experiment_id) AS w
      FROM strata WHERE n_control > 0 AND n_treatment > 0)
GROUP BY ALL"""

UPLIFT_CURVE = f"""
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY experiment_id) AS everyone,
        ntile(10) OVER (PARTITION BY experiment_id
            ORDER BY f0 DESC, user_id, treatment, conversion) AS tile
    FROM {USERS} WHERE isfinite(f0)
), reached AS (
    SELECT experiment_id, decile::INTEGER AS decile, {CONVERSION_COUNTS},
        conv_treatment - conv_control * n_treatment / nullif(n_control, 0) AS extra_conversions,
        count(*) / max(everyone) AS covered
    FROM (SELECT *, unnest(range(tile, least(everyone, 10) + 1)) AS decile FROM ranked)
    GROUP BY experiment_id, decile
)
SELECT part.* EXCLUDE (covered),
    part.extra_conversions - whole.extra_conversions * part.covered AS gain_over_random
FROM reached part JOIN reached whole USING (experiment_id) WHERE whole.covered = 1"""
