"""Add policy thresholds as columns for use by the validity gates and decision rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftgate.functions.sql import with_columns, double, nan_as_null
from liftgate.policy import DEFAULT_POLICY, Policy


def with_policy(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the policy's settings as constant columns."""
    return with_columns(
        df, **{name: double(value) for name, value in policy.settings().items()}
    )


def with_registered_policy(
    df: DataFrame, registry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join each experiment's registered settings onto aggregated rows.

    Unregistered experiments and null or NaN settings fall back to ``policy``.
    """
    settings = policy.settings()
    registered = registry.select("experiment_id", *settings)
    return with_columns(
        df.drop(*settings).join(registered, "experiment_id", "left"),
        **{
            name: f"coalesce({nan_as_null(name)}, {double(default)})"
            for name, default in settings.items()
        },
    )
