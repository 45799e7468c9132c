"""Table profiling and data quality checks for violations of the experiment design."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField

from liftgate.functions.sql import (
    array,
    with_columns,
    fan_out,
    identifier,
    struct,
    aggregate_by,
    text,
)
from liftgate.operators.population import CONVERTED, EXPOSED, TREATED
from liftgate.operators.staging import STAGED_FLAGS
from liftgate.sources.schemas import EXPERIMENT_KEYS, MEMBER_KEYS

_STATUS = "IF(failures = 0, 'pass', 'fail')"


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and the table's dimensions."""
    return aggregate_by(df, [], row_count="count(*)").selectExpr(
        fan_out(
            {
                "column_name": text(name),
                "column_no": str(position),
                "data_type": text(data_type),
                "row_count": "row_count",
                "column_count": str(len(df.columns)),
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
    )


def missing_profile(df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` columns by count of null or NaN values, breaking ties by name."""
    missing_counts = array(
        struct(
            {"negated": f"-count_if({_is_missing(field)})", "name": text(field.name)}
        )
        for field in df.schema
    )
    top_missing = aggregate_by(
        df, [], worst=f"slice(sort_array({missing_counts}), 1, {top_n})"
    )
    return top_missing.selectExpr("posexplode_outer(worst)").selectExpr(
        "col.name AS column_name",
        "-col.negated AS missing_count",
        "pos + 1 AS missing_rank",
    )


def _is_missing(field: StructField) -> str:
    column = identifier(field.name)
    can_be_nan = isinstance(field.dataType, (DoubleType, FloatType))
    return f"{column} IS NULL OR isnan({column})" if can_be_nan else f"{column} IS NULL"


def load_check(raw: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Return the row count and user ID range for reconciling a load against its source."""
    return aggregate_by(
        raw,
        keys,
        row_count="count(*)",
        min_user_id="min(user_id)",
        max_user_id="max(user_id)",
    )


def not_null_check(
    df: DataFrame, columns: Sequence[str] = ("user_id", "treatment_flag")
) -> DataFrame:
    """Return the null count and pass/fail status for each required column."""
    null_counts = fan_out(
        {"column_name": text(column), "failures": f"count_if({column} IS NULL)"}
        for column in columns
    )
    return with_columns(df.selectExpr(null_counts), status=_STATUS)


def unique_check(
    df: DataFrame, columns: Sequence[str] = MEMBER_KEYS, **aggregates: str
) -> DataFrame:
    """Return duplicate keys with their row counts and any extra aggregates, ignoring null keys."""
    key_counts = aggregate_by(
        df.dropna(subset=list(columns)), columns, row_count="count(*)", **aggregates
    )
    return key_counts.filter("row_count > 1")


def duplicate_users(
    fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Find users with multiple rows in an experiment and flag those assigned to both arms."""
    both_arms = f"bool_or({TREATED}) AND bool_or(NOT {TREATED})"
    return unique_check(fact, [*keys, "user_id"], in_both_arms=both_arms)


def source_tests(staged: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Check each experiment for unique, non-null user IDs and non-null treatment flags."""
    users = aggregate_by(
        staged,
        [*keys, "user_id"],
        size="count(*)",
        unassigned="count_if(treatment_flag IS NULL)",
    )
    tests = {
        "not_null_user_id": "sum(IF(user_id IS NULL, size, 0))",
        "not_null_treatment_flag": "sum(unassigned)",
        "unique_user_id": "count_if(user_id IS NOT NULL AND size > 1)",
    }
    unpivot_expr = fan_out(
        {"test_name": text(name), "failures": name} for name in tests
    )
    return with_columns(
        aggregate_by(users, keys, **tests).selectExpr(*keys, unpivot_expr),
        status=_STATUS,
    )


def row_expansion_check(
    views: DataFrame, population: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Compute the ratio of analysis view rows to population rows (2 unless users were excluded)."""
    combined = views.selectExpr(*keys, "true AS is_view").union(
        population.selectExpr(*keys, "false")
    )
    return aggregate_by(
        combined,
        keys,
        analysis_view_rows="count_if(is_view)",
        population_rows="count_if(NOT is_view)",
        ratio="try_divide(count_if(is_view), count_if(NOT is_view))",
    )


def flag_consistency_audit(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Count rows per experiment with invalid or inconsistent flags, or out-of-period assignments."""
    periods = registry.selectExpr(
        "experiment_id", "started_at", "ended_at", "true AS registered"
    )
    any_null = " OR ".join(f"{flag} IS NULL" for flag in STAGED_FLAGS)
    any_non_binary = " OR ".join(f"{flag} NOT IN (0, 1)" for flag in STAGED_FLAGS)
    return aggregate_by(
        fact.join(periods, "experiment_id", "left"),
        EXPERIMENT_KEYS,
        is_registered="count(registered) > 0",
        n_rows="count(*)",
        null_flag_rows=f"count_if({any_null})",
        non_binary_rows=f"count_if({any_non_binary})",
        exposed_control_rows=f"count_if({EXPOSED} AND NOT {TREATED})",
        conversion_without_visit_rows=f"count_if({CONVERTED} AND visit_flag = 0)",
        outside_period_rows="count_if(assigned_at < started_at OR assigned_at >= ended_at)",
    )
