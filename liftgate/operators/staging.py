"""Stage downloaded trials and raw tables: assign user IDs and standardize names and types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, IntegralType, StructType

from liftgate.distributed.ordering import OrderedBuckets
from liftgate.functions.sql import with_columns, text
from liftgate.sources.schemas import EXPERIMENT_KEYS, FEATURES

STAGED_FLAGS = {
    "treatment_flag": "treatment",
    "exposure_flag": "exposure",
    "visit_flag": "visit",
    "conversion_flag": "conversion",
}


def assign_user_ids(
    df: DataFrame, order_by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Add consecutive IDs 1 to N as the first column, ``user_id``, using distributed numbering."""
    buckets = OrderedBuckets.of(df, [], order_by, row_count)
    numbered = buckets.running(df, {"_number": ("sum", "1")})
    return (
        numbered.drop("user_id").selectExpr("_number AS user_id", "*").drop("_number")
    )


def with_export_part(
    users: DataFrame, row_count: int, parts: int, name: str = "part"
) -> DataFrame:
    """Split IDs 1 to ``row_count`` into ``parts`` consecutive ranges of near-equal size.

    With two parts and an odd row count, the first part is the smaller one.
    """
    if parts < 1:
        raise ValueError(f"parts must be at least 1, not {parts}")
    return with_columns(
        users, **{name: f"int((user_id * {parts} - 1) DIV {max(row_count, 1)} + 1)"}
    )


def staged_columns(
    schema: StructType,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> list[str]:
    """Build the select expressions that stage a raw table with the given schema."""
    required = [*keys, "user_id", *STAGED_FLAGS.values(), *features]
    missing = [column for column in required if column not in schema.names]
    if missing:
        raise ValueError(f"The raw table lacks the columns {', '.join(missing)}")

    def cast_to_bigint(column: str) -> str:
        if isinstance(schema[column].dataType, (IntegralType, BooleanType)):
            return f"bigint({column})"
        return f"bigint(CAST({column} AS decimal(38, 0)))"

    return [
        *keys,
        f"{cast_to_bigint('user_id')} AS user_id",
        *(f"{cast_to_bigint(flag)} AS {name}" for name, flag in STAGED_FLAGS.items()),
        *(f"double({feature}) AS {feature}" for feature in features),
    ]


def stage_experiment(
    raw: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
    experiment_id: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename and cast columns to the staging schema without dropping rows.

    IDs and flags are cast to 64-bit integers, rounding fractional values to the nearest integer.
    Flags get the suffix ``_flag``. Features are cast to doubles.

    Args:
        raw: The raw rows.
        features: The pre-treatment feature columns.
        keys: The columns that identify an experiment.
        experiment_id: A constant ID to assign to all rows of a single trial.
        keep: Additional columns to pass through, such as timestamps.
    """
    if experiment_id is not None:
        raw = with_columns(raw, experiment_id=text(experiment_id))
    return raw.selectExpr(*staged_columns(raw.schema, features, keys), *keep)
