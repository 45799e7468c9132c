"""Helpers for avoiding name collisions between input columns and an operator's internal columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.functions.sql import alias_expressions


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_text(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter on columns that ``annotate`` derives from ``text``, returning the original rows."""
    annotated = annotate(docs.selectExpr("struct(*) AS original", "text"))
    return annotated.filter(condition).select("original.*")


def pack_passthrough_columns(docs: DataFrame, **exprs: str) -> DataFrame:
    """Select ``text`` and the SQL expressions, packing other columns into a ``carried`` struct."""
    passthrough = F.struct("*").withField("text", F.lit(0)).alias("carried")
    return docs.select(passthrough, "text", *map(F.expr, alias_expressions(exprs)))


def unpack_passthrough_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``carried`` struct. Top-level columns take precedence on name collisions."""
    added_cols = [name for name in df.columns if name != "carried"]
    packed_cols = df.schema["carried"].dataType.names
    passthrough_cols = [
        name for name in packed_cols if name.lower() not in ("text", *added_cols)
    ]
    return df.select(
        *(F.col("carried")[name].alias(name) for name in passthrough_cols), *added_cols
    )
