"""Spark SQL expression builders, and helpers for applying them to DataFrames.

The library writes its formulas as SQL strings. These read like mathematical notation and reach the
JVM in one call instead of a dozen per operator, which matters in plans that repeat a formula for
every feature. Column names passed in must be plain identifiers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_MICROS = 3600 * 1_000_000


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Apply ``withColumns`` with SQL expressions."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Apply ``groupBy(keys).agg(...)`` with SQL expressions."""
    return rows.groupBy(*keys).agg(*map(F.expr, alias_expressions(aggregates)))


def compute_min_max(rows: DataFrame, value: str) -> tuple[int, int] | tuple[None, None]:
    """Compute the minimum and maximum of an integer expression over the rows."""
    return tuple(rows.selectExpr(f"min({value})", f"max({value})").first())


def alias_expressions(columns: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of aliases to expressions."""
    return [f"{sql} AS {name}" for name, sql in columns.items()]


def double(value: float) -> str:
    """Build a double literal. Spark would parse a bare ``0.001`` as a decimal."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """Build an escaped string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote an identifier, for columns whose names come from the data."""
    return "`" + name.replace("`", "``") + "`"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def weighted_sum(weights: Sequence[float], values: Sequence[str]) -> str:
    """Build a linear combination of ``values``, with the first weight as the intercept."""
    terms = (
        f"{double(weight)} * {value}" for weight, value in zip(weights[1:], values)
    )
    return f"({' + '.join([double(weights[0]), *terms])})"


def label_at(index: str, labels: Iterable[str]) -> str:
    """Look up the label at a 1-based index. A null index gives null."""
    return f"elt({index}, {', '.join(map(text, labels))})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"struct({', '.join(alias_expressions(fields))})"


def fan_out(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into one row per record, in a single scan."""
    return f"inline({array(map(struct, records))})"


def pushdown_barrier(**columns: str) -> str:
    """Wrap expensive columns in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter through a projection by inlining each expression at every reference.
    It does not push filters through a generator, so these columns are evaluated once per row.
    The generator also prevents constant folding.
    """
    return fan_out([columns])


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. A null value gives null."""
    return f"(abs({value}) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def nan_as_null(value: str) -> str:
    """Replace NaN with null."""
    return f"IF(isnan({value}), NULL, {value})"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a column's value to the range from ``low`` to ``high``."""
    low_sql, high_sql = double(low), double(high)
    return f"IF({value} < {low_sql}, {low_sql}, IF({value} > {high_sql}, {high_sql}, {value}))"


def is_set(flag: str) -> str:
    """Check that a flag equals 1, using null-safe equality so that the result is never null."""
    return f"({flag} <=> 1)"


def normalize_label(label: str) -> str:
    """Trim and lowercase a free-text label."""
    return f"lower(trim({label}))"


def or_default(label: str, default: str) -> str:
    """Replace a null or empty label with ``default``."""
    return f"coalesce(nullif({label}, ''), {text(default)})"


def period_number(timestamp: str, hours: int) -> str:
    """Return the number of whole periods of ``hours`` from the Unix epoch to the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {hours * 3600})"


def micros_between(timestamp: str, start: int, end: int) -> str:
    """Build an inclusive range filter from epoch microseconds. Supports predicate pushdown."""
    return f"({timestamp} >= timestamp_micros({start}) AND {timestamp} <= timestamp_micros({end}))"


def utc_date(timestamp: str) -> str:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int({period_number(timestamp, 24)}))"
