"""Strict parsing of comma-separated uploads in the raw trial layout.

Spark's CSV reader and casts are lenient in ways that hide bad uploads: they accept ``7d``, ``NaN``
and ``1e999`` as doubles and truncate ``0.6`` to 0. Each line is therefore regex-validated first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from liftgate.functions.sql import alias_expressions, pushdown_barrier, is_finite, text
from liftgate.sources.schemas import FEATURES, FLAGS

FIELDS = ("user_id", *FEATURES, *FLAGS)

_PADDING = " \t\r"
_NUMBER_PATTERN = r"[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_FIELD_PATTERN = f"[{_PADDING}]*+(?:{_NUMBER_PATTERN})?+[{_PADDING}]*+"
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"

# SQL expressions that parse a well-formed field. Integers are rounded from the exact decimal value
# and are null on 64-bit overflow. Magnitude is checked first to avoid expanding a huge exponent.
_PARSE_DOUBLE_SQL = "IF(field = '', NULL, double(field))"
_PARSE_INTEGER_SQL = """CASE
    WHEN field = '' THEN NULL
    WHEN NOT (contains(field, '.') OR contains(field, 'e') OR contains(field, 'E'))
        THEN try_cast(field AS bigint)
    WHEN abs(double(field)) < 0.25D THEN 0L
    WHEN abs(double(field)) < 1e19 THEN try_cast(try_cast(field AS decimal(20, 0)) AS bigint)
END"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into the 17 typed raw fields, with a rejection ``reason`` if invalid.

    Empty fields become null. IDs and flags are rounded to the nearest integer, ties away from zero.
    The reasons are ``null_line``, ``wrong_field_count``, ``not_a_number`` and ``out_of_range``.
    """
    # Well-formed lines have whitespace only around fields, so it is safe to remove it everywhere.
    stripped_line = reduce(
        lambda expr, char: f"replace({expr}, {text(char)})", _PADDING, "line"
    )
    first_flag_pos = len(FEATURES) + 2
    integer_fields = (
        f"concat(slice(_fields, 1, 1), slice(_fields, {first_flag_pos}, {len(FLAGS)}))"
    )
    split_expr = (
        f"IF(line RLIKE {text(_LINE_PATTERN)}, split({stripped_line}, ','), NULL)"
    )
    parsed_df = lines_df.selectExpr(
        "*", pushdown_barrier(_fields=split_expr)
    ).selectExpr(
        "*",
        pushdown_barrier(
            _features=f"transform(slice(_fields, 2, {len(FEATURES)}), field -> {_PARSE_DOUBLE_SQL})",
            _integers=f"transform({integer_fields}, field -> {_PARSE_INTEGER_SQL})",
        ),
    )
    overflow_flags = f"zip_with({integer_fields}, _integers, (field, n) -> field != '' AND n IS NULL)"
    reason_expr = f"""CASE
        WHEN line IS NULL THEN 'null_line'
        WHEN _fields IS NULL THEN
            IF(regexp_count(line, ',') = {len(FIELDS) - 1}, 'not_a_number', 'wrong_field_count')
        WHEN array_contains({overflow_flags}, true)
            OR exists(_features, value -> NOT {is_finite("value")}) THEN 'out_of_range'
    END"""
    field_exprs = {name: f"_features[{i}]" for i, name in enumerate(FEATURES)}
    field_exprs |= {
        name: f"_integers[{i}]" for i, name in enumerate(["user_id", *FLAGS])
    }
    fields = alias_expressions({name: field_exprs[name] for name in FIELDS})
    return parsed_df.selectExpr(*lines_df.columns, *fields, f"{reason_expr} AS reason")
