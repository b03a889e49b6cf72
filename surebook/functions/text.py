"""Helpers for cleaning, recoding and formatting values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    lit,
    md5,
    regexp_replace,
    replace,
    struct,
    to_json,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

from surebook.functions.quoting import identifier, sql_literal


def remove_token(column: str, token: str, trim_chars: str = "-") -> Column:
    """Remove every occurrence of ``token`` in one pass, then trim ``trim_chars`` from both ends."""
    return btrim(replace(column, lit(token), lit("")), lit(trim_chars))


def recode(column: str, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches and leave all other values unchanged."""
    quoted_column = identifier(column)
    cases = " ".join(
        f"WHEN {sql_literal(old)} THEN {sql_literal(new)}"
        for old, new in replacements.items()
    )
    return expr(
        f"CASE {quoted_column} {cases} ELSE {quoted_column} END"
        if cases
        else quoted_column
    )


def format_value_sql(expression: str, data_type: DataType) -> str:
    """Build SQL that formats a value for audit output, rounding floating-point values half up to two decimals."""
    if not isinstance(data_type, DoubleType | FloatType):
        return f"string({expression})"
    # Decimals cannot represent NaN, infinities or very large doubles, so those fall back to format_string.
    return (
        f"CASE WHEN abs({expression}) < 1e30 THEN string(CAST({expression} AS decimal(38, 2))) "
        f"WHEN {expression} IS NOT NULL THEN format_string('%.2f', {expression}) END"
    )


def name_based_uuid(*columns: Column | str) -> Column:
    """Hash ``columns`` into a deterministic UUID-formatted id that is stable across task and job retries."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
