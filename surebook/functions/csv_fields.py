"""CSV field splitting and strict type casting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from surebook.functions.quoting import identifier, sql_literal

# Accepted format for each type. Spark's casts alone would also accept padding, "NaN" or "2020-1".
_INTEGER_PATTERN = r"[+-]?\d+"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}

# Matches a field and its trailing comma. Possessive quantifiers avoid a JVM stack overflow on long quoted fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column | str) -> Column:
    """Split a CSV line with any number of fields into an array of strings.

    ``from_csv`` is not a substitute: it does not report the field count, it fails the job on a very
    wide line, and a U+FFFF character in one line corrupts the next.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(contains(line, lit('"')), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def strict_cast(column: str, type_name: str) -> str:
    """Build SQL that casts a string column to the given type, or to null unless the value is strictly valid."""
    quoted_column = identifier(column)
    if type_name == "string":
        return quoted_column
    pattern = sql_literal(rf"\A{_TYPE_PATTERNS[type_name]}\z")
    return f"if({quoted_column} RLIKE {pattern}, try_cast({quoted_column} AS {type_name}), NULL)"
