"""Safe quoting and escaping of Spark SQL identifiers and literals."""

from collections.abc import Iterable
from datetime import date

Scalar = str | bool | int | float | date | None


def identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: Scalar) -> str:
    """Convert a Python value to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape dollar signs to prevent Spark's ${...} variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build a SQL IN predicate from the non-null ``values``, or ``false`` if there are none."""
    literals = ", ".join(sql_literal(value) for value in values if value is not None)
    return f"{expression} IN ({literals})" if literals else "false"
