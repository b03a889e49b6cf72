"""Field-level change capture: one row per changed value, from a single scan over any number of fields."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from surebook.functions.quoting import identifier, sql_literal
from surebook.functions.text import format_value_sql


@dataclass(frozen=True)
class Correction:
    """A correction of column ``field`` to ``corrected`` (a column name or SQL expression), attributed to ``rule``."""

    field: str
    corrected: str
    rule: str


def build_correction_log(
    df: DataFrame,
    keep_columns: Sequence[str],
    corrections: Sequence[Correction],
    log_nulls: bool = False,
) -> DataFrame:
    """Return ``keep_columns``, ``field_name``, ``old_value``, ``new_value`` and ``rule_applied`` for each change.

    Values are cast to strings, so fields of different types share one schema. Changes from or to null are
    included only if ``log_nulls`` is set.
    """
    if not corrections:
        log_columns = ["field_name", "old_value", "new_value", "rule_applied"]
        return df.select(
            *keep_columns,
            *(lit(None).cast("string").alias(name) for name in log_columns),
        ).limit(0)
    comparison_op = "IS DISTINCT FROM" if log_nulls else "!="
    conditions = [
        f"{identifier(correction.field)} {comparison_op} ({correction.corrected})"
        for correction in corrections
    ]
    entries = [
        f"struct({sql_literal(correction.field)} AS field_name, string({identifier(correction.field)}) AS old_value, "
        f"string({correction.corrected}) AS new_value, {sql_literal(correction.rule)} AS rule_applied)"
        for correction in corrections
    ]
    return _explode_matching_entries(
        df.filter(" OR ".join(conditions)), keep_columns, conditions, entries
    )


def diff_fields(
    df: DataFrame, keep_columns: Sequence[str], old_column: str, new_column: str
) -> DataFrame:
    """Diff two struct columns, returning ``keep_columns``, ``field_name``, ``old_value`` and ``new_value``.

    A field is included if its two values differ when formatted as strings. The comparison is null-safe.
    """
    conditions, entries = [], []
    for field in df.schema[new_column].dataType:
        old_expr, new_expr = (
            f"{identifier(column)}.{identifier(field.name)}"
            for column in (old_column, new_column)
        )
        conditions.append(f"{old_expr} IS DISTINCT FROM {new_expr}")
        entries.append(
            f"struct({sql_literal(field.name)} AS field_name, {format_value_sql(old_expr, field.dataType)} AS old_value, "
            f"{format_value_sql(new_expr, field.dataType)} AS new_value)"
        )
    return _explode_matching_entries(df, keep_columns, conditions, entries).filter(
        "old_value IS DISTINCT FROM new_value"
    )


def _explode_matching_entries(
    df: DataFrame,
    keep_columns: Sequence[str],
    conditions: list[str],
    entries: list[str],
) -> DataFrame:
    candidates = ", ".join(
        f"if({condition}, {entry}, NULL)"
        for condition, entry in zip(conditions, entries)
    )
    exploded_df = df.select(
        *keep_columns, expr(f"explode(array({candidates})) AS _entry")
    )
    return exploded_df.filter("_entry IS NOT NULL").select(*keep_columns, "_entry.*")
