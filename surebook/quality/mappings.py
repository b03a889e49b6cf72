"""Standardise categorical values using a mapping table maintained by data stewards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from surebook.functions.quoting import sql_literal
from surebook.operators.changes import Correction
from surebook.operators.joins import Lookup
from surebook.policy.schema import CATEGORY_COLUMNS

# Cleansing corrections for the output of with_mapped_values, with their audit log descriptions.
CLEAN_UP_CORRECTIONS = [
    *(
        Correction(name, f"{name}_mapped", "Mapped to standard value")
        for name in CATEGORY_COLUMNS
    ),
    Correction(
        "months_in_arrears",
        "if(months_in_arrears < 0, 0, months_in_arrears)",
        "Negative arrears set to zero",
    ),
]


def with_mapped_values(
    df: DataFrame, mappings: DataFrame, columns: Sequence[str] = tuple(CATEGORY_COLUMNS)
) -> DataFrame:
    """Add ``<column>_mapped`` for each column, holding the standard value or the raw value if there is no mapping.

    Matching ignores case and leading or trailing spaces. If several mappings match, the one with the lowest
    ``mapping_id`` is used. Mappings are not applied transitively.
    """
    deduplicated_mappings = mappings.groupBy(
        expr("field_name AS _field"), expr("lower(trim(raw_value)) AS _spelling")
    ).agg(expr("min_by(standard_value, mapping_id) AS _standard"))
    lookup = Lookup(deduplicated_mappings, ["_field", "_spelling"])
    mapped = df
    for name in columns:
        join_key_exprs = [
            f"{sql_literal(name)} AS _field",
            f"lower(trim({name})) AS _spelling",
        ]
        joined = lookup.join(
            mapped.selectExpr("*", *join_key_exprs), like=df.selectExpr(*join_key_exprs)
        )
        mapped = joined.selectExpr(
            *mapped.columns, f"coalesce(_standard, {name}) AS {name}_mapped"
        )
    return mapped


def standardise(
    df: DataFrame, mappings: DataFrame, columns: Sequence[str] = tuple(CATEGORY_COLUMNS)
) -> DataFrame:
    """Replace ``columns`` with their standard values and add ``changed_fields``, the number changed per row."""
    changed_count_sql = " + ".join(
        f"int({name} IS DISTINCT FROM {name}_mapped)" for name in columns
    )
    return with_mapped_values(df, mappings, columns).selectExpr(
        *(
            f"{name}_mapped AS {name}" if name in columns else name
            for name in df.columns
        ),
        f"{changed_count_sql} AS changed_fields",
    )
