"""Column profiling: completeness, cardinality and value range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from surebook.functions.quoting import identifier
from surebook.operators.frames import literal_rows
from surebook.operators.gate import PASS


def profile_columns(graded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null counts (overall and in passing rows), exact distinct count, min and max.

    Dates are converted to days since the Unix epoch. All columns share one scan and one shuffle of distinct values.
    """
    data_types = [graded.schema[name].dataType for name in columns]
    stack_args = ", ".join(
        f"{position}, {_text_number_pair_sql(name, data_type)}"
        for position, (name, data_type) in enumerate(zip(columns, data_types))
    )
    value_counts = (
        graded.selectExpr("*", f"dq_status = '{PASS}' AS _passed")
        .selectExpr(
            "_passed",
            f"stack({len(columns)}, {stack_args}) AS (position, text, number)",
        )
        .groupBy("position", "text", "number")
        .agg(count("*").alias("records"), count_if("_passed").alias("passed"))
        .selectExpr(
            "*",
            "text IS NULL AND number IS NULL AS is_null",
            "nanvl(number, NULL) AS comparable",
        )
    )
    column_stats = value_counts.groupBy("position").agg(
        expr("sum(if(is_null, records, 0)) AS null_count"),
        expr("sum(if(is_null, passed, 0)) AS passed_nulls"),
        expr("count_if(NOT is_null) AS distinct_count"),
        expr("min(comparable) AS min_number"),
        expr("max(comparable) AS max_number"),
        expr("sum(if(text = '', records, 0)) AS empty_count"),
        expr("max(length(text)) AS max_length"),
    )
    column_metadata = [
        {
            "position": position,
            "column_name": name,
            "is_text": isinstance(data_type, StringType),
        }
        for position, (name, data_type) in enumerate(zip(columns, data_types))
    ]
    return (
        literal_rows(
            graded.sparkSession,
            column_metadata,
            "position int, column_name string, is_text boolean",
        )
        .join(column_stats, "position", "left")
        .fillna(0, ["null_count", "passed_nulls", "distinct_count", "empty_count"])
        .withColumn("empty_count", expr("if(is_text, empty_count, NULL)"))
        .drop("position", "is_text")
    )


def _text_number_pair_sql(column: str, data_type: DataType) -> str:
    """Build SQL that casts a column to a ``(text, number)`` pair with at most one non-null element."""
    if isinstance(data_type, NumericType):
        return f"string(NULL), double({identifier(column)})"
    if isinstance(data_type, DateType):
        return f"string(NULL), double(unix_date({identifier(column)}))"
    return f"string({identifier(column)}), double(NULL)"
