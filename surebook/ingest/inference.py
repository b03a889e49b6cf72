"""Per-file schema inference, used to detect schema drift between source files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode

from surebook.functions.csv_fields import split_fields, strict_cast
from surebook.ingest.parsing import IS_HEADER

# Ordered from narrowest to widest. A column gets the first type that fits all its values, falling back to string.
CANDIDATE_TYPES = ("int", "bigint", "double", "date")


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return one row per file and header field, with its ``null_count`` and the type inferred from all records.

    All files are profiled in one scan, and a large file's rows can be split across tasks.
    """
    fields = (
        lines.filter("trim(line) != ''")
        .select(
            "file_name",
            expr(IS_HEADER).alias("is_header"),
            posexplode(split_fields("line")),
        )
        .selectExpr(
            "file_name", "is_header", "pos + 1 AS position", "nullif(col, '') AS text"
        )
        .selectExpr("*", "if(is_header, NULL, text) AS value")
    )
    column_stats = fields.groupBy("file_name", "position").agg(
        expr("count_if(NOT is_header) AS present"),
        count("value").alias("filled"),
        *(
            expr(f"count({strict_cast('value', dtype)}) AS fits_{dtype}")
            for dtype in CANDIDATE_TYPES
        ),
    )
    # Read names in a separate header-only scan: a string aggregate would force a sort-based aggregation above.
    column_names = (
        fields.filter("is_header")
        .groupBy("file_name", "position")
        .agg(F.min("text").alias("column_name"))
    )
    # Every record has a first field, so the maximum count across positions is the file's record count.
    record_count = F.max("present").over(Window.partitionBy("file_name"))
    type_cases = " ".join(
        f"WHEN fits_{dtype} = filled THEN '{dtype}'" for dtype in CANDIDATE_TYPES
    )
    return (
        column_stats.withColumn("null_count", record_count - col("filled"))
        .join(column_names, ["file_name", "position"])
        .selectExpr(
            "file_name",
            "position",
            "column_name",
            f"CASE WHEN filled = 0 THEN 'string' {type_cases} ELSE 'string' END AS inferred_type",
            "null_count",
        )
    )
