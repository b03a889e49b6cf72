"""Read text files as numbered lines, the input format for validating source files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    lit,
    regexp_count,
    sort_array,
    struct,
)

from surebook.operators.joins import Lookup
from surebook.operators.ordered import SlicedWindow, lead, row_index
from surebook.sources.workspace import checkpoint, materialize


def read_lines(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read text files into ``line_id`` (unique), ``file_name`` (full path), ``line_no`` (1-based) and ``line``.

    Lines end with LF or CRLF. With ``multi_line``, a line break inside double quotes does not end the record, so
    quotes must be balanced. In both modes, large files are split into blocks and read in parallel.
    """
    lines_df = _read_numbered_lines(spark, path)
    records_df = _merge_multiline_records(lines_df) if multi_line else lines_df
    return records_df.withColumn(
        "line", expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and number them within each file by adding a per-block offset to their IDs."""
    # Materialize to keep the IDs stable, since a second scan could split the files differently.
    df = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "monotonically_increasing_id() AS line_id",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "value AS line",
        )
    )
    blocks_df = df.groupBy("file_name", "block").agg(
        F.max("line_id").alias("last_id"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = checkpoint(
        blocks_df.select(
            "file_name", "block", (last_line_no - col("last_id")).alias("shift")
        )
    )
    joined_df = Lookup(offsets_df, ["file_name", "block"]).join(df, "inner")
    return joined_df.selectExpr(
        "line_id", "file_name", "line_id + shift AS line_no", "line"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted value into a single record.

    Within a file, lines with an odd quote count alternately open and close a value. Only those ranges are shuffled.
    """
    join_keys = ["file_name", "line_no"]
    line_no = col("line_no")
    bounds_df = materialize(
        lines_df.filter(regexp_count("line", lit('"')) % 2 == 1).select(*join_keys)
    )
    pairs = SlicedWindow(bounds_df, [line_no], ["file_name"]).annotate(
        bounds_df, earlier=row_index(), last=lead(line_no)
    )
    ranges_df = pairs.filter("earlier % 2 = 0").selectExpr(
        "file_name", "line_no AS first", "explode(sequence(line_no, last)) AS line_no"
    )
    tagged_df = Lookup(materialize(ranges_df), join_keys).join(lines_df)
    merged_text = array_join(
        sort_array(collect_list(struct(line_no, "line")))["line"], "\n"
    )
    multiline_groups = tagged_df.filter("first IS NOT NULL").groupBy(
        "file_name", col("first").alias("line_no")
    )
    unmerged_df = tagged_df.filter("first IS NULL").select(*lines_df.columns)
    return unmerged_df.unionByName(
        multiline_groups.agg(
            F.min("line_id").alias("line_id"), merged_text.alias("line")
        )
    )
