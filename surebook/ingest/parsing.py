"""Parse source CSV data into typed policy records.

The same parser handles CSV files and tables of raw lines (``file_name``, ``line_no``, ``line``). Fields are
mapped by position unless header-based mapping is requested. Whitespace and case are preserved; a field that
cannot be cast to its type becomes null and the rest of the record is kept.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, concat_ws, explode, lit, lower

from surebook.functions.csv_fields import split_fields, strict_cast
from surebook.functions.quoting import identifier, sql_literal
from surebook.operators.joins import Lookup
from surebook.policy.schema import (
    COLUMN_TYPES,
    GOLD_COLUMNS,
    POLICY_COLUMNS,
    TEXT_COLUMNS,
)
from surebook.sources.text_lines import read_lines
from surebook.sources.workspace import materialize

IS_HEADER = "line_no = 1"
IS_RECORD = "line_no != 1 AND trim(line) != ''"

_TYPED_COLUMNS = [
    f"{strict_cast(f'{name}_text', dtype)} AS {name}"
    for name, dtype in COLUMN_TYPES.items()
]

# Extra columns are prefixed if their names collide with names reserved by the pipeline layers.
_RESERVED_NAMES = {"file_name", "row_key", *GOLD_COLUMNS}
_COLLISION_PREFIX = "extra:"


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each data line into a row with the ``keep`` columns, policy columns, ``problem`` and ``bad_column``.

    ``problem`` is too_few_fields, too_many_fields or bad_value, or null for a well-formed record.
    ``bad_column`` is the first column with an invalid value.
    """
    raw_fields = _split_records(lines, keep).selectExpr(
        *keep,
        "size(fields) AS field_count",
        *(
            f"nullif(get(fields, {position}), '') AS {name}_text"
            for position, name in enumerate(POLICY_COLUMNS)
        ),
    )
    bad_column_cases = " ".join(
        f"WHEN {name}_text IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for name in POLICY_COLUMNS
        if name not in TEXT_COLUMNS
    )
    expected_count = len(POLICY_COLUMNS)
    return (
        raw_fields.selectExpr("*", *_TYPED_COLUMNS)
        .selectExpr(
            "*",
            f"CASE WHEN field_count != {expected_count} THEN NULL {bad_column_cases} END AS bad_column",
        )
        .selectExpr(
            *keep,
            *POLICY_COLUMNS,
            f"""CASE WHEN field_count < {expected_count} THEN 'too_few_fields'
                     WHEN field_count > {expected_count} THEN 'too_many_fields'
                     WHEN bad_column IS NOT NULL THEN 'bad_value' END AS problem""",
            "bad_column",
        )
    )


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse each data line into ``file_name``, the policy columns and the extra string columns from all files.

    Fields are mapped to columns using each file's lowercased header. Columns missing from a file are null.
    """
    header = F.min(split_fields(lower("line"))).alias("names")
    headers = materialize(lines.filter(IS_HEADER).groupBy("file_name").agg(header))
    header_names = {
        row[0] for row in headers.select(explode("names")).distinct().collect()
    }
    extra_columns = {
        name: _escape_reserved_name(name)
        for name in sorted(header_names - {"", *POLICY_COLUMNS})
    }
    positions_sql = ", ".join(
        f"int(array_position(names, {sql_literal(name)})) - 1"
        for name in (*POLICY_COLUMNS, *extra_columns)
    )
    position_lookup = Lookup(
        headers.selectExpr("file_name", f"array({positions_sql}) AS places"),
        ["file_name"],
    )
    split_df = _split_records(position_lookup.join(lines), ["file_name", "places"])
    field_exprs = (f"nullif(get(fields, places[{index}]), '')" for index in count())
    raw_fields = split_df.selectExpr(
        "*",
        *(f"{expr} AS {name}_text" for name, expr in zip(POLICY_COLUMNS, field_exprs)),
    )
    extra_exprs = (
        f"{expr} AS {identifier(name)}"
        for name, expr in zip(extra_columns.values(), field_exprs)
    )
    return raw_fields.selectExpr("file_name", *_TYPED_COLUMNS, *extra_exprs)


def extra_fields(records: DataFrame) -> Column:
    """Serialize a record's non-null extra columns as semicolon-separated name=value pairs, sorted by name."""
    extra_columns = {
        name.removeprefix(_COLLISION_PREFIX): name
        for name in records.columns
        if name not in _RESERVED_NAMES
    }
    return concat_ws(
        ";",
        *(
            concat(lit(f"{name}="), identifier(extra_columns[name]))
            for name in sorted(extra_columns)
        ),
    )


def read_policy_records(
    spark: SparkSession,
    source: str | DataFrame,
    multi_line: bool = False,
    by_header: bool = False,
) -> DataFrame:
    """Read policy records from a path to CSV files, a DataFrame of raw lines, or a typed extract.

    ``multi_line`` allows line breaks in quoted fields when reading files. ``by_header`` maps columns by header name.
    """
    df = read_lines(spark, source, multi_line) if isinstance(source, str) else source
    if not {"line", "line_no"} <= set(df.columns):
        return df
    if not by_header:
        return parse_lines(df).select(*POLICY_COLUMNS)
    basename_sql = (
        "url_decode(replace(substring_index(file_name, '/', -1), '+', '%2B'))"
    )
    return parse_by_header(df).withColumn(
        "file_name", F.expr("file_name" if df is source else basename_sql)
    )


def _split_records(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    # Using a generator (explode) splits each line once: predicate pushdown cannot duplicate the split expression.
    return lines.filter(IS_RECORD).select(
        *keep, explode(array(split_fields("line"))).alias("fields")
    )


def _escape_reserved_name(name: str) -> str:
    return (
        _COLLISION_PREFIX + name
        if name in _RESERVED_NAMES or name.startswith(("_", _COLLISION_PREFIX))
        else name
    )
