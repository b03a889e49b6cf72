"""DuckDB SQL reference implementations of this package's queries, used in tests."""

from surebook.policy.schema import COLUMN_TYPES
from surebook.policy.sql import IS_TRUSTED, POLICY

_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "date": "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}",
}


def _typed(expr: str, dtype: str) -> str:
    if dtype == "string":
        return expr
    return f"CASE WHEN regexp_full_match({expr}, '{_PATTERNS[dtype]}') THEN try_cast({expr} AS {dtype}) END"


_SPLIT_LINES = """(
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
    FROM source_lines WHERE trim(line, ' ') <> '')"""

_FIELDS = [
    (name, f"fields[{position}]", dtype)
    for position, (name, dtype) in enumerate(COLUMN_TYPES.items(), 1)
]
_VALUES = ", ".join(f"{_typed(expr, dtype)} AS {name}" for name, expr, dtype in _FIELDS)
_BAD_COLUMN_CASES = " ".join(
    f"WHEN {expr} IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for name, expr, _ in _FIELDS
)

PARSED_LINES = f"""(
    SELECT *, CASE WHEN len(fields) <> 16 THEN NULL {_BAD_COLUMN_CASES} END AS bad_column,
        CASE WHEN len(fields) < 16 THEN 'too_few_fields' WHEN len(fields) > 16 THEN 'too_many_fields'
             WHEN bad_column IS NOT NULL THEN 'bad_value' END AS problem
    FROM (SELECT *, {_VALUES} FROM {_SPLIT_LINES} WHERE line_no <> 1))"""

BRONZE_INGEST = f"SELECT {POLICY} FROM {PARSED_LINES}"

_NAMED_VALUES = ", ".join(
    _typed(f"fields[list_position(names, '{name}')]", dtype) + f" AS {name}"
    for name, dtype in COLUMN_TYPES.items()
)

RECORDS_BY_HEADER = f"""(
    SELECT file_name, {_NAMED_VALUES},
        coalesce(array_to_string([name || '=' || fields[list_position(names, name)]
            FOR name IN list_sort(names) IF name NOT IN {tuple(COLUMN_TYPES)}], ';'), '') AS extra_fields
    FROM (SELECT * FROM {_SPLIT_LINES} WHERE line_no <> 1)
    LEFT JOIN (SELECT file_name, [lower(name) FOR name IN fields] AS names FROM {_SPLIT_LINES} WHERE line_no = 1)
        USING (file_name))"""

CSV_REJECT_QUARANTINE = f"""
SELECT line_id, file_name, line_no, line, problem, bad_column FROM {PARSED_LINES} WHERE problem IS NOT NULL"""

DELIVERY_VALIDATION = f"""
SELECT *,
    CASE WHEN NOT header_ok THEN 'bad_header' WHEN records = 0 THEN 'empty'
         WHEN malformed * 100 > records THEN 'too_malformed' WHEN blocked * 20 > records THEN 'too_blocked'
         ELSE 'accepted' END AS verdict,
    CASE WHEN verdict = 'accepted' THEN records - malformed ELSE 0 END AS loaded_rows
FROM (
    SELECT s.file_name, bool_or(s.line_no = 1 AND s.line = '{",".join(COLUMN_TYPES)}') AS header_ok,
        count(p.line_id) AS records, count(problem) AS malformed,
        count(p.line_id) FILTER (problem IS NULL AND NOT {IS_TRUSTED}) AS blocked
    FROM source_lines s LEFT JOIN {PARSED_LINES} p ON s.line_id = p.line_id GROUP BY 1)"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({_typed('v', dtype)}) = count(v) THEN '{dtype}'" for dtype in _PATTERNS
)

CSV_SCHEMA_INFERENCE = f"""
WITH lines AS {_SPLIT_LINES},
headers AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
    FROM lines WHERE line_no = 1),
cells AS (
    SELECT h.*, r.line_id, r.fields[h.position] AS v
    FROM headers h LEFT JOIN (SELECT * FROM lines WHERE line_no <> 1) r USING (file_name))
SELECT file_name, position, column_name,
    CASE WHEN count(v) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END AS inferred_type,
    count(line_id) - count(v) AS null_count
FROM cells GROUP BY 1, 2, 3"""
