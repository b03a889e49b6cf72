"""Small input tables of edge-case rows. All values, including corrupted text, are synthetic test data.

Keys are skewed: a third of the rows share one policy ID and a third share one customer ID. The data has nulls in
every column, exact duplicates, tied timestamps, non-finite amounts and CSV, SQL and regex special characters.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from surebook.intake.conforming import PRODUCT_NAMES
from surebook.policy.schema import POLICY_COLUMNS
from surebook.sources.tables import SCHEMAS

TABLE_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey bigint, o_orderdate timestamp",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double, l_discount double, "
        "l_returnflag string, l_shipdate timestamp"
    ),
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "\\N",
    "null",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\ttab",
    "#hash",
    "it's ${spark.app.name}",
    "Séparé",
    "Se\u0301pare\u0301",
    "😀%_.*",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# Column name -> (typical values, edge cases).
_COLUMN_VALUE_POOLS = {
    "age": ([35, 36, 38, 52, 71], [-5, -1, 0, 120, 121, 2**31 - 1]),
    "gender": (
        ["Male", "Female"],
        ["m", "F", "MALE", "feMale", " m", "m\n", "Ｍ", "", "_RARE_"],
    ),
    "marital_status": (
        ["Single", "Married"],
        ["married", " SINGLE ", *EDGE_CASE_STRINGS],
    ),
    "number_of_dependents": ([0, 1, 2], [-1, 99]),
    "annual_income_gbp": ([24000, 41000, 90000], [0, 2000, -(2**31)]),
    "health_status": (
        ["Excellent", "Good", "Fair"],
        ["good", "Poor", "long, " * 3000, *EDGE_CASE_STRINGS],
    ),
    "smoking_status": (["Smoker", "Non-smoker"], ["Y", "n", "smoker "]),
    "policy_type": (
        ["Term Assurance", "Whole of Life"],
        ["Term Life", *EDGE_CASE_STRINGS],
    ),
    "sum_assured_gbp": ([50000, 100000, 250000], [0, -100, 1, 2**31 - 1, -(2**31)]),
    "monthly_premium_gbp": (
        [20.0, 20.0, 20.004, 31.5, 45.25, 80.0, 99.99],
        [
            0.0,
            -0.0,
            -3.5,
            1.005,
            2.675,
            4525.0,
            1e12,
            float("nan"),
            float("inf"),
            float("-inf"),
        ],
    ),
    "distribution_channel": (
        ["Direct", "IFA", "Online", "Bancassurance"],
        ["ifa", "", "two\r\nlines"],
    ),
    "policy_start_date": (
        [date(2000, 1, 1) + timedelta(days=293 * step) for step in range(31)],
        [
            date(1970, 1, 1),
            date(1500, 3, 1),
            date(2025, 1, 1),
            date(2025, 1, 2),
            date(2031, 5, 5),
        ],
    ),
    "months_in_arrears": ([0, 0, 0, 1, 5], [-1, 6, 12]),
    "policy_status": (
        ["Active", "Active", "Active", "Lapsed"],
        ["Matured", "Claimed", "active", "Lapsed ", ""],
    ),
}

_START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def write_tables(data_dir: Path, tables: dict[str, list[dict]], parts: int = 2) -> str:
    """Write each input table as ``parts`` Parquet files. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(parts):
            table = pa.Table.from_pylist(tables.get(name, [])[part::parts], schema)
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    current = _generate_extract(rng, 700)
    prior = [
        {**row, **(_record(rng) if rng.random() < 0.3 else {})} for row in current[50:]
    ]
    return {
        "policyholders": current,
        "prior_policyholders": prior,
        "policy_changes": _generate_changes(rng),
        "source_lines": _generate_source_lines(rng),
        "upstream_extract": _generate_upstream_rows(rng),
        "audit_history": _generate_audit_history(rng),
        "audit_requests": _generate_audit_requests(rng),
        "steward_reviews": _generate_reviews(rng, [row["row_key"] for row in current]),
        "value_mappings": _build_mappings(),
        "gate_rules": _build_rules(),
        "orders": [
            {
                "o_orderkey": key,
                "o_orderdate": rng.choice([None, _random_timestamp(rng)]),
            }
            for key in range(40)
        ],
        "lineitem": _generate_order_lines(rng),
    }


def _random_value(rng: random.Random, typical_values: list, edge_cases: list):
    return (
        rng.choice([*edge_cases, None])
        if rng.random() < 0.2
        else rng.choice(typical_values)
    )


def _id(rng: random.Random, prefix: str, cardinality: int) -> str | None:
    if rng.random() < 1 / 3:
        return f"{prefix}-00000000"
    identifier = f"{prefix}-{rng.randrange(cardinality) * 7919:08X}"
    return (
        rng.choice([None, "", identifier.lower(), f" {identifier}"])
        if rng.random() < 0.1
        else identifier
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp at, or a microsecond before, UTC midnight or noon, so ties are common."""
    return _START_TIME + timedelta(
        hours=12 * rng.randrange(1, 130), microseconds=rng.choice([0, 0, 0, -1])
    )


def _record(rng: random.Random) -> dict:
    values = {
        name: _random_value(rng, *pools) for name, pools in _COLUMN_VALUE_POOLS.items()
    }
    return {
        "policy_id": _id(rng, "POL", 250),
        "customer_id": _id(rng, "CUS", 900),
        **values,
    }


def _generate_extract(rng: random.Random, size: int) -> list[dict]:
    records = [_record(rng) for _ in range(size)]
    records += [{**records[0], "policy_id": "POL-COPY"}] * 2 + rng.sample(records, 23)
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), len(records) - 2)]
    return [{"row_key": key, **record} for key, record in zip(keys, records)]


def _generate_changes(rng: random.Random) -> list[dict]:
    changes = []
    for change_id in [-(2**63), 2**63 - 1, *rng.sample(range(-900, 900), 900)]:
        changed_at = _random_timestamp(rng)
        delay = timedelta(
            seconds=rng.choice([-5.5, 0, 1, 3600, 3600.000001, 86400, 20 * 86400])
        )
        change_type = rng.choice(
            ["insert", "update", "update", "update", "delete", "DELETE"]
        )
        record = changes[-1] if changes and rng.random() < 0.15 else _record(rng)
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        changes.append(
            {**record, "change_id": change_id, "change_type": change_type, **timestamps}
        )
    return changes + rng.sample(changes, 40) + [changes[5]] * 200


def to_csv_line(values: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize values as a single CSV line, removing embedded line feeds."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        "" if value is None else value for value in values
    )
    return buffer.getvalue().removesuffix("\r\n").replace("\n", "")


def _generate_source_lines(rng: random.Random) -> list[dict]:
    cast_cases = [
        " 7",
        "+7",
        "007",
        "7.0",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "£5",
        "2147483648",
        "9" * 20,
        "٣",
        "1d",
        "0x1F",
    ]
    cast_cases += [
        "2023-02-29",
        "2024-02-29",
        "01/02/2020",
        "2020-1-2",
        "0000-01-01",
        "2020-01-01 ",
    ]
    header = ",".join(POLICY_COLUMNS)

    def make_valid_row() -> list:
        return [
            "POL-1",
            "CUS-1",
            *(
                rng.choice(typical_values)
                for typical_values, _ in _COLUMN_VALUE_POOLS.values()
            ),
        ]

    def make_dirty_line() -> str:
        values = list(_record(rng).values())
        if rng.random() < 0.5:
            values[rng.choice([2, 5, 6, 10, 11, 13, 14])] = rng.choice(cast_cases)
        values = rng.choice(
            [values] * 8
            + [values[:15], values[:1], [*values, None], [*values, "x", "y,z"]]
        )
        return to_csv_line(values, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))

    valid_lines = [to_csv_line(make_valid_row()) for _ in range(94)]
    missing_id_line = to_csv_line([None, *make_valid_row()[1:]])
    files = {
        "dirty.csv": [
            header,
            *(make_dirty_line() for _ in range(400)),
            "",
            "   ",
            "\t",
            ",",
            header,
            "#not a comment",
        ],
        "at the limits.csv": [
            header,
            *valid_lines,
            *[missing_id_line] * 5,
            "too short",
        ],
        "too blocked.csv": [header, *valid_lines, *[missing_id_line] * 6],
        "old header.csv": ['id,"name, ""quoted""",,age', *valid_lines[:3]],
        "header only.csv": [header, ""],
        "blank header.csv": ["", valid_lines[0]],
        "types.csv": [
            "a,b,c,d,e,f,g",
            "1,1,1,2020-01-01,1,",
            '-2,"3000000000",2.5e1,,2020-01-01,""',
        ],
    }
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    lines.append(("no header.csv", 2, valid_lines[0]))
    return [
        dict(zip(["line_id", "file_name", "line_no", "line"], (key, *line)))
        for key, line in enumerate(lines)
    ]


def _generate_upstream_rows(rng: random.Random) -> list[dict]:
    rows = []
    for row in _generate_extract(rng, 300):
        prefix = rng.choice(
            [
                "mostly",
                "mostly-",
                "",
                "--mostlymostly",
                "MOSTLY",
                "mosmostlytly",
                " mostly",
            ]
        )
        rows.append(
            {
                **row,
                "customer_id": (
                    None if row["customer_id"] is None else prefix + row["customer_id"]
                ),
                "policy_type": _random_value(
                    rng, list(PRODUCT_NAMES), ["term life", "Term Life "]
                ),
                "annual_income": row["annual_income_gbp"],
                "coverage_amount": row["sum_assured_gbp"],
                "monthly_premium": row["monthly_premium_gbp"],
            }
        )
    return rows


def _generate_audit_history(rng: random.Random) -> list[dict]:
    run_times = [
        _START_TIME + timedelta(days=days, microseconds=us)
        for days in (0, 31, 45)
        for us in (-1, 0, 10**10)
    ]
    return [
        {
            "transformation_id": f"{rng.choice('aZé😀')}-{i}",
            "policy_id": _id(rng, "POL", 60),
            "field_name": rng.choice(
                ["gender", "gender", "health_status", "policy_id", "age", "postcode"]
            ),
            "old_value": rng.choice(
                ["m", "F", "Female", rng.choice(EDGE_CASE_STRINGS)]
            ),
            "new_value": rng.choice(["Male", "Female"]),
            "rule_applied": rng.choice(EDGE_CASE_STRINGS),
            "transformed_at": rng.choice(run_times),
        }
        for i in range(600)
    ]


def _generate_audit_requests(rng: random.Random) -> list[dict]:
    texts = [
        None,
        "",
        " ",
        "0",
        "00",
        "pol",
        "POL-",
        "%",
        ".*",
        "_",
        "POL-00000000",
        "POL-00000000 ",
        "x" * 500,
    ]
    texts += [(_id(rng, "POL", 80) or "")[rng.randrange(10) :] for _ in range(60)]
    return [
        {"request_id": key, "requested_at": _START_TIME, "search_text": text}
        for key, text in enumerate(texts)
    ]


def _generate_reviews(rng: random.Random, row_keys: list[int]) -> list[dict]:
    values = [
        None,
        "",
        "45",
        "045",
        "-3",
        "+45",
        "45.0",
        " 45",
        "45\n",
        "150",
        "123456789",
        "1234567890",
        "POL-NEW",
    ]
    reviews = [
        {
            "review_id": review_id,
            "row_key": rng.choice([*row_keys, 99999]),
            "decision": rng.choice(
                ["fix", "fix", "fix", "fix", "reject", "query", "FIX"]
            ),
            "field_name": rng.choice(
                [
                    "policy_id",
                    "age",
                    "age",
                    "sum_assured_gbp",
                    "sum_assured_gbp",
                    "gender",
                    None,
                ]
            ),
            "new_value": rng.choice(values),
            "reviewed_at": _START_TIME + timedelta(hours=rng.randrange(3)),
        }
        for review_id in range(2000)
    ]
    return reviews + rng.sample(reviews, 100)


def _build_mappings() -> list[dict]:
    rows = [
        (5, "gender", "m", "Male"),
        (2, "gender", " M ", "Man"),
        (3, "gender", "man", "Male"),
        (4, "gender", "FEMALE", "Female"),
        (6, "marital_status", "SÉPARÉ", "Separated"),
        (7, "marital_status", "", "Unknown"),
        (8, "marital_status", "tab", "Never matched"),
        (9, "Smoking_status", "y", "Smoker"),
        (10, "policy_type", "term life", "it's ${spark.app.name}"),
        (11, "policy_status", "active", "Active"),
    ]
    return [
        dict(zip(["mapping_id", "field_name", "raw_value", "standard_value"], row))
        for row in rows
    ]


def _build_rules() -> list[dict]:
    def make_rule(
        severity: str, kind: str, column: str, message: str, **options
    ) -> dict:
        return {
            "severity": severity,
            "kind": kind,
            "column_name": column,
            "message": message,
            **options,
        }

    rules = [
        make_rule(
            "BLOCKED", "required", "policy_id", "it's absent; ${spark.app.name} \\"
        ),
        make_rule(
            "BLOCKED", "range", "age", "same message", min_value=0.5, max_value=120.0
        ),
        make_rule(
            "DEGRADED",
            "range",
            "monthly_premium_gbp",
            "same message",
            max_value=float("inf"),
        ),
        make_rule("DEGRADED", "range", "monthly_premium_gbp", "", min_value=0.0),
        make_rule("DEGRADED", "range", "age", "no bounds"),
        make_rule(
            "blocked",
            "required",
            "policy_start_date",
            "odd severity",
            only_status="Active",
        ),
        make_rule(
            "DEGRADED",
            "domain",
            "gender",
            "null member",
            allowed=["Male", None, "Female"],
        ),
        make_rule(
            "DEGRADED",
            "domain",
            "health_status",
            "tricky members",
            allowed=["Good", "Fair", *EDGE_CASE_STRINGS],
        ),
        make_rule("BLOCKED", "domain", "smoking_status", "no list", only_status=""),
        make_rule("BLOCKED", "range", "gender", "wrong kind of column", min_value=1.0),
        make_rule(
            "BLOCKED",
            "range",
            "policy_start_date",
            "a date is no number",
            max_value=1.0,
        ),
        make_rule("BLOCKED", "domain", "age", "wrong kind of column", allowed=["35"]),
        make_rule("BLOCKED", "required", "AGE", "unknown column"),
        make_rule("BLOCKED", "range", "row_key", "not a policy column", min_value=0.0),
        make_rule("BLOCKED", "pattern", "gender", "unknown kind"),
    ]
    return [{"rule_id": (i * 7) % 15 - 3, **rule} for i, rule in enumerate(rules)]


def _generate_order_lines(rng: random.Random) -> list[dict]:
    lines = [
        {
            "l_orderkey": rng.choice([7, rng.randrange(50), rng.randrange(50)]),
            "l_partkey": _random_value(rng, [1, 2, 3], []),
            "l_linenumber": _random_value(rng, list(range(12)), []),
            "l_quantity": _random_value(rng, [1.0, 20.0], [0.0, -1.0]),
            "l_discount": _random_value(rng, [0.0, 0.1, 1.0], [-0.1, 1.5]),
            "l_returnflag": _random_value(rng, ["A", "N", "R"], ["a", ""]),
            "l_shipdate": _random_value(rng, [_random_timestamp(rng)], []),
        }
        for _ in range(300)
    ]
    return lines + [lines[0]] * 150
