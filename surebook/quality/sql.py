"""This package's queries in DuckDB SQL, for the tests to compare with."""

from surebook.policy.schema import (
    CATEGORY_COLUMNS,
    COLUMN_TYPES,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from surebook.policy.sql import GOLD, GRADED, IS_TRUSTED, POLICY, graded_sql

DQ_STATUS_SUMMARY = (
    f"SELECT dq_status, count(*) AS count FROM {GRADED} GROUP BY 1 ORDER BY 1"
)

DQ_SCORECARD = f"""
SELECT dq_status, count(row_key) AS count, (SELECT count(*) FROM policyholders) AS total_records,
    count(row_key) / nullif((SELECT count(*) FROM policyholders), 0) AS share
FROM (VALUES ('BLOCKED'), ('DEGRADED'), ('PASS')) s(dq_status) LEFT JOIN {GRADED} USING (dq_status)
GROUP BY 1 ORDER BY 1"""

DQ_REASON_SUMMARY = f"""
SELECT reason, count(*) AS count
FROM (SELECT unnest(string_split(dq_reason, ';')) AS reason FROM {GRADED} WHERE dq_reason <> '')
GROUP BY 1 ORDER BY 2 DESC"""

DQ_REASON_COMBINATIONS = f"""
SELECT dq_reason, dq_status, len(string_split(dq_reason, ';'))::INT AS rule_count, count(*) AS count,
    count(DISTINCT customer_id) AS customers
FROM {GRADED} WHERE dq_reason <> '' GROUP BY 1, 2"""

DQ_BY_SEGMENT = f"""
SELECT *, blocked / records AS blocked_share, blocked / nullif(sum(blocked) OVER (), 0) AS share_of_all_blocked
FROM (
    SELECT distribution_channel, policy_type, count(*) AS records,
        count(*) FILTER (dq_status = 'PASS') AS passed, count(*) FILTER (dq_status = 'DEGRADED') AS degraded,
        count(*) FILTER (dq_status = 'BLOCKED') AS blocked
    FROM {GRADED} GROUP BY 1, 2)"""

VALUE_COUNTS = """
SELECT column_name, value, count(*) AS count
FROM policyholders UNPIVOT (value FOR column_name IN (policy_status, distribution_channel))
GROUP BY 1, 2 ORDER BY 1, 3 DESC"""

LAYER_RECONCILIATION = """
WITH placed AS (
    SELECT *, CASE WHEN policy_id IS NULL THEN 2 WHEN sum_assured_gbp <= 0 THEN 3
                   WHEN age NOT BETWEEN 0 AND 120 THEN 4 WHEN policy_status = 'Matured' THEN 6
                   WHEN policy_status = 'Claimed' THEN 7 WHEN policy_status IN ('Active', 'Lapsed') THEN 9
                   ELSE 8 END AS last_step
    FROM policyholders)
SELECT step_no, step, count(row_key) AS records, coalesce(sum(sum_assured_gbp), 0)::BIGINT AS total_sum_assured,
    coalesce(sum(CASE WHEN isfinite(monthly_premium_gbp)
        THEN monthly_premium_gbp::VARCHAR::DECIMAL(28, 2) END), 0)::DECIMAL(28, 2) AS total_premium
FROM (VALUES (1, 'source'), (2, 'missing_id'), (3, 'bad_sum_assured'), (4, 'bad_age'), (5, 'gold'),
    (6, 'matured'), (7, 'claimed'), (8, 'other_status'), (9, 'eligible')) s(step_no, step)
LEFT JOIN placed ON step_no IN (1, last_step) OR (step_no = 5 AND last_step > 5)
GROUP BY 1, 2 ORDER BY 1"""

_MAPPED = ", ".join(
    f"""coalesce((SELECT arg_min(standard_value, mapping_id) FROM value_mappings
        WHERE field_name = '{name}' AND lower(trim(raw_value, ' ')) = lower(trim(p.{name}, ' '))), {name})
        AS new_{name}""" for name in CATEGORY_COLUMNS
)

STANDARDISE_BY_MAPPING = f"""
SELECT row_key, policy_id, {", ".join(f"new_{name} AS {name}" for name in CATEGORY_COLUMNS)},
    {" + ".join(f"(new_{name} IS DISTINCT FROM m.{name})::INT" for name in CATEGORY_COLUMNS)} AS changed_fields
FROM (SELECT *, {_MAPPED} FROM policyholders p) m"""


def _column_by_name_sql(columns: list[str], kind: str) -> str:
    return (
        "CASE column_name "
        + " ".join(f"WHEN '{name}' THEN {name}::{kind}" for name in columns)
        + " END"
    )


_TEXT = _column_by_name_sql(TEXT_COLUMNS, "VARCHAR")
_NUMBER = _column_by_name_sql(NUMERIC_COLUMNS, "DOUBLE")

_RULE_VIOLATIONS = f"""(
    SELECT row_key, rule_id, severity, message FROM policyholders JOIN gate_rules
    ON (only_status IS NULL OR policy_status = only_status) AND CASE kind
        WHEN 'required' THEN column_name IN {tuple(COLUMN_TYPES)}
            AND {_column_by_name_sql(list(COLUMN_TYPES), "VARCHAR")} IS NULL
        WHEN 'range' THEN {_NUMBER} < min_value OR {_NUMBER} > max_value
        WHEN 'domain' THEN {_TEXT} IS NOT NULL AND NOT coalesce(list_contains(allowed, {_TEXT}), false) END)"""

RULE_TABLE_GATE = f"""
SELECT row_key, policy_id, count(rule_id)::INT AS rules_fired,
    coalesce(string_agg(message, ';' ORDER BY rule_id), '') AS dq_reason,
    CASE WHEN bool_or(severity = 'BLOCKED') THEN 'BLOCKED' WHEN count(rule_id) > 0 THEN 'DEGRADED'
         ELSE 'PASS' END AS dq_status
FROM policyholders LEFT JOIN {_RULE_VIOLATIONS} USING (row_key) GROUP BY 1, 2"""

RULE_HIT_REPORT = f"""
SELECT rule_id, severity, message, count(row_key) AS fired_count, count(*) FILTER (fired = 1) AS sole_count,
    count(row_key) / nullif((SELECT count(*) FROM policyholders), 0) AS fired_share,
    min(row_key) AS first_row_key
FROM gate_rules LEFT JOIN (
    SELECT row_key, rule_id, count(*) OVER (PARTITION BY row_key) AS fired FROM {_RULE_VIOLATIONS}) USING (rule_id)
GROUP BY 1, 2, 3"""

RULE_CHANGE_IMPACT = f"""
SELECT c.dq_status AS current_status, p.dq_status AS proposed_status, count(*) AS records,
    count(*) FILTER (policy_status IN ('Active', 'Lapsed')) AS eligible_count,
    count(*) FILTER (policy_status = 'Lapsed') AS lapsed_count,
    coalesce(sum(sum_assured_gbp) FILTER (sum_assured_gbp > 0), 0)::BIGINT AS total_sum_assured
FROM {GRADED} c JOIN ({RULE_TABLE_GATE}) p USING (row_key) GROUP BY 1, 2"""

BLOCKED_QUARANTINE = f"""
SELECT row_key, {POLICY}, dq_reason, coalesce(reviews, 0) AS review_count, last_decision, last_reviewed_at
FROM {GRADED} LEFT JOIN (
    SELECT row_key, count(DISTINCT review_id) AS reviews, max(reviewed_at) AS last_reviewed_at,
        last(decision ORDER BY reviewed_at, review_id) AS last_decision
    FROM steward_reviews GROUP BY 1) USING (row_key)
WHERE dq_status = 'BLOCKED'"""

QUARANTINE_BACKLOG = f"""
SELECT reason, coalesce(last_decision, 'unreviewed') AS review_state, count(*) AS records,
    count(*) FILTER (policy_status = 'Lapsed') AS lapsed_count, min(last_reviewed_at) AS waiting_since
FROM (SELECT *, unnest(string_split(dq_reason, ';')) AS reason FROM ({BLOCKED_QUARANTINE}))
WHERE reason IN ('missing policy_id', 'sum_assured_gbp is not positive', 'age outside plausible human range')
GROUP BY 1, 2"""


def _corrected_field_sql(field: str, usable: str, kind: str) -> str:
    return f"""CASE WHEN last_decision = 'reject' THEN {field} ELSE coalesce((
        SELECT last(new_value ORDER BY reviewed_at, review_id) FROM steward_reviews r
        WHERE r.row_key = q.row_key AND decision = 'fix' AND field_name = '{field}' AND {usable}
    )::{kind}, {field}) END AS {field}"""


_IS_INTEGER = "regexp_full_match(new_value, '-?[0-9]{1,9}')"
_CORRECTED_RECORDS = f"""(
    SELECT * REPLACE ({_corrected_field_sql("policy_id", "new_value IS NOT NULL", "VARCHAR")},
            {_corrected_field_sql("age", _IS_INTEGER, "INT")}, {_corrected_field_sql("sum_assured_gbp", _IS_INTEGER, "INT")}),
        q.policy_id AS old_id, q.age AS old_age, q.sum_assured_gbp AS old_cover
    FROM ({BLOCKED_QUARANTINE}) q)"""

QUARANTINE_RELEASE = f"""
SELECT row_key, policy_id, age, sum_assured_gbp, dq_status,
    CASE WHEN last_decision = 'reject' THEN 'rejected' WHEN {IS_TRUSTED} THEN 'released' ELSE 'held' END
        AS outcome,
    (policy_id IS DISTINCT FROM old_id)::INT + (age IS DISTINCT FROM old_age)::INT
        + (sum_assured_gbp IS DISTINCT FROM old_cover)::INT AS fields_changed
FROM {graded_sql(f"(SELECT * EXCLUDE (dq_reason) FROM {_CORRECTED_RECORDS})")}"""

ORDER_LINE_GATE = """
SELECT l_orderkey, l_linenumber, l_partkey, dq_reason,
    CASE WHEN o_orderkey IS NULL OR l_quantity <= 0 OR l_discount < 0 OR l_discount > 1 THEN 'BLOCKED'
         WHEN dq_reason <> '' THEN 'DEGRADED' ELSE 'PASS' END AS dq_status
FROM (
    SELECT *, concat_ws(';',
        CASE WHEN o_orderkey IS NULL THEN 'unknown order' END,
        CASE WHEN l_quantity <= 0 THEN 'quantity is not positive' END,
        CASE WHEN l_discount < 0 OR l_discount > 1 THEN 'discount out of range' END,
        CASE WHEN l_returnflag NOT IN ('A', 'N', 'R') THEN 'unrecognised return flag' END,
        CASE WHEN l_shipdate < o_orderdate THEN 'shipped before ordered' END,
        CASE WHEN count(l_linenumber) OVER (PARTITION BY l_orderkey, l_linenumber) > 1
            THEN 'repeated line number' END) AS dq_reason
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey)"""


def _column_profile_sql(name: str, kind: str) -> str:
    number = {"string": "NULL", "date": f"{name} - DATE '1970-01-01'"}.get(kind, name)
    comparable = f"nullif(({number})::DOUBLE, 'NaN'::DOUBLE)"
    empty = f"count(*) FILTER ({name} = '')" if kind == "string" else "NULL"
    longest = f"max(length({name}))" if kind == "string" else "NULL"
    return f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count(*) FILTER ({name} IS NULL AND dq_status = 'PASS') AS passed_nulls,
        count(DISTINCT {name}) AS distinct_count, min({comparable}) AS min_number,
        max({comparable}) AS max_number, ({empty})::BIGINT AS empty_count, ({longest})::INT AS max_length
    FROM graded"""


COLUMN_PROFILE = f"WITH graded AS {GRADED}" + " UNION ALL ".join(
    _column_profile_sql(*each) for each in COLUMN_TYPES.items()
)

DUPLICATE_POLICY_RECORDS = f"""
SELECT policy_id, count(*) AS records, count(DISTINCT ({POLICY})) AS variants,
    count(DISTINCT customer_id) AS customers,
    CASE WHEN variants = 1 THEN 'copy' WHEN customers > 1 THEN 'clash' ELSE 'conflict' END AS kind,
    last(row_key ORDER BY dq_status, row_key) AS survivor_row_key, max(dq_status) AS survivor_status
FROM {GRADED} WHERE policy_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CUSTOMER_CONFLICTS = f"""
SELECT customer_id, count(*) AS records, count(DISTINCT gender_standardised) AS gender_values,
    count(DISTINCT smoking_status) AS smoking_values, min(age) AS min_age, max(age) AS max_age
FROM {GOLD} WHERE customer_id <> '' GROUP BY 1
HAVING gender_values > 1 OR smoking_values > 1 OR max_age - min_age > 1"""

PREMIUM_OUTLIERS = f"""
WITH rated AS (
    SELECT row_key, policy_id, policy_type, age // 10 * 10 AS age_band,
        1000 * monthly_premium_gbp / sum_assured_gbp AS premium_rate
    FROM {GOLD}
    WHERE age IS NOT NULL AND sum_assured_gbp IS NOT NULL AND policy_type IS NOT NULL
        AND isfinite(monthly_premium_gbp) AND monthly_premium_gbp > 0),
peers AS (
    SELECT policy_type, age_band, list(premium_rate ORDER BY premium_rate)[(count(*) + 1) // 2] AS median_rate
    FROM rated GROUP BY 1, 2)
SELECT rated.*, median_rate, CASE WHEN premium_rate > median_rate THEN 'high' ELSE 'low' END AS direction
FROM rated JOIN peers USING (policy_type, age_band)
WHERE premium_rate > 5 * median_rate OR premium_rate < median_rate / 5"""
