"""DuckDB SQL reference implementations of this package's queries, used by the tests."""

from surebook.policy.schema import CATEGORY_COLUMNS, TEXT_COLUMNS
from surebook.policy.sql import GRADED, graded_sql, latest_records_sql
from surebook.quality.sql import STANDARDISE_BY_MAPPING


def gate_corrections_sql(table: str) -> str:
    """Build a subquery of records with a gender correction, adding the audit log columns except ID and timestamp."""
    return f"""(
    SELECT *, 'gender' AS field_name, gender AS old_value, gender_standardised AS new_value,
        'Standardised gender casing/abbreviation to Male/Female' AS rule_applied
    FROM {graded_sql(table)} WHERE gender <> gender_standardised)"""


AUDIT_CHANGES = f"""
SELECT policy_id, field_name, old_value, new_value, rule_applied FROM {gate_corrections_sql("policyholders")}"""

_MAPPED_VALUES = " UNION ALL ".join(
    f"""SELECT row_key, p.policy_id, '{name}' AS field_name, p.{name} AS old_value, m.{name} AS new_value,
            'Mapped to standard value' AS rule_applied
        FROM policyholders p JOIN mapped m USING (row_key) WHERE p.{name} <> m.{name}"""
    for name in CATEGORY_COLUMNS
)

CLEANED_VALUES = f"""
WITH mapped AS ({STANDARDISE_BY_MAPPING}) {_MAPPED_VALUES}
UNION ALL
SELECT row_key, policy_id, 'months_in_arrears', months_in_arrears::VARCHAR, '0', 'Negative arrears set to zero'
FROM policyholders WHERE months_in_arrears < 0"""

STRATUM_SIZES = (
    f"SELECT dq_status, policy_type, count(*) AS n FROM {GRADED} GROUP BY 1, 2"
)

AUDIT_SEARCH = (
    "SELECT * FROM audit_history WHERE regexp_matches(policy_id, '0a|f[0-3]', 'i')"
)

AUDIT_EVIDENCE_EXPORT = """
SELECT date_trunc('month', timezone('UTC', transformed_at))::DATE AS log_month, count(*) AS entries,
    count(*) FILTER (policy_id IS NULL) AS null_ids, count(*) FILTER (policy_id = '') AS empty_ids,
    sum(length(old_value) + length(new_value) + length(rule_applied))::BIGINT AS text_length,
    min(transformed_at) AS first_logged, max(transformed_at) AS last_logged
FROM audit_history GROUP BY 1"""

AUDIT_REQUEST_ANSWERS = """
SELECT request_id, search_text, count(transformation_id) AS entries, count(DISTINCT policy_id) AS policies,
    min(transformed_at) AS first_logged, max(transformed_at) AS last_logged
FROM audit_requests LEFT JOIN audit_history
    ON coalesce(search_text, '') = '' OR contains(lower(policy_id), lower(search_text))
GROUP BY 1, 2"""

AUDIT_RUN_REPORT = """
SELECT transformed_at, field_name, count(*) AS entries, count(*) FILTER (class = 1) AS untraceable,
    count(*) FILTER (class = 2) AS rerun_doubles, count(*) FILTER (class = 3) AS recurring,
    count(*) FILTER (class = 4) AS first_time
FROM (
    SELECT *, CASE
        WHEN coalesce(policy_id, '') = '' THEN 1
        WHEN transformed_at > min(transformed_at) OVER (
            PARTITION BY policy_id, field_name, old_value, new_value, timezone('UTC', transformed_at)::DATE)
            THEN 2
        WHEN transformed_at > min(transformed_at) OVER (
            PARTITION BY policy_id, field_name, old_value, new_value) THEN 3
        ELSE 4 END AS class
    FROM audit_history)
GROUP BY 1, 2"""

AUDIT_COMPLETENESS_CHECK = f"""
WITH due AS (
    SELECT policy_id, old_value, new_value, count(*) AS n FROM {gate_corrections_sql("prior_policyholders")} GROUP BY ALL),
logged AS (
    SELECT policy_id, old_value, new_value, count(*) AS n FROM audit_history
    WHERE field_name = 'gender' AND timezone('UTC', transformed_at)::DATE = DATE '2024-01-01' GROUP BY ALL)
SELECT coalesce(d.policy_id, l.policy_id) AS policy_id, coalesce(d.old_value, l.old_value) AS old_value,
    coalesce(d.new_value, l.new_value) AS new_value,
    coalesce(d.n, 0) AS due_entries, coalesce(l.n, 0) AS logged_entries,
    ['unsupported', 'complete', 'unlogged'][2 + sign(due_entries - logged_entries)] AS verdict
FROM due d FULL JOIN logged l ON d.policy_id IS NOT DISTINCT FROM l.policy_id
    AND d.old_value = l.old_value AND d.new_value = l.new_value"""

_FIELD_VALUE_CASES = " ".join(f"WHEN '{name}' THEN r.{name}" for name in TEXT_COLUMNS)

AUDIT_POLICY_TRACE = f"""
SELECT l.*, CASE l.field_name {_FIELD_VALUE_CASES} END AS current_value,
    CASE WHEN r.row_key IS NULL THEN 'gone' WHEN current_value = new_value THEN 'mended'
         WHEN current_value = old_value THEN 'still_faulty' ELSE 'changed' END AS state
FROM (
    SELECT policy_id, field_name, count(*) OVER w AS entries, min(transformed_at) OVER w AS first_logged,
        transformed_at AS last_logged, old_value, new_value
    FROM audit_history WHERE policy_id IS NOT NULL AND field_name IN {tuple(TEXT_COLUMNS)}
    WINDOW w AS (PARTITION BY policy_id, field_name)
    QUALIFY row_number() OVER (w ORDER BY transformed_at DESC, transformation_id DESC) = 1) l
LEFT JOIN {latest_records_sql("policyholders")} r ON l.policy_id = r.policy_id"""
