"""DuckDB reference queries that give the tests each pipeline's expected output."""

from surebook.audit.sql import gate_corrections_sql
from surebook.ingest.sql import BRONZE_INGEST, RECORDS_BY_HEADER
from surebook.policy.sql import ELIGIBLE, GOLD, GRADED, IS_TRUSTED, LAPSE_COUNTS, gold
from surebook.quality.sql import DQ_REASON_SUMMARY, DQ_SCORECARD

_CORRECTIONS = gate_corrections_sql("policyholders")

FULL_RUN_TO_FOLDERS = f"SELECT * FROM {gold(f'({BRONZE_INGEST})')}"

FULL_RUN_BY_HEADER = (
    f"SELECT * EXCLUDE (extra_fields), extra_fields FROM {gold(RECORDS_BY_HEADER)}"
)

SEARCHED_CORRECTIONS = f"""
SELECT search_text, policy_id, field_name, old_value, new_value, rule_applied
FROM (VALUES ('pol-[0-9]'), ('')) AS texts(search_text)
JOIN {_CORRECTIONS} ON search_text = '' OR regexp_matches(policy_id, search_text, 'i')"""

FULL_RUN_TO_CATALOG = f"""
SELECT layer, category, count(*) AS row_count, count(DISTINCT policy_id) AS policy_count,
    sum(cover)::BIGINT AS total_sum_assured
FROM (
    SELECT 'bronze' AS layer, policy_status AS category, policy_id, coalesce(sum_assured_gbp, 0) AS cover
    FROM policyholders
    UNION ALL SELECT 'gold', dq_status, policy_id, coalesce(sum_assured_gbp, 0) FROM {GOLD}
    UNION ALL SELECT 'audit', field_name, policy_id, NULL FROM audit_history
    UNION ALL SELECT 'audit', field_name, policy_id, NULL FROM {_CORRECTIONS})
GROUP BY 1, 2"""

_RUNS = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, count(*) AS bronze_rows, count(*) FILTER ({IS_TRUSTED}) AS gold_rows,
            coalesce(sum(sum_assured_gbp) FILTER ({IS_TRUSTED}), 0)::BIGINT AS gold_sum_assured,
            (SELECT count(*) FROM {gate_corrections_sql(table)}) AS logged
        FROM {table}"""
    for run_no, table in enumerate(
        ["prior_policyholders", "policyholders", "policyholders"], start=1
    )
)

FULL_RUN_SUCCESSIVE = f"""
SELECT *, audit_rows AS audit_ids
FROM (SELECT * EXCLUDE (logged), (sum(logged) OVER (ORDER BY run_no))::BIGINT AS audit_rows FROM ({_RUNS}))"""

FULL_RUN_RESTART = f"""
SELECT row_key, policy_id, dq_status, (dq_status <> 'BLOCKED')::BIGINT AS gold_rows,
    (gender IS DISTINCT FROM gender_standardised)::BIGINT AS audit_entries
FROM {GRADED}"""

LAYER_COUNTS = f"""
SELECT bronze_rows, gold_rows, gold_sum_assured, logged AS audit_rows, logged AS audit_ids
FROM ({_RUNS}) WHERE run_no = 2"""

CSV_EXTRACT_READ = f"SELECT * EXCLUDE (row_key) FROM {GOLD}"

DASHBOARD_REFRESH = f"""
SELECT *, amount / nullif(base, 0) AS ratio
FROM (
    SELECT 'total' AS panel, 'records' AS label, count(*) AS amount, NULL::BIGINT AS base FROM policyholders
    UNION ALL SELECT 'status', dq_status, count, total_records FROM ({DQ_SCORECARD})
    UNION ALL SELECT 'reason', reason, count, NULL FROM ({DQ_REASON_SUMMARY})
    UNION ALL SELECT 'lapse_by_policy_type', policy_type, {LAPSE_COUNTS}
        FROM {ELIGIBLE} WHERE policy_type <> '' GROUP BY 2
    UNION ALL SELECT 'lapse_by_distribution_channel', distribution_channel, {LAPSE_COUNTS}
        FROM {ELIGIBLE} WHERE distribution_channel <> '' GROUP BY 2
    UNION ALL SELECT 'audit', 'corrections', count(*), NULL FROM {_CORRECTIONS})"""
