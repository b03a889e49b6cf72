"""DuckDB reference queries used by the tests. Each computes a stream's expected final result from the full input."""

from surebook.audit.sql import gate_corrections_sql
from surebook.feed.sql import FINAL_BOOK
from surebook.ingest.sql import PARSED_LINES
from surebook.policy.sql import (
    IS_TRUSTED,
    LAPSE_COUNTS,
    POLICY,
    gold,
    graded_sql,
    rate_sql,
)

_CHANGED_RECORDS = (
    "(SELECT DISTINCT * FROM policy_changes WHERE change_type <> 'delete')"
)

STREAM_BRONZE_INGEST = f"SELECT file_name, line_no, {POLICY}, problem IS NOT NULL AS is_malformed FROM {PARSED_LINES}"

STREAM_GATE_ROUTING = f"""
SELECT change_id, c.policy_id, c.gender_standardised, c.dq_reason, c.dq_status,
    CASE WHEN c.dq_status = 'BLOCKED' THEN 'quarantine' ELSE 'accepted' END AS destination,
    policy_duration_years, is_lapsed
FROM {graded_sql(_CHANGED_RECORDS)} c LEFT JOIN {gold(_CHANGED_RECORDS)} USING (change_id)"""

LOGGED_CHANGES = f"""
SELECT change_id, policy_id, field_name, old_value, new_value, rule_applied
FROM {gate_corrections_sql(_CHANGED_RECORDS)}"""

STREAM_GOLD_UPSERT = f"""
SELECT {POLICY}, gender_standardised, dq_reason, dq_status, policy_duration_years, is_lapsed,
    change_id AS last_change_id
FROM {gold(FINAL_BOOK)}"""

STREAM_DQ_WINDOWS = f"""
SELECT timezone('UTC', first_day::TIMESTAMP) AS window_start, distribution_channel,
    timezone('UTC', (first_day + 7)::TIMESTAMP) AS window_end,
    count(*) FILTER (dq_status = 'PASS') AS passed, count(*) FILTER (dq_status = 'DEGRADED') AS degraded,
    count(*) FILTER (dq_status = 'BLOCKED') AS blocked, blocked / count(*) AS blocked_share,
    blocked * 20 > count(*) AS alert
FROM (
    SELECT *, timezone('UTC', changed_at)::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day
    FROM {graded_sql(_CHANGED_RECORDS)})
GROUP BY 1, 2, 3"""

STREAM_LAPSE_RATES = f"""
SELECT policy_type, distribution_channel, {LAPSE_COUNTS}, {rate_sql()} AS lapse_rate
FROM {FINAL_BOOK} WHERE {IS_TRUSTED} AND policy_status IN ('Active', 'Lapsed') GROUP BY 1, 2"""

STREAM_BLOCKED_RESOLUTION = f"""
SELECT first(change_id ORDER BY changed_at, change_id) AS first_change_id, policy_id,
    min(changed_at) AS blocked_at, count(*) AS bad_changes,
    last(next_at ORDER BY changed_at, change_id) AS ended_at,
    last(ending ORDER BY changed_at, change_id) AS outcome
FROM (
    SELECT *, sum((NOT bad)::INT) OVER w AS spell, lead(changed_at) OVER w AS next_at,
        lead(CASE WHEN change_type = 'delete' THEN 'deleted' ELSE 'resolved' END, 1, 'open') OVER w AS ending
    FROM (
        SELECT DISTINCT *, change_type <> 'delete' AND NOT {IS_TRUSTED} AS bad
        FROM policy_changes WHERE policy_id IS NOT NULL)
    WINDOW w AS (PARTITION BY policy_id ORDER BY changed_at, change_id))
WHERE bad GROUP BY policy_id, spell"""
