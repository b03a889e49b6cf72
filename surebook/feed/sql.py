"""DuckDB reference SQL for testing this package's queries. Historical snapshots are recomputed in full."""

from surebook.book.sql import FIELD_NAMES, FIELD_TEXTS
from surebook.policy.sql import (
    IS_TRUSTED,
    LAPSE_COUNTS,
    POLICY,
    gold,
    latest_records_sql,
    rate_sql,
)

_STATES = f"""(
    SELECT DISTINCT * FROM policy_changes WHERE policy_id IS NOT NULL
    UNION ALL BY NAME SELECT {POLICY}, 'extract' AS change_type FROM {latest_records_sql("policyholders")})"""
_ORDER_LATEST_FIRST = "ORDER BY changed_at DESC NULLS LAST, change_id DESC"

FINAL_BOOK = f"""(
    SELECT * FROM (SELECT * FROM {_STATES} QUALIFY row_number() OVER (PARTITION BY policy_id {_ORDER_LATEST_FIRST}) = 1)
    WHERE change_type <> 'delete')"""

BRONZE_MERGE_CHANGES = f"SELECT {POLICY}, change_id AS last_change_id FROM {FINAL_BOOK}"

GOLD_MERGE_EXTRACT = f"""
SELECT policy_id,
    CASE WHEN p.row_key IS NULL THEN 'inserted' WHEN c.row_key IS NULL THEN 'deleted'
         WHEN p.record IS DISTINCT FROM c.record THEN 'updated' ELSE 'unchanged' END AS action,
    c.policy_status, c.sum_assured_gbp, c.dq_status, c.policy_duration_years
FROM (SELECT *, ({POLICY}) AS record FROM {gold(latest_records_sql("prior_policyholders"))}) p
FULL JOIN (SELECT *, ({POLICY}) AS record FROM {gold(latest_records_sql("policyholders"))}) c USING (policy_id)"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH months AS (
    SELECT DISTINCT date_trunc('month', timezone('UTC', received_at))::DATE AS batch_month FROM policy_changes),
moments AS (SELECT batch_month, unnest([0, 1]) AS done FROM months),
books AS (
    SELECT * FROM moments JOIN {_STATES}
        ON received_at IS NULL OR timezone('UTC', received_at) < batch_month + to_months(done)
    QUALIFY row_number() OVER (PARTITION BY batch_month, done, policy_id {_ORDER_LATEST_FIRST}) = 1),
golds AS {gold("(SELECT * FROM books WHERE change_type <> 'delete')")}
SELECT batch_month, policy_id,
    CASE WHEN b.done IS NULL THEN 'insert' WHEN a.done IS NULL THEN 'delete' ELSE 'update' END AS action,
    deciding.change_id, a.dq_status, a.policy_duration_years, a.is_lapsed
FROM (SELECT * FROM books WHERE done = 1) deciding
LEFT JOIN (SELECT * FROM golds WHERE done = 0) b USING (batch_month, policy_id)
LEFT JOIN (SELECT * FROM golds WHERE done = 1) a USING (batch_month, policy_id)
WHERE (a.done IS NULL) <> (b.done IS NULL) OR a.change_id IS DISTINCT FROM b.change_id"""

POLICY_VERSION_HISTORY = f"""
WITH states AS (
    SELECT *, (customer_id, policy_status, months_in_arrears, sum_assured_gbp) AS tracked FROM {_STATES}
    QUALIFY row_number() OVER (PARTITION BY policy_id, changed_at ORDER BY change_id DESC) = 1),
turns AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY policy_id ORDER BY changed_at NULLS FIRST)
    QUALIFY change_type = 'delete' OR coalesce(lag(change_type) OVER w, 'delete') = 'delete'
        OR tracked IS DISTINCT FROM lag(tracked) OVER w),
spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY policy_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM turns)
SELECT policy_id, row_number() OVER (PARTITION BY policy_id ORDER BY changed_at NULLS FIRST) AS version_no,
    customer_id, policy_status, months_in_arrears, sum_assured_gbp, changed_at AS valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM spans WHERE change_type <> 'delete'"""

BOOK_AS_OF = f"""
SELECT * EXCLUDE (is_current) FROM ({POLICY_VERSION_HISTORY})
WHERE coalesce(valid_from <= TIMESTAMPTZ '2025-04-19 02:00:00+00', true)
    AND coalesce(valid_to > TIMESTAMPTZ '2025-04-19 02:00:00+00', true)"""

LAPSE_EXPOSURE_STUDY = f"""
WITH states AS (
    SELECT *, timezone('UTC', changed_at) AS since FROM {_STATES}
    QUALIFY row_number() OVER (PARTITION BY policy_id, changed_at ORDER BY change_id DESC) = 1),
spans AS (
    SELECT *, lead(since) OVER w AS until, lead(if(change_type = 'delete', NULL, policy_status)) OVER w AS successor
    FROM states WINDOW w AS (PARTITION BY policy_id ORDER BY since NULLS FIRST)),
months AS (
    SELECT opens, opens + INTERVAL 1 MONTH AS closes
    FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS series(opens)),
parts AS (
    SELECT *, greatest(epoch_us(least(until, closes)) - epoch_us(greatest(since, opens)), 0) AS micros,
        if(until >= opens AND until < closes, successor, NULL) AS way_out
    FROM spans, months WHERE change_type <> 'delete' AND policy_status = 'Active' AND {IS_TRUSTED})
SELECT opens::DATE AS study_month, policy_type, distribution_channel, sum(micros) / 31557600e6 AS exposure_years,
    count(*) FILTER (way_out = 'Lapsed') AS lapses, count(*) FILTER (way_out = 'Claimed') AS claims,
    count(*) FILTER (way_out = 'Matured') AS maturities, lapses / nullif(exposure_years, 0) AS lapses_per_year
FROM parts GROUP BY 1, 2, 3 HAVING exposure_years > 0 OR lapses + claims + maturities > 0"""

MONTH_END_LAPSE_RATES = f"""
WITH months AS (SELECT DISTINCT last_day(timezone('UTC', changed_at)::DATE) AS month_end FROM policy_changes),
views AS (SELECT month_end, unnest(['reported', 'restated']) AS basis FROM months),
books AS (
    SELECT * FROM views JOIN {_STATES}
        ON changed_at IS NULL OR (timezone('UTC', changed_at) < month_end + 1
            AND (basis = 'restated' OR timezone('UTC', received_at) < month_end + 1))
    QUALIFY row_number() OVER (PARTITION BY month_end, basis, policy_id {_ORDER_LATEST_FIRST}) = 1)
SELECT month_end, basis, policy_type, {LAPSE_COUNTS}, {rate_sql()} AS lapse_rate
FROM books WHERE change_type <> 'delete' AND {IS_TRUSTED} AND policy_status IN ('Active', 'Lapsed')
GROUP BY 1, 2, 3"""

CHANGE_FIELD_AUDIT = f"""
WITH steps AS (
    SELECT *, lag(texts) OVER w AS old_texts, lag(change_type) OVER w AS old_type
    FROM (SELECT *, {FIELD_TEXTS} AS texts FROM {_STATES})
    WINDOW w AS (PARTITION BY policy_id ORDER BY changed_at NULLS FIRST, change_id))
SELECT * FROM (
    SELECT change_id, unnest({FIELD_NAMES}) AS field_name, policy_id, changed_at,
        unnest(old_texts) AS old_value, unnest(texts) AS new_value
    FROM steps WHERE change_type <> 'delete' AND old_type <> 'delete')
WHERE old_value IS DISTINCT FROM new_value"""

FEED_HEALTH_REPORT = """
SELECT timezone('UTC', received_at)::DATE AS received_date, count(*) AS deliveries,
    count(DISTINCT change_id) AS changes,
    count(DISTINCT change_id) FILTER (policy_id IS NULL) AS missing_id,
    count(DISTINCT change_id) FILTER (delay > 3600) AS late,
    count(DISTINCT change_id) FILTER (overtaken) AS out_of_order,
    count(DISTINCT change_id) FILTER (policy_id IS NOT NULL AND NOT known) AS unknown_policy,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1000000 AS delay,
        EXISTS (FROM policy_changes o
            WHERE o.policy_id = c.policy_id AND o.changed_at > c.changed_at AND o.received_at < c.received_at)
            AS overtaken,
        EXISTS (FROM policyholders p WHERE p.policy_id = c.policy_id)
            OR EXISTS (FROM policy_changes o WHERE o.policy_id = c.policy_id AND o.change_type = 'insert')
            AS known
    FROM policy_changes c)
GROUP BY 1"""
