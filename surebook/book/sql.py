"""DuckDB SQL reference implementations of this package's queries for tests. Approximate queries have exact versions."""

from surebook.policy.schema import ATTRIBUTE_COLUMNS, CATEGORY_COLUMNS
from surebook.policy.sql import (
    DAYS_IN_FORCE,
    GOLD,
    GRADED,
    IN_FORCE,
    gold,
    graded_sql,
    latest_records_sql,
)

_PREMIUM_TEXT = """CASE WHEN isnan(monthly_premium_gbp) THEN 'NaN'
    WHEN isinf(monthly_premium_gbp) THEN replace(monthly_premium_gbp::VARCHAR, 'inf', 'Infinity')
    ELSE monthly_premium_gbp::VARCHAR::DECIMAL(38, 2)::VARCHAR END"""
_FIELD_TEXT_EXPRS = [
    _PREMIUM_TEXT if name == "monthly_premium_gbp" else f"{name}::VARCHAR"
    for name in ATTRIBUTE_COLUMNS
]

# Parallel lists: a record's field names (excluding its ID) and their values formatted as strings.
FIELD_NAMES = str(ATTRIBUTE_COLUMNS)
FIELD_TEXTS = f"[{', '.join(_FIELD_TEXT_EXPRS)}]"

EXTRACT_FIELD_DIFF = f"""
WITH p AS (SELECT policy_id, {FIELD_TEXTS} AS texts FROM {latest_records_sql("prior_policyholders")}),
c AS (SELECT policy_id, {FIELD_TEXTS} AS texts FROM {latest_records_sql("policyholders")})
SELECT * FROM (
    SELECT policy_id, unnest({FIELD_NAMES}) AS field_name, 'changed' AS change_kind,
        unnest(p.texts) AS old_value, unnest(c.texts) AS new_value
    FROM p JOIN c USING (policy_id))
WHERE old_value IS DISTINCT FROM new_value
UNION ALL SELECT policy_id, 'policy_id', 'added', NULL, policy_id FROM c ANTI JOIN p USING (policy_id)
UNION ALL SELECT policy_id, 'policy_id', 'removed', policy_id, NULL FROM p ANTI JOIN c USING (policy_id)"""

DQ_STATUS_TRANSITIONS = f"""
SELECT coalesce(p.dq_status, 'ABSENT') AS prior_status, coalesce(c.dq_status, 'ABSENT') AS current_status,
    count(*) AS policies, count(*) FILTER (p.dq_reason = c.dq_reason AND p.dq_reason <> '') AS same_reasons
FROM {latest_records_sql(graded_sql("prior_policyholders"))} p FULL JOIN {latest_records_sql(GRADED)} c USING (policy_id)
GROUP BY 1, 2"""

BOOK_MOVEMENT = f"""
SELECT CASE WHEN c.row_key IS NULL THEN p.policy_type ELSE c.policy_type END AS policy_type,
    CASE WHEN c.policy_status = 'Active' THEN
            CASE WHEN p.policy_status = 'Active' THEN 'continuing' WHEN p.row_key IS NULL THEN 'new'
                 ELSE 'reinstated' END
         WHEN c.policy_status IN ('Lapsed', 'Matured', 'Claimed') THEN lower(c.policy_status)
         WHEN c.row_key IS NULL THEN 'missing' ELSE 'other_exit' END AS movement,
    count(*) AS policies,
    coalesce(sum(p.sum_assured_gbp) FILTER (p.policy_status = 'Active'), 0)::BIGINT AS opening_sum_assured,
    coalesce(sum(c.sum_assured_gbp) FILTER (c.policy_status = 'Active'), 0)::BIGINT AS closing_sum_assured
FROM {latest_records_sql(gold("prior_policyholders"))} p FULL JOIN {latest_records_sql(GOLD)} c USING (policy_id)
WHERE 'Active' IN (p.policy_status, c.policy_status) GROUP BY 1, 2"""

_ARREARS_BAND = """CASE WHEN months_in_arrears IS NULL THEN 'unknown' WHEN months_in_arrears >= 3 THEN '3+ months'
    WHEN months_in_arrears >= 1 THEN '1-2 months' ELSE 'up to date' END"""

ARREARS_ROLL_RATES = f"""
SELECT p.band AS opening_band,
    CASE WHEN c.policy_status = 'Active' THEN c.band WHEN c.is_lapsed THEN 'lapsed' ELSE 'other exit' END AS outcome,
    count(*) AS policies, count(*) / sum(count(*)) OVER (PARTITION BY p.band) AS roll_rate
FROM (SELECT *, {_ARREARS_BAND} AS band FROM {latest_records_sql(gold("prior_policyholders"))}) p
LEFT JOIN (SELECT *, {_ARREARS_BAND} AS band FROM {latest_records_sql(GOLD)}) c USING (policy_id)
WHERE p.policy_status = 'Active' GROUP BY 1, 2"""

_DRIFT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (NOT is_current) AS a, count(*) FILTER (is_current) AS b
        FROM extracts GROUP BY {name}"""
    for name in [*CATEGORY_COLUMNS, "months_in_arrears", "policy_status"]
)

DISTRIBUTION_DRIFT = f"""
WITH extracts AS (
    SELECT *, false AS is_current FROM prior_policyholders UNION ALL SELECT *, true FROM policyholders)
SELECT column_name, count(*) AS categories, count(*) FILTER (a = 0) AS new_categories,
    count(*) FILTER (b = 0) AS lost_categories, sum((q - p) * ln(q / p)) AS stability_index
FROM (
    SELECT *, (2 * a + 1) / (2 * sum(a) OVER w + count(*) OVER w) AS p,
        (2 * b + 1) / (2 * sum(b) OVER w + count(*) OVER w) AS q
    FROM ({_DRIFT_COUNTS}) WINDOW w AS (PARTITION BY column_name))
GROUP BY 1"""

DURATION_HISTOGRAM = f"""
WITH durations AS (
    SELECT round(policy_duration_years * 100)::BIGINT AS d FROM {GOLD} WHERE policy_start_date IS NOT NULL),
bins AS (
    SELECT unnest(range(1, 31))::INT AS bin, low, high
    FROM (SELECT min(d) AS low, max(d) AS high FROM durations) WHERE low IS NOT NULL),
edges AS (SELECT *, low * 30 + (bin - 1) * (high - low) AS opens, opens + high - low AS closes FROM bins)
SELECT bin, opens / 3000 AS bin_start, closes / 3000 AS bin_end, count(d) AS policy_count
FROM edges LEFT JOIN durations
    ON CASE WHEN low = high THEN bin = 1 ELSE d * 30 >= opens AND (d * 30 < closes OR bin = 30) END
GROUP BY 1, 2, 3 ORDER BY 1"""

MODEL_POINTS = f"""
SELECT policy_type, gender_standardised, smoking_status, age // 5 * 5 AS age_band,
    floor({DAYS_IN_FORCE} / 365.25::DOUBLE)::INT AS duration_year, count(*) AS policy_count,
    coalesce(sum(sum_assured_gbp), 0)::BIGINT AS total_sum_assured,
    12 * coalesce(sum(monthly_premium_gbp) FILTER (isfinite(monthly_premium_gbp) AND monthly_premium_gbp > 0), 0)
        AS annual_premium
FROM {IN_FORCE} GROUP BY 1, 2, 3, 4, 5"""

CUSTOMER_EXPOSURE = f"""
SELECT *, rank() OVER largest_first AS exposure_rank,
    sum(total_sum_assured) OVER largest_first / nullif(sum(total_sum_assured) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer_id, count(*) AS active_policies,
        coalesce(sum(sum_assured_gbp), 0)::BIGINT AS total_sum_assured
    FROM {IN_FORCE} WHERE customer_id <> '' GROUP BY 1)
WINDOW largest_first AS (ORDER BY total_sum_assured DESC)"""

CUSTOMER_LINK_GROUPS = """
WITH RECURSIVE holdings AS (
    SELECT * FROM (
        SELECT policy_id, customer_id FROM prior_policyholders
        UNION SELECT policy_id, customer_id FROM policyholders
        UNION SELECT policy_id, customer_id FROM policy_changes)
    WHERE customer_id <> ''),
spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY policy_id) AS b
    FROM holdings WHERE policy_id <> ''),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM holdings
    UNION SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY 1)"""

APPROX_FREQUENT_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS approx_count,
            (SELECT count(*) FROM {table}) AS table_rows
        FROM {table} WHERE {column} IS NOT NULL GROUP BY 3
        HAVING count(*) * 200 > (SELECT count(*) FROM {table})"""
    for table in ("policyholders", "policy_changes")
    for column in ("policy_id", "customer_id")
)

EXACT_DISTINCT_CUSTOMERS = f"""
SELECT grouping(policy_type, distribution_channel) AS rolled_up, policy_type, distribution_channel,
    count(*) AS records, count(DISTINCT customer_id) AS customers
FROM {GOLD} GROUP BY CUBE (policy_type, distribution_channel) HAVING count(*) > 0"""

ORDERED_MEASURES = f"""
SELECT policy_type, measure, list(value ORDER BY value) AS ordered
FROM (SELECT policy_type, COLUMNS('^age$|_gbp$')::DOUBLE FROM {GOLD})
UNPIVOT (value FOR measure IN (age, annual_income_gbp, sum_assured_gbp, monthly_premium_gbp))
WHERE isfinite(value) GROUP BY 1, 2"""
