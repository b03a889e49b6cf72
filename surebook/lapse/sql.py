"""DuckDB SQL versions of the lapse queries, used as reference implementations in tests."""

from surebook.policy.sql import (
    DAYS_IN_FORCE,
    ELIGIBLE,
    GOLD,
    LAPSE_COUNTS,
    gold,
    latest_records_sql,
    rate_sql,
)

LAPSE_RATE_BY_SEGMENT = f"""
SELECT policy_type, {LAPSE_COUNTS}, {rate_sql()} AS lapse_rate FROM {ELIGIBLE} GROUP BY 1 ORDER BY lapse_rate DESC"""

LAPSE_RATE_SERVING = f"""
SELECT factor, segment, {LAPSE_COUNTS}, lapsed_count / eligible_count AS lapse_rate
FROM {ELIGIBLE} UNPIVOT (segment FOR factor IN (policy_type, distribution_channel))
WHERE segment <> '' GROUP BY 1, 2 ORDER BY factor, lapse_rate DESC, segment"""

LAPSE_RATE_INTERVALS = f"""
SELECT factor, segment, lapsed_count, eligible_count, p AS lapse_rate,
    CASE WHEN p = 0 THEN 0 ELSE (p + z * z / (2 * n) - reach) / (1 + z * z / n) END AS rate_low,
    CASE WHEN p = 1 THEN 1 ELSE (p + z * z / (2 * n) + reach) / (1 + z * z / n) END AS rate_high
FROM (
    SELECT factor, segment, {LAPSE_COUNTS}, eligible_count::DOUBLE AS n, lapsed_count / n AS p,
        1.96::DOUBLE AS z, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS reach
    FROM {ELIGIBLE} UNPIVOT INCLUDE NULLS (segment FOR factor IN (
        policy_type, distribution_channel, marital_status, health_status, smoking_status, gender_standardised))
    GROUP BY 1, 2)"""

LAPSE_RATE_CUBE = f"""
SELECT grouping(policy_type, distribution_channel, smoking_status)::INT AS rolled_up,
    policy_type, distribution_channel, smoking_status, {LAPSE_COUNTS},
    {rate_sql(exposure="nullif(eligible_count, 0)")} AS lapse_rate,
    coalesce(sum(sum_assured_gbp) FILTER (is_lapsed), 0)::BIGINT AS lapsed_sum_assured,
    coalesce(sum(sum_assured_gbp), 0)::BIGINT AS eligible_sum_assured,
    lapsed_sum_assured / nullif(eligible_sum_assured, 0) AS amount_lapse_rate
FROM {ELIGIBLE} GROUP BY CUBE (policy_type, distribution_channel, smoking_status) HAVING count(*) > 0"""

LAPSE_RATE_BY_DURATION = f"""
SELECT *, {rate_sql()} AS lapse_rate, {rate_sql("sum(lapsed_count) OVER w", "sum(eligible_count) OVER w")} AS smoothed_rate
FROM (
    SELECT policy_type, ({DAYS_IN_FORCE} * 4 // 1461)::INT AS duration_year, {LAPSE_COUNTS}
    FROM {ELIGIBLE} WHERE {DAYS_IN_FORCE} >= 0 GROUP BY 1, 2)
WINDOW w AS (PARTITION BY policy_type ORDER BY duration_year RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"""

LAPSE_RATE_BY_PREMIUM_DECILE = f"""
SELECT decile, min(premium) AS min_premium, max(premium) AS max_premium, {LAPSE_COUNTS}, {rate_sql()} AS lapse_rate
FROM (
    SELECT *, CASE WHEN premium IS NULL THEN 0
        ELSE 1 + 10 * (rank() OVER (ORDER BY premium NULLS LAST) - 1) // count(premium) OVER () END::INT AS decile
    FROM (
        SELECT policy_status,
            CASE WHEN isfinite(monthly_premium_gbp) AND monthly_premium_gbp > 0 THEN monthly_premium_gbp END
                AS premium
        FROM {ELIGIBLE}))
GROUP BY 1"""

_EXPOSED = f"""(
    SELECT p.policy_type, p.distribution_channel, p.policy_start_date, c.is_lapsed
    FROM {latest_records_sql(gold("prior_policyholders"))} p JOIN {latest_records_sql(GOLD)} c USING (policy_id)
    WHERE p.policy_status = 'Active' AND c.policy_status IN ('Active', 'Lapsed'))"""
_EXPOSURE_COUNTS = "count(*) AS exposed, count(*) FILTER (is_lapsed) AS actual_lapses"

ANNUAL_LAPSE_EXPERIENCE = f"""
SELECT *, actual_lapses / nullif(expected_lapses, 0) AS actual_to_expected
FROM (
    SELECT *, actual_lapses / exposed AS annual_lapse_rate,
        exposed * sum(actual_lapses) OVER product / sum(exposed) OVER product AS expected_lapses
    FROM (SELECT policy_type, distribution_channel, {_EXPOSURE_COUNTS} FROM {_EXPOSED} GROUP BY 1, 2)
    WINDOW product AS (PARTITION BY policy_type))"""

LAPSE_ASSUMPTIONS = f"""
SELECT policy_type, distribution_channel, exposed, actual_lapses / exposed AS own_rate,
    sum(actual_lapses) OVER product / sum(exposed) OVER product AS product_rate,
    sqrt(least(actual_lapses, 1082) / 1082) AS credibility,
    product_rate + credibility * (own_rate - product_rate) AS assumed_rate
FROM ({ANNUAL_LAPSE_EXPERIENCE}) WINDOW product AS (PARTITION BY policy_type)"""

PERSISTENCY_CURVE = f"""
SELECT *, product((exposed - actual_lapses) / exposed) OVER (PARTITION BY policy_type ORDER BY duration_year)
    AS persistency
FROM (
    SELECT policy_type, ((DATE '2024-01-01' - policy_start_date) * 4 // 1461)::INT AS duration_year,
        {_EXPOSURE_COUNTS}
    FROM {_EXPOSED} WHERE policy_start_date <= DATE '2024-01-01' GROUP BY 1, 2)"""
