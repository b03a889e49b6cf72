"""DuckDB SQL reference implementations of this package's queries, used in tests. Randomized queries have none."""

from surebook.policy.sql import GRADED, IN_FORCE

CONFORM_UPSTREAM = """
SELECT row_key, trim(replace(customer_id, 'mostly', ''), '-') AS customer_id, age, gender, marital_status,
    number_of_dependents, annual_income AS annual_income_gbp, health_status, smoking_status,
    CASE policy_type WHEN 'Term Life' THEN 'Term Assurance' WHEN 'Whole Life' THEN 'Whole of Life'
        WHEN 'Universal Life' THEN 'Whole of Life (Flexible Premium)'
        WHEN 'Variable Life' THEN 'Investment-Linked Life' ELSE policy_type END AS policy_type,
    coverage_amount AS sum_assured_gbp, monthly_premium AS monthly_premium_gbp
FROM upstream_extract"""

INTAKE_CUSTOMER_MATCH = f"""
SELECT row_key, u.customer_id, coalesce(policies, 0) AS held_policies,
    coalesce(cover, 0)::BIGINT AS held_sum_assured,
    held_sum_assured + coalesce(sum_assured_gbp, 0) AS combined_sum_assured
FROM ({CONFORM_UPSTREAM}) u LEFT JOIN (
    SELECT customer_id, count(*) AS policies, sum(sum_assured_gbp) AS cover
    FROM {IN_FORCE} WHERE customer_id <> '' GROUP BY 1) USING (customer_id)"""

CONFORM_COLUMNS = """
SELECT * RENAME (annual_income AS annual_income_gbp, coverage_amount AS sum_assured_gbp,
    monthly_premium AS monthly_premium_gbp)
FROM upstream_extract"""

CLEAN_IDENTIFIER = f"""
SELECT row_key, u.customer_id, c.customer_id AS clean_customer_id
FROM upstream_extract u JOIN ({CONFORM_UPSTREAM}) c USING (row_key)"""

RECODE_VALUES = f"""
SELECT row_key, u.policy_type, c.policy_type AS recoded_policy_type
FROM upstream_extract u JOIN ({CONFORM_UPSTREAM}) c USING (row_key)"""

CORRUPTIBLE_RECORD_COUNT = f"""
SELECT count(*) AS n FROM {GRADED} WHERE dq_status = 'PASS' AND sum_assured_gbp IS NOT NULL AND gender IS NOT NULL"""
