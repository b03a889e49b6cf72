"""DuckDB reference queries for the models' training data, used by the tests to verify each fit."""

from surebook.policy.sql import DAYS_IN_FORCE, ELIGIBLE, IN_FORCE

POPULATION_SIZES = f"""
SELECT count(*) AS eligible, count(*) FILTER (is_lapsed) AS lapsed, (SELECT count(*) FROM {IN_FORCE}) AS active
FROM {ELIGIBLE}"""

OUTCOMES_AND_TERMS = f"""
SELECT is_lapsed::INT, 1, (age - 50) / 10, {DAYS_IN_FORCE} / 3652.5::DOUBLE,
    if(smoking_status = 'Smoker', 1, 0), if(policy_type = 'Term Assurance', 1, 0),
    if(distribution_channel = 'IFA', 1, 0), if(distribution_channel = 'Bancassurance', 1, 0),
    if(distribution_channel = 'Online', 1, 0)
FROM {ELIGIBLE} WHERE age IS NOT NULL AND policy_start_date IS NOT NULL"""

CLUSTERED_POINTS = f"""
SELECT age, {DAYS_IN_FORCE} / 365.25::DOUBLE AS duration, ln(sum_assured_gbp) AS log_cover
FROM {IN_FORCE} WHERE age + duration + log_cover IS NOT NULL ORDER BY row_key"""
