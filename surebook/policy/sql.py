"""DuckDB reference queries for this package's tests, and SQL fragments shared with other packages."""

POLICY = """policy_id, customer_id, age, gender, marital_status, number_of_dependents, annual_income_gbp,
    health_status, smoking_status, policy_type, sum_assured_gbp, monthly_premium_gbp, distribution_channel,
    policy_start_date, months_in_arrears, policy_status"""

IS_TRUSTED = """(policy_id IS NOT NULL AND coalesce(sum_assured_gbp > 0, true)
    AND coalesce(age BETWEEN 0 AND 120, true))"""
DAYS_IN_FORCE = "(DATE '2025-01-01' - policy_start_date)"
LAPSE_COUNTS = "count(*) FILTER (policy_status = 'Lapsed') AS lapsed_count, count(*) AS eligible_count"


def rate_sql(events: str = "lapsed_count", exposure: str = "eligible_count") -> str:
    """Return SQL for a ratio of counts, rounded half up to four decimal places."""
    return (
        f"((({events}) * 20000 + ({exposure})) // (2 * ({exposure})))::DOUBLE / 10000"
    )


def graded_sql(relation: str) -> str:
    """Return a subquery that adds ``gender_standardised``, ``dq_reason`` and ``dq_status`` to ``relation``."""
    return f"""(
    SELECT *,
        concat_ws(';',
            CASE WHEN policy_id IS NULL THEN 'missing policy_id' END,
            CASE WHEN sum_assured_gbp <= 0 THEN 'sum_assured_gbp is not positive' END,
            CASE WHEN age NOT BETWEEN 0 AND 120 THEN 'age outside plausible human range' END,
            CASE WHEN gender <> gender_standardised THEN 'gender value standardised' END,
            CASE WHEN gender_standardised NOT IN ('Male', 'Female') THEN 'unrecognised gender category' END,
            CASE WHEN health_status NOT IN ('Excellent', 'Good', 'Fair')
                THEN 'unrecognised health_status category' END,
            CASE WHEN policy_status = 'Active' AND months_in_arrears >= 6
                THEN 'policy_status Active conflicts with months_in_arrears >= 6' END
        ) AS dq_reason,
        CASE WHEN NOT {IS_TRUSTED} THEN 'BLOCKED' WHEN dq_reason <> '' THEN 'DEGRADED' ELSE 'PASS' END
            AS dq_status
    FROM (
        SELECT *, CASE WHEN lower(gender) IN ('m', 'male') THEN 'Male'
                       WHEN lower(gender) IN ('f', 'female') THEN 'Female'
                       ELSE gender END AS gender_standardised
        FROM {relation}))"""


def gold(relation: str) -> str:
    """Return a subquery that grades and enriches the trusted records in ``relation``."""
    return f"""(
    SELECT *, round({DAYS_IN_FORCE} / 365.25::DOUBLE, 2) AS policy_duration_years,
        policy_status = 'Lapsed' AS is_lapsed
    FROM {graded_sql(relation)} WHERE dq_status <> 'BLOCKED')"""


def latest_records_sql(relation: str) -> str:
    """Return a subquery that selects the latest record for each policy in ``relation``."""
    return f"""(
    SELECT * FROM {relation} WHERE policy_id IS NOT NULL
    QUALIFY row_key = max(row_key) OVER (PARTITION BY policy_id))"""


GRADED = graded_sql("policyholders")
GOLD = gold("policyholders")
ELIGIBLE = f"(SELECT * FROM {GOLD} WHERE policy_status IN ('Active', 'Lapsed'))"
IN_FORCE = f"(SELECT * FROM {GOLD} WHERE policy_status = 'Active')"

DQ_GATE = f"SELECT * FROM {GRADED}"

ENRICH_GOLD = f"SELECT * FROM {GOLD}"

GOLD_SEGMENT_TOTALS = f"""
SELECT policy_type, distribution_channel, count(*) AS row_count, count(*) FILTER (is_lapsed) AS lapsed_count,
    coalesce(sum(sum_assured_gbp), 0)::BIGINT AS total_sum_assured
FROM {GOLD} GROUP BY 1, 2"""


def _violations_sql(message: str, detail_cols: str) -> str:
    return f"SELECT row_key, policy_id, {detail_cols}, dq_status FROM {GRADED} WHERE contains(dq_reason, '{message}')"


RULE_REQUIRED = _violations_sql("missing policy_id", "customer_id")
RULE_POSITIVE = _violations_sql("is not positive", "sum_assured_gbp")
RULE_RANGE = _violations_sql("age outside", "age")
RULE_CORRECTED = _violations_sql("value standardised", "gender, gender_standardised")
RULE_DOMAIN_STANDARDISED = _violations_sql("unrecognised gender", "gender")
RULE_DOMAIN = _violations_sql("unrecognised health_status", "health_status")
RULE_CROSS_FIELD = _violations_sql("conflicts with", "policy_status, months_in_arrears")

STANDARDISE_CATEGORY = (
    f"SELECT row_key, policy_id, gender, gender_standardised FROM {GRADED}"
)
DQ_REASONS = f"SELECT row_key, policy_id, dq_reason FROM {GRADED}"
DQ_STATUS = f"SELECT row_key, policy_id, dq_status FROM {GRADED}"
DROP_BLOCKED = f"SELECT * FROM {GRADED} WHERE {IS_TRUSTED}"
LAPSE_FLAG = "SELECT row_key, policy_id, policy_status, policy_status = 'Lapsed' AS is_lapsed FROM policyholders"
ELIGIBLE_FILTER = f"SELECT row_key, {POLICY} FROM {ELIGIBLE}"

DURATION_YEARS = f"""
SELECT row_key, policy_id, policy_start_date, round({DAYS_IN_FORCE} / 365.25::DOUBLE, 2) AS policy_duration_years
FROM policyholders"""
