"""Built-in data quality rules for policy records.

BLOCKED records are unusable and excluded from Gold. DEGRADED records are kept and flagged with their violations.
"""

from surebook.operators.gate import (
    BLOCKED,
    DEGRADED,
    QualityGate,
    Rule,
    Standardiser,
    is_null,
    is_not_in,
    is_not_positive,
    is_out_of_range,
)

# Allowed values and thresholds for policy records.
GENDER_SPELLINGS = {"Male": ("m", "male"), "Female": ("f", "female")}
HEALTH_STATUSES = ("Excellent", "Good", "Fair")
AGE_RANGE = (0, 120)
ARREARS_AT_LAPSE = 6

GENDER = Standardiser(
    "gender", GENDER_SPELLINGS, "Standardised gender casing/abbreviation to Male/Female"
)

# The messages are stored in dq_reason and matched by downstream reports, so their wording must not change.
MISSING_ID = Rule(BLOCKED, is_null("policy_id"), "missing policy_id")
NON_POSITIVE_COVER = Rule(
    BLOCKED, is_not_positive("sum_assured_gbp"), "sum_assured_gbp is not positive"
)
IMPLAUSIBLE_AGE = Rule(
    BLOCKED, is_out_of_range("age", *AGE_RANGE), "age outside plausible human range"
)
GENDER_CORRECTED = Rule(DEGRADED, GENDER.changed, "gender value standardised")
UNKNOWN_GENDER = Rule(
    DEGRADED, is_not_in(GENDER.output, GENDER_SPELLINGS), "unrecognised gender category"
)
UNKNOWN_HEALTH = Rule(
    DEGRADED,
    is_not_in("health_status", HEALTH_STATUSES),
    "unrecognised health_status category",
)
ACTIVE_IN_ARREARS = Rule(
    DEGRADED,
    f"policy_status = 'Active' AND months_in_arrears >= {ARREARS_AT_LAPSE}",
    f"policy_status Active conflicts with months_in_arrears >= {ARREARS_AT_LAPSE}",
)

POLICY_GATE = QualityGate(
    rules=(
        MISSING_ID,
        NON_POSITIVE_COVER,
        IMPLAUSIBLE_AGE,
        GENDER_CORRECTED,
        UNKNOWN_GENDER,
        UNKNOWN_HEALTH,
        ACTIVE_IN_ARREARS,
    ),
    standardisers=(GENDER,),
)
