"""The 16-column policy schema and the Gold schema that extends it."""

COLUMN_TYPES = {
    "policy_id": "string",
    "customer_id": "string",
    "age": "int",
    "gender": "string",
    "marital_status": "string",
    "number_of_dependents": "int",
    "annual_income_gbp": "int",
    "health_status": "string",
    "smoking_status": "string",
    "policy_type": "string",
    "sum_assured_gbp": "int",
    "monthly_premium_gbp": "double",
    "distribution_channel": "string",
    "policy_start_date": "date",
    "months_in_arrears": "int",
    "policy_status": "string",
}

GOLD_COLUMN_TYPES = {
    **COLUMN_TYPES,
    "gender_standardised": "string",
    "dq_reason": "string",
    "dq_status": "string",
    "policy_duration_years": "double",
    "is_lapsed": "boolean",
}

POLICY_COLUMNS = list(COLUMN_TYPES)
GOLD_COLUMNS = list(GOLD_COLUMN_TYPES)
ATTRIBUTE_COLUMNS = [name for name in POLICY_COLUMNS if name != "policy_id"]
TEXT_COLUMNS = [name for name, dtype in COLUMN_TYPES.items() if dtype == "string"]
NUMERIC_COLUMNS = [
    name for name, dtype in COLUMN_TYPES.items() if dtype in ("int", "double")
]

# Categorical columns describing the life assured or the sale, expected to have low cardinality.
CATEGORY_COLUMNS = [
    "gender",
    "marital_status",
    "health_status",
    "smoking_status",
    "policy_type",
    "distribution_channel",
]

# Most lapse reports group by these columns, so Gold is clustered by them in this order.
SEGMENT_COLUMNS = ["policy_type", "distribution_channel"]


def schema_of(columns: list[str]) -> str:
    """Return the DDL schema string for the given policy or Gold columns."""
    return ", ".join(f"{name} {GOLD_COLUMN_TYPES[name]}" for name in columns)


POLICY_SCHEMA = schema_of(POLICY_COLUMNS)
GOLD_SCHEMA = schema_of(GOLD_COLUMNS)
