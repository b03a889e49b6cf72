"""Inject five known fault types into policy records and measure the quality gate's recall for each."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from surebook.functions.draws import KeyedRandom
from surebook.operators import faults
from surebook.operators.gate import PASS, QualityGate, status_counts
from surebook.policy.rules import POLICY_GATE

# Fraction of records to corrupt, and the invalid values to inject. The quality gate does not flag an age of 0.
FAULT_SHARE = 0.04
FAULT_SEED = 43
INVALID_AGES = (-5, 0, 130, 150)
GENDER_VARIANTS = {"Female": ("female", "F", "f"), "Male": ("male", "M", "m")}
CONTRADICTORY_ARREARS = 8


def build_policy_faults(rng: KeyedRandom) -> list[faults.Fault]:
    """Return the fault definitions, ordered by fault group number."""
    return [
        faults.non_positive_fault("sum_assured_gbp", rng),
        faults.fixed_value_fault(policy_id=None),
        faults.one_of("age", INVALID_AGES, rng),
        faults.misspelling_fault("gender", GENDER_VARIANTS, rng),
        faults.fixed_value_fault(
            months_in_arrears=CONTRADICTORY_ARREARS, policy_status="Active"
        ),
    ]


def inject_policy_faults(
    records: DataFrame, seed: int = FAULT_SEED, share: float = FAULT_SHARE
) -> DataFrame:
    """Return all records, with exactly ``share`` of them given one fault each, identified by ``fault_group``."""
    rng = KeyedRandom("row_key", seed)
    return faults.inject_faults(records, build_policy_faults(rng), share, rng)


def measure_fault_recall(
    records: DataFrame,
    gate: QualityGate = POLICY_GATE,
    seed: int = FAULT_SEED,
    share: float = FAULT_SHARE,
) -> DataFrame:
    """Corrupt a sample of the records that pass ``gate``, revalidate them all and compute recall per fault group.

    Group 0 contains the unmodified records, so anything flagged there is a false positive.
    """
    passing = (
        gate.grade(records).filter(col("dq_status") == PASS).select(*records.columns)
    )
    # Corrupting a null amount or gender is a no-op, so there would be no fault to detect.
    corrupted = inject_policy_faults(
        passing.dropna(subset=["sum_assured_gbp", "gender"]), seed, share
    )
    return (
        gate.grade(corrupted.fillna(0, ["fault_group"]))
        .groupBy("fault_group")
        .agg(count("*").alias("records"), *reversed(status_counts()))
        .withColumn("recall", expr("(blocked + degraded) / records"))
    )
