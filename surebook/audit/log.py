"""Append-only audit log entries, recording the policy, field, rule and timestamp of each correction."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, contains, lit, lower, struct

from surebook.functions.text import name_based_uuid
from surebook.operators.changes import Correction, build_correction_log
from surebook.operators.keys import with_copy_numbers
from surebook.policy.rules import POLICY_GATE
from surebook.sources.tables import SCHEMAS

LOG_SCHEMA = SCHEMAS["audit_history"]
LOG_COLUMNS = [column.split()[0] for column in LOG_SCHEMA.split(",")]


def _now() -> datetime:
    """Return the UTC time truncated to milliseconds, as higher-precision filters miss rows in some storage formats."""
    now = datetime.now(UTC)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


@dataclass(frozen=True)
class Run:
    """A job run. Its log entries share its start timestamp and derive their IDs from the run ID."""

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=_now)

    def identity(self, record_key: str) -> list[Column | str]:
        """Return the composite key (run ID, record key) that identifies a record's entries in this run."""
        return [lit(self.id), record_key]


def entry_id(key_columns: Sequence[Column | str]) -> Column:
    """Build a deterministic ``transformation_id`` from ``key_columns`` and the entry's field name."""
    return name_based_uuid(*key_columns, "field_name").alias("transformation_id")


def add_audit_metadata(
    changes: DataFrame, key_columns: Sequence[Column | str], logged_at: datetime
) -> DataFrame:
    """Add a transformation ID and timestamp to each change."""
    return changes.select(
        entry_id(key_columns), "*", lit(logged_at).alias("transformed_at")
    )


def build_correction_entries(
    records: DataFrame,
    corrections: Sequence[Correction],
    run: Run,
    record_key: str = "row_key",
) -> DataFrame:
    """Build one log entry, including its ``record_key``, for each value changed by ``corrections``.

    Policy IDs may be null or duplicated, so entries are keyed on ``record_key``, which must be unique.
    If that column is missing, the key is the entry's content plus its sequence number among its duplicates.
    """
    if record_key in records.columns:
        changes = build_correction_log(records, [record_key, "policy_id"], corrections)
    else:
        numbered = with_copy_numbers(
            build_correction_log(records, ["policy_id"], corrections)
        )
        changes = numbered.withColumn(record_key, struct(*numbered.columns)).drop(
            "copy"
        )
    return add_audit_metadata(changes, run.identity(record_key), run.started_at)


def build_gate_entries(
    records: DataFrame, run: Run, record_key: str = "row_key"
) -> DataFrame:
    """Build log entries for the built-in quality gate's corrections, including those to blocked records."""
    return build_correction_entries(
        records, POLICY_GATE.corrections(), run, record_key
    ).select(*LOG_COLUMNS)


def search(log: DataFrame, pattern: str, regex: bool = True) -> DataFrame:
    """Return entries whose policy ID contains ``pattern``, ignoring case. An empty pattern returns all entries."""
    if not pattern:
        return log
    if regex:
        return log.filter(col("policy_id").rlike(f"(?iu){pattern}"))
    return log.filter(contains(lower("policy_id"), lower(lit(pattern))))
