"""Policy history, reconstructed from the initial extract and the ordered change feed.

The feed may be heavily skewed towards one policy id, so adjacent changes are found with ``SlicedWindow``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)

from surebook.feed.books import IS_DELETE
from surebook.operators.changes import diff_fields
from surebook.operators.grouping import latest_per_key
from surebook.operators.ordered import SlicedWindow, lead, previous, preceding_sum
from surebook.policy.gold import get_latest_policy_records
from surebook.policy.schema import ATTRIBUTE_COLUMNS
from surebook.sources.workspace import materialize

TRACKED_COLUMNS = (
    "customer_id",
    "policy_status",
    "months_in_arrears",
    "sum_assured_gbp",
)


def state_time() -> Column:
    """Return ``changed_at`` in epoch microseconds. Extract records have no timestamp and sort before every change."""
    return coalesce(unix_micros("changed_at"), lit(-(2**63)))


def _change_states(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    keyed_changes = changes.filter("policy_id IS NOT NULL")
    return keyed_changes.selectExpr(
        "policy_id", "changed_at", "change_id", f"{IS_DELETE} AS is_delete", *columns
    )


def build_policy_states(
    extract: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each policy's initial state and its state after each change timestamp, materialized for reuse.

    If several changes to a policy share a timestamp, only the one with the highest ``change_id`` is kept.
    """
    # Use row_key as the change id so that deduplication keeps each policy's last extract record.
    initial_states = extract.filter("policy_id IS NOT NULL").selectExpr(
        "policy_id",
        "NULL AS changed_at",
        "row_key AS change_id",
        "false AS is_delete",
        *columns,
    )
    states = initial_states.unionByName(_change_states(changes, columns))
    return materialize(
        latest_per_key(states, ["policy_id", "changed_at"], ["change_id"]).drop(
            "change_id"
        )
    )


def build_version_history(
    extract: DataFrame,
    changes: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build an SCD Type 2 history, with a new version when a tracked column changes or a deleted policy reappears.

    A version is valid from its change timestamp (null for an extract record) until the next version or delete.
    """
    states = build_policy_states(extract, changes, tracked_columns)
    window = SlicedWindow(states, [state_time()], ["policy_id"])
    state = struct("is_delete", *tracked_columns)
    transitions = window.annotate(states, before=previous(state)).filter(
        ~state.eqNullSafe(col("before"))
    )
    intervals = window.annotate(
        transitions,
        earlier_versions=preceding_sum(expr("int(NOT is_delete)")),
        after=lead(struct("changed_at")),
    )
    return intervals.filter("NOT is_delete").selectExpr(
        "policy_id",
        "earlier_versions + 1 AS version_no",
        *tracked_columns,
        "changed_at AS valid_from",
        "after.changed_at AS valid_to",
        "after IS NULL AS is_current",
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each policy valid at ``as_of``, including changes made at exactly that time."""
    return history.filter(
        (col("valid_from").isNull() | (col("valid_from") <= as_of))
        & (col("valid_to").isNull() | (col("valid_to") > as_of))
    )


def compute_field_changes(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per change and modified field, with the old and new values as strings.

    Deletes produce no rows, nor do changes with no previous record (a new policy, or the first change after a delete).
    """
    change_states = _change_states(changes, ATTRIBUTE_COLUMNS)
    initial = get_latest_policy_records(extract).join(
        change_states.select("policy_id").distinct(), "policy_id", "left_semi"
    )
    states = materialize(
        change_states.distinct().unionByName(
            initial.withColumn("is_delete", lit(False)), True
        )
    )
    window = SlicedWindow(
        states, [state_time(), zeroifnull("change_id")], ["policy_id"]
    )
    record = struct(*ATTRIBUTE_COLUMNS)
    record_pairs = (
        window.annotate(
            states, before=previous(struct("is_delete", record.alias("record")))
        )
        .filter("NOT is_delete AND NOT before.is_delete")
        .withColumns({"old": col("before.record"), "new": record})
    )
    field_diffs = diff_fields(
        record_pairs, ["change_id", "policy_id", "changed_at"], "old", "new"
    )
    return field_diffs.select(
        "change_id", "field_name", "policy_id", "changed_at", "old_value", "new_value"
    )
