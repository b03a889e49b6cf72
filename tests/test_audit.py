import uuid

import pytest

from surebook.audit import queries
from surebook.audit.evidence import ExportMismatchError, export_evidence, verify_export
from surebook.audit.log import Run, build_gate_entries, search
from surebook.audit.sql import AUDIT_CHANGES, CLEANED_VALUES
from surebook.operators.changes import Correction, build_correction_log
from surebook.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.support import extract, create_df, collect_sorted

RUN_METADATA_COLUMNS = ("transformation_id", "transformed_at")


def assert_single_run_metadata(entries_df) -> None:
    ids, timestamps = zip(*entries_df.select(*RUN_METADATA_COLUMNS).collect())
    assert len(set(map(uuid.UUID, ids))) == len(ids)
    assert len(set(timestamps)) == 1
    assert timestamps[0] is not None


def test_only_corrected_values_are_logged_even_in_blocked_records(spark):
    policies_df = extract(
        spark, {"gender": "f", "policy_id": None}, {"gender": "U"}, {"gender": None}, {}
    )
    entries_df = build_gate_entries(policies_df, Run())
    assert collect_sorted(
        entries_df, "policy_id", "field_name", "old_value", "new_value"
    ) == [(None, "gender", "f", "Female")]


def test_ids_are_deterministic_within_a_run_and_unique_across_runs(spark):
    policies_df = extract(spark, {"gender": "m"}, {"gender": "m"})
    run = Run()
    first_run_ids = collect_sorted(
        build_gate_entries(policies_df, run), "transformation_id"
    )
    assert first_run_ids == collect_sorted(
        build_gate_entries(policies_df.repartition(2), run), "transformation_id"
    )
    assert (
        len(
            {
                *first_run_ids,
                *collect_sorted(
                    build_gate_entries(policies_df, Run()), "transformation_id"
                ),
            }
        )
        == 4
    )


def test_correction_log_supports_mixed_types_and_optional_null_logging(spark):
    df = create_df(
        spark, "id int, name string, size int", [(1, "a", -2), (2, "B", None)]
    )
    corrections = [
        Correction("name", "upper(name)", "case"),
        Correction("size", "greatest(size, 0)", "floor"),
    ]
    expected = [(1, "name", "a", "A", "case"), (1, "size", "-2", "0", "floor")]
    assert collect_sorted(build_correction_log(df, ["id"], corrections)) == expected
    with_nulls_df = build_correction_log(df, ["id"], corrections, log_nulls=True)
    assert collect_sorted(with_nulls_df) == [*expected, (2, "size", None, "0", "floor")]
    empty_log_df = build_correction_log(df, ["id"], [])
    assert (empty_log_df.dtypes, empty_log_df.count()) == (with_nulls_df.dtypes, 0)


@pytest.mark.parametrize(
    ("text", "regex", "found"),
    [
        ("l-a", True, ["POL-A.1", "pol-ab1"]),
        ("a.1$", True, ["POL-A.1", "pol-ab1"]),
        ("a.1", False, ["POL-A.1"]),
    ]
    + [("", True, [None, "POL-A.1", "POL-B", "pol-ab1"])],
)
def test_search(spark, text, regex, found):
    log_df = create_df(
        spark, "policy_id string", [("POL-A.1",), ("pol-ab1",), ("POL-B",), (None,)]
    )
    assert collect_sorted(search(log_df, text, regex)) == [
        (policy_id,) for policy_id in found
    ]


def test_append_preserves_history_and_adds_one_run(spark, awkward_data):
    history_df = read_table(spark, awkward_data, "audit_history")
    log_df = queries.audit_append(spark, awkward_data)
    appended_df = log_df.exceptAll(history_df)
    assert history_df.exceptAll(log_df).isEmpty()
    assert_single_run_metadata(appended_df)
    assert_matches_sql(
        appended_df.drop(*RUN_METADATA_COLUMNS), AUDIT_CHANGES, awkward_data
    )


def test_multi_field_log_records_every_change(spark, awkward_data):
    entries_df = queries.audit_multi_field(spark, awkward_data)
    assert_single_run_metadata(entries_df)
    assert_matches_sql(
        entries_df.drop(*RUN_METADATA_COLUMNS), CLEANED_VALUES, awkward_data
    )


def test_export_overwrites_previous_output_and_verification_detects_mismatches(
    spark, awkward_data, tmp_path
):
    log_df = read_table(spark, awkward_data, "audit_history")
    export_dir = tmp_path / "evidence"
    assert export_evidence(log_df, str(export_dir)).count() == 3
    recent_df = log_df.filter("transformed_at >= '2025-02-01'")
    export_evidence(recent_df, str(export_dir))
    assert [path.name for path in export_dir.glob("log_month=*")] == [
        "log_month=2025-02-01"
    ]
    with pytest.raises(ExportMismatchError, match="2024-12-01, 2025-01-01"):
        verify_export(log_df, str(export_dir))
    with pytest.raises(ExportMismatchError, match="2025-02-01"):
        verify_export(recent_df.replace("Male", "MALE"), str(export_dir))
