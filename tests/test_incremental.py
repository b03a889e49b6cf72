"""Check that merge and streaming results are independent of event order, batching, redeliveries and restarts."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from surebook.feed.books import GoldBook, PolicyBook
from surebook.feed.history import build_version_history, get_versions_as_of
from surebook.feed.merges import (
    ExtractMerge,
    MonthlyGoldRefresh,
    merge_changes,
    initialise_book,
)
from surebook.sources.batches import BatchedTable
from surebook.sources.stores import PathTable
from surebook.sources.tables import read_table
from surebook.streaming import sql
from surebook.streaming.appends import AuditStream, GateRouter
from surebook.streaming.base import ChangeLedger
from surebook.streaming.gold import GoldStream
from surebook.streaming.monitors import LiveLapseRates, QualityWindows
from surebook.streaming.queries import stream_audit_append
from surebook.streaming.spells import BlockedSpells
from tests.comparing import assert_matches_sql
from tests.support import change, day, extract, feed, settings, collect_sorted


@pytest.mark.parametrize("last", [change(2, 5, "delete"), change(2, 5, age=130)])
def test_late_stale_change_does_not_restore_removed_policy(spark, tmp_path, last):
    gold = GoldBook(spark, str(tmp_path))
    gold.start_from(extract(spark, {}))
    gold.merge(feed(spark, last), 1)
    gold.merge(feed(spark, change(9, 4)), 2)
    assert gold.read().isEmpty()
    gold.merge(feed(spark, change(3, 5)), 3)
    assert collect_sorted(gold.read(), "last_change_id") == [(3,)]


def test_change_feed_merge_is_idempotent(spark, tmp_path):
    book = PolicyBook(spark, str(tmp_path / "book"))
    rejects = PathTable(str(tmp_path / "rejects"))
    changes_df = feed(
        spark,
        change(1, 1, policy_id=None),
        change(1, 1, policy_id=None),
        change(2, 1, age=None),
    )
    initialise_book(book, extract(spark, {"policy_id": None}, {}), rejects)
    for _ in range(2):
        merge_changes(book, changes_df, rejects)
    assert collect_sorted(book.read(), "age", "last_change_id") == [(None, 2)]
    assert collect_sorted(rejects.read(spark), "origin") == [
        ("change_id 1",),
        ("row_key 1",),
    ]
    assert book.table.upserted(2).isEmpty()


def test_extract_merge_is_idempotent(spark, tmp_path):
    gold = ExtractMerge(spark, str(tmp_path))
    gold.merge(extract(spark, *({"policy_id": key} for key in "ABCD")))
    updated_df = extract(
        spark,
        {"policy_id": "A"},
        {"policy_id": "B", "age": None},
        {"policy_id": "C", "age": 130},
        {},
    )
    gold.merge(updated_df)
    assert gold.report() == {"unchanged": 1, "updated": 1, "deleted": 2, "inserted": 1}
    gold.merge(updated_df)
    assert gold.report() == {"unchanged": 3}


def test_refresh_resumes_after_interruption_between_writes(
    spark, tmp_path, monkeypatch
):
    policies_df = extract(spark, {})
    months = [date(2025, 1, 1), date(2025, 2, 1)]
    changes_df = feed(spark, change(1, 3), change(2, 40, "delete"))
    interrupted = MonthlyGoldRefresh(spark, str(tmp_path))
    monkeypatch.setattr(interrupted.movements, "append", lambda *_: None)
    interrupted.run(policies_df, changes_df, months[:1])
    resumed = MonthlyGoldRefresh(spark, str(tmp_path))
    for _ in range(2):
        resumed.run(policies_df, changes_df, months)
        assert collect_sorted(
            resumed.movements.read(), "batch_month", "action"
        ) == list(zip(months, ["update", "delete"]))
    with pytest.raises(ValueError, match="in order"):
        resumed.run(policies_df, changes_df, [date(2024, 12, 1)])


def test_refresh_applies_late_arriving_changes_for_already_merged_month(
    spark, tmp_path
):
    policies_df = extract(spark, {}, {"policy_id": "B"})
    months = [date(2025, 1, 1), date(2025, 2, 1)]
    on_time = [change(1, 3), change(2, 40, policy_id="B")]
    MonthlyGoldRefresh(spark, str(tmp_path)).run(
        policies_df, feed(spark, *on_time), months
    )
    refresh = MonthlyGoldRefresh(spark, str(tmp_path))
    for _ in range(2):
        refresh.run(
            policies_df,
            feed(
                spark, *on_time, change(3, 30, "delete"), change(4, 30, policy_id="B")
            ),
            months,
        )
    assert collect_sorted(refresh.gold.read(), "policy_id", "last_change_id") == [
        ("B", 2)
    ]
    assert collect_sorted(refresh.movements.read(), "change_id", "action") == [
        (1, "update"),
        (2, "update"),
        (3, "delete"),
    ]
    assert refresh.movements.batches() == [1, 2, 3]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_multi_month_refresh_carries_state_across_months(spark, tmp_path, threshold):
    policies_df = extract(
        spark,
        *({"policy_id": key} for key in ("A", "B", "", None)),
        {"policy_id": "B", "age": 130},
    )
    changes_df = feed(
        spark,
        *[change(1, 10, "delete", policy_id="A")] * 2,
        change(2, 10, policy_id="B", policy_status=None),
        change(3, 10, policy_id=None),
        change(4, 5, policy_id="A", received_at=day(70)),
        change(5, 70, policy_id="B"),
        change(6, 70, "delete", policy_id="unknown"),
        change(7, 100, policy_id="A"),
        change(8, 100, policy_id=""),
        change(9, 40, policy_id="B", received_at=day(100)),
    )
    refresh = MonthlyGoldRefresh(spark, str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        refresh.run(
            policies_df,
            changes_df,
            [date(2024, 12, 1), *(date(2025, month, 1) for month in (4, 1, 2, 3, 1))],
        )
    assert refresh.movements.batches() == [1, 2, 3, 4, 5]
    movements = collect_sorted(refresh.movements.read(), "change_id", "action")
    assert movements == [
        (1, "delete"),
        (2, "insert"),
        (5, "update"),
        (7, "insert"),
        (8, "update"),
    ]
    assert collect_sorted(refresh.gold.read(), "policy_id", "last_change_id") == [
        ("", 8),
        ("A", 7),
        ("B", 5),
    ]


def test_merge_with_excerpt_skips_batches_superseded_by_compaction(spark, tmp_path):
    gold = GoldBook(spark, str(tmp_path))
    gold.table.compact_after = 2
    gold.start_from(extract(spark))
    changes = [change(1, 5, "delete"), change(2, 5, policy_id="B"), change(3, 4)]
    excerpt = gold.excerpt_for(feed(spark, *changes))
    for batch_id, event in enumerate(changes, start=1):
        gold.merge(feed(spark, event), batch_id, excerpt)
        # Deliberately corrupt the superseded batches so that reading one would fail.
        for file in (
            file
            for folder in gold.table.superseded_folders()
            for file in Path(folder).glob("*.parquet")
        ):
            file.write_text("not Parquet")
    assert len(gold.table.superseded_folders()) == 2
    assert collect_sorted(gold.read(), "policy_id", "last_change_id") == [("B", 2)]


@pytest.mark.parametrize("compact_after", [1, 16])
def test_gold_stream_ignores_stale_changes_before_and_after_compaction(
    spark, tmp_path, compact_after
):
    job = GoldStream(spark, str(tmp_path))
    job.gold.table.compact_after = compact_after
    job.start_from(
        extract(spark, *({"policy_id": key} for key in ("A", "B", "C", "C", "", None)))
    )
    initial = [
        change(1, 5, "delete", policy_id="A"),
        change(2, 5, policy_id="B", age=130),
        change(3, 5, policy_id=None),
    ]
    older = [
        change(change_id, 4, policy_id=key)
        for change_id, key in enumerate(("A", "B", "", "new"), start=4)
    ]
    for batch_id, changes in enumerate([initial * 2, [], initial + older], start=1):
        job.store(feed(spark, *changes), batch_id)
    assert collect_sorted(job.result(), "policy_id", "last_change_id") == [
        ("", 6),
        ("C", None),
        ("new", 7),
    ]


def test_version_validity_is_start_inclusive_and_end_exclusive(spark, tmp_path):
    changes_df = feed(
        spark,
        change(1, 10, months_in_arrears=1),
        change(2, 20, "delete"),
        change(3, 30, "insert"),
    )
    history_df = PathTable(str(tmp_path / "history")).replace(
        build_version_history(extract(spark, {}), changes_df)
    )
    timestamps = [
        day(offset) - timedelta(microseconds=micros)
        for offset in (10, 20, 30)
        for micros in (1, 0)
    ]
    actual = [
        collect_sorted(get_versions_as_of(history_df, timestamp), "version_no")
        for timestamp in timestamps
    ]
    assert actual == [[(1,)], [(2,)], [(2,)], [], [], [(3,)]]


def test_long_blocked_spell_is_split_and_closed_without_reading_old_batches(
    spark, tmp_path
):
    job = BlockedSpells(spark, str(tmp_path))
    job.store(job.prepare(feed(spark, change(1, 1, age=130), change(2, 2, age=130))), 1)
    job.store(
        job.prepare(feed(spark, change(3, 100, age=130), change(4, 102, age=130))), 2
    )
    # Deliberately corrupt the first batch so that reading it would fail.
    for file in (tmp_path / "changes" / "batch=1").glob("*.parquet"):
        file.write_text("not Parquet")
    job.store(job.prepare(feed(spark, change(5, 101), change(6, 103, "delete"))), 3)
    assert collect_sorted(
        job.result(), "first_change_id", "bad_changes", "outcome"
    ) == [(1, 3, "resolved"), (4, 1, "deleted")]


@pytest.mark.parametrize(
    ("job_class", "expected"),
    [
        (GateRouter, sql.STREAM_GATE_ROUTING),
        (AuditStream, sql.LOGGED_CHANGES),
        (GoldStream, sql.STREAM_GOLD_UPSERT),
        (QualityWindows, sql.STREAM_DQ_WINDOWS),
        (LiveLapseRates, sql.STREAM_LAPSE_RATES),
        (BlockedSpells, sql.STREAM_BLOCKED_RESOLUTION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_handle_out_of_order_overlapping_and_replayed_batches(
    spark, awkward_data, tmp_path, job_class, expected
):
    changes_df = read_table(spark, awkward_data, "policy_changes")
    bucket = pmod(F.hash("change_id"), lit(10))
    for batch_id, (min_bucket, max_bucket) in [
        (1, (0, 4)),
        (2, (3, 7)),
        (2, (3, 7)),
        (3, (4, 9)),
    ]:
        job = job_class(spark, str(tmp_path))
        job.start_from(read_table(spark, awkward_data, "policyholders"))
        job.store(
            job.prepare(changes_df.filter(bucket.between(min_bucket, max_bucket))),
            batch_id,
        )
    assert_matches_sql(
        job.result().drop("transformation_id", "transformed_at"), expected, awkward_data
    )


def test_ledger_deduplicates_old_redeliveries_without_reading_other_months(
    spark, tmp_path
):
    ledger = ChangeLedger(spark, str(tmp_path), "change_id bigint")
    ledger.add(feed(spark, change(1, 3)), 1)
    ledger.add(feed(spark, change(2, 40)), 2)
    # Deliberately corrupt the second batch so that reading it would fail.
    for file in (tmp_path / "batch=2").glob("*.parquet"):
        file.write_text("not Parquet")
    ledger.add(feed(spark, change(1, 3), change(3, 400), change(3, 400)), 3)
    assert collect_sorted(ledger.read_batches([1, 3]), "change_id", "batch") == [
        (1, 1),
        (3, 3),
    ]


def test_stream_failure_between_table_writes_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    changes_df = feed(spark, change(1, 3), change(2, 3, age=130))
    changes_df.write.parquet(str(tmp_path / "inbox"))
    stream_df = spark.readStream.schema(changes_df.schema).parquet(
        str(tmp_path / "inbox")
    )
    failing_job = QualityWindows(spark, str(tmp_path / "job"))
    monkeypatch.setattr(
        failing_job,
        "windows",
        BatchedTable(spark, "unknown://nowhere", failing_job.windows.schema),
    )
    with pytest.raises(StreamingQueryException):
        failing_job.start(stream_df).awaitTermination()
    assert failing_job.counted.batches() == [1]
    restarted_job = QualityWindows(spark, str(tmp_path / "job"))
    restarted_job.start(stream_df).awaitTermination()
    assert (
        collect_sorted(restarted_job.result(), "passed", "blocked", "alert")
        == [(1, 1, True)] * 7
    )


def test_streamed_audit_entries_have_unique_ids(spark, medium_data):
    log_df = stream_audit_append(spark, medium_data)
    metadata_cols = ["transformation_id", "transformed_at"]
    assert (
        log_df.dropna(subset=metadata_cols)
        .select("transformation_id")
        .distinct()
        .count()
        == log_df.count()
    )
    assert_matches_sql(log_df.drop(*metadata_cols), sql.LOGGED_CHANGES, medium_data)


def test_ledger_deduplicates_redeliveries_after_compaction(spark, tmp_path):
    ledger = ChangeLedger(spark, str(tmp_path), "change_id bigint", compact_after=2)
    for batch_id in (1, 2, 3, 4):
        ledger.add(feed(spark, change(1, 1), change(batch_id, batch_id)), batch_id)
    assert len(ledger.superseded_folders()) == 3
    assert collect_sorted(ledger.read(), "change_id") == [(1,), (2,), (3,), (4,)]
