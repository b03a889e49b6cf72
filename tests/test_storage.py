import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, lit, spark_partition_id

from surebook.operators.layout import cluster_by_key
from surebook.policy.queries import gold_clustered_write
from surebook.policy.sql import GOLD_SEGMENT_TOTALS
from surebook.sources.batches import BatchedTable, CompactedTable, KeyedTable
from surebook.sources.csv_files import read_csv, read_exported_csv, write_csv
from surebook.sources.stores import CatalogTable, PathTable, Store, create_schema
from surebook.sources.text_lines import read_lines
from surebook.sources.workspace import get_shared_folder
from tests.awkward import EDGE_CASE_STRINGS
from tests.comparing import assert_matches_sql
from tests.support import day, create_df, settings, collect_sorted

ENTRY_SCHEMA = "id bigint, value string, is_deleted boolean"


@pytest.mark.usefixtures("far_from_utc")
def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Deliberately garbled test strings, generated from characters that CSV treats specially.
    rng = random.Random(1)
    fuzzed_strings = [
        "".join(rng.choices(',"\\\n\r\t #a\0\ufeff\uffff', k=rng.randrange(6)))
        for _ in range(3000)
    ]
    texts = [None, *EDGE_CASE_STRINGS, *fuzzed_strings]
    rows = [
        (text, rng.choice(texts), day(rng.random()), rng.choice(texts))
        for text in texts
    ]
    df = create_df(
        spark,
        "first string, second string, at timestamp, last string",
        [*rows, (None,) * 4],
    )
    write_csv(df, str(tmp_path / "export"))
    assert collect_sorted(
        read_exported_csv(spark, str(tmp_path / "export"), df.schema)
    ) == collect_sorted(df)


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'count,price,day,note\n3,1.5,2024-02-29," a ""b"" "\n,,,\n'
    )
    assert collect_sorted(read_csv(spark, str(tmp_path / "in.csv"))) == [
        (None,) * 4,
        (3, 1.5, date(2024, 2, 29), ' a "b" '),
    ]


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    (tmp_path / "short.csv").write_bytes(b"1\r\n\r\n3")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.select("line_id").distinct().count() == 3003
    assert collect_sorted(
        lines_df.filter("line != string(line_no)"), "line_no", "line"
    ) == [(2, "")]


@pytest.fixture(params=["folder", "partitioned orc", "table", "partitioned table"])
def store(spark, tmp_path, request) -> Store:
    create_schema(spark, tmp_path.name, str(tmp_path / "schema"))
    return {
        "folder": PathTable(str(tmp_path / "layer")),
        "partitioned orc": PathTable(
            str(tmp_path / "layer"), format="orc", partition_by=("half",)
        ),
        "table": CatalogTable(f"spark_catalog.{tmp_path.name}.layer"),
        "partitioned table": CatalogTable(
            f"{tmp_path.name}.layer", partition_by=("half",)
        ),
    }[request.param]


@pytest.fixture
def numbers(spark):
    return lambda start, end: spark.range(start, end, numPartitions=1).selectExpr(
        "id", "id div 2 AS half"
    )


def test_failed_replace_preserves_existing_data(spark, store, numbers):
    store.replace(numbers(0, 2))
    with pytest.raises(SparkRuntimeException):
        store.replace(
            numbers(10, 20).withColumn(
                "id", expr("if(id = 19, raise_error('stop'), id)")
            )
        )
    assert collect_sorted(store.read(spark), "id") == [(0,), (1,)]
    assert collect_sorted(store.replace(store.read(spark).filter("id = 1")), "id") == [
        (1,)
    ]
    assert collect_sorted(store.superseded(spark)[-1].read(spark), "id") == [(0,), (1,)]


@pytest.mark.parametrize("renames", [1, 2])
def test_replace_interrupted_between_renames_still_commits(
    spark, store, numbers, monkeypatch, renames
):
    store.replace(numbers(0, 2))
    remaining_renames = [type(store)._rename] * renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            type(store), "_rename", lambda *args: remaining_renames.pop()(*args)
        )
        store.replace(numbers(5, 6))
    assert collect_sorted(store.read(spark), "id") == [(5,)]
    assert collect_sorted(store.append_new(numbers(5, 7), "id"), "id") == [(5,), (6,)]


def test_store_replaces_appends_and_skips_existing_keys(spark, store, numbers):
    assert not store.exists(spark)
    store.replace(numbers(10, 14))
    store.replace(numbers(0, 2))
    store.append(numbers(1, 3))
    assert collect_sorted(store.append_new(numbers(2, 4), "id"), "id") == [
        (0,),
        (1,),
        (1,),
        (2,),
        (3,),
    ]


def test_writes_do_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        PathTable(str(tmp_path)).replace(spark.range(1))
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / "notes.txt"))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_clustered_gold_colocates_segments_and_splits_large_ones(spark, request, data):
    data_dir = request.getfixturevalue(data)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        layout_df = gold_clustered_write(spark, data_dir)
    segments = layout_df.collect()
    assert segments[0].total_files == 8
    assert max(segment.file_count for segment in segments) > 1
    assert sum(segment.file_count for segment in segments) < 8 + len(segments)
    assert_matches_sql(
        layout_df.drop("file_count", "total_files"), GOLD_SEGMENT_TOTALS, data_dir
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_clustering_sorts_skewed_and_null_keys_into_balanced_partitions(
    spark, threshold
):
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 500 WHEN 1 THEN id END AS key"
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": threshold}
    with settings(
        spark,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false", **broadcast_conf},
    ):
        clustered_rows = (
            cluster_by_key(df, ["key"])
            .withColumn("file", spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in clustered_rows) == list(range(6000))
    assert [(row.key,) for row in clustered_rows] == collect_sorted(df, "key")
    assert [
        sum(row.file == partition_id for row in clustered_rows)
        for partition_id in range(8)
    ] == pytest.approx([750] * 8, rel=0.15)


def test_compacted_table_reads_all_batches_without_superseded_folders(spark, tmp_path):
    def open_table() -> CompactedTable:
        return CompactedTable(spark, str(tmp_path), "id bigint", "id", compact_after=3)

    for batch_id in range(1, 8):
        open_table().append(spark.range(10 * batch_id, 10 * batch_id + 2), batch_id)
    assert len(open_table().superseded_folders()) == 5
    # Deliberately corrupt the files superseded by compaction so that reading one fails the test.
    for file in (
        file
        for folder in open_table().superseded_folders()
        for file in Path(folder).glob("*.parquet")
    ):
        file.write_text("not Parquet")
    open_table().append(spark.range(99, 100), 2)
    assert collect_sorted(open_table().read()) == [
        (10 * batch_id + offset,) for batch_id in range(1, 8) for offset in (0, 1)
    ]
    assert collect_sorted(open_table().read_batches([2, 7])) == [
        (20, 2),
        (21, 2),
        (70, 7),
        (71, 7),
    ]


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 1)
    table.append(spark.range(50), 1)
    table.append(spark.range(10, 20), 2)
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    reopened_table = BatchedTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted(reopened_table.read()) == [(0,), (1,)]
    reopened_table.append(spark.range(5, 6), 2)
    assert collect_sorted(reopened_table.read()) == [(0,), (1,), (5,)]


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(spark, tmp_path):
    rng, expected = random.Random(2), {}
    for batch_id in range(7):
        table = KeyedTable(
            spark, str(tmp_path), "id bigint, value string", ["id"], compact_after=3
        )
        entries = [
            (key, f"set in {batch_id}", rng.random() < 0.3)
            for key in rng.sample(range(12), 5)
        ]
        table.upsert(create_df(spark, ENTRY_SCHEMA, entries), batch_id)
        expected.update(
            {key: None if is_deleted else value for key, value, is_deleted in entries}
        )
        assert dict(table.read().collect()) == {
            key: value for key, value in expected.items() if value
        }
    tombstones_df = table.entries_for(spark.range(12), ["value"]).filter("is_deleted")
    assert {row.id for row in tombstones_df.collect()} == {
        key for key, value in expected.items() if value is None
    }
    assert len(table.superseded_folders()) == 6


def test_key_lookup_prunes_unrelated_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    table.replace(spark.range(100).withColumn("value", lit("old")))
    unrelated_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if 42 not in pq.read_table(file)["id"].to_pylist()
    ]
    # Deliberately corrupt the other buckets so that reading one fails the test.
    for file in unrelated_files:
        file.write_text("not Parquet")
    assert len(unrelated_files) == 7
    assert collect_sorted(table.entries_for(spark.range(42, 43), ["value"])) == [
        (42, "old", False)
    ]


def test_filtered_lookup_does_not_return_stale_entries(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    table.replace(
        create_df(
            spark,
            ENTRY_SCHEMA,
            [(1, "old", False), (2, None, False), (3, "old", False)],
        )
    )
    table.upsert(
        create_df(spark, ENTRY_SCHEMA, [(2, "new", False), (4, "new", False)]), 1
    )
    table.upsert(create_df(spark, ENTRY_SCHEMA, [(3, None, False), (4, None, True)]), 2)
    result_df = table.entries_for(spark.range(6), ["value"], among="value IS NOT NULL")
    assert collect_sorted(result_df, "id", "value") == [(1, "old"), (2, "new")]


def test_failed_upsert_preserves_existing_data(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    table.replace(spark.range(2).withColumn("value", lit("old")))
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(2).selectExpr(
                "id", "if(id = 1, raise_error('stop'), 'new') AS value"
            ),
            1,
        )
    assert collect_sorted(table.read()) == [(0, "old"), (1, "old")]
    assert table.next_batch() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf: dict):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))
