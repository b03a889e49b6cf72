"""End-to-end pipeline tests through the library API and the CLI."""

import csv
import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from surebook.catalogue import all_queries
from surebook.cli import main
from surebook.feed.books import GoldBook
from surebook.ingest.loading import load_bronze, load_with_rejects
from surebook.ingest.parsing import extra_fields, parse_lines, read_policy_records
from surebook.ingest.sql import BRONZE_INGEST, DELIVERY_VALIDATION
from surebook.plans import queries
from surebook.plans.dashboard import Extracts
from surebook.plans.full_run import Destinations, run_flow
from surebook.plans.journal import Journal
from surebook.plans.source_preparation import prepare_source, read_upstream_csv
from surebook.plans.sql import SEARCHED_CORRECTIONS
from surebook.policy.schema import POLICY_COLUMNS
from surebook.sources.stores import PathTable, create_schema
from surebook.sources.tables import SCHEMAS, read_table
from tests.awkward import to_csv_line
from tests.comparing import assert_matches_sql
from tests.support import (
    VALID_RECORD,
    change,
    create_source_lines_df,
    extract,
    feed,
    create_df,
    settings,
    collect_sorted,
)


def write_source_files(lines_df, output_dir, line_break: str = "\n") -> str:
    files = defaultdict(list)
    for row in lines_df.orderBy("line_no").collect():
        files[row.file_name] += [""] * (row.line_no - 1 - len(files[row.file_name])) + [
            row.line
        ]
    output_dir.mkdir()
    for name, lines in files.items():
        (output_dir / name).write_bytes(line_break.join(lines).encode())
    return str(output_dir)


@pytest.fixture
def delivered_files(spark, small_data, tmp_path) -> str:
    return write_source_files(
        read_table(spark, small_data, "source_lines"), tmp_path / "delivered"
    )


@pytest.fixture
def file_with_copies(tmp_path) -> str:
    records = [{**VALID_RECORD, "policy_id": None, "gender": "m"}] * 3 + [
        VALID_RECORD
    ] * 2
    with open(tmp_path / "copies.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, VALID_RECORD)
        writer.writeheader()
        writer.writerows(records)
    return str(tmp_path / "copies.csv")


def test_records_read_from_files_match_reference_sql(
    spark, small_data, delivered_files
):
    assert_matches_sql(
        read_policy_records(spark, delivered_files), BRONZE_INGEST, small_data
    )


@pytest.mark.parametrize(
    ("line_break", "by_header"), [("\n", False), ("\r\n", False), ("\n", True)]
)
def test_edge_case_files_and_source_lines_produce_same_bronze(
    spark, awkward_data, tmp_path, line_break, by_header
):
    extra_df = create_source_lines_df(
        spark,
        **{
            "blank+first é%.csv": ["", "POL-1,a,40", "\t"],
            "wide": ["age", "POL-2" + ",x" * 30_000],
        },
    )
    lines_df = read_table(spark, awkward_data, "source_lines").union(extra_df)
    bronze = PathTable(str(tmp_path / "bronze"))
    bronze_df = load_bronze(
        spark,
        write_source_files(lines_df, tmp_path / "files", line_break),
        bronze,
        by_header=by_header,
    )
    assert collect_sorted(bronze_df) == collect_sorted(
        read_policy_records(spark, lines_df, by_header=by_header)
    )


def test_quoted_line_breaks_are_preserved_with_small_input_splits(spark, tmp_path):
    notes = ["plain", 'a\n\n"b",\r\n', "\n", '""\n'] * 50
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *enumerate(notes)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        records_df = read_policy_records(spark, str(tmp_path), multi_line=True)
    assert collect_sorted(
        records_df.selectExpr("int(policy_id)", "customer_id")
    ) == list(enumerate(notes))


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_published_source_loads_without_losing_or_altering_records(
    spark, request, data
):
    def normalise_value(value):
        return (
            None
            if value == "" or (isinstance(value, float) and not math.isfinite(value))
            else value
        )

    data_dir = request.getfixturevalue(data)
    published = (
        queries.prepare_source_extract(spark, data_dir)
        .select(*POLICY_COLUMNS)
        .collect()
    )
    loaded = (
        queries.full_run_from_upstream(spark, data_dir)
        .select(*POLICY_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, loaded)) == Counter(
        tuple(map(normalise_value, row)) for row in published
    )


def test_columns_are_mapped_by_header_and_extra_columns_propagate_to_gold(
    spark, tmp_path
):
    reordered_lines = ["AGE,Policy_Id,a.b `c`,dq_status", "40,A,x,own,surplus"]
    lines_df = create_source_lines_df(
        spark, a=reordered_lines, b=["policy_id,zone", "B,", "C,z"]
    )
    destinations = Destinations.in_folder(str(tmp_path))
    run_flow(spark, lines_df, destinations, by_header=True)
    gold_df = destinations.gold.read(spark)
    assert collect_sorted(
        gold_df,
        "file_name",
        "policy_id",
        "age",
        "zone",
        "dq_status",
        extra_fields(gold_df),
    ) == [
        ("a", "A", 40, None, "PASS", "a.b `c`=x;dq_status=own"),
        ("b", "B", None, None, "PASS", ""),
        ("b", "C", None, "z", "PASS", "zone=z"),
    ]


def test_valid_records_and_rejects_are_both_written(spark, tmp_path):
    valid_line, invalid_line = (
        to_csv_line({**VALID_RECORD, "age": age}.values()) for age in (47, "old")
    )
    records = PathTable(str(tmp_path / "records"))
    rejects = PathTable(str(tmp_path / "rejects"))
    load_with_rejects(
        create_source_lines_df(spark, a=["header", valid_line, invalid_line, "short"]),
        records,
        rejects,
    )
    assert collect_sorted(records.read(spark), "line_no", *POLICY_COLUMNS) == [
        (2, *VALID_RECORD.values())
    ]
    assert collect_sorted(rejects.read(spark), "line_no", "problem") == [
        (3, "bad_value"),
        (4, "too_few_fields"),
    ]


def test_keyless_source_preparation_is_independent_of_row_order_and_partitioning(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr("surebook.operators.keys._COPIES_PER_BLOCK", 16)
    header = ",".join(
        column.split()[0] for column in SCHEMAS["upstream_extract"].split(",")[1:]
    )
    lines = [
        f"customer-{max(i, 99)},{i or 'old' if i < 2 else 40},Male" for i in range(300)
    ]
    results = []
    for max_bytes in ("500", "100000"):
        (tmp_path / f"{max_bytes}.csv").write_text("\n".join([header, *lines]))
        with settings(spark, {"spark.sql.files.maxPartitionBytes": max_bytes}):
            upstream_df = read_upstream_csv(spark, str(tmp_path / f"{max_bytes}.csv"))
        results.append(
            collect_sorted(
                prepare_source(upstream_df, str(tmp_path / max_bytes), fault_share=0)
            )
        )
        random.Random(0).shuffle(lines)
    assert results[0] == results[1]
    assert len({row[1] for row in results[0]}) == len(lines)
    assert "{'age': 1}" in caplog.text


def test_parse_lines_round_trips_python_csv_output(spark):
    # Synthetic fuzz input, deliberately built from characters that CSV parsers treat specially.
    rng = random.Random(1)
    pairs = [
        [
            "".join(rng.choices(',"\\\r\t #a\0\ufeff\uffff', k=rng.randrange(5)))
            for _ in "ab"
        ]
        for _ in range(3000)
    ]
    pairs.append(['long "quoted", text' * 2000, "b"])
    rows = [(n, "a.csv", n, to_csv_line(pair)) for n, pair in enumerate(pairs, start=2)]
    parsed_df = parse_lines(
        create_df(spark, SCHEMAS["source_lines"], rows), keep=["line_no"]
    )
    expected = [
        (n, first or None, second or None)
        for n, (first, second) in enumerate(pairs, start=2)
    ]
    assert collect_sorted(parsed_df, "line_no", "policy_id", "customer_id") == expected


def test_line_with_malformed_quoting_still_produces_a_row(spark):
    # Synthetic lines, deliberately malformed.
    malformed = ['"POL-1,a,40', 'POL-"2",a,40', '"POL-3"x,a,40', '"', "," * 30_000]
    lines_df = create_df(
        spark,
        SCHEMAS["source_lines"],
        [(n, "a.csv", n, line) for n, line in enumerate(malformed, start=2)],
    )
    assert [row.problem for row in parse_lines(lines_df).collect()] == [
        "too_few_fields"
    ] * 4 + ["too_many_fields"]


def test_layers_reconcile_with_extracts(spark, delivered_files, tmp_path):
    destinations = Destinations.in_folder(str(tmp_path / "out"))
    first_run = run_flow(spark, delivered_files, destinations)
    second_run = run_flow(spark, delivered_files, destinations)
    extracts = Extracts.read(spark, destinations.extracts)
    status_counts = dict(extracts.statuses.collect())
    reason_counts = dict(extracts.reasons.collect())
    assert (second_run.bronze_rows, second_run.audit_rows) == (
        first_run.bronze_rows,
        2 * first_run.audit_rows,
    )
    assert (
        second_run.gold_rows + status_counts["BLOCKED"]
        == sum(status_counts.values())
        == second_run.bronze_rows
    )
    assert (
        extracts.corrections.count()
        == reason_counts["gender value standardised"]
        == first_run.audit_rows
        > 0
    )
    assert extracts.corrections.exceptAll(destinations.audit.read(spark)).isEmpty()
    assert collect_sorted(extracts.gold) == collect_sorted(
        destinations.gold.read(spark)
    )


@pytest.mark.parametrize("layer_format", ["parquet", "orc"])
def test_run_recovers_from_interruption_after_each_step(
    spark, file_with_copies, tmp_path, layer_format
):
    destinations = Destinations.in_folder(str(tmp_path / "out"), layer_format)
    written_steps = []

    def fail_after_first_write(event: str) -> None:
        step, state = event.split()
        if state == "stored":
            written_steps.append(step)
            if written_steps.count(step) == 1:
                raise InterruptedError

    for _ in range(4):
        with pytest.raises(InterruptedError):
            run_flow(
                spark,
                file_with_copies,
                destinations,
                run_id="night",
                on_progress=fail_after_first_write,
            )
    for _ in range(2):
        report = run_flow(
            spark,
            file_with_copies,
            destinations,
            run_id="night",
            on_progress=fail_after_first_write,
        )
        assert (report.bronze_rows, report.gold_rows, report.audit_rows) == (5, 2, 3)
    assert written_steps == [
        step for step in ("bronze", "gold", "audit", "extracts") for _ in range(2)
    ]
    assert Extracts.read(spark, destinations.extracts).corrections.count() == 3


def test_retry_completes_partial_append(spark, tmp_path):
    policies_df = extract(spark, *[{"gender": "f"}] * 8).repartition(4)
    destinations = replace(Destinations.in_folder(str(tmp_path)), extracts=None)

    def simulate_partial_write(event: str) -> None:
        if event == "audit stored":
            next((tmp_path / "audit").glob("*.parquet")).unlink()
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_flow(
            spark,
            policies_df,
            destinations,
            run_id="night",
            on_progress=simulate_partial_write,
        )
    assert run_flow(spark, policies_df, destinations, run_id="night").audit_rows == 8
    assert (
        destinations.audit.read(spark).select("transformed_at").distinct().count() == 1
    )


@pytest.mark.parametrize("last_event", ["bronze done", "audit stored"])
def test_retry_after_another_run_logs_corrections_exactly_once(
    spark, tmp_path, last_event
):
    first_df, second_df = (
        extract(spark, *[{"policy_id": key, "gender": "f"}] * 2).drop("row_key")
        for key in "AB"
    )
    destinations = replace(Destinations.in_folder(str(tmp_path)), extracts=None)

    def interrupt_run(event: str) -> None:
        if event == last_event:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_flow(
            spark, first_df, destinations, run_id="first", on_progress=interrupt_run
        )
    for source_df, run_id in (
        (second_df, "second"),
        (first_df, "first"),
        (second_df, "second"),
    ):
        run_flow(spark, source_df, destinations, run_id=run_id)
    assert collect_sorted(destinations.audit.read(spark), "policy_id") == [
        ("A",),
        ("A",),
        ("B",),
        ("B",),
    ]
    for layer in (destinations.bronze, destinations.gold):
        assert collect_sorted(layer.read(spark), "policy_id") == [("A",), ("A",)]


def test_gold_catalog_table_is_clustered(spark, tmp_path):
    create_schema(spark, tmp_path.name, str(tmp_path / "tables"))
    tables = Destinations.in_catalog(tmp_path.name, str(tmp_path / "runs"))
    run_flow(
        spark,
        extract(spark, *({"policy_type": name} for name in "CABCABCAB")).repartition(3),
        tables,
    )
    assert (
        "".join(row.policy_type for row in tables.gold.read(spark).collect())
        == "AAABBBCCC"
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_extract_search_returns_all_matches_with_all_columns(spark, request, data):
    data_dir = request.getfixturevalue(data)
    metadata_cols = ["transformation_id", "transformed_at"]
    matches_df = queries.audit_extract_search(spark, data_dir)
    assert_matches_sql(matches_df.drop(*metadata_cols), SEARCHED_CORRECTIONS, data_dir)
    assert (
        matches_df.select(*metadata_cols).dropna().distinct().count()
        == matches_df.filter("search_text = ''").count()
    )


def test_cli_search_and_dashboard_write_untruncated_results(spark, tmp_path):
    long_id = "POL-" + "7" * 100
    policies_df = extract(
        spark, *[{"policy_id": long_id, "gender": "m"}] * 70, {"gender": "m"}
    )
    run_flow(spark, policies_df, Destinations.in_folder(str(tmp_path / "out")))
    main(
        [
            "search",
            str(tmp_path / "out" / "extracts"),
            str(tmp_path / "answer"),
            "--text",
            "pol-7",
        ]
    )
    main(
        [
            "dashboard",
            str(tmp_path / "out"),
            "--search",
            "pol-7",
            "--output",
            str(tmp_path / "panels"),
        ]
    )
    for subdir in ("answer", "panels/corrections"):
        assert (
            collect_sorted(
                spark.read.csv(str(tmp_path / subdir), header=True), "policy_id"
            )
            == [(long_id,)] * 70
        )


def test_cli_as_of_writes_point_in_time_snapshot(spark, tmp_path):
    extract_dir, changes_dir, history_dir, snapshot_dir = (
        str(tmp_path / name) for name in ("start", "changes", "history", "book")
    )
    extract(spark, {}).write.parquet(extract_dir)
    feed(spark, change(1, 10, policy_status="Lapsed"), change(2, 20)).write.parquet(
        changes_dir
    )
    main(["history", changes_dir, history_dir, "--extract", extract_dir])
    main(["as-of", history_dir, snapshot_dir, "--moment", "2025-01-11"])
    assert collect_sorted(
        spark.read.parquet(snapshot_dir), "version_no", "policy_status"
    ) == [(2, "Lapsed")]


def test_journal_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        Journal(spark, str(tmp_path), "../elsewhere")


def test_cli_end_to_end_from_upstream_file_to_dashboard(
    spark, small_data, tmp_path, capsys
):
    upstream_df = read_table(spark, small_data, "upstream_extract").drop("row_key")
    reordered_df = upstream_df.selectExpr(
        "'unused' AS occupation", *reversed(upstream_df.columns)
    )
    reordered_df.write.csv(str(tmp_path / "upstream"), header=True, escape='"')
    main(
        [
            "prepare",
            str(tmp_path / "upstream"),
            str(tmp_path / "source"),
            "--multi-line",
        ]
    )
    main(
        [
            "run",
            str(tmp_path / "source"),
            str(tmp_path / "out"),
            "--multi-line",
            "--valuation-date",
            "2030-01-01",
        ]
    )
    main(["dashboard", str(tmp_path / "out"), "--search", "^pol-"])
    output = capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path / "out" / "bronze")).count()
        == upstream_df.count()
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "gold"))
        .filter("policy_duration_years < 5")
        .isEmpty()
    )
    assert all(
        text in output
        for text in ("lapse_by_policy_type", "bin_start", "Standardised gender")
    )


def test_cli_validates_files(spark, small_data, delivered_files, tmp_path):
    main(["validate", delivered_files, str(tmp_path / "out")])
    results_df = spark.read.parquet(str(tmp_path / "out" / "verdicts"))
    actual_df = results_df.selectExpr(
        "substring_index(file_name, '/', -1) AS file_name", *results_df.columns[1:]
    )
    assert_matches_sql(actual_df, DELIVERY_VALIDATION, small_data)


def test_cli_ingest_and_catalog_run(spark, file_with_copies, tmp_path):
    main(["ingest", file_with_copies, str(tmp_path / "out")])
    main(
        [
            "run",
            str(tmp_path / "out" / "bronze"),
            str(tmp_path / "out"),
            "--parquet",
            "--schema",
            "nightly",
        ]
    )
    assert [
        spark.table(f"nightly.{layer}").count() for layer in ("bronze", "gold", "audit")
    ] == [5, 2, 3]


def test_cli_stream_and_refresh_resume_and_produce_same_gold(spark, tmp_path):
    extract_dir, input_dir, stream_dir, refresh_dir = (
        str(tmp_path / name) for name in ("start", "inbox", "live", "monthly")
    )
    extract(spark, {}, {"policy_id": "POL-2"}).write.parquet(extract_dir)
    for event in (change(1, 3, age=48), change(2, 40, "delete", policy_id="POL-2")):
        feed(spark, event).write.mode("append").parquet(input_dir)
        main(
            ["stream", input_dir, stream_dir, "--job", "gold", "--extract", extract_dir]
        )
        main(["refresh", input_dir, refresh_dir, "--extract", extract_dir])
    for output_dir in (stream_dir, refresh_dir):
        assert collect_sorted(
            GoldBook(spark, f"{output_dir}/gold").read(), "age", "last_change_id"
        ) == [(48, 1)]


def test_cli_exports_evidence(spark, awkward_data, tmp_path, capsys):
    main(
        [
            "evidence",
            f"{awkward_data}/audit_history.parquet",
            str(tmp_path / "evidence"),
        ]
    )
    assert "2025-02-01" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_queries()
    )
    main(["query", "dq_scorecard", small_data, "--output", str(tmp_path / "scorecard")])
    assert spark.read.parquet(str(tmp_path / "scorecard")).count() == 3
