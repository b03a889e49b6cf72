"""End-to-end pipelines that read tables from a data directory and write to fresh destinations."""

import uuid
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from surebook.audit.log import Run, build_gate_entries
from surebook.ingest.parsing import extra_fields
from surebook.operators.frames import union_all
from surebook.plans.dashboard import Extracts, search_corrections
from surebook.plans.full_run import Destinations, run_flow
from surebook.plans.layer_reports import (
    layer_breakdown,
    layer_totals,
    trace_record_lineage,
)
from surebook.plans.source_preparation import prepare_source
from surebook.policy.gold import VALUATION_DATE, to_gold
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import GOLD_COLUMNS, GOLD_SCHEMA, POLICY_SCHEMA
from surebook.sources.csv_files import write_csv
from surebook.sources.stores import create_schema
from surebook.sources.tables import read_table, read_tables
from surebook.sources.workspace import checkpoint, new_scratch_path


def full_run_to_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the source CSV files into path-based tables and return the Gold table."""
    destinations = _new_destinations(spark)
    run_flow(
        spark, read_table(spark, data_dir, "source_lines"), destinations, VALUATION_DATE
    )
    return destinations.gold.read(spark, GOLD_SCHEMA)


def full_run_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, matching columns by each file's header, and return the Gold table with its extra fields."""
    destinations = _new_destinations(spark)
    run_flow(
        spark, read_table(spark, data_dir, "source_lines"), destinations, by_header=True
    )
    gold_df = destinations.gold.read(spark)
    return gold_df.select(
        "file_name", *GOLD_COLUMNS, extra_fields(gold_df).alias("extra_fields")
    )


def full_run_from_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the upstream extract as CSV, run the pipeline on those files and return Gold and blocked records."""
    source_dir = new_scratch_path(spark, "source")
    destinations = _new_destinations(spark)
    prepare_source(read_table(spark, data_dir, "upstream_extract"), source_dir)
    run_flow(spark, source_dir, destinations, multi_line=True)
    blocked_df = POLICY_GATE.grade(
        destinations.bronze.read(spark, POLICY_SCHEMA).filter(~POLICY_GATE.admits())
    )
    return destinations.gold.read(spark, GOLD_SCHEMA).unionByName(
        blocked_df, allowMissingColumns=True
    )


def full_run_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline into catalog tables seeded with the audit history and return a breakdown of each layer."""
    root = new_scratch_path(spark, "run")
    schema = f"surebook_{uuid.uuid4().hex}"
    create_schema(spark, schema, f"{root}/tables")
    destinations = Destinations.in_catalog(schema, journal=f"{root}/runs")
    destinations.audit.append(read_table(spark, data_dir, "audit_history"))
    run_flow(spark, read_table(spark, data_dir, "policyholders"), destinations)
    return layer_breakdown(spark, destinations)


def full_run_successive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the prior extract, then twice on the current one, and return layer totals for each run."""
    destinations = _new_destinations(spark)
    extracts = read_tables(
        spark, data_dir, "prior_policyholders", "policyholders", "policyholders"
    )
    run_totals = []
    for run_no, extract_df in enumerate(extracts, start=1):
        run_flow(spark, extract_df, destinations)
        run_totals.append(
            checkpoint(
                layer_totals(spark, destinations).select(
                    lit(run_no).alias("run_no"), "*"
                )
            )
        )
    return union_all(run_totals)


def full_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: fail a run twice, complete it, rerun it, then return each record's lineage."""
    destinations = _new_destinations(spark)
    run = Run()
    extract_df = read_table(spark, data_dir, "policyholders")
    for last_event in ("bronze done", "audit stored", None, None):
        with suppress(_SimulatedFailure):
            run_flow(
                spark,
                extract_df,
                destinations,
                run_id=run.id,
                on_progress=partial(_fail_at_event, last_event),
            )
    return trace_record_lineage(spark, destinations, run)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the current extract and return the totals for each stored layer."""
    destinations = _new_destinations(spark)
    run_flow(spark, read_table(spark, data_dir, "policyholders"), destinations)
    return layer_totals(spark, destinations)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four serving extracts, read them back and compute the dashboard metrics."""
    return _export_extracts(spark, data_dir).figures()


def csv_extract_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving extracts and return Gold as read back from CSV."""
    return _export_extracts(spark, data_dir).gold


def audit_extract_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("pol-[0-9]", "")
) -> DataFrame:
    """Export a run's corrections, search the files for each term and return the stored results."""
    root = new_scratch_path(spark, "search")
    write_csv(
        build_gate_entries(read_table(spark, data_dir, "policyholders"), Run()),
        f"{root}/corrections",
    )
    return union_all(
        search_corrections(spark, root, term, f"{root}/answer-{index}").select(
            lit(term).alias("search_text"), "*"
        )
        for index, term in enumerate(terms)
    )


def prepare_source_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the upstream extract as a policy source with injected faults, and return its records."""
    return prepare_source(
        read_table(spark, data_dir, "upstream_extract"),
        new_scratch_path(spark, "source"),
    )


def _export_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    df = read_table(spark, data_dir, "policyholders")
    extracts_dir = new_scratch_path(spark, "extracts")
    Extracts.of(
        POLICY_GATE.grade(df), to_gold(df), build_gate_entries(df, Run())
    ).export(extracts_dir)
    return Extracts.read(spark, extracts_dir)


def _new_destinations(spark: SparkSession) -> Destinations:
    return Destinations.in_folder(new_scratch_path(spark, "run"))


class _SimulatedFailure(Exception):
    """Raised to abort a run attempt when simulating failure recovery."""


def _fail_at_event(last_event: str | None, event: str) -> None:
    if event == last_event:
        raise _SimulatedFailure(event)
