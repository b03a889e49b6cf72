"""End-to-end pipeline: load Bronze, apply the quality gate, write Gold and the audit log, and export extracts.

The source is parsed once. Each later step reads only the columns it needs from a stored layer, so nothing
is cached and a run can resume from any step.
"""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from surebook.audit.log import LOG_SCHEMA, build_gate_entries
from surebook.ingest.loading import load_bronze
from surebook.plans.dashboard import Extracts
from surebook.plans.journal import Journal
from surebook.policy.gold import VALUATION_DATE, to_gold
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import GOLD_SCHEMA, POLICY_SCHEMA, SEGMENT_COLUMNS
from surebook.session import run_concurrently
from surebook.sources.stores import CatalogTable, PathTable, Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Destinations:
    """Output locations for a run: three layers, the journal directory and an optional extracts directory."""

    bronze: Store
    gold: Store
    audit: Store
    journal: str
    extracts: str | None = None

    @classmethod
    def in_folder(cls, root: str, format: str = "parquet") -> "Destinations":
        """Return path-based destinations under ``root``."""
        layers = (
            PathTable(f"{root}/{layer}", format=format)
            for layer in ("bronze", "gold", "audit")
        )
        return cls(*layers, journal=f"{root}/runs", extracts=f"{root}/extracts")

    @classmethod
    def in_catalog(
        cls, schema: str, journal: str, format: str = "parquet"
    ) -> "Destinations":
        """Return catalog destinations in an existing ``schema`` for direct querying. Gold is clustered by segment."""
        return cls(
            CatalogTable(f"{schema}.bronze", format=format),
            CatalogTable(
                f"{schema}.gold", format=format, cluster_by=tuple(SEGMENT_COLUMNS)
            ),
            CatalogTable(f"{schema}.audit", format=format),
            journal,
        )


@dataclass(frozen=True)
class RunReport:
    """Row counts of the stored layers after a run. ``audit_rows`` includes entries from earlier runs."""

    run_id: str
    bronze_rows: int
    gold_rows: int
    audit_rows: int


def run_flow(
    spark: SparkSession,
    source: str | DataFrame,
    destinations: Destinations,
    valuation_date: date | None = VALUATION_DATE,
    run_id: str | None = None,
    on_progress: Callable[[str], None] = logger.info,
    *,
    multi_line: bool = False,
    by_header: bool = False,
) -> RunReport:
    """Overwrite Bronze and Gold, append the quality gate's corrections to the audit log and export the extracts.

    ``source`` is a path to CSV files, a DataFrame of raw CSV lines or a typed extract. ``multi_line`` allows line
    breaks in quoted fields, and ``by_header`` matches columns by name and keeps extra columns.

    Calling again with the same ``run_id`` and source resumes the run: completed steps are skipped and audit entries
    are not duplicated. If another writer overwrote Bronze before the run finished, it starts over. ``on_progress``
    is called with "<step> stored" once a step (bronze, gold, audit, extracts) has written its data, and with
    "<step> done" once the journal has recorded it.
    """
    journal = Journal(spark, destinations.journal, run_id)
    pipeline = _PipelineRun(spark, destinations, valuation_date, journal, on_progress)
    if not journal.is_done("run"):
        pipeline.finish(
            partial(
                load_bronze, spark, source, destinations.bronze, multi_line, by_header
            )
        )
        journal.mark_done("run")
    layers = (
        destinations.bronze.read(spark, POLICY_SCHEMA),
        pipeline.gold,
        pipeline.log,
    )
    report = RunReport(
        journal.run.id, *run_concurrently(spark, [layer.count for layer in layers])
    )
    logger.info("Finished %s", report)
    return report


@dataclass(frozen=True)
class _PipelineRun:
    """Executes the steps of a single run, passing data between them through the stored layers."""

    spark: SparkSession
    to: Destinations
    valuation_date: date | None
    journal: Journal
    on_progress: Callable[[str], None]

    @property
    def gold(self) -> DataFrame:
        return self.to.gold.read(self.spark, GOLD_SCHEMA)

    @property
    def log(self) -> DataFrame:
        return self.to.audit.read(self.spark, LOG_SCHEMA)

    def finish(self, write_bronze: Callable[[], DataFrame]) -> None:
        """Run the remaining steps. A step is skipped only if it completed against the current Bronze version."""
        bronze_df = self._own_bronze(write_bronze)
        version = _get_layer_version(bronze_df)
        steps = {"gold": self._write_gold, "audit": self._append_corrections}
        if self.to.extracts:
            steps["extracts"] = self._export_extracts
        for step, run_step in steps.items():
            if not self.journal.is_done(f"{step}-{version}"):
                run_step(bronze_df)
                self._record(step, version)

    def _own_bronze(self, write_bronze: Callable[[], DataFrame]) -> DataFrame:
        if self.journal.is_retry and self.to.bronze.exists(self.spark):
            existing_df = self.to.bronze.read(self.spark)
            if self.journal.is_done(f"bronze-{_get_layer_version(existing_df)}"):
                return existing_df
        bronze_df = write_bronze()
        self._record("bronze", _get_layer_version(bronze_df))
        return bronze_df

    def _record(self, step: str, version: str) -> None:
        self.on_progress(f"{step} stored")
        self.journal.mark_done(f"{step}-{version}")
        self.on_progress(f"{step} done")

    def _write_gold(self, bronze_df: DataFrame) -> None:
        self.to.gold.replace(to_gold(bronze_df, self.valuation_date))

    def _append_corrections(self, bronze_df: DataFrame) -> None:
        entries_df = build_gate_entries(bronze_df, self.journal.run)
        if self.journal.is_retry:
            is_current_run = col("transformed_at") == self.journal.run.started_at
            self.to.audit.append_new(
                entries_df, "transformation_id", among=is_current_run
            )
        else:
            self.to.audit.append(entries_df)

    def _export_extracts(self, bronze_df: DataFrame) -> None:
        # Entries and their ids are deterministic given the run and Bronze; rebuilding avoids scanning the growing log.
        corrections_df = build_gate_entries(bronze_df, self.journal.run)
        Extracts.of(POLICY_GATE.grade(bronze_df), self.gold, corrections_df).export(
            self.to.extracts
        )


def _get_layer_version(layer_df: DataFrame) -> str:
    """Hash a layer's file names into a version id. Spark generates new names on every write, so the id changes too."""
    file_names = sorted(path.rpartition("/")[2] for path in layer_df.inputFiles())
    return hashlib.sha256(" ".join(file_names).encode()).hexdigest()[:16]
