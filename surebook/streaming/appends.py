"""Append-only streaming jobs: Bronze ingestion, data quality routing and audit logging of corrections."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from surebook.audit.log import LOG_COLUMNS, LOG_SCHEMA, add_audit_metadata
from surebook.feed.books import IS_DELETE
from surebook.ingest.parsing import parse_lines
from surebook.operators.changes import build_correction_log
from surebook.operators.gate import BLOCKED, filter_unblocked
from surebook.policy.gold import VALUATION_DATE, enrich
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import GOLD_SCHEMA, POLICY_COLUMNS, POLICY_SCHEMA, schema_of
from surebook.session import run_concurrently
from surebook.streaming.base import ChangeLedger, MicroBatchJob, StreamJob

_DQ_RESULT_COLUMNS = ["gender_standardised", "dq_reason", "dq_status"]


class BronzeStream(StreamJob):
    """Appends each source line to Bronze as a typed record. Spark's file sink guarantees exactly-once writes."""

    source_table = "source_lines"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lineage_columns = ["file_name", "line_no"]
        malformed_expr = "problem IS NOT NULL AS is_malformed"
        df = parse_lines(stream_df, lineage_columns).selectExpr(
            *lineage_columns, *POLICY_COLUMNS, malformed_expr
        )
        return df.writeStream.format("parquet").option("path", f"{self.folder}/bronze")

    def result(self) -> DataFrame:
        schema = (
            f"file_name string, line_no bigint, {POLICY_SCHEMA}, is_malformed boolean"
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/bronze")


class GateRouter(MicroBatchJob):
    """Runs data quality checks on each change record and routes it to ``accepted`` (enriched) or ``quarantine``."""

    def __init__(
        self, spark: SparkSession, folder: str, valuation_date: date = VALUATION_DATE
    ):
        super().__init__(spark, folder)
        self.valuation_date = valuation_date
        change_schema = "change_id bigint, changed_at timestamp"
        validated_schema = schema_of(POLICY_COLUMNS + _DQ_RESULT_COLUMNS)
        self.accepted = ChangeLedger(
            spark, f"{folder}/accepted", f"{change_schema}, {GOLD_SCHEMA}"
        )
        self.quarantine = ChangeLedger(
            spark, f"{folder}/quarantine", f"{change_schema}, {validated_schema}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return POLICY_GATE.grade(stream_df.filter(f"NOT {IS_DELETE}"))

    def store(self, df: DataFrame, batch_id: int) -> None:
        routes = [
            (self.accepted, enrich(filter_unblocked(df), self.valuation_date)),
            (self.quarantine, df.filter(col("dq_status") == BLOCKED)),
        ]
        run_concurrently(
            self.spark,
            [partial(table.add, routed_df, batch_id) for table, routed_df in routes],
        )

    def result(self) -> DataFrame:
        """Return the data quality result and ``destination`` of each change."""
        accepted_df = self.accepted.read().withColumn("destination", lit("accepted"))
        quarantined_df = self.quarantine.read().withColumn(
            "destination", lit("quarantine")
        )
        return accepted_df.unionByName(quarantined_df, allowMissingColumns=True).select(
            "change_id",
            "policy_id",
            *_DQ_RESULT_COLUMNS,
            "destination",
            "policy_duration_years",
            "is_lapsed",
        )


class AuditStream(MicroBatchJob):
    """Logs the data quality corrections applied to each change record, once per change."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = ChangeLedger(
            spark, f"{folder}/audit", f"change_id bigint, {LOG_SCHEMA}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        passthrough_columns = ["change_id", "received_at", "policy_id"]
        return build_correction_log(
            stream_df.filter(f"NOT {IS_DELETE}"),
            passthrough_columns,
            POLICY_GATE.corrections(),
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.log.add(add_audit_metadata(df, ["change_id"], datetime.now(UTC)), batch_id)

    def result(self) -> DataFrame:
        id_column, *detail_columns = LOG_COLUMNS
        return self.log.read().select(id_column, "change_id", *detail_columns)
