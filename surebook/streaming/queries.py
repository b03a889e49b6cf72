"""Streaming queries. Each replays an input table in several deliveries, restarting the stream between them."""

from pyspark.sql import DataFrame, SparkSession

from surebook.sources.tables import read_table
from surebook.sources.workspace import new_scratch_path
from surebook.streaming.appends import AuditStream, BronzeStream, GateRouter
from surebook.streaming.base import StreamJob
from surebook.streaming.gold import GoldStream
from surebook.streaming.monitors import LiveLapseRates, QualityWindows
from surebook.streaming.replay import replay
from surebook.streaming.spells import BlockedSpells


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream source lines into the bronze table, recording each record's file and line number for lineage."""
    job = BronzeStream(spark, new_scratch_path(spark, "bronze-stream"))
    return replay(
        job, read_table(spark, data_dir, "source_lines"), arrival_order="line_id"
    )


def stream_gate_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route changed records through the quality gate, enriching accepted records and quarantining the rest."""
    return _replay_feed(GateRouter(spark, new_scratch_path(spark, "routing")), data_dir)


def stream_audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of the quality gate's corrections to changed records."""
    return _replay_feed(
        AuditStream(spark, new_scratch_path(spark, "audit-stream")), data_dir
    )


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the gold table from the extract, then merge in the change feed."""
    job = GoldStream(spark, new_scratch_path(spark, "gold-stream"))
    job.start_from(read_table(spark, data_dir, "policyholders"))
    return _replay_feed(job, data_dir)


def stream_dq_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics and alerts for incoming changes per channel over seven-day sliding windows."""
    return _replay_feed(
        QualityWindows(spark, new_scratch_path(spark, "quality-windows")), data_dir
    )


def stream_lapse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap lapse rates by product and channel from the extract, then update them from the change feed."""
    job = LiveLapseRates(spark, new_scratch_path(spark, "live-rates"))
    job.start_from(read_table(spark, data_dir, "policyholders"))
    return _replay_feed(job, data_dir)


def stream_blocked_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period during which a policy was blocked, with its outcome."""
    return _replay_feed(
        BlockedSpells(spark, new_scratch_path(spark, "spells")), data_dir
    )


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay the change feed in stored order, where a duplicate may arrive several batches after the original."""
    return replay(
        job,
        read_table(job.spark, data_dir, "policy_changes"),
        arrival_order="_metadata.row_index",
    )
