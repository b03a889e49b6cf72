"""Quality gate and Gold queries over the current extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from surebook.policy.gold import summarise_segment_layout, to_gold
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import SEGMENT_COLUMNS
from surebook.sources.stores import PathTable
from surebook.sources.tables import read_table
from surebook.sources.workspace import new_scratch_path


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its standardised gender, DQ reasons and DQ status."""
    return POLICY_GATE.grade(read_table(spark, data_dir, "policyholders"))


def enrich_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trusted records to Gold with their duration and lapse flag, and return the stored table."""
    return PathTable(new_scratch_path(spark, "gold")).replace(
        to_gold(read_table(spark, data_dir, "policyholders"))
    )


def gold_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold clustered by product and channel, and report the file count for each segment."""
    gold_table = PathTable(
        new_scratch_path(spark, "gold"), cluster_by=tuple(SEGMENT_COLUMNS)
    )
    return summarise_segment_layout(
        gold_table.replace(to_gold(read_table(spark, data_dir, "policyholders")))
    )
