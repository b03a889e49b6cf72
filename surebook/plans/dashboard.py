"""The four CSV extracts that serve the dashboard, and the dashboard metrics computed from them."""

import logging
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from surebook.audit.log import LOG_COLUMNS, LOG_SCHEMA, search
from surebook.lapse.rates import compute_dashboard_rates
from surebook.operators.frames import union_all
from surebook.operators.gate import STATUSES
from surebook.operators.grouping import histogram
from surebook.policy.schema import GOLD_COLUMNS, GOLD_SCHEMA
from surebook.quality.summaries import reason_summary, status_summary
from surebook.session import run_concurrently
from surebook.sources.csv_files import read_exported_csv, write_csv

logger = logging.getLogger(__name__)

_SCHEMAS = {
    "gold": GOLD_SCHEMA,
    "statuses": "dq_status string, count bigint",
    "reasons": "reason string, count bigint",
    "corrections": LOG_SCHEMA,
}


@dataclass(frozen=True)
class Extracts:
    """Gold records, counts by DQ status and reason (including blocked records), and one run's audit entries."""

    gold: DataFrame
    statuses: DataFrame
    reasons: DataFrame
    corrections: DataFrame

    @classmethod
    def of(
        cls, graded_df: DataFrame, gold_df: DataFrame, corrections_df: DataFrame
    ) -> "Extracts":
        """Build the extracts from a run's full set of graded records, Gold records and audit entries."""
        summaries = status_summary(graded_df), reason_summary(graded_df)
        return cls(
            gold_df.select(*GOLD_COLUMNS),
            *summaries,
            corrections_df.select(*LOG_COLUMNS),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Extracts":
        """Read the extracts exported to ``folder``, parsing dates and timestamps."""
        return cls(
            **{
                name: read_exported_csv(spark, f"{folder}/{name}", schema)
                for name, schema in _SCHEMAS.items()
            }
        )

    def export(self, folder: str) -> None:
        """Write each extract to its own subdirectory, overwriting the previous export."""
        writes = [
            partial(write_csv, getattr(self, field.name), f"{folder}/{field.name}")
            for field in fields(self)
        ]
        run_concurrently(self.gold.sparkSession, writes)

    def duration_profile(self, bins: int = 30) -> DataFrame:
        """Return a histogram of policy duration in years."""
        return histogram(self.gold, "policy_duration_years", bins, decimals=2)

    def figures(self) -> DataFrame:
        """Compute one ``amount`` per ``panel`` and ``label``, plus ``base`` and ``ratio`` for proportions."""
        counts_df = self.statuses.selectExpr(
            "ifnull(sum(count), 0) AS records",
            *(
                f"ifnull(sum(count) FILTER (WHERE dq_status = '{status}'), 0) AS {status}"
                for status in STATUSES
            ),
        )
        tiles = [
            "'total', 'records', records, NULL",
            *(f"'status', '{name}', {name}, records" for name in STATUSES),
        ]
        rates_df = compute_dashboard_rates(self.gold)
        panels = [
            counts_df.selectExpr(f"stack({len(tiles)}, {', '.join(tiles)})"),
            self.reasons.selectExpr("'reason'", "reason", "count", "NULL"),
            rates_df.selectExpr(
                "concat('lapse_by_', factor)",
                "segment",
                "lapsed_count",
                "eligible_count",
            ),
            self.corrections.selectExpr("'audit'", "'corrections'", "count(*)", "NULL"),
        ]
        metrics_df = union_all(
            panel.toDF("panel", "label", "amount", "base") for panel in panels
        )
        return metrics_df.withColumn("ratio", try_divide("amount", "base"))


def search_corrections(
    spark: SparkSession, extracts_dir: str, pattern: str, output_dir: str
) -> DataFrame:
    """Write corrections whose policy id matches ``pattern`` to ``output_dir`` as CSV and return the stored rows.

    Reads only the corrections exported to ``extracts_dir``, so no stored layer is required.
    """
    corrections_df = read_exported_csv(spark, f"{extracts_dir}/corrections", LOG_SCHEMA)
    write_csv(search(corrections_df, pattern), output_dir)
    matches_df = read_exported_csv(spark, output_dir, LOG_SCHEMA)
    match_count, total_count = run_concurrently(
        spark, [matches_df.count, corrections_df.count]
    )
    logger.info(
        "%d of the extract's %d entries match %r", match_count, total_count, pattern
    )
    return matches_df
