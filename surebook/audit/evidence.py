"""Export the full audit log for auditors and verify the export's completeness and integrity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from surebook.audit.log import LOG_COLUMNS
from surebook.functions.dates import utc_month
from surebook.sources.csv_files import read_exported_csv, write_csv
from surebook.sources.workspace import checkpoint


class ExportMismatchError(Exception):
    """Raised when the exported files do not match the audit log."""


def export_evidence(log: DataFrame, export_dir: str) -> DataFrame:
    """Export the log as CSV partitioned by UTC month, overwriting any previous export, and return the manifest.

    The log is appended chronologically, so each task writes to few partitions and no shuffle is needed.
    """
    write_csv(_with_log_month(log), export_dir, partition_by=["log_month"])
    return verify_export(log, export_dir)


def verify_export(log: DataFrame, export_dir: str) -> DataFrame:
    """Read back an export and return its monthly manifest. Raise ExportMismatchError if it differs from the log."""
    log_with_month = _with_log_month(log)
    manifest = checkpoint(
        _build_manifest(
            read_exported_csv(log.sparkSession, export_dir, log_with_month.schema)
        )
    )
    combined = _build_manifest(log_with_month).unionByName(manifest)
    mismatches = (
        combined.groupBy(*combined.columns)
        .count()
        .filter("count != 2")
        .select("log_month")
        .collect()
    )
    if mismatches:
        months = ", ".join(sorted({str(row.log_month) for row in mismatches}))
        raise ExportMismatchError(
            f"The export in {export_dir} differs from the log in the months starting {months}."
        )
    return manifest.drop("checksum")


def _with_log_month(log: DataFrame) -> DataFrame:
    return log.select(*LOG_COLUMNS, utc_month("transformed_at").alias("log_month"))


def _build_manifest(entries: DataFrame) -> DataFrame:
    """Compute monthly totals and a checksum over all values, to compare two copies without shuffling their rows."""
    # xxhash64 skips nulls, so hash an is-null flag alongside each value.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in LOG_COLUMNS)
    return entries.groupBy("log_month").agg(
        expr("count(*) AS entries"),
        expr("count_if(policy_id IS NULL) AS null_ids"),
        expr("count_if(policy_id = '') AS empty_ids"),
        expr(
            "sum(length(concat_ws('', old_value, new_value, rule_applied))) AS text_length"
        ),
        expr("min(transformed_at) AS first_logged"),
        expr("max(transformed_at) AS last_logged"),
        expr(f"sum(CAST(xxhash64({hash_inputs}) AS decimal(38, 0))) AS checksum"),
    )
