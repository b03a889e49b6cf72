"""Three load modes: load all records, quarantine malformed lines, or load only files that pass validation."""

import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, when

from surebook.ingest.parsing import (
    IS_HEADER,
    IS_RECORD,
    parse_lines,
    read_policy_records,
)
from surebook.operators.frames import cached
from surebook.operators.joins import Lookup
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import POLICY_COLUMNS
from surebook.sources.stores import Store
from surebook.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

EXPECTED_HEADER = ",".join(POLICY_COLUMNS)


@dataclass(frozen=True)
class ErrorThresholds:
    """Maximum fractions of a file's records that may be malformed or blocked by the quality gate."""

    malformed: float = 0.01
    blocked: float = 0.05


def load_bronze(
    spark: SparkSession,
    source: str | DataFrame,
    bronze: Store,
    multi_line: bool = False,
    by_header: bool = False,
) -> DataFrame:
    """Overwrite Bronze with all records from ``source``, without cleaning or filtering, and return the table.

    See ``read_policy_records`` for ``source``, ``multi_line`` and ``by_header``.
    """
    bronze_df = bronze.replace(
        read_policy_records(spark, source, multi_line, by_header)
    )
    logger.info(
        "Bronze holds %d records with schema %s",
        bronze_df.count(),
        bronze_df.schema.simpleString(),
    )
    return bronze_df


def load_with_rejects(
    lines: DataFrame, record_store: Store, reject_store: Store
) -> DataFrame:
    """Write well-formed records and malformed lines to separate stores, and return the stored rejects.

    Each reject keeps its source metadata, raw text and rejection reason, so bad values do not silently become null.
    """
    metadata_columns = [name for name in lines.columns if name != "line"]
    rejected_text = expr("if(problem IS NULL, NULL, line)")
    with cached(
        parse_lines(lines, keep=lines.columns).withColumn("line", rejected_text)
    ) as parsed:
        record_store.replace(
            parsed.filter("problem IS NULL").select(*metadata_columns, *POLICY_COLUMNS)
        )
        return reject_store.replace(
            parsed.filter("problem IS NOT NULL").select(
                *metadata_columns, "line", "problem", "bad_column"
            )
        )


def validate_files(lines: DataFrame, thresholds: ErrorThresholds) -> DataFrame:
    """Return the header check result, record counts and overall verdict for each source file."""
    is_well_formed = col("problem").isNull()
    record_flags = parse_lines(lines, keep=["file_name"]).select(
        "file_name",
        (~is_well_formed).alias("malformed"),
        (is_well_formed & ~POLICY_GATE.admits()).alias("blocked"),
    )
    non_record_lines = lines.filter(f"NOT ({IS_RECORD})").selectExpr(
        "file_name", f"{IS_HEADER} AND line = '{EXPECTED_HEADER}' AS header_ok"
    )
    verdict = (
        when(~col("header_ok"), "bad_header")
        .when(col("records") == 0, "empty")
        .when(_exceeds_threshold("malformed", thresholds.malformed), "too_malformed")
        .when(_exceeds_threshold("blocked", thresholds.blocked), "too_blocked")
        .otherwise("accepted")
    )
    return (
        record_flags.unionByName(non_record_lines, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            (count_if("header_ok") > 0).alias("header_ok"),
            count("malformed").alias("records"),
            count_if("malformed").alias("malformed"),
            count_if("blocked").alias("blocked"),
        )
        .withColumn("verdict", verdict)
    )


def _exceeds_threshold(count_column: str, threshold: float) -> Column:
    """Compare the error rate to ``threshold`` in integer arithmetic, so a file exactly at the limit is accepted."""
    limit = Fraction(str(threshold))
    return expr(
        f"{count_column} * {limit.denominator}BD > records * {limit.numerator}BD"
    )


def load_accepted_files(
    lines: DataFrame,
    bronze: Store,
    validation_store: Store,
    thresholds: ErrorThresholds = ErrorThresholds(),
) -> DataFrame:
    """Overwrite Bronze with well-formed records from accepted files, then store and return the validation results.

    ``loaded_rows`` is counted from Bronze after the write.
    """
    validation_results = checkpoint(validate_files(lines, thresholds))
    accepted_files = Lookup(
        validation_results.filter("verdict = 'accepted'").select("file_name"),
        ["file_name"],
    )
    records = parse_lines(
        accepted_files.join(lines, "left_semi"), keep=["file_name", "line_no"]
    )
    bronze_df = bronze.replace(
        records.filter("problem IS NULL").drop("problem", "bad_column")
    )
    loaded_counts = bronze_df.groupBy("file_name").agg(count("*").alias("loaded_rows"))
    return validation_store.replace(
        validation_results.join(loaded_counts, "file_name", "left").fillna(
            0, ["loaded_rows"]
        )
    )
