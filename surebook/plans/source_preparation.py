"""Generate a policy source from the upstream extract, with faults injected at a known rate."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, isnotnull, when
from pyspark.sql.types import StructType

from surebook.intake.conforming import DRAW_SEED, to_policy_records
from surebook.intake.fault_drill import FAULT_SHARE, inject_policy_faults
from surebook.operators.grouping import value_counts
from surebook.operators.keys import with_content_keys
from surebook.policy.schema import POLICY_COLUMNS
from surebook.sources.csv_files import read_csv, write_csv
from surebook.sources.tables import SCHEMAS
from surebook.sources.workspace import materialize

logger = logging.getLogger(__name__)


def read_upstream_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read an upstream extract from CSV, matching columns by name and casting them. Extra columns are ignored.

    If ``row_key`` is absent it is derived from the record's content, so random draws do not depend on how the files
    are ordered or split. Values that fail to cast become null, and their counts are logged as a warning.
    """
    raw_df = read_csv(spark, path, multi_line=multi_line, infer_types=False)
    schema = StructType.fromDDL(SCHEMAS["upstream_extract"])
    if "row_key" not in raw_df.columns:
        raw_df = with_content_keys(raw_df.select(*schema.names[1:]))
    typed_cols = {
        field.name: col(field.name).try_cast(field.dataType) for field in schema
    }
    cast_errors = (
        when(isnotnull(name) & value.isNull(), name)
        for name, value in typed_cols.items()
    )
    typed_df = materialize(
        raw_df.select(
            *typed_cols.values(), array_compact(array(*cast_errors)).alias("misfits")
        )
    )
    if error_counts := dict(
        sorted(typed_df.select(explode("misfits")).groupBy("col").count().collect())
    ):
        logger.warning(
            "Values that do not fit their type were read as null: %s", error_counts
        )
    return typed_df.drop("misfits")


def prepare_source(
    upstream_df: DataFrame,
    output_dir: str,
    seed: int = DRAW_SEED,
    fault_share: float = FAULT_SHARE,
) -> DataFrame:
    """Conform the extract, generate its missing fields, inject faults using ``seed + 1`` and write it as CSV.

    Returns the published records with ``row_key`` and ``fault_group``, which are not written to the files.
    Free-text fields may contain line breaks, so load the files with ``multi_line``.
    """
    policies_df = inject_policy_faults(
        to_policy_records(upstream_df, seed), seed + 1, fault_share
    )
    write_csv(policies_df.select(*POLICY_COLUMNS), output_dir)
    # Both columns are sampled from small fixed sets of values and are never null.
    counts = value_counts(
        policies_df, ["policy_status", "distribution_channel"]
    ).collect()
    row_count = sum(count for column, _, count in counts if column == "policy_status")
    logger.info(
        "Published %d records to %s: %s",
        row_count,
        output_dir,
        {value: count for _, value, count in counts},
    )
    return policies_df
