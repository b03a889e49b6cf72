"""Ingestion jobs that run on the raw source lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from surebook.ingest.inference import infer_file_schemas
from surebook.ingest.loading import load_accepted_files, load_bronze, load_with_rejects
from surebook.sources.stores import PathTable
from surebook.sources.tables import read_table
from surebook.sources.workspace import new_scratch_path


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all source records into a typed Bronze snapshot and return the stored table."""
    return load_bronze(
        spark,
        read_table(spark, data_dir, "source_lines"),
        PathTable(new_scratch_path(spark, "bronze")),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names, inferred types and null counts for each source file."""
    return infer_file_schemas(read_table(spark, data_dir, "source_lines"))


def csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed records and return the quarantined lines with their rejection reasons."""
    output_dir = new_scratch_path(spark, "load")
    lines = read_table(spark, data_dir, "source_lines")
    return load_with_rejects(
        lines, PathTable(f"{output_dir}/records"), PathTable(f"{output_dir}/rejects")
    )


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file, load the accepted files and return the validation results."""
    output_dir = new_scratch_path(spark, "load")
    lines = read_table(spark, data_dir, "source_lines")
    return load_accepted_files(
        lines, PathTable(f"{output_dir}/bronze"), PathTable(f"{output_dir}/verdicts")
    )
