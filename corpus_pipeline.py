"""Pipeline that builds a training data mix from raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is materialized as
Parquet in shared storage, so an executor failure only recomputes part of one stage. Every stage except the last
preserves its input columns, regardless of their names. Texts are never truncated, IDs may be null or duplicated,
and all stages accept empty input.

Usage: ``spark-submit corpus_pipeline.py <data folder> <new output folder>``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from surebook.llm.decontamination import drop_contaminated
from surebook.llm.languages import train_language_model
from surebook.llm.mixing import MixConfig, assign_round_robin_weights, mix
from surebook.llm.near_duplicates import drop_near_duplicates
from surebook.llm.pii import train_pii_model
from surebook.llm.queries import SOURCE_WEIGHTS
from surebook.session import start_session
from surebook.sources.tables import read_table
from surebook.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or do not confidently match a language in the ``lang`` column.

    Documents with a null ``lang`` are still classified. If every label is null, all documents are dropped.
    """
    return train_language_model(docs).keep_recognised(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the row with the lowest ID per cluster.

    Null IDs sort last, and exact duplicates are reduced to one row. Null and empty texts are never clustered.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are retained, as are duplicates of uncontaminated rows.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with its entity type and adjust ``n_chars`` by the change in text length. No rows are dropped."""
    text_length = zeroifnull(length("text"))
    redacted = train_pii_model(docs).redact(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build a training stream the size of the input, with ``epoch`` and ``position`` for each document copy.

    Null is treated as a separate source. Duplicate rows are scheduled separately; texts with no words are excluded.
    """
    return mix(docs, MixConfig(assign_round_robin_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Write the training mix of a data folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
