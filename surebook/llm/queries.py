"""Queries that apply the corpus operators to the ``documents``, ``benchmark``, ``pages`` and ``labels`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from surebook.llm.decontamination import find_contamination
from surebook.llm.languages import train_language_model
from surebook.llm.mixing import MixConfig, assign_round_robin_weights, plan_mix
from surebook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from surebook.llm.pii import train_pii_model
from surebook.llm.pii_labelers import PII_KINDS
from surebook.llm.quality import score_quality
from surebook.llm.url_filter import ALLOW, BLOCK, classify_urls
from surebook.operators.frames import literal_rows
from surebook.sources.tables import read_table, read_tables

URL_RULES = [
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
]
SOURCE_WEIGHTS = (1, 2, 3)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    contamination = find_contamination(
        *read_tables(spark, sf_dir, "documents", "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = literal_rows(spark, URL_RULES, "host string, path string, verdict string")
    return classify_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    mix_plan = plan_mix(
        docs, MixConfig(assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    return (
        train_language_model(docs.filter("NOT held_out"))
        .identify(docs)
        .drop("text", "lang")
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% Jaccard similarity threshold on word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest of the ``is_certain`` spans, and a list of all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    certain_spans = F.filter("pii_spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs_with_spans = train_pii_model(docs).find(docs)
    return docs_with_spans.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("pii_spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, based on its content, its metadata and both combined."""
    scored = score_quality(
        *read_tables(spark, sf_dir, "documents", "labels"), metadata=["source", "lang"]
    )
    view_score_cols = "content_score", "metadata_score"
    return scored.selectExpr(
        "doc_id", "quality_score", "quality_score >= 0.5 AS keep", *view_score_cols
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then by position."""

    def to_sortable_entry(span: Column) -> Column:
        entry = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            array_position(lit(PII_KINDS), span["kind"]),
            span["start"],
            span["end"],
            entry.alias("entry"),
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["entry"], ",")
