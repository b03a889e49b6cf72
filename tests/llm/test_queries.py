"""Validate the corpus queries on the sample tables against SQL, plain Python or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from surebook.llm import queries, sql
from surebook.llm.quality import score_quality
from surebook.llm.toxicity import train_chain
from surebook.sources.tables import read_table, read_tables
from tests.comparing import assert_matches_sql
from tests.llm.test_pii import find_well_formed_spans
from tests.support import executed_plans


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_deterministic_queries_match_reference_sql(
    spark, medium_data, query, statement
):
    assert_matches_sql(query(spark, medium_data), statement, medium_data)


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.source_mix, queries.personal_data_spans]
)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, small_data, query):
    with executed_plans(spark) as plans:
        query(spark, small_data).collect()
    assert len(plans) > 1
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", "".join(plans)
    )


def test_pii_counts_and_spans_match_reference(spark, medium_data):
    spans_df = queries.personal_data_spans(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    for row in spans_df.collect():
        spans = find_well_formed_spans(row.text)
        counts, serialized_spans = Counter(span[0] for span in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_each_source_is_within_one_document_of_target(spark, medium_data):
    by_source = queries.source_mix(spark, medium_data).groupBy(
        "source", "source_size", "target"
    )
    rows = sorted(
        by_source.agg(
            F.sum("size").alias("words"), F.sum("taken").alias("taken"), F.max("size")
        ).collect()
    )
    weights = [1 + i % 3 for i in range(len(rows))]
    for row, weight in zip(rows, weights):
        assert row.source_size == row.words
        assert row.target == pytest.approx(
            sum(source_row.words for source_row in rows) * weight / sum(weights)
        )
        assert abs(row.taken - row.target) <= row[-1]


def test_held_out_language_accuracy(spark, medium_data):
    predictions_df = queries.language_predictions(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    rows = predictions_df.select(
        "doc_id", "held_out", expr("lang = lang_pred AS is_right")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert sum(row.is_right for row in rows if row.held_out) >= 0.98 * sum(
        row.held_out for row in rows
    )


def test_held_out_quality_scores_are_accurate_and_calibrated(spark, medium_data):
    docs, labels = read_tables(spark, medium_data, "documents", "labels")
    scored_df = score_quality(docs, labels.where("doc_id % 3 > 0"), ["source", "lang"])
    held_out_df = scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
    metrics = "avg(int(round(quality_score) = quality))", "avg(quality_score - quality)"
    accuracy, bias = held_out_df.selectExpr(*metrics).first()
    assert accuracy >= 0.97
    assert abs(bias) < 0.04


def test_held_out_toxicity_recall_and_false_positive_rate(spark, large_data):
    docs, labels = read_tables(spark, large_data, "documents", "labels")
    scored_df = train_chain(docs, labels.where("doc_id % 3 > 0"), ["toxic"]).score(docs)
    held_out_df = scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg(F.round("toxic_score"))).collect()
    )
    assert positive_rate_by_label[1] >= 0.85
    assert positive_rate_by_label[0] <= 0.01
