import random

import corpus_pipeline
from pyspark.sql.functions import length

from surebook.sources.workspace import materialize
from tests.llm.corpora import (
    create_corpus,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted


def store(spark, data_dir, rows: list[tuple], benchmark_items: list[tuple]):
    docs = with_conflicting_columns(
        create_corpus(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (key, generate_text(rng, 200, lang), lang, f"site {key % 2}")
        for key, lang in enumerate(["ta", "ul", "zo"] * 6)
    ]
    clean += [
        (18, generate_text(rng, 100_000), None, None),
        (None, generate_text(rng, 50), "ta", None),
    ]
    benchmark_text = generate_text(rng, 30)
    # The email address is synthetic test data.
    pii_row = (30, f"{generate_text(rng, 80)} tam@example.org", "ta", "site 0")
    dropped_by_stage = {
        "language_id": [
            (20, None, "ta"),
            (21, "", None),
            (22, "404 !!", "ul"),
            (23, "完全に未知の言語", None),
        ],
        "near_dedup": [
            clean[0],
            (24, *clean[1][1:]),
            (25, replace_random_words(rng, clean[3][1], 2), "ta"),
        ],
        "decontamination": [
            (26, f"{generate_text(rng, 80)} {benchmark_text.upper()}", "ta")
        ],
        "pii": [],
    }
    remaining = [
        *clean,
        pii_row,
        *(row for rows in dropped_by_stage.values() for row in rows),
    ]
    docs = input_docs = store(
        spark, tmp_path, remaining, [(1, benchmark_text), (2, None)]
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for row in dropped_by_stage[name]:
            remaining.remove(row)
        assert docs.dtypes == input_docs.dtypes
        assert sorted(
            str(row.doc_id) for row in docs.select("doc_id").collect()
        ) == sorted(str(row[0]) for row in remaining)

    masked_text = pii_row[1].replace("tam@example.org", "[EMAIL]")
    expected = {(key, text, len(text)) for key, text, *_ in [*clean, (30, masked_text)]}
    assert set(collect_sorted(docs, "doc_id", "text", "n_chars")) == expected
    result = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert collect_sorted(result.filter("doc_id = 30"), "text", "epoch") == [
        (masked_text, epoch) for epoch in range(3)
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    docs = store(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (docs.columns, 0)
