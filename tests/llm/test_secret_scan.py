"""All credentials in these tests are random, synthetic values."""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from surebook.llm.forest import Forest
from surebook.llm.secret_scan import (
    SecretScanner,
    build_trie_regex,
    get_most_common_words,
    train_scanner,
)
from tests.llm.corpora import create_corpus, generate_text, with_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_sorted

FINDING_SCHEMA = (
    "before string, value string, after string, path string, is_secret boolean"
)
DICTIONARY = (
    "client connection factory handler manager request settings timeout".split()
)


def generate_labelled_findings(rng: random.Random) -> list[tuple]:
    """Generate secrets paired with false positives that differ only in context, file path or value."""

    def random_string(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(20, 40)))

    alphanumeric = string.ascii_letters + string.digits
    prefix = generate_text(rng, 2)
    return [
        (
            f"{prefix} token = ",
            random_string("0123456789abcdef"),
            "\n",
            "app/main.py",
            True,
        ),
        (
            f"{prefix} checksum = ",
            random_string("0123456789abcdef"),
            "\n",
            "app/main.py",
            False,
        ),
        (
            f"{prefix} api_key: ",
            random_string(alphanumeric),
            " # live",
            "deploy/prod.yml",
            True,
        ),
        (
            f"{prefix} api_key: ",
            random_string(alphanumeric),
            " # live",
            "tests/fixture.py",
            False,
        ),
        (f"{prefix} password=", random_string(string.ascii_lowercase), "", None, True),
        (f"{prefix} password=", "".join(rng.sample(DICTIONARY, 4)), "", None, False),
    ]


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    rng = random.Random(0)
    incomplete_rows = [
        (None,) * 5,
        ("a", "", "b", "c", True),
        ("a", "open", "b", "c", None),
        (None, "x", None, None, False),
    ]
    findings_df = create_df(
        spark,
        FINDING_SCHEMA,
        [row for _ in range(100) for row in generate_labelled_findings(rng)]
        + incomplete_rows,
    )
    return train_scanner(findings_df, DICTIONARY)


def test_classifies_held_out_findings(spark, scanner):
    rng = random.Random(1)
    cases = [row for _ in range(50) for row in generate_labelled_findings(rng)]
    docs = create_corpus(
        spark,
        [
            (doc_id, "".join(case[:3]), None, case[3])
            for doc_id, case in enumerate(cases)
        ],
    )
    findings_df = scanner.scan(docs, path_column="source")
    assert not re.search("Exchange|Python|Arrow|UDF", get_physical_plan(findings_df))
    rows = collect_sorted(findings_df, "doc_id", "start", "end", "is_secret")
    assert [row[:3] for row in rows] == [
        (doc_id, len(case[0]), len(case[0] + case[1]))
        for doc_id, case in enumerate(cases)
    ]
    assert sum(row[3] == case[4] for row, case in zip(rows, cases)) >= 0.98 * len(cases)


def test_long_key_name_distinguishes_secret_from_checksum(spark, scanner):
    # The value is synthetic. Each key name is long enough to be a candidate itself.
    value = "".join(random.Random(4).choices("0123456789abcdef", k=40))
    key_names = [
        "AWS_SECRET_ACCESS_KEY=",
        "DATABASE_PASSWORD=",
        "github_access_token = ",
        "PACKAGE_SHA1_CHECKSUM=",
    ]
    docs = create_corpus(
        spark,
        [
            (doc_id, key_name + value, None, "app/main.py")
            for doc_id, key_name in enumerate(key_names)
        ],
    )
    findings_df = scanner.scan(docs, path_column="source").filter("start > 0")
    assert collect_sorted(findings_df, "doc_id", "is_secret") == [
        (0, True),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_sql_forest_matches_spark_ml_probabilities(spark):
    rng = random.Random(2)
    points = [[rng.random(), float(rng.randrange(3))] for _ in range(300)]
    training_df = create_df(
        spark,
        "features array<double>, label boolean",
        [(xy, xy[0] * xy[1] > rng.random()) for xy in points],
    )
    forest = Forest.train(training_df, trees=5, depth=4)
    vectors_df = training_df.select(
        array_to_vector(col("features")).alias("features"),
        expr("double(label) AS label"),
        forest.probability(col("features")).alias("own"),
    )
    scored_df = (
        RandomForestClassifier(numTrees=5, maxDepth=4, seed=0)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    assert (
        scored_df.select(
            F.max(F.abs(vector_to_array("probability")[1] - col("own")))
        ).first()[0]
        < 1e-12
    )


def test_handles_edge_case_rows(spark, scanner):
    rng = random.Random(3)
    secret_line = "😀 token = 9f86d081884c7d659a2feaa0c55ad015\n"
    long_text = generate_text(rng, 150_000)
    docs = with_conflicting_columns(
        create_corpus(
            spark,
            [
                (1, None),
                (2, ""),
                *[(None, secret_line)] * 2,
                (3, f"{long_text} {secret_line}"),
            ],
        )
    )
    expected_spans = [(None, 10, 42)] * 2 + [
        (3, len(long_text) + 11, len(long_text) + 43)
    ]
    assert (
        collect_sorted(
            scanner.scan(docs, "a.b c").filter("is_secret"), "doc_id", "start", "end"
        )
        == expected_spans
    )
    redacted_df = scanner.redact(docs)
    redacted_line = "😀 token = [SECRET]\n"
    assert redacted_df.columns == docs.columns
    assert [text for _, text in collect_sorted(redacted_df, "doc_id", "text")] == [
        redacted_line,
        redacted_line,
        None,
        "",
        f"{long_text} {redacted_line}",
    ]
    assert scanner.scan(create_corpus(spark, [(4, "Ab1" * 100_000)])).count() == 1
    assert scanner.scan(create_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 1.0), ([True], 1.0), ([False], 0.0)]
)
def test_handles_empty_or_single_class_training_data(spark, verdicts, score):
    findings_df = create_df(
        spark,
        FINDING_SCHEMA,
        [("key=", "abcdefgh", "", "", is_secret) for is_secret in verdicts],
    )
    assert collect_sorted(
        train_scanner(findings_df).scan(create_corpus(spark, [(1, "a=12345678")])),
        "score",
    ) == [(score,)]


def test_dictionary_uses_all_texts_and_trie_regex_prefers_longest_match(spark):
    docs = create_corpus(
        spark, [(1, "one two, two. x"), (2, None), (3, "two three three v1.two")]
    )
    assert get_most_common_words(docs, 2) == ["two", "three"]
    pattern = build_trie_regex(["pass", "password", "pat", "a.c"])
    assert re.findall(pattern, "passwords pat pa abc a.c") == ["password", "pat", "a.c"]
