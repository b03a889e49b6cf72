"""All names, addresses and numbers in these tests are synthetic."""

import random
import re

import numpy as np
import pytest

from surebook.llm.pii import LabelModel, PiiModel, train_pii_model
from tests.llm.corpora import create_corpus, generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted


def find_well_formed_spans(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each well-formed PII span, using the reference regexes."""

    def reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in reversed(re.findall("[0-9]", value))]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed_digits(value))
        )
        return 16 <= len(reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    rng = random.Random(0)

    def generate_sentences() -> list[str]:
        name = f"{rng.choice(['Mary', 'Ahmed', 'Peter', 'Lucy'])} {rng.choice(['Patel', 'Evans', 'Weber'])}"
        title = generate_text(rng, 2).title()
        number = rng.randrange(1000, 9999)
        return [
            f"regards, {name}",
            f"ask Dr {name} or call 020 7946 {number}",
            f"she lives at {number} {title} Street",
            f"under the {title} License, order 123 456 {number}",
            f"the {title} festival",
            f"write to user{number}@example.org or pay by card 4111 1111 1111 1111",
        ]

    return train_pii_model(
        create_corpus(
            spark, [(None, text) for _ in range(40) for text in generate_sentences()]
        )
    )


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random(40_000) < 0.3, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((40_000, 5)) < reliabilities, 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = LabelModel.estimate(
        np.zeros(len(counts), int), patterns, np.zeros(len(counts), bool), counts
    )
    assert label_model.reliabilities == pytest.approx(reliabilities, abs=0.015)
    assert label_model.shares[0] == pytest.approx(0.3, abs=0.015)
    posteriors = label_model.beliefs(
        np.zeros(len(true_labels), int), votes, np.zeros(len(true_labels), bool)
    )
    assert ((posteriors > 0.5) == (true_labels > 0)).mean() > (
        (votes.sum(axis=1) > 0) == (true_labels > 0)
    ).mean()


def test_spans_marked_certain_match_reference_regexes(spark, model):
    # Fuzz with text built from fragments that exercise the regexes' edge cases.
    rng = random.Random(1)
    fragments = [
        *"@.+- ()😀a9",
        "a@b.c",
        "255.",
        "256.",
        "0010.",
        "1.2.3",
        "4111 1111",
        "-11111111",
        "+44 20 79",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    spans_df = model.find(create_corpus(spark, list(enumerate(texts))))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(spans_df))
    seen_kinds = set()
    for row in spans_df.collect():
        spans = sorted(
            (span.kind, span.start, span.end)
            for span in row.pii_spans
            if span.is_certain
        )
        assert spans == sorted(find_well_formed_spans(row.text))
        seen_kinds.update(span[0] for span in spans)
    assert seen_kinds == {"email", "ip", "card", "phone"}


def test_labeler_votes_redact_pii_and_preserve_other_text(spark, model):
    expected = {
        "we met Susan Walker there": "we met [NAME] there",
        "ring 0161 496 0000 now": "ring [PHONE] now",
        "on +1 (202) 555-0143.": "on [PHONE].",
        "at 12 Mill Lane, or jo [at] example [dot] org": "at [ADDRESS], or [EMAIL]",
        "insurance number AB 12 34 56 C": "insurance number [ID_NUMBER]",
        "amex 378282246310005 from 192.0.2.17": "amex [CARD] from [IP]",
    }
    non_pii_texts = [
        "the General Public License",
        "Anna Anna Anna",
        "order 1234567890123456",
        "1999 and 2000",
        "1.2.3.400",
    ]
    expected |= {text: text for text in non_pii_texts}
    docs = create_corpus(spark, [(None, text, text) for text in expected])
    assert dict(collect_sorted(model.redact(docs), "lang", "text")) == expected


def test_classifier_generalises_to_context_not_covered_by_labelers(spark, model):
    docs = create_corpus(
        spark, [(1, "regards, Zorblat Quimbly"), (2, "the Zorblat Quimbly festival")]
    )
    assert collect_sorted(model.redact(docs), "text") == [
        ("regards, [NAME]",),
        ("the Zorblat Quimbly festival",),
    ]


def test_handles_edge_case_rows(spark):
    long_runs = f"{'7' * 100_000} {'a' * 200_000} @ {'1-' * 50_000}x +{'1 ' * 50_000}"
    rows = [
        (1, None),
        (2, ""),
        *[(None, "a@b.co")] * 2,
        (3, f"{long_runs}; a@b{'.c' * 50_000}"),
        (4, "é 10.0.0.1 " * 5000),
    ]
    docs = with_conflicting_columns(create_corpus(spark, rows))
    redacted_df = train_pii_model(docs).redact(docs)
    assert redacted_df.columns == docs.columns
    expected_texts = [
        "[EMAIL]",
        "[EMAIL]",
        None,
        "",
        f"{long_runs}; [EMAIL]",
        "é [IP] " * 5000,
    ]
    assert [
        text for _, text in collect_sorted(redacted_df, "doc_id", "text")
    ] == expected_texts


def test_model_trained_on_empty_corpus_falls_back_to_majority_vote(spark):
    untrained_model = train_pii_model(create_corpus(spark, []))
    assert untrained_model.find(create_corpus(spark, [])).isEmpty()
    redacted_df = untrained_model.redact(
        create_corpus(spark, [(1, "Mary Evans, Mary School, Blue Moon, a@b.co")])
    )
    assert collect_sorted(redacted_df, "text") == [
        ("[NAME], Mary School, Blue Moon, [EMAIL]",)
    ]
