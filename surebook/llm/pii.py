"""Finding personal data without labelled examples, by weak supervision (Ratner and others, 2016).

Labelers vote on every candidate span in the corpus. Expectation-maximisation works out from their agreement how
reliable each is, which turns the votes into a probability per candidate. A final classifier is trained on those
probabilities. It also sees the words in and around a span, so it can find spans on which no labeler votes.

Everything that touches the corpus is a built-in function, and finding spans needs no shuffle. Only the counts of
the vote patterns and a bounded sample are collected for the two fits.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    concat,
    exp,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from surebook.functions.arrays import evaluate_once, prefix_scan
from surebook.llm.linear import Examples, LinearModel, fit_logistic, sigmoid
from surebook.llm.pii_labelers import PII_KINDS, LABELERS, find_candidates
from surebook.llm.sampling import bounded_sample
from surebook.llm.spans import mask_spans
from surebook.operators.frames import literal_numbers
from surebook.sources.workspace import materialize

_FEATURE_BUCKETS = 1 << 14
# Before seeing the corpus, a labeler is taken to have been right this often in this many votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 10
# Labelers beat chance, and a candidate without votes is more likely harmless. Without these bounds the two classes
# could swap their meaning.
_RELIABILITY_RANGE = (0.55, 0.999)
_SHARE_RANGE = (0.2, 0.4)
_MAX_ITERATIONS = 200
# How much a row counts if nobody voted on it, and how much its copy with the votes hidden counts.
_UNVOTED_IMPORTANCE, _HIDDEN_IMPORTANCE = 0.2, 0.3
_RIDGE = 0.1


@dataclass(frozen=True)
class LabelModel:
    """How often each labeler's votes are right, and the share of each kind's candidates that is personal."""

    reliabilities: np.ndarray
    shares: np.ndarray

    @classmethod
    def estimate(
        cls,
        kinds: np.ndarray,
        votes: np.ndarray,
        certain: np.ndarray,
        counts: np.ndarray,
    ) -> "LabelModel":
        """Expectation-maximisation, given how many candidates show each pattern of votes."""
        model = cls(
            np.full(votes.shape[1], _PRIOR_RELIABILITY),
            np.full(len(PII_KINDS), np.mean(_SHARE_RANGE)),
        )
        for _ in range(_MAX_ITERATIONS):
            personal = counts * model.beliefs(kinds, votes, certain)
            right = (
                personal @ (votes > 0)
                + (counts - personal) @ (votes < 0)
                + _PRIOR_RELIABILITY * _PRIOR_VOTES
            )
            reliabilities = np.clip(
                right / (counts @ (votes != 0) + _PRIOR_VOTES), *_RELIABILITY_RANGE
            )
            shares = np.bincount(kinds, personal, len(PII_KINDS)) / np.maximum(
                np.bincount(kinds, counts, len(PII_KINDS)), 1
            )
            previous = model
            model = cls(reliabilities, np.clip(shares, *_SHARE_RANGE))
            if np.allclose(previous.reliabilities, model.reliabilities) and np.allclose(
                previous.shares, model.shares
            ):
                break
        return model

    def log_odds(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """What each candidate's kind and votes say about its being personal."""
        return _logit(self.shares)[kinds] + votes @ _logit(self.reliabilities)

    def beliefs(
        self, kinds: np.ndarray, votes: np.ndarray, certain: np.ndarray
    ) -> np.ndarray:
        """The probability that each candidate is personal."""
        return np.where(certain, 1.0, sigmoid(self.log_odds(kinds, votes)))


@dataclass(frozen=True)
class PiiModel:
    """The labelers' estimated reliabilities, and the span classifier that was trained with them."""

    label_model: LabelModel
    classifier: LinearModel

    def find(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``pii_spans``: in order, each span's ``start``, ``end``, ``kind``, ``is_certain`` and ``score``.

        Positions are code points. Certain spans are well-formed email and IP addresses, card numbers and international
        phone numbers; they always stay and may overlap. Others need a score above the threshold and must not lie inside
        another span. A null or empty text has no spans. Every row stays, repeats too, and a column of that name is
        replaced.
        """
        return docs.withColumn("pii_spans", self._spans(threshold))

    def redact(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Replace each span in ``text`` by its kind, such as ``[EMAIL]``. A text without spans stays as it is."""
        return docs.withColumn("text", mask_spans(col("text"), self._spans(threshold)))

    def _spans(self, threshold: float) -> Column:
        of_trait = literal_numbers(self.classifier.weights.round(6))
        of_kind = literal_numbers(_logit(self.label_model.shares))
        of_labeler = literal_numbers(_logit(self.label_model.reliabilities))

        def scored(each: Column) -> Column:
            terms = concat(
                transform(_hash_features(each), lambda feature: of_trait[feature]),
                zip_with(each["votes"], of_labeler, lambda vote, weight: vote * weight),
            )
            start = of_kind[array_position(lit(PII_KINDS), each["kind"]) - 1]
            log_odds = aggregate(terms, start, lambda total, term: total + term)
            score = when(each["is_certain"], 1.0).otherwise(1 / (1 + exp(-log_odds)))
            return each.withField("score", score).dropFields("votes", "traits")

        judged = transform(find_candidates(col("text")), scored)
        return _drop_nested_spans(
            F.filter(
                judged, lambda each: each["is_certain"] | (each["score"] > threshold)
            )
        )


def train_pii_model(docs: DataFrame, rows_per_pattern: int = 200) -> PiiModel:
    """Learn from the ``text`` of an unlabelled corpus. Without any candidate, all labelers are trusted alike.

    Reliabilities are estimated from all candidates. The classifier is fitted on up to ``rows_per_pattern`` different
    ones per kind and pattern of votes. There are at most 2,688 such patterns, and a few dozen occur.
    """
    each = col("each")
    voted = docs.select(explode(find_candidates(col("text"))).alias("each"))
    voted = materialize(
        voted.select(
            "each.kind",
            "each.votes",
            "each.is_certain",
            _hash_features(each).alias("features"),
        )
    )
    pattern = ["kind", "votes", "is_certain"]
    counts = sorted(voted.groupBy(*pattern).count().collect())
    label_model = LabelModel.estimate(
        *_to_vote_arrays(counts), np.array([row["count"] for row in counts])
    )
    sample = sorted(
        bounded_sample(voted, col("features"), rows_per_pattern, pattern).collect()
    )
    return PiiModel(label_model, _fit_classifier(sample, label_model))


def _fit_classifier(sample: list[Row], label_model: LabelModel) -> LinearModel:
    """Weights of the traits, to be added to what the votes say.

    Each row is shown twice, the second time with its votes hidden, so that its traits must explain it on their own.
    """
    kinds, votes, certain = _to_vote_arrays(sample)
    features = [row["features"] for row in sample] * 2
    traits = Examples.of(
        list(map(len, features)),
        np.fromiter(chain.from_iterable(features), int),
        _FEATURE_BUCKETS,
    )
    offsets = np.concatenate(
        [label_model.log_odds(kinds, shown) for shown in (votes, np.zeros_like(votes))]
    )
    has_votes = votes.any(axis=1)
    targets = np.tile(label_model.beliefs(kinds, votes, certain), 2)
    importance = np.concatenate(
        [np.where(has_votes, 1, _UNVOTED_IMPORTANCE), has_votes * _HIDDEN_IMPORTANCE]
    )
    # Certain spans need no classifier, and would teach it that everything of their shape is personal.
    return fit_logistic(
        traits, targets, importance * np.tile(~certain, 2), _RIDGE, offsets=offsets
    )


def _to_vote_arrays(rows: list[Row]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.array([PII_KINDS.index(row["kind"]) for row in rows], int),
        np.array([row["votes"] for row in rows], int).reshape(-1, len(LABELERS)),
        np.array([row["is_certain"] for row in rows], bool),
    )


def _hash_features(candidate: Column) -> Column:
    return transform(
        candidate["traits"], lambda trait: pmod(F.hash(trait), lit(_FEATURE_BUCKETS))
    )


def _drop_nested_spans(spans: Column) -> Column:
    """The spans in order, without uncertain ones that lie inside another."""

    def keep(ordered: Column, reach: Column) -> Column:
        def stands_out(span: Column, place: Column) -> Column:
            return (
                span["is_certain"]
                | (place == 0)
                | (span["end"] > get(reach, place - 1))
            )

        return F.filter(ordered, stands_out)

    keyed = transform(
        spans,
        lambda span: struct(
            span["start"], -span["end"], -span["score"], span.alias("span")
        ),
    )
    return evaluate_once(
        sort_array(keyed)["span"],
        lambda ordered: evaluate_once(
            prefix_scan(ordered["end"], greatest), lambda reach: keep(ordered, reach)
        ),
    )


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
