"""Document quality classification using co-training (Blum and Mitchell, 1998).

Two classifiers use different views of a document. The content view uses its words and symbols. The metadata view
uses its provenance and page layout, but none of its words. In each round, both classifiers score every document
outside the labelled sample, and each passes some of its high-confidence predictions to the other as pseudo-labels.
Held-out labelled rows are used to calibrate the views and fit the weights that combine them.

The texts are read once. The training rounds run over a materialized feature table.
"""

import math
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from surebook.functions.quoting import identifier
from surebook.llm.linear import Examples, LinearModel, fit_logistic, sigmoid
from surebook.llm.sampling import aggregate_labels, bounded_sample, join_sampled_rows
from surebook.llm.texts import hash_ngrams, map_texts, hash_words
from surebook.sources.workspace import materialize

VIEWS = ("content", "metadata")

_NUM_FEATURES = 1 << 16
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f2")])
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
# Each repeat of a token 4-gram within a text counts as one extra token with this feature index.
_REPETITION_FEATURE = 0
_BATCH_SIZE = 2000
_RIDGE = {"content": 0.02, "metadata": 0.5}
_CALIBRATION_RIDGE = 0.1


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Training uses up to ``labelled_rows`` labelled documents, a third of them for calibration. In round r, each view
    pseudo-labels up to r * ``lessons`` documents per class, sampled from predictions that meet the ``confidence`` threshold.
    """

    labelled_rows: int = 4000
    rounds: int = 3
    lessons: int = 200
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """A calibrated model per view, and the model that combines their log-odds."""

    views: dict[str, LinearModel]
    combination: LinearModel

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id``, each view's probability and the combined ``quality_score`` per row of ``extract_features``."""
        return features.select("doc_id", self.scores().alias("scores")).select(
            "doc_id", "scores.*"
        )

    def scores(self) -> Column:
        """Return the three probabilities as a struct, computed from the output columns of ``extract_features``."""
        score_names = [f"{name}_score" for name in (*VIEWS, "quality")]

        def predict(content: pa.Array, metadata: pa.Array) -> pa.Array:
            table = pa.table({"content": content, "metadata": metadata})
            batches = (
                table.slice(start, _BATCH_SIZE)
                for start in range(0, max(len(table), 1), _BATCH_SIZE)
            )
            view_log_odds = np.concatenate(
                [_log_odds(self.views, batch) for batch in batches]
            )
            combined_log_odds = self.combination.log_odds(
                Examples.of_matrix(view_log_odds)
            )
            return pa.StructArray.from_arrays(
                [
                    sigmoid(log_odds)
                    for log_odds in (*view_log_odds.T, combined_log_odds)
                ],
                score_names,
            )

        return arrow_udf(predict, ", ".join(f"{name} double" for name in score_names))(
            *VIEWS
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Co-train on a corpus and score every document. ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Null labels are ignored and conflicting labels are averaged. With no labels, every score is 0.5.
    Rows with null or duplicate ids are also scored, and null text is treated as empty. Other columns are ignored
    unless listed in ``metadata``. Empty input returns no rows.
    """
    features = materialize(extract_features(docs, metadata))
    return co_train(features, labels, config).score(features)


def extract_features(docs: DataFrame, metadata: Sequence[str] = ()) -> DataFrame:
    """Return each row's ``doc_id`` and its features for both views. ``metadata`` lists the categorical columns to use.

    Null is treated as its own category, and null text gets the same features as empty text.
    """
    category_hashes = (
        xxhash64(lit(name), col(identifier(name)).cast("string")) for name in metadata
    )
    text_features = map_texts(
        col("text"), "content binary, layout array<bigint>", _extract_text_features
    )
    hashes = concat(text_features["layout"], array(*category_hashes))
    metadata_features = transform(
        hashes, lambda value: pmod(value, lit(_NUM_FEATURES)).cast("int")
    )
    return docs.select(
        "doc_id",
        text_features["content"].alias("content"),
        metadata_features.alias("metadata"),
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on the materialized output of ``extract_features``.

    Pseudo-labels are resampled every round, so early mistakes do not persist.
    """
    targets = aggregate_labels(labels, features, ["quality"]).selectExpr(
        "doc_id", "targets[0] AS target"
    )
    sampled_targets = materialize(
        bounded_sample(targets, col("doc_id"), config.labelled_rows)
    )
    # Split by content hash so that duplicate texts cannot leak from the training set into the calibration set.
    is_calibration = (pmod(xxhash64("content"), lit(3)) == 0).alias("calibrates")
    labelled = (
        join_sampled_rows(features, sampled_targets)
        .select("*", is_calibration)
        .toArrow()
        .sort_by("doc_id")
    )
    unlabelled = features.join(broadcast(sampled_targets), "doc_id", "left_anti")
    model = _fit(labelled, {})
    for round_number in range(1, config.rounds + 1):
        pseudo_labels = _sample_pseudo_labels(
            unlabelled, model, round_number * config.lessons, config.confidence
        )
        model = _fit(labelled, pseudo_labels)
    return model


def _sample_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, limit: int, min_confidence: float
) -> dict[str, pa.Table]:
    """For each view, return a sample of documents labelled with the other view's high-confidence predictions."""
    prediction_structs = (
        struct(
            lit(student_view).alias("pupil"),
            col("scores")[f"{teacher_view}_score"].alias("belief"),
        )
        for teacher_view, student_view in (VIEWS, VIEWS[::-1])
    )
    scored = materialize(
        unlabelled.select(
            xxhash64(*VIEWS).alias("identity"), model.scores().alias("scores")
        )
    )
    predictions = scored.select("identity", inline(array(*prediction_structs)))
    confident = predictions.filter(
        greatest("belief", 1 - col("belief")) >= min_confidence
    )
    confident = confident.select("identity", "pupil", F.round("belief").alias("target"))
    sampled = bounded_sample(confident, col("identity"), limit, ["pupil", "target"])
    pseudo_labelled = unlabelled.withColumn("identity", xxhash64(*VIEWS)).join(
        broadcast(sampled), "identity"
    )
    table = pseudo_labelled.drop("doc_id").distinct().toArrow().sort_by("identity")
    return {
        view: table.filter(pa.array(table["pupil"].to_numpy() == view, pa.bool_()))
        for view in VIEWS
    }


def _fit(labelled: pa.Table, pseudo_labels: dict[str, pa.Table]) -> QualityModel:
    is_calibration = labelled["calibrates"].to_numpy()
    calibration_set = labelled.filter(is_calibration)
    training_set = labelled.filter(~is_calibration)
    view_models = {}
    for view in VIEWS:
        tables = (
            [training_set, pseudo_labels[view]] if pseudo_labels else [training_set]
        )
        view_data = pa.concat_tables(
            (table.select([view, "target"]) for table in tables),
            promote_options="permissive",
        )
        base_model = fit_logistic(
            _to_examples(view_data, view),
            view_data["target"].to_numpy(),
            np.ones(len(view_data)),
            _RIDGE[view],
        )
        calibrator = _calibrate(
            base_model.log_odds(_to_examples(calibration_set, view))[:, None],
            calibration_set,
        )
        view_models[view] = LinearModel(
            base_model.weights * calibrator.weights[0],
            base_model.bias * calibrator.weights[0] + calibrator.bias,
        )
    return QualityModel(
        view_models,
        _calibrate(_log_odds(view_models, calibration_set), calibration_set),
    )


def _calibrate(log_odds: np.ndarray, table: pa.Table) -> LinearModel:
    """Fit Platt scaling, smoothing the targets towards 0.5 to avoid overconfidence on a small calibration set."""
    target = table["target"].to_numpy()
    num_positive = target.sum()
    num_negative = (1 - target).sum()
    smoothed_target = target * (num_positive + 1) / (num_positive + 2) + (
        1 - target
    ) / (num_negative + 2)
    return fit_logistic(
        Examples.of_matrix(log_odds),
        smoothed_target,
        np.ones(len(table)),
        _CALIBRATION_RIDGE,
    )


def _log_odds(view_models: dict[str, LinearModel], table: pa.Table) -> np.ndarray:
    return np.column_stack(
        [view_models[view].log_odds(_to_examples(table, view)) for view in VIEWS]
    )


def _to_examples(table: pa.Table, view: str) -> Examples:
    if view == "metadata":
        return Examples.of_lists(table[view].combine_chunks(), _NUM_FEATURES)
    packed_vectors = table[view].to_pylist()
    entries = np.frombuffer(b"".join(packed_vectors), _SPARSE_ENTRY_DTYPE)
    lengths = [len(vector) // _SPARSE_ENTRY_DTYPE.itemsize for vector in packed_vectors]
    return Examples.of(lengths, entries["feature"], _NUM_FEATURES, entries["value"])


def _extract_text_features(texts: list[bytes]) -> Iterator[tuple]:
    return (
        (_extract_content_features(text), _extract_layout_features(text))
        for text in texts
    )


def _extract_content_features(text: bytes) -> bytes:
    """Return a packed sparse vector of the square root of each hashed token's relative frequency (unit L2 norm)."""
    token_hashes = hash_words(_TOKEN_PATTERN.findall(text))
    ngram_hashes = np.sort(hash_ngrams(token_hashes, 4))
    repetitions = np.full(
        np.count_nonzero(ngram_hashes[1:] == ngram_hashes[:-1]),
        _REPETITION_FEATURE,
        np.uint16,
    )
    features, counts = np.unique(
        np.concatenate([token_hashes.astype(np.uint16), repetitions]),
        return_counts=True,
    )
    entries = np.empty(len(features), _SPARSE_ENTRY_DTYPE)
    entries["feature"], entries["value"] = features, np.sqrt(
        counts / max(counts.sum(), 1)
    )
    return entries.tobytes()


def _extract_layout_features(text: bytes) -> np.ndarray:
    """Compute page layout metrics and return the hashes of a coarse and a fine log-scale bin for each."""
    size = len(text) + 1
    num_lines = text.count(b"\n") + 1
    num_spaces = text.count(b" ")
    metrics = {
        b"size": size,
        b"line length": size / num_lines,
        b"word length": size / (num_spaces + num_lines),
        b"symbols": 100
        * (len(text) - len(text.translate(None, string.punctuation.encode())))
        / size,
        b"capitals": 100
        * (len(text) - len(text.translate(None, string.ascii_uppercase.encode())))
        / size,
        b"digits": 100
        * (len(text) - len(text.translate(None, string.digits.encode())))
        / size,
        b"compressed": 100 * len(zlib.compress(text, 1)) / size,
    }
    bins = [
        b"%b %d %d" % (name, resolution, resolution * math.log2(1 + value))
        for name, value in metrics.items()
        for resolution in (1, 4)
    ]
    return hash_words(bins).view(np.int64)
