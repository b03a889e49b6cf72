"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Categories are predicted sequentially. Each has a linear model over the words of the text and the probabilities of
the preceding categories. Training uses out-of-fold probabilities, so a downstream model weights an upstream one by
its performance on unseen texts rather than on memorised training data.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit, lower, pmod, struct, xxhash64

from surebook.functions.quoting import identifier
from surebook.llm.linear import Examples, LinearModel, sigmoid
from surebook.llm.sampling import aggregate_labels, bounded_sample, join_sampled_rows
from surebook.llm.texts import alphanumeric_words, map_texts, hash_words
from surebook.llm.wide_linear import OccurrenceMatrix, fit_sparse_logistic
from surebook.sources.workspace import materialize

_L2_PENALTY = 0.01
# Additive smoothing: a pseudo-count of texts at the base rate for every word, so a few occurrences are weak evidence.
_PRIOR_TEXTS = 8
# A word with this log-count ratio (20 to 1) gets the same penalty as an upstream category score.
_CLEAR_RATIO = 3
# The prefix of a long word is also a feature, so that its inflections and compounds share evidence.
_STEM_BYTES = 6
_THREADS = 6


@dataclass(frozen=True)
class CategoryModel:
    """A linear model for one category, over all ``words`` in its labelled texts followed by the upstream scores."""

    words: np.ndarray
    model: LinearModel

    def predict(self, features: Examples, upstream_scores: np.ndarray) -> np.ndarray:
        """Return the category's probability for each row."""
        word_weights = np.zeros(features.width)
        word_weights[self.words], upstream_weights = np.split(
            self.model.weights, [len(self.words)]
        )
        return sigmoid(
            features.times(word_weights)
            + Examples.of_matrix(upstream_scores).times(upstream_weights)
            + self.model.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    """The per-category models in chain order, and the sorted vocabulary of word hashes that they index into."""

    vocabulary: np.ndarray
    links: dict[str, CategoryModel]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each category's probability as ``<category>_score``. Null text is scored as having no known words.

        Each word counts once, regardless of its position or the text length. All rows are preserved, including
        duplicates, and existing columns with the same names as the scores are overwritten.
        """
        scores = map_texts(lower("text"), "array<double>", self._predict)
        return docs.withColumns(
            {f"{name}_score": scores[i] for i, name in enumerate(self.links)}
        )

    def _predict(self, texts: list[bytes]) -> np.ndarray:
        hashes = list(_iter_distinct_word_hashes(texts))
        features = _encode_words(
            [len(text_hashes) for text_hashes in hashes],
            np.concatenate(hashes),
            self.vocabulary,
        )
        scores = np.empty((len(texts), 0))
        for model in self.links.values():
            scores = np.column_stack([scores, model.predict(features, scores)])
        return scores


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 4,
    sample_rows: int = 4000,
) -> ClassifierChain:
    """Train on ``labels``, which has ``doc_id`` and a 0/1 column per category. List the broadest category first.

    Training uses every word of up to ``sample_rows`` distinct texts with at least one category and as many with none,
    reweighted to their population proportions. Duplicate texts count once. Null labels are unknown, and conflicting
    labels are averaged, including across duplicates. A category without labels always scores 0.5.
    """
    texts, labels = _key_by_text_hash(docs, labels, categories)
    labelled = aggregate_labels(labels, labels, categories).withColumn(
        "is_flagged", array_max("targets") > 0
    )
    population_counts = dict(labelled.groupBy("is_flagged").count().collect())
    sampled_labels = bounded_sample(
        labelled, col("doc_id"), sample_rows, ["is_flagged"]
    )
    sample = join_sampled_rows(texts, sampled_labels).select(
        *("doc_id", "targets", "is_flagged"),
        pmod("doc_id", lit(num_folds)).alias("fold"),
        map_texts(lower("text"), "array<bigint>", _iter_distinct_word_hashes).alias(
            "words"
        ),
    )
    sample = sample.toArrow().sort_by("doc_id")

    word_hashes = sample["words"].combine_chunks()
    vocabulary = np.unique(word_hashes.flatten().to_numpy())
    features = _encode_words(
        word_hashes.value_lengths().to_numpy(),
        word_hashes.flatten().to_numpy(),
        vocabulary,
    )
    targets = np.array(sample["targets"].to_pylist(), float).reshape(
        -1, len(categories)
    )
    weights = _poststratification_weights(
        sample["is_flagged"].to_pylist(), population_counts
    )
    fold_ids = np.array(sample["fold"].to_pylist())
    # The words are now encoded as indices, so release their hashes to free memory for training.
    del sample, word_hashes
    pa.default_memory_pool().release_unused()
    return ClassifierChain(
        vocabulary,
        dict(
            zip(categories, fit_category_models(features, targets, weights, fold_ids))
        ),
    )


def fit_category_models(
    features: Examples,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    fold_ids: np.ndarray,
) -> list[CategoryModel]:
    """Fit one model per column of ``targets``, each using the out-of-fold probabilities of the preceding columns."""
    models = []
    upstream_scores = np.empty((features.size, 0))
    with ThreadPoolExecutor(_THREADS) as pool:
        occurrences = OccurrenceMatrix(features, pool.map)
        for column in targets.T:
            target, weights = np.nan_to_num(column), sample_weights * ~np.isnan(column)
            models.append(
                _fit_category_model(occurrences, upstream_scores, target, weights)
            )
            if len(models) < targets.shape[1]:
                oof_scores = np.zeros(features.size)
                for holdout in (fold_ids == fold for fold in np.unique(fold_ids)):
                    oof_scores[holdout] = _fit_category_model(
                        occurrences, upstream_scores, target, weights * ~holdout
                    ).predict(features, upstream_scores)[holdout]
                upstream_scores = np.column_stack([upstream_scores, oof_scores])
    return models


def _fit_category_model(
    occurrences: OccurrenceMatrix,
    upstream_scores: np.ndarray,
    target: np.ndarray,
    sample_weights: np.ndarray,
) -> CategoryModel:
    """Fit a logistic regression with a coefficient for every word in the rows that have a positive sample weight.

    Words with a higher log-count ratio get a smaller L2 penalty (Wang and Manning, 2012). This favours words that
    predict the category on their own over ordinary words that merely co-occur with them. The penalty is always
    finite, so a word can also get a negative coefficient.
    """
    row_mask = (sample_weights > 0).astype(float)
    pos_counts = occurrences.totals(target * row_mask)
    counts = occurrences.totals(row_mask)
    # The base rate is the category's share of words, not of texts, or long texts would make all rare words predictive.
    base_rate = (pos_counts.sum() + 1) / (counts.sum() + 2)
    log_ratio = np.log(
        (pos_counts / base_rate + _PRIOR_TEXTS)
        / ((counts - pos_counts) / (1 - base_rate) + _PRIOR_TEXTS)
    )
    scales = np.append(
        np.logaddexp(0, log_ratio - _CLEAR_RATIO) / np.log(2),
        np.ones(upstream_scores.shape[1]),
    )
    model = fit_sparse_logistic(
        occurrences, upstream_scores, target, sample_weights, _L2_PENALTY / scales**2
    )
    word_ids = np.flatnonzero(counts)
    return CategoryModel(
        word_ids,
        LinearModel(
            np.append(model.weights[word_ids], model.weights[occurrences.width :]),
            model.bias,
        ),
    )


def _key_by_text_hash(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the texts and labels with the text hash as ``doc_id``, so that duplicates count as one document."""
    text_hash = xxhash64("text")
    id_mapping = docs.select("doc_id", text_hash.alias("key")).distinct()
    packed_labels = labels.select(
        "doc_id", struct(*(col(identifier(name)) for name in categories)).alias("given")
    )
    rekeyed = packed_labels.join(id_mapping, "doc_id").select(
        col("key").alias("doc_id"), "given.*"
    )
    return docs.select(text_hash.alias("doc_id"), "text"), materialize(rekeyed)


def _poststratification_weights(
    strata: list[bool], population_counts: dict[bool, int]
) -> np.ndarray:
    """Return sample weights with mean 1 that restore each stratum's share of the population."""
    scale = len(strata) / max(sum(population_counts.values()), 1)
    stratum_weights = {
        stratum: scale * population_counts[stratum] / strata.count(stratum)
        for stratum in set(strata)
    }
    return np.array([stratum_weights[stratum] for stratum in strata])


def _iter_distinct_word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    for words in (set(alphanumeric_words(text)) for text in texts):
        stems = {word[:_STEM_BYTES] + b"-" for word in words if len(word) > _STEM_BYTES}
        yield np.sort(hash_words([*words, *stems]).view(np.int64))


def _encode_words(
    lengths: Sequence[int], hashes: np.ndarray, vocabulary: np.ndarray
) -> Examples:
    """Encode each row's word hashes as vocabulary indices, dropping out-of-vocabulary words."""
    indices = np.searchsorted(vocabulary, hashes)
    vocab_size = len(vocabulary)
    indices[np.append(vocabulary, 0)[indices] != hashes] = vocab_size
    return Examples.of(lengths, indices, vocab_size + 1).only(np.arange(vocab_size))
