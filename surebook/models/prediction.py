"""Training, evaluation and scoring for the lapse model.

Folds are assigned by policy ID, so duplicate records of a policy never leak across a train/test split.
"""

import logging
import math
from datetime import date
from functools import partial

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, least, log, try_divide

from surebook.functions.dates import rounded_years
from surebook.functions.draws import KeyedRandom
from surebook.functions.numbers import integer_divide
from surebook.lapse.experience import get_exposed_policies
from surebook.models.lapse_model import INPUT_COLUMNS, LapseModel, encode, logistic
from surebook.operators.frames import union_all
from surebook.operators.ordered import SlicedWindow, row_index, preceding_sum
from surebook.policy.gold import (
    PRIOR_VALUATION_DATE,
    VALUATION_DATE,
    eligible,
    enrich,
    filter_in_force,
)
from surebook.session import run_concurrently
from surebook.sources.stores import Store
from surebook.sources.workspace import checkpoint, materialize

logger = logging.getLogger(__name__)

FOLDS = 5
FOLD_SEED = 42
_IS_TEST = "fold = 0"

_FEWEST_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 1_000_000
# A logistic fit caches about 175 bytes per training row, so this is about 500 MB.
_CACHED_ROWS_PER_CORE = 3_000_000


def _with_fold(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "fold", KeyedRandom("policy_id", FOLD_SEED).index("fold", FOLDS)
    )


def _prepare_labelled_data(records: DataFrame, valuation_date: date) -> DataFrame:
    """Materialise the labelled model inputs so that the source data is read only once."""
    df = _with_fold(enrich(eligible(records), valuation_date))
    return materialize(
        df.select(
            "row_key",
            "policy_id",
            "fold",
            "is_lapsed",
            "policy_duration_years",
            *INPUT_COLUMNS,
        )
    )


def _rebalance_partitions(df: DataFrame, count: int, num_cores: int) -> DataFrame:
    """Repartition a large DataFrame evenly across cores, as each training iteration waits for its slowest task."""
    if count < num_cores * _FEWEST_ROWS_PER_TASK:
        return df
    return df.repartition(
        num_cores * math.ceil(count / (num_cores * _MOST_ROWS_PER_TASK)), "row_key"
    )


def _max_concurrent_fits(count: int, num_cores: int) -> int:
    """Return how many folds can cache their training data at once. Each training iteration scans all of it."""
    num_train_rows = max(count - count // FOLDS, 1)
    return min(max(num_cores * _CACHED_ROWS_PER_CORE // num_train_rows, 1), FOLDS)


def evaluate_folds(scored_df: DataFrame) -> DataFrame:
    """Compute ``records``, exact ``auc`` and ``log_loss`` per fold. The AUC is null unless both classes are present."""
    true_class_probability = F.expr(
        "greatest(if(is_lapsed, lapse_probability, 1 - lapse_probability), 1e-15)"
    )
    score_stats = scored_df.groupBy("fold", "lapse_probability").agg(
        F.expr("double(count_if(is_lapsed)) AS lapses"),
        F.expr("double(count_if(NOT is_lapsed)) AS stays"),
        F.sum(-log(true_class_probability)).alias("loss"),
    )
    score_stats = checkpoint(score_stats)
    return (
        SlicedWindow(score_stats, [col("lapse_probability")], ["fold"])
        .annotate(score_stats, lower_stays=preceding_sum(col("stays")))
        .withColumn("outranked", F.expr("lower_stays + stays / 2"))
        .groupBy("fold")
        .agg(
            F.expr("bigint(sum(lapses + stays)) AS records"),
            F.expr(
                "try_divide(sum(lapses * outranked), sum(lapses) * sum(stays)) AS auc"
            ),
            F.expr("sum(loss) / sum(lapses + stays) AS log_loss"),
        )
    )


def _log_fold_metrics(held_out: DataFrame) -> None:
    for metrics in sorted(evaluate_folds(held_out).collect()):
        logger.info("Held-out fold %d: %d records, AUC %s, log loss %s", *metrics)


def _train(
    labelled_df: DataFrame, classifier: Classifier, model_path: str
) -> LapseModel:
    """Fit on the training folds, then save the model and log its metrics on the test fold."""
    model = LapseModel.fit(labelled_df.filter(f"NOT {_IS_TEST}"), classifier)
    log_metrics = partial(_log_fold_metrics, model.score(labelled_df.filter(_IS_TEST)))
    run_concurrently(
        labelled_df.sparkSession, [partial(model.save, model_path), log_metrics]
    )
    return model


def train_and_score(
    records: DataFrame,
    classifier: Classifier,
    model_path: str,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Train on 80% of the eligible policies, save the model, log metrics on the rest and score both splits."""
    labelled_df = _prepare_labelled_data(records, valuation_date)
    model = _train(labelled_df, classifier, model_path)
    split_expr = f"if({_IS_TEST}, 'test', 'train') AS split"
    return model.score(labelled_df).selectExpr(
        "row_key", "policy_id", "is_lapsed", split_expr, "lapse_probability"
    )


def cross_validate(
    records: DataFrame, classifier: Classifier, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Return an out-of-fold prediction for each eligible record and log each fold's metrics.

    Features are encoded once for all folds. Fewer folds are fitted concurrently on larger inputs.
    """
    spark = records.sparkSession
    labelled_df = _prepare_labelled_data(records, valuation_date)
    count = labelled_df.count()
    num_cores = spark.sparkContext.defaultParallelism
    encoded_df = encode(
        _rebalance_partitions(labelled_df, count, num_cores), classifier
    )
    encoded_df = checkpoint(
        encoded_df.select("row_key", "fold", "is_lapsed", "features")
    )

    def score_fold(fold: int) -> DataFrame:
        model = LapseModel.fit(
            encoded_df.filter(f"fold != {fold}"), classifier.copy(), encoded=True
        )
        return model.score(encoded_df.filter(f"fold = {fold}")).drop("features")

    scored_folds = run_concurrently(
        spark,
        [partial(score_fold, fold) for fold in range(FOLDS)],
        _max_concurrent_fits(count, num_cores),
    )
    scored_df = checkpoint(union_all(scored_folds))
    _log_fold_metrics(scored_df)
    return scored_df


def calibration_by_decile(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and actual lapses by risk decile, highest risk first, with each decile's ``lift``."""
    total_count, overall_rate = (
        scored_df.selectExpr(expr).scalar()
        for expr in ("count(*)", "avg(int(is_lapsed))")
    )
    # Clamp the mean: rounding error can push the mean of tied scores outside their range and above the previous decile.
    score = col("lapse_probability")
    mean_score = least(greatest(avg(score), F.min(score)), F.max(score))
    return (
        _with_risk_rank(scored_df)
        .withColumn(
            "decile",
            (1 + integer_divide((col("risk_rank") - 1) * 10, total_count)).cast("int"),
        )
        .groupBy("decile")
        .agg(
            F.count("*").alias("records"),
            count_if("is_lapsed").alias("lapses"),
            mean_score.alias("mean_score"),
        )
        .withColumn("lift", try_divide(F.expr("lapses / records"), overall_rate))
        .orderBy("decile")
    )


def train_on_last_year(
    prior_df: DataFrame,
    current_df: DataFrame,
    model_path: str,
    prior_date: date = PRIOR_VALUATION_DATE,
) -> None:
    """Train on the prior extract's active policies, labelled by whether they have since lapsed, and save the model."""
    exposed_df = get_exposed_policies(
        prior_df, current_df, [*INPUT_COLUMNS, "policy_start_date"]
    )
    labelled_df = exposed_df.withColumn(
        "policy_duration_years", rounded_years("policy_start_date", prior_date)
    )
    _train(checkpoint(_with_fold(labelled_df)), logistic(), model_path)


def rank_for_retention(
    records: DataFrame,
    model_path: str,
    score_store: Store,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Rank all valid in-force records using a saved model, then overwrite and return the score table."""
    scored_df = LapseModel.load(model_path).score(
        enrich(filter_in_force(records), valuation_date)
    )
    return score_store.replace(
        _with_risk_rank(
            checkpoint(scored_df.select("row_key", "policy_id", "lapse_probability"))
        )
    )


def _with_risk_rank(scored_df: DataFrame) -> DataFrame:
    """Add a 1-based ``risk_rank``, ordered by descending probability and then ascending ``row_key``."""
    window = SlicedWindow(scored_df, [-col("lapse_probability"), col("row_key")])
    return window.annotate(scored_df, riskier=row_index()).selectExpr(
        *scored_df.columns, "riskier + 1 AS risk_rank"
    )
