"""Queries that fit models on the extracts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from surebook.models import clusters, factors, prediction
from surebook.models.lapse_model import boosted_trees, logistic
from surebook.sources.stores import PathTable
from surebook.sources.tables import EXTRACTS, read_table, read_tables
from surebook.sources.workspace import new_scratch_path


def lapse_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed counts and fitted multiplicative lapse rates by product, channel and duration band."""
    return factors.fit_factor_table(read_table(spark, data_dir, "policyholders"))


def lapse_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lapse odds ratios for age, duration, smoking status, product and channel."""
    return factors.fit_odds_ratios(read_table(spark, data_dir, "policyholders"))


def lapse_model_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every eligible record with a logistic regression fitted on the training split only."""
    records = read_table(spark, data_dir, "policyholders")
    return prediction.train_and_score(
        records, logistic(), new_scratch_path(spark, "lapse-model")
    )


def lapse_model_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every eligible record with gradient-boosted trees fitted on the training split only."""
    records = read_table(spark, data_dir, "policyholders")
    return prediction.train_and_score(
        records, boosted_trees(), new_scratch_path(spark, "lapse-model")
    )


def lapse_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration and lift of the cross-validated logistic model, by risk decile."""
    scored_df = prediction.cross_validate(
        read_table(spark, data_dir, "policyholders"), logistic()
    )
    return prediction.calibration_by_decile(scored_df)


def lapse_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank in-force policies by next year's lapse probability, using a model trained on last year's lapses."""
    prior_df, current_df = read_tables(spark, data_dir, *EXTRACTS)
    scratch_dir = new_scratch_path(spark, "retention")
    prediction.train_on_last_year(prior_df, current_df, f"{scratch_dir}/model")
    return prediction.rank_for_retention(
        current_df, f"{scratch_dir}/model", PathTable(f"{scratch_dir}/scores")
    )


def model_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the in-force book, store one representative per cluster and return each record's cluster centre."""
    records = read_table(spark, data_dir, "policyholders")
    model_point_store = PathTable(new_scratch_path(spark, "model-points"))
    return clusters.compress_book(records, model_point_store).select(
        "row_key", "cluster_id", *clusters.CENTRE_COLUMNS
    )
