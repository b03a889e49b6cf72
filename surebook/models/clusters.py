"""Clustered model points: compress the in-force book into a small set of representative policies."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, log, min_by

from surebook.functions.dates import years_since
from surebook.operators.frames import literal_array
from surebook.policy.gold import VALUATION_DATE, filter_in_force
from surebook.sources.stores import Store

CLUSTER_FEATURES = ("age", "duration", "log_cover")
CENTRE_COLUMNS = [f"centre_{name}" for name in CLUSTER_FEATURES]


def cluster_book(
    records: DataFrame,
    num_clusters: int = 50,
    valuation_date: date = VALUATION_DATE,
    seed: int = 1,
) -> DataFrame:
    """Assign each complete, valid, in-force record to the nearest of at most ``num_clusters`` k-means centres.

    Age, duration and log sum assured are standardised so that they carry equal weight. Centres are reported
    in the original units, and ``distance`` is the record's squared standardised distance to its centre.
    """
    duration = years_since("policy_start_date", valuation_date).alias("duration")
    log_cover = log("sum_assured_gbp").alias("log_cover")
    features_df = (
        filter_in_force(records)
        .select("row_key", "sum_assured_gbp", "age", duration, log_cover)
        .dropna()
    )
    stats = _compute_scaling_stats(features_df)
    if stats is None:
        null_columns = {
            name: lit(None).cast("double") for name in [*CENTRE_COLUMNS, "distance"]
        }
        return features_df.withColumns(
            {"cluster_id": lit(None).cast("int"), **null_columns}
        )
    standardised = [
        (col(name) - mean) / stddev for name, (mean, stddev) in stats.items()
    ]
    vectors_df = features_df.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, solver="row", predictionCol="cluster_id"
    ).fit(vectors_df)
    means, stddevs = np.array(list(stats.values())).T
    centres = [
        dict(zip(CENTRE_COLUMNS, means + stddevs * centre))
        for centre in model.clusterCenters()
    ]
    centre = get(
        literal_array(centres, ", ".join(f"{name} double" for name in CENTRE_COLUMNS)),
        "cluster_id",
    )
    distance = sum(
        ((col(name) - col(f"centre_{name}")) / stddev) ** 2
        for name, (_, stddev) in stats.items()
    )
    clustered_df = model.transform(vectors_df).withColumn("centre", centre)
    return clustered_df.select(
        *features_df.columns, "cluster_id", "centre.*"
    ).withColumn("distance", distance)


def _compute_scaling_stats(
    features_df: DataFrame,
) -> dict[str, tuple[float, float]] | None:
    """Return each feature's mean and standard deviation, or None for empty input. Constant features scale to 0."""
    summary = features_df.selectExpr(
        *(
            f"if(min({name}) < max({name}), array(avg({name}), stddev_pop({name})), array(min({name}), 1D)) AS {name}"
            for name in CLUSTER_FEATURES
        )
    ).collect()[0]
    return (
        None
        if summary.age[0] is None
        else {name: tuple(summary[name]) for name in CLUSTER_FEATURES}
    )


def compress_book(records: DataFrame, model_point_store: Store) -> DataFrame:
    """Cluster the book, store one representative per cluster and return the clustered records."""
    clustered_df = cluster_book(records)
    model_point_store.replace(select_representatives(clustered_df))
    return clustered_df


def select_representatives(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's centre, the key of the record nearest to it, the policy count and the total sum assured."""
    return clustered_df.groupBy("cluster_id", *CENTRE_COLUMNS).agg(
        min_by("row_key", "distance").alias("nearest_row_key"),
        count("*").alias("policy_count"),
        F.sum("sum_assured_gbp").alias("total_sum_assured"),
    )
