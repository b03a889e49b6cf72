"""Bounded training samples whose size is independent of the corpus size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    broadcast,
    col,
    exists,
    greatest,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from surebook.functions.quoting import identifier
from surebook.operators.joins import Lookup
from surebook.sources.workspace import materialize

_OVERSAMPLING_FACTOR = 1.3
_EXTRA_SAMPLE_ROWS = 30


def bounded_sample(
    df: DataFrame,
    key: Column,
    limit: int,
    strata: Sequence[str] = (),
    cost: Column | None = None,
) -> DataFrame:
    """Sample up to ``limit`` rows per stratum, deduplicated by ``key``. Sampling is hash-based and deterministic.

    With ``cost``, rows are sampled until their cumulative cost reaches the limit. A first pass estimates the size of
    each stratum, so that little more than the sample itself is shuffled.
    """
    hashed = df.select(
        xxhash64(lit(0), *strata).alias("stratum"),
        (xxhash64(key) / 2.0**64 + 0.5).alias("ticket"),
        (lit(1) if cost is None else cost).alias("cost"),
        struct("*").alias("record"),
    )
    quota = (
        _OVERSAMPLING_FACTOR * limit / greatest(avg("cost"), lit(1))
        + _EXTRA_SAMPLE_ROWS
    )
    fractions = materialize(
        hashed.groupBy("stratum").agg(
            (quota / approx_count_distinct("ticket")).alias("share")
        )
    )
    sampled = (
        Lookup(fractions, ["stratum"]).join(hashed, "inner").filter("ticket <= share")
    )
    deduped = sampled.groupBy("stratum", "ticket").agg(
        F.min("cost").alias("cost"), F.min("record").alias("record")
    )
    preceding_cost = F.sum("cost").over(
        Window.partitionBy("stratum").orderBy("ticket")
    ) - col("cost")
    return (
        deduped.withColumn("spent", preceding_cost)
        .filter(col("spent") < limit)
        .select("record.*")
    )


def aggregate_labels(
    labels: DataFrame, docs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per labelled ``doc_id`` in ``docs``, with the mean of each 0/1 column in the ``targets`` array.

    Conflicting labels are averaged into a soft label. A null label is treated as unknown, not as 0.
    """
    means = array(*(avg(col(identifier(name)).cast("double")) for name in columns))
    soft_labels = (
        labels.groupBy("doc_id")
        .agg(means.alias("targets"))
        .filter(exists("targets", isnotnull))
    )
    return materialize(soft_labels.join(docs.select("doc_id").distinct(), "doc_id"))


def join_sampled_rows(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Broadcast-join a bounded ``sample`` of ids to ``df``, keeping one row per ``doc_id``."""
    joined = df.join(broadcast(sample), "doc_id").select(
        "doc_id", struct("*").alias("record")
    )
    return (
        joined.groupBy("doc_id").agg(F.min("record").alias("record")).select("record.*")
    )
