"""Mixing sources to target weights by weighted fair queueing, in built-in functions only.

Each source is a queue of its documents in shuffled order, repeated for as many epochs as are allowed. A document
finishes at the virtual time (words of its source up to and including it) / (the source's target). All queues are
merged by finish time and the stream is cut at the budget. Every prefix of the stream thus holds the sources in
their target proportions, to within about a document each.

Both running totals are range-sorted and sliced, so a source may be any size. They move no texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    xxhash64,
    zeroifnull,
)

from surebook.llm.rows import pack_records, row_key
from surebook.operators.joins import Lookup, join_on
from surebook.operators.ordered import SlicedWindow, row_index, preceding_sum
from surebook.sources.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """The mix holds ``budget_share`` of the corpus's words, and no document more than ``epochs`` times.

    ``weights`` has ``source`` and ``weight``. Null is a source like any other, and the weights of a repeated source
    add up. A source without a positive weight gives nothing. What a source cannot supply goes to the others by weight.
    """

    weights: DataFrame
    budget_share: float = 1.0
    epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.epochs < 1 or self.budget_share < 0:
            raise ValueError(
                "A mix needs at least one epoch and a budget that is not negative."
            )


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A table of weights that deals out ``cycle`` again and again to the sources, by code point and with null last."""
    sources = materialize(docs.select("source").distinct())
    by_name = SlicedWindow(
        sources,
        [isnull("source").cast("int"), coalesce(col("source").cast("string"), lit(""))],
    )
    ranked = by_name.annotate(sources, rank=row_index())
    return ranked.select(
        "source", lit(list(cycle))[col("rank") % len(cycle)].alias("weight")
    )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """For each row: ``doc_id``, ``source``, its ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Documents are taken whole. One without words is never taken. Repeats of a row queue separately. The result does
    not depend on how the input is ordered or split: equal finish times are decided by the shuffle's hash. Other columns
    are ignored, and an empty table gives no rows.
    """
    rows, stream = _build_schedule(docs.select("doc_id", "text", "source"), recipe)
    counted = rows.join(stream.groupBy("row").count(), "row", "left")
    return counted.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "ifnull(count, 0) AS copies",
    )


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The stream that ``plan_mix`` describes, in order: one row per copy, with its ``epoch`` and ``position``.

    Those two replace any columns of their names. All others pass through.
    """
    _, stream = _build_schedule(docs, recipe)
    turns = materialize(stream.select("row_key", "epoch", "position"))
    copies = turns.join(
        pack_records(docs).dropDuplicates(["row_key"]), "row_key"
    ).orderBy("position")
    record = (
        col("record")
        .withField("epoch", col("epoch"))
        .withField("position", col("position"))
    )
    return copies.select(record.alias("record")).select("record.*")


def _build_schedule(docs: DataFrame, recipe: MixConfig) -> tuple[DataFrame, DataFrame]:
    """All rows with their sizes and targets, and the turns that fit the budget."""
    sized = docs.select(
        "doc_id",
        "source",
        zeroifnull(regexp_count("text", lit(_WORD_PATTERN)))
        .cast("bigint")
        .alias("size"),
        xxhash64(lit(recipe.seed), "doc_id", "text", "source").alias("ticket"),
        row_key().alias("row_key"),
        monotonically_increasing_id().alias("row"),
    )
    sized = materialize(sized)
    targets, budget = _compute_source_targets(sized, recipe)
    rows = Lookup(targets, ["source"], match_nulls=True).join(sized)

    shuffled = SlicedWindow(sized, [col("ticket"), col("row")], key=["source"])
    queued = shuffled.annotate(
        rows.filter("size > 0 AND target > 0"), ahead=preceding_sum(col("size"))
    )
    finish = (col("epoch") * col("source_size") + col("ahead") + col("size")) / col(
        "target"
    )
    turns = queued.withColumn(
        "epoch", explode(sequence(lit(0), lit(recipe.epochs - 1)))
    )
    turns = materialize(
        turns.select(
            "row", "row_key", "size", "ticket", "epoch", finish.alias("finish")
        )
    )

    by_finish = SlicedWindow(
        turns, [col(name) for name in ("finish", "ticket", "epoch", "row")]
    )
    stream = by_finish.annotate(
        turns, spent=preceding_sum(col("size")), position=row_index()
    )
    return rows, stream.filter(col("spent") + col("size") <= budget)


def _compute_source_targets(
    sized: DataFrame, recipe: MixConfig
) -> tuple[DataFrame, float]:
    """Each source's size and target, and the budget.

    Sources run dry in the order of supply per weight. For each point in that order, the level is the words per unit
    of weight that spend the budget if all earlier sources have run dry. The true level is the highest of these.
    """
    weights = (
        recipe.weights.filter("weight > 0")
        .groupBy("source")
        .agg(expr("double(sum(weight)) AS weight"))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(join_on(sizes, weights, ["source"], "left", match_nulls=True))
    words, all_weights = sources.selectExpr(
        "ifnull(sum(source_size), 0)", "ifnull(sum(weight), 0)"
    ).first()
    budget = recipe.budget_share * words
    supply = recipe.epochs * col("source_size")
    weight = col("weight")

    wanted = sources.filter(weight > 0)
    drying = SlicedWindow(wanted, [supply / weight, xxhash64("source")])
    ranked = drying.annotate(
        wanted, supplied=preceding_sum(supply), retired=preceding_sum(weight)
    )
    levels = (budget - col("supplied")) / greatest(all_weights - col("retired"), weight)
    level = ranked.select(F.max(levels)).first()[0] or 0.0
    target = least(supply, level * zeroifnull(weight))
    return sources.select("source", "source_size", target.alias("target")), budget
