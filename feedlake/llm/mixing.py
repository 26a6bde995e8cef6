"""Mixing sources to target weights, with built-in functions only.

Words are summed per source, the weights turn into targets, and each target into a repetition rate.
A document is then emitted floor(rate) times, and once more if a hash of it falls below the rate's
fraction. Only sums per source are shuffled, so a hot source costs no more than any other.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.expressions import (
    WORD,
    left_join_lookup,
    unique_column_name,
    text_or_empty,
)
from feedlake.operators.joins import lookup_join
from feedlake.operators.running import RunningAggregate, with_running_aggregates
from feedlake.sources.workspace import broadcast_if_small, checkpoint, materialize

MAX_REPEATS = 3.0

# Adds a `weight` to a frame with one row per `source` and its `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Weigh sources by name; None stands for documents without a source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights cannot be negative")

    def weigh(sources: DataFrame) -> DataFrame:
        named = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*named, F.lit(default)).cast("double")
        )

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Deal the weights out in turn to the sources in order of code points, null last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("give one or more weights, none of them negative")

    def weigh(sources: DataFrame) -> DataFrame:
        before = {"turn": RunningAggregate("sum", F.lit(1), inclusive=False)}
        ranked = with_running_aggregates(
            sources, [], [F.col("source").asc_nulls_last()], before
        )
        weight = F.lit([float(w) for w in cycle])[
            (F.col("turn") % len(cycle)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("turn")

    return weigh


def plan_mix(
    documents: DataFrame,
    weigh: WeightFunction,
    budget: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """One row per `source`: its `source_size`, `weight`, `target` in words, `rate` and `seed`.

    The sources share `budget` times all words by weight. No target exceeds `max_repeats` times its
    source; the excess goes to the others, again by weight, as far as they can take it. A null
    source is a source of its own, a null text has no words, and a source without words or weight
    has rate 0. Repeated rows count as often as they occur.

    In a small source a few long documents can throw one draw far off. Each source therefore takes
    the one of `seeds` whose draw comes nearest to its target.
    """
    sized = materialize(
        documents.select(
            "source", _word_count().alias("size"), _sampling_hash().alias("lot")
        )
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    most = F.col("source_size") * float(max_repeats)
    sources = checkpoint(weigh(checkpoint(sizes))).withColumn("most", most)
    target = F.least("most", F.col("weight") * _words_per_weight(sources, budget))
    rate = F.least(
        F.try_divide(target, F.col("source_size")), F.lit(float(max_repeats))
    )
    rated = {"target": target, "rate": F.when(target > 0, rate).otherwise(0.0)}
    plan = broadcast_if_small(sources.withColumns(rated).drop("most"))

    def miss(seed: int) -> Column:
        taken = F.sum(F.col("size") * _copies(F.col("lot"), F.col("rate"), F.lit(seed)))
        return F.struct(
            F.abs(taken - F.col("target")).alias("miss"), F.lit(seed).alias("seed")
        )

    nearest = F.array_min(F.array(*map(miss, seeds)))["seed"]
    return (
        lookup_join(sized, plan, ["source"])
        .groupBy(*plan.columns)
        .agg(nearest.alias("seed"))
    )


def count_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """For every row: `doc_id`, `size`, its source's `source_size` and `target`, and `copies`.

    The draw rests on the plan, id and text alone, so reruns agree, and so do repeated rows.
    """
    planned, source = _with_plan(documents, plan)
    return planned.select(
        "doc_id",
        _word_count().alias("size"),
        f"{source}.source_size",
        f"{source}.target",
        _copies(
            _sampling_hash(), F.col(f"{source}.rate"), F.col(f"{source}.seed")
        ).alias("copies"),
    )


def mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit every row as often as `count_copies` says; sources that the plan lacks are left out.

    All columns stay. A last one, `copy`, counts from 0; if that name is taken it is `_copy`.
    """
    planned, source = _with_plan(documents, plan)
    copies = _copies(_sampling_hash(), F.col(f"{source}.rate"), F.col(f"{source}.seed"))
    numbers = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    return planned.withColumn(
        unique_column_name(planned, "copy"), F.explode(numbers)
    ).drop(source)


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def _sampling_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """What a unit of weight gets once the sources that are full have passed on their excess.

    Sources fill up in order of room per weight. Supposing that all before a given one are full
    never overstates the level, and is exact for the first that is not: the answer is the maximum.
    """
    words, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    if not words or not weight:
        return 0.0
    full = {
        "full_words": RunningAggregate("sum", F.col("most"), inclusive=False),
        "full_weight": RunningAggregate("sum", F.col("weight"), inclusive=False),
    }
    order = [F.try_divide("most", "weight"), "source"]
    filled = with_running_aggregates(sources.where("weight > 0"), [], order, full)
    level = F.try_divide(
        budget * words - F.col("full_words"), weight - F.col("full_weight")
    )
    return filled.agg(F.max(level)).first()[0]


def _with_plan(documents: DataFrame, plan: DataFrame) -> tuple[DataFrame, str]:
    figures = F.struct("source_size", "target", "rate", "seed").alias("plan")
    return left_join_lookup(
        documents, F.col("source"), broadcast_if_small(plan.select("source", figures))
    )


def _copies(lot: Column, rate: Column, seed: Column) -> Column:
    """The whole part of the rate, and one more with the probability of its fraction."""
    uniform = F.shiftrightunsigned(F.xxhash64(seed.cast("long"), lot), 11) / float(
        1 << 53
    )
    copies = F.floor(rate) + (uniform < rate - F.floor(rate)).cast("int")
    return F.coalesce(copies, F.lit(0)).cast("int")
