"""Running aggregates over groups of any size.

A standard window sorts each group in a single task. This module range-partitions each group into
slices, aggregates each slice independently, then offsets it by the totals of the preceding slices.
Ranks, cumulative sums, lag and as-of lookups are all special cases.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.joins import lookup_join
from feedlake.sources.workspace import broadcast_if_small, checkpoint

# Maximum group size, in rows, to sort in a single task.
TASK_ROWS = 1_000_000

# Maps each kind to its aggregate function and a function that merges two partial results.
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right, F.lit(0))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


class RunningAggregate(NamedTuple):
    """A cumulative aggregate within a group, which includes the current row if `inclusive`."""

    kind: Literal["sum", "min", "max"]
    value: Column
    inclusive: bool = True


def row_count() -> RunningAggregate:
    """Return a running aggregate for the 1-based row number within a group."""
    return RunningAggregate("sum", F.lit(1))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    slices: Column | None = None,
) -> DataFrame:
    """Add running aggregates within each group. Null keys form a group like any other value.

    Args:
        df: The input. It is read twice, so checkpoint it first if it is expensive to compute.
        keys: The grouping columns; empty to treat all rows as one group.
        order: The sort order within a group.
        aggregates: The aggregates to add, keyed by output column name.
        slices: A coarse bucket that is non-decreasing in `order`, such as a timestamp's hour. If
            omitted, Spark samples the rows to find even ranges, which costs an extra shuffle.
    """
    columns = df.columns
    if slices is None:
        # Sampled range bounds are nondeterministic; checkpoint so both reads see the same slices.
        range_partitioned = df.repartitionByRange(*keys, *order)
        df = checkpoint(range_partitioned.withColumn("_range", F.spark_partition_id()))
        slices = F.col("_range")
    sliced = df.withColumn("_slice", F.struct(*keys, slices.alias("_position")))

    slice_window = Window.partitionBy("_slice").orderBy(*order)
    preceding_slices = (
        Window.partitionBy(*[f"_slice.{key}" for key in keys])
        .orderBy("_slice._position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = []
    offsets = []
    local_aggs = {}
    combined_aggs = []
    for name, (kind, value, inclusive) in aggregates.items():
        aggregate, combine = _AGGREGATE_FUNCTIONS[kind]
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        totals.append(aggregate(value).alias(name))
        offsets.append(aggregate(name).over(preceding_slices).alias(f"_before_{name}"))
        local_aggs[f"_local_{name}"] = aggregate(value).over(running_window)
        combined_aggs.append(
            combine(F.col(f"_before_{name}"), F.col(f"_local_{name}")).alias(name)
        )

    # Most groups have one slice, and a group's first slice needs no offset.
    has_preceding = F.count("*").over(preceding_slices) > 0
    slice_offsets = (
        sliced.groupBy("_slice")
        .agg(*totals)
        .select("_slice", *offsets, has_preceding.alias("_has_earlier"))
        .where("_has_earlier")
    )
    return (
        sliced.withColumns(local_aggs)
        .join(slice_offsets, "_slice", "left")
        .select(*columns, *combined_aggs)
    )


def with_skew_aware_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    max_rows_per_task: int = TASK_ROWS,
) -> DataFrame:
    """Deduplicate and add the same columns as `with_running_aggregates`, for mostly small groups.

    Group sizes are counted first, and only groups larger than `max_rows_per_task` are sliced. The
    rest need a single shuffle, shared by the deduplication and a standard window.
    """
    group_sizes = df.groupBy(*keys).count()
    hot_keys = broadcast_if_small(
        group_sizes.where(F.col("count") > max_rows_per_task).select(*keys)
    )
    group_window = Window.partitionBy(*keys).orderBy(*order)
    window_aggs = {}
    for name, (kind, value, inclusive) in aggregates.items():
        aggregate, combine = _AGGREGATE_FUNCTIONS[kind]
        running_window = group_window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        window_aggs[name] = combine(F.lit(None), aggregate(value).over(running_window))
    small_groups = (
        lookup_join(df, hot_keys, keys, "left_anti")
        .repartition(*keys)
        .distinct()
        .withColumns(window_aggs)
    )
    if hot_keys.isEmpty():
        return small_groups
    large_groups = lookup_join(df, hot_keys, keys, "left_semi").distinct()
    return small_groups.unionByName(
        with_running_aggregates(large_groups, keys, order, aggregates)
    )


def with_shuffled_index(
    df: DataFrame, keys: Sequence[str], id_column: str, seed: int = 0
) -> DataFrame:
    """Add a 0-based `index` within each group, in a pseudorandom order determined by `seed`.

    Rows are ordered by a hash of `id_column`, whose leading bits give evenly sized slices.
    """
    id_hash = F.xxhash64(F.lit(seed), id_column)
    index_agg = {"index": RunningAggregate("sum", F.lit(1), inclusive=False)}
    return with_running_aggregates(
        df, keys, [id_hash, id_column], index_agg, slices=F.shiftright(id_hash, 50)
    )


def explode_steps(
    df: DataFrame, count_column: str, chunk_size: int = 4096
) -> DataFrame:
    """Repeat each row `count_column` times, adding a 0-based `step`. Counts must be positive.

    Long sequences are split into chunks so that several tasks can expand them.
    """
    chunk_end_sql = f"least(_first + {chunk_size}, {count_column}) - 1"
    return (
        df.selectExpr(
            "*", f"explode(sequence(0L, {count_column} - 1, {chunk_size})) AS _first"
        )
        .hint("rebalance")
        .selectExpr(
            "* EXCEPT (_first)", f"explode(sequence(_first, {chunk_end_sql})) AS step"
        )
    )
