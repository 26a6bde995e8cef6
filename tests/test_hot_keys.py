"""Check that skew-aware operators match their standard equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import top_k
from feedlake.operators.running import (
    RunningAggregate,
    row_count,
    with_running_aggregates,
    with_skew_aware_running_aggregates,
    with_shuffled_index,
)
from tests.rows import values


@pytest.fixture(scope="module")
def rows(spark):
    """Build a skewed DataFrame in which a third of the rows have a null key."""
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id % 50) AS key",
        "nullif(id * 7919 % 101, 3) AS value",
    )


@pytest.fixture
def tuned(spark):
    """Yield a function that sets Spark SQL options for the duration of one test."""
    overridden_keys = []

    def set_sql_conf(**options):
        for name, value in options.items():
            overridden_keys.append(f"spark.sql.{name.replace('_', '.')}")
            spark.conf.set(overridden_keys[-1], value)

    yield set_sql_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.mark.parametrize("slices", [None, "id div 100"])
def test_running_aggregates_match_window_functions(rows, tuned, slices):
    tuned(adaptive_coalescePartitions_enabled=False)
    aggregates = {
        "place": row_count(),
        "total": RunningAggregate("sum", F.col("value")),
        "lowest": RunningAggregate("min", F.col("value")),
        "highest_before": RunningAggregate("max", F.col("value"), inclusive=False),
    }
    result = with_running_aggregates(
        rows, ["key"], ["id"], aggregates, slices and F.expr(slices)
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = rows.select(
        "*",
        F.row_number().over(window),
        F.zeroifnull(F.sum("value").over(window)),
        F.min("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert values(result) == values(expected.toDF(*result.columns))


def test_shuffled_index_is_contiguous_and_independent_of_partitioning(rows):
    indexed_rows = values(with_shuffled_index(rows, [], "id"), "index", "id")
    assert [index for index, _ in indexed_rows] == list(range(3000))
    assert (
        values(with_shuffled_index(rows.repartition(7), [], "id"), "index", "id")
        == indexed_rows
    )


def test_top_k_limits_groups_before_shuffle(rows, capsys):
    top_k(rows, ["key"], ["value"], 3).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_lookup_join_splits_skewed_partitions_between_aggregations(
    spark, tuned, capsys
):
    tuned(
        autoBroadcastJoinThreshold=-1,
        adaptive_advisoryPartitionSizeInBytes="8KB",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="8KB",
    )
    facts = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "hash(id) x"
    )
    key_counts = facts.groupBy("key").count()
    result = (
        lookup_join(facts, key_counts, ["key"])
        .groupBy("key")
        .agg(F.max("x"), F.max("count"))
    )
    assert max(row[2] for row in result.collect()) == 36_001
    result.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("task_rows", [100, 10_000], ids=["one hot group", "none"])
def test_skew_handling_preserves_running_aggregates(rows, task_rows):
    aggregates = {
        "before": RunningAggregate("sum", F.col("value"), inclusive=False),
        "least": RunningAggregate("min", F.col("value")),
    }
    result = with_skew_aware_running_aggregates(
        rows, ["key"], ["id"], aggregates, task_rows
    )
    assert values(result) == values(
        with_running_aggregates(rows, ["key"], ["id"], aggregates)
    )
