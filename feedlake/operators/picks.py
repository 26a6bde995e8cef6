"""Per-group row selection. Rows are also reduced map-side, so skewed groups stay cheap."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Snapshot rows with the same values in these columns are duplicates.
ROW_ID_COLUMNS = ("source_file", "pos")

# The order in which snapshot rows were fetched.
FETCH_ORDER = ("fetched_at", *ROW_ID_COLUMNS)


def distinct_rows(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate on `source_file` and `pos`, shuffling only those and the given columns."""
    return snapshots.select(*ROW_ID_COLUMNS, *columns).distinct()


def get_last_rows(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[Column | str],
    *aggregates: Column,
    order: Sequence[Column | str] = FETCH_ORDER,
) -> DataFrame:
    """Return `values` from each group's last row, including nulls, plus any extra aggregates."""
    return _select_row_per_group(
        df, keys, F.max_by(F.struct(*values), F.struct(*order)), aggregates
    )


def get_first_rows(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[Column | str],
    *aggregates: Column,
    order: Sequence[Column | str] = FETCH_ORDER,
) -> DataFrame:
    """Return `values` from each group's first row, including nulls, plus any extra aggregates."""
    return _select_row_per_group(
        df, keys, F.min_by(F.struct(*values), F.struct(*order)), aggregates
    )


def latest_posts(snapshots: DataFrame, *values: Column | str) -> DataFrame:
    """Return the given values from the latest snapshot of each valid (positive) `post_id`."""
    return get_last_rows(snapshots.where("post_id > 0"), ["post_id"], values)


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `place`.

    For `k` up to 1,000, Spark applies the per-group limit in each map task, before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(f"place <= {k}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_grand_total(
    totals: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a grand total row with zero counts to a cube or rollup whose input was empty."""
    zeros = totals.sparkSession.range(0, 1, 1, 1).selectExpr(
        *[f"0L AS {name}" for name in count_columns]
    )
    combined = totals.withColumn("_is_real", F.lit(True)).unionByName(
        zeros, allowMissingColumns=True
    )
    return get_last_rows(
        combined, keys, totals.columns[len(keys) :], order=["_is_real"]
    )


def _select_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    grouped = df.groupBy(*keys).agg(row_selector.alias("_picked"), *aggregates)
    return grouped.select(*keys, "_picked.*", *grouped.columns[len(keys) + 1 :])
