"""Repartition rows to control the number of output files per table partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import lookup_join
from feedlake.sources.workspace import broadcast_if_small


def into_files(
    df: DataFrame, file_counts: DataFrame, keys: Sequence[str], bucket_by: Sequence[str]
) -> DataFrame:
    """Repartition so that each `keys` group spans at most `files` tasks, as set in `file_counts`.

    Unlike rebalancing, this never splits a small group. Within a group, rows with the same
    `bucket_by` values are co-located.
    """
    targets = broadcast_if_small(
        file_counts.selectExpr(*keys, "greatest(files, 1) AS _files")
    )
    num_groups, num_files = targets.agg(F.count("*"), F.sum("_files")).first()
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        (num_files or 0) - num_groups + min(num_groups, shuffle_partitions), 1
    )
    bucket = F.pmod(F.xxhash64(*bucket_by), F.col("_files"))
    return (
        lookup_join(df, targets, keys)
        .repartition(num_partitions, *keys, bucket)
        .drop("_files")
    )
