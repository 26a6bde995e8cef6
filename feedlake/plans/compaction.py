"""Compaction of each day's small hourly files into a few large ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.errors import DataQualityError
from feedlake.functions.numbers import null_to_zero
from feedlake.functions.times import (
    HOUR_PARTS,
    truncate_to_date,
    day_partition,
    partition_columns,
)
from feedlake.operators.layout import into_files
from feedlake.schemas import POSTS, SNAPSHOT_LINEAGE
from feedlake.session import run_concurrently
from feedlake.sources.compacted import CompactableTable
from feedlake.sources.partitioned import Partition
from feedlake.sources.tables import read_snapshots
from feedlake.sources.workspace import checkpoint, resolve_output_folder

TARGET_FILE_BYTES = 128 << 20

_TAG_DAY_KEYS = ["tag", "fetch_date"]


def compact_table(
    table: CompactableTable,
    order: list[str],
    before: date = date.max,
    target_bytes: int = TARGET_FILE_BYTES,
) -> set[Partition]:
    """Compact the day partitions earlier than `before` that have too many files, and return them.

    File listing is skipped for days that are already compacted. New files are sorted by the `order`
    columns. Readers are switched to them only if every day reads back with the same row count and
    checksum, and there were no concurrent writes to it.
    """
    cutoff = day_partition(before)
    candidate_days = [
        day for day in table.loose_days() if all(day[-3:]) and day[-3:] < cutoff
    ]
    if not candidate_days:
        return set()
    partition_keys = list(table.partition_by[: len(candidate_days[0])])
    fragmented = checkpoint(
        table.read(candidate_days, files=True)
        .select(*partition_keys, "file_path", "file_size")
        .distinct()
        .groupBy(*partition_keys)
        .agg(
            F.count("*").alias("found"),
            F.ceil(F.sum("file_size") / target_bytes).alias("files"),
        )
        .where("found > files")
    )
    days = {tuple(row) for row in fragmented.select(*partition_keys).collect()}
    if not days:
        return days

    original = table.read(days)
    compacted = into_files(
        original, fragmented, partition_keys, order
    ).sortWithinPartitions(*partition_keys, *order)
    generation, expected = run_concurrently(
        table.spark,
        lambda: table.write_generation(compacted),
        lambda: _compute_daily_checksums(original, partition_keys),
    )
    actual = _compute_daily_checksums(
        table.read_generations(dict.fromkeys(days, generation)), partition_keys
    )
    if mismatches := expected ^ actual:
        raise DataQualityError(
            f"compaction changed the rows of {mismatches.pop()[: len(partition_keys)]}"
        )
    if set(table.read(days).inputFiles()) != set(original.inputFiles()):
        raise DataQualityError(
            f"{table.path} was written to while it was being compacted"
        )
    table.switch(days, generation)
    return days


def snapshot_archive(spark: SparkSession, path: str) -> CompactableTable:
    """Return the table of raw post snapshots, partitioned by tag, day and hour."""
    return CompactableTable(
        spark, path, {**POSTS.flat, **SNAPSHOT_LINEAGE}, ("tag", *HOUR_PARTS)
    )


def silver_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write post snapshots by hour, compact them, and summarize the stored data per tag and day."""
    archive = snapshot_archive(
        spark, f"{resolve_output_folder(spark, out_dir)}/post_archive"
    )
    snapshots = read_snapshots(spark, data_dir, POSTS)
    archive.replace(snapshots.distinct().withColumns(partition_columns("fetched_at")))

    def read_archive() -> DataFrame:
        return archive.read(files=True).withColumn(
            "fetch_date", truncate_to_date("fetched_at")
        )

    def count_files(alias: str) -> DataFrame:
        return (
            read_archive()
            .groupBy(*_TAG_DAY_KEYS)
            .agg(F.count_distinct("file_path").alias(alias))
        )

    files_before = checkpoint(count_files("files_before"))
    compact_table(archive, ["fetched_at", "source_file"])
    daily_stats = (
        read_archive()
        .groupBy(*_TAG_DAY_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.expr("bigint(bit_count(bit_or(1 << hour(fetched_at)))) AS hours"),
            F.count_distinct("source_file").alias("source_files"),
            F.count_distinct("post_id").alias("posts"),
            F.sum(null_to_zero("score")).alias("score_sum"),
        )
    )
    return daily_stats.join(files_before, _TAG_DAY_KEYS).join(
        count_files("files_after"), _TAG_DAY_KEYS
    )


def _compute_daily_checksums(rows: DataFrame, partition_keys: list[str]) -> set[tuple]:
    """Return each day's row count and a checksum that ignores row order but not duplicates."""
    map_columns = {name for name, dtype in rows.dtypes if dtype.startswith("map")}
    hash_inputs = [
        F.map_entries(name) if name in map_columns else name for name in rows.columns
    ]
    checksum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(20)"))
    return {
        tuple(row)
        for row in rows.groupBy(*partition_keys).agg(F.count("*"), checksum).collect()
    }
