"""Bronze to silver: clean raw pages into the typed posts and communities tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import EXPORTED_AT, Run
from feedlake.errors import DataQualityError
from feedlake.functions.keys import parent_prefix
from feedlake.functions.times import partition_columns
from feedlake.operators.clean import (
    filter_accepted,
    compute_page_metrics,
    filter_quarantined,
    read_pages,
    to_silver,
)
from feedlake.operators.extract import flatten_pages
from feedlake.operators.picks import ROW_ID_COLUMNS
from feedlake.operators.quality import apply_rules
from feedlake.schemas import COMMUNITIES, ENTITIES, POSTS, Entity
from feedlake.session import run_concurrently
from feedlake.sources.lake import FILE_COLUMNS, Lake, Layers, with_audit_columns
from feedlake.sources.partitioned import Partition, PartitionedTable, WriteResult
from feedlake.sources.tables import read_table
from feedlake.sources.workspace import (
    broadcast_if_small,
    checkpoint,
    resolve_output_folder,
    repartition_small_scan,
    staging,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverReport:
    """Results of a cleaning step: file and row counts, and the changed days per source."""

    quarantined: int
    extracted: int
    dropped: int
    written: int
    days: dict[str, set[date]]


def clean_bronze(
    lake: Lake,
    run: Run,
    folders: DataFrame | Sequence[str] | None = None,
    entities: Sequence[Entity] = ENTITIES,
    batch: str | None = None,
) -> SilverReport:
    """Refresh silver from all of bronze, or from the given folders only.

    The smallest readable '.json' key in each folder is selected. A document is routed to a table by
    the list it contains, regardless of its folder's source. Rows from other folders are preserved.
    """
    with staging():
        pages = read_pages(lake.bronze.read(folders, ".json"), lake.settings, entities)
        run_pages = pages.withColumn("run_id", F.lit(run.run_id))
        return store_pages(
            lake, run_pages, run_pages, run, entities, batch or run.run_id
        )


def store_pages(
    lake: Lake,
    pages: DataFrame,
    replacement_pages: DataFrame,
    run: Run,
    entities: Sequence[Entity],
    batch: str,
    rechecked: DataFrame | None = None,
) -> SilverReport:
    """Write parsed pages to the silver, quarantine and quality metrics tables.

    Silver rows and metrics are overwritten for the folders in `replacement_pages`. Quarantine
    records are overwritten for the folders in `rechecked`, which defaults to `pages`. Each file
    therefore has one current record.
    """
    if lake.settings.bad_files == "fail":
        if bad_file := filter_quarantined(pages).select("object_key", "reason").first():
            raise DataQualityError(
                f"{bad_file.object_key} cannot be cleaned: {bad_file.reason}"
            )

    sources = [entity.source for entity in entities]
    metrics = compute_page_metrics(pages).where(F.col("kind").isin(sources))
    totals = metrics.selectExpr(
        "coalesce(sum(extracted), 0)", "coalesce(sum(output_rows), 0)"
    )

    def write_silver(entity: Entity) -> WriteResult:
        flattened = flatten_pages(filter_accepted(pages), entity, lake.settings)
        with_fetched_at = flattened.withColumn("fetched_at", F.col("fetch_hour"))
        silver_df = to_silver(with_fetched_at, entity, run, lake.settings)
        return _replace_folders(
            lake.silver(entity), silver_df, replacement_pages, F.col("source_file")
        )

    def write_audit(name: str, df: DataFrame, folders: DataFrame) -> WriteResult:
        is_in_scope = ~F.col("kind").isin(
            [e.source for e in ENTITIES if e not in entities]
        )
        file_col = F.when(
            F.col("kind").isNull() | is_in_scope, F.col(FILE_COLUMNS[name])
        )
        records = with_audit_columns(df, "fetch_hour", batch)
        return _replace_folders(lake.audit(name), records, folders, file_col)

    checked_pages = pages if rechecked is None else rechecked
    (extracted, written), quarantined, _, _, *write_results = run_concurrently(
        lake.spark,
        totals.first,
        filter_quarantined(checked_pages).count,
        partial(
            write_audit, "quarantine", filter_quarantined(checked_pages), checked_pages
        ),
        partial(write_audit, "quality_metrics", metrics, replacement_pages),
        *[partial(write_silver, entity) for entity in entities],
    )
    days = {
        source: get_partition_dates(result.partitions)
        for source, result in zip(sources, write_results, strict=True)
    }
    report = SilverReport(quarantined, extracted, extracted - written, written, days)
    log.info("batch %s: %s", batch, report)
    return report


def load_snapshots(
    lake: Lake, entity: Entity, snapshots: DataFrame, run: Run
) -> set[date]:
    """Clean the flattened snapshots of the configured tags into silver and return their dates.

    Duplicates and rows already in silver are skipped, so the load is idempotent.
    """
    table = lake.silver(entity)
    configured = snapshots.where(F.col("tag").isin(lake.catalog.tags(entity.source)))
    stream_name = F.concat(F.lit(f"{entity.source}_"), "tag")

    def clean_snapshots(df: DataFrame) -> DataFrame:
        return to_silver(
            df.withColumn("source", stream_name), entity, run, lake.settings
        )

    valid_df = apply_rules(configured, lake.settings).drop("loaded_at")
    partitions = (
        table.partitions_of(clean_snapshots(valid_df)) if table.exists() else set()
    )
    if partitions:
        existing_ids = broadcast_if_small(
            table.read(partitions).select(*ROW_ID_COLUMNS)
        )
        valid_df = valid_df.join(existing_ids, list(ROW_ID_COLUMNS), "left_anti")
    # A single shuffle both co-locates duplicates and clusters the rows by output partition.
    deduplicated = valid_df.repartitionByRange(
        "tag", "fetched_at", "source_file"
    ).distinct()
    return get_partition_dates(
        partitions
        | table.append(clean_snapshots(deduplicated), laid_out=True).partitions
    )


def restore_bronze(spark: SparkSession, data_dir: str, out_dir: str | None) -> Lake:
    """Unpack the exported bronze files into the bronze folder of a lake."""
    lake = Lake(spark, Layers.under(resolve_output_folder(spark, out_dir)))
    lake.bronze.put(repartition_small_scan(read_table(spark, data_dir, "bronze_files")))
    return lake


def silver_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the post pages of a bronze folder into silver and return the stored rows.

    Duplicate posts within a page are kept. Posts with a blank community or without a url are
    dropped, and malformed files are quarantined without blocking the others.
    """
    return _clean_export(restore_bronze(spark, data_dir, out_dir), POSTS)


def silver_communities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the community pages of a bronze folder into silver and return the stored rows.

    Each page is deduplicated by name, keeping the first row. Rows with a blank name, negative
    subscribers or no url are dropped, and malformed files are quarantined without blocking the others.
    """
    return _clean_export(restore_bronze(spark, data_dir, out_dir), COMMUNITIES)


def _clean_export(lake: Lake, entity: Entity) -> DataFrame:
    clean_bronze(lake, Run(as_of=EXPORTED_AT), entities=[entity])
    return lake.silver(entity).read().select(*entity.silver)


def get_partition_dates(partitions: set[Partition]) -> set[date]:
    """Return the distinct dates of the given silver partitions."""
    return {
        date(int(year), int(month), int(day)) for _, year, month, day, *_ in partitions
    }


def _replace_folders(
    table: PartitionedTable, df: DataFrame, pages: DataFrame, file_col: Column
) -> WriteResult:
    """Replace the stored rows whose bronze file (`file_col`) is in a folder of `pages` with `df`.

    A partition holds all pages of its hour, so rows from other folders are rewritten unchanged.
    """
    folders = pages.withColumns(partition_columns("fetch_hour"))
    existing_partitions = (
        table.stored(table.partitions_of(folders)) if table.exists() else []
    )
    if not existing_partitions:
        return table.replace(df)
    existing_df = table.read(existing_partitions)
    new_df = df.select(*table.columns)
    folder_names = folders.select("folder")
    is_replaced = parent_prefix(file_col) == F.col("folder")
    affected_partitions = table.partitions_of(
        new_df.union(existing_df.join(folder_names, is_replaced, "left_semi"))
    )
    retained_df = checkpoint(
        table.read(affected_partitions).join(folder_names, is_replaced, "left_anti")
    )
    return table.replace(new_df.union(retained_df), covering=affected_partitions)
