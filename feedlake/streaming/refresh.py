"""Incremental refresh of the silver and gold layers as bronze files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import EXPORTED_AT, Run
from feedlake.functions.keys import parent_prefix, parse_key
from feedlake.functions.times import truncate_to_date
from feedlake.plans.gold import gold_overview, refresh_gold
from feedlake.plans.silver import clean_bronze
from feedlake.schemas import ENTITIES
from feedlake.sources.lake import Lake, Layers
from feedlake.sources.tables import read_catalog
from feedlake.sources.workspace import resolve_output_folder, repartition_small_scan
from feedlake.streaming.job import StreamJob


class LakeRefresh(StreamJob):
    """Cleans the bronze folders that received new files and rebuilds gold for the affected dates.

    Each folder is fully reprocessed from its current contents, so a late file can supersede earlier
    ones and batch retries are idempotent.

    Args:
        lake: The lake to refresh. The streaming checkpoint is stored in its audit layer.
        run: Run metadata applied to all batches. If omitted, each batch gets its own run.
        watch_folders: Also detect files that were not written through `BronzeStore.put`, at the
            cost of listing the entire bronze layer on every trigger.
    """

    inputs = {"bronze_files": "landed_at"}

    def __init__(self, lake: Lake, run: Run | None = None, watch_folders: bool = False):
        super().__init__(lake.spark, f"{lake.layers.audit}/refresh")
        self.lake = lake
        self.run = run
        self.watch_folders = watch_folders

    def arrivals(self) -> DataFrame:
        return self.lake.bronze.arrivals(self.watch_folders)

    def deliver(self, table: str, df: DataFrame) -> None:
        self.lake.bronze.put(repartition_small_scan(df))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        run = self.run or Run()
        folders_df = batch_df.select(parent_prefix("object_key").alias("folder"))
        clean_bronze(self.lake, run, folders_df, batch=batch_id)

        # Derive the dates from the object keys, because silver is already updated on a retry.
        dates_by_source_df = (
            batch_df.withColumns(parse_key("object_key"))
            .where(F.col("source").isin([entity.source for entity in ENTITIES]))
            .groupBy("source")
            .agg(F.collect_set(truncate_to_date("fetch_hour")))
        )
        refresh_gold(self.lake, run, dict(dates_by_source_df.collect()))

    def result(self) -> DataFrame:
        return gold_overview(self.lake).drop("run_id")


def incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay bronze files in arrival order, refresh affected data and return both gold tables."""
    lake = Lake(
        spark,
        Layers.under(resolve_output_folder(spark, out_dir)),
        read_catalog(spark, data_dir),
    )
    return LakeRefresh(lake, Run(as_of=EXPORTED_AT)).replay(data_dir)
