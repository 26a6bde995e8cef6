"""Streaming jobs that process incoming post snapshots."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.catalog import StreamCatalog
from feedlake.functions.text import has_text
from feedlake.functions.times import hours, expand_days
from feedlake.operators.merge import merge_listings
from feedlake.operators.picks import ROW_ID_COLUMNS
from feedlake.operators.quality import apply_rules, fill_nulls
from feedlake.schemas import POSTS
from feedlake.session import run_concurrently
from feedlake.sources.batches import BatchLog, KeyedTable
from feedlake.sources.tables import SCHEMAS, read_catalog
from feedlake.sources.workspace import resolve_output_folder
from feedlake.streaming.job import StreamJob

POST_OBSERVATION_SCHEMA = (
    "post_id bigint, fetched_at timestamp_ntz, source_file string, pos int"
)


class GoldUpsert(StreamJob):
    """Upserts incoming posts into gold, rewriting only the rows for the affected posts and dates.

    Each gold row records which listing supplied its values, so new listings can be merged directly
    into the existing row and late-arriving ones still get the correct precedence.
    """

    inputs = {"post_snapshots": "loaded_at"}

    def __init__(self, spark: SparkSession, root: str, catalog: StreamCatalog):
        super().__init__(spark, root)
        self.catalog = catalog
        listing_schema = f"{POST_OBSERVATION_SCHEMA}, fetch_date date, tag string, title string, url string, score bigint"
        keys = ["fetch_date", "post_id"]
        self.listings = BatchLog(
            spark, f"{root}/listings", listing_schema, "fetch_date", ["fetched_at"]
        )
        self.gold = KeyedTable(
            spark,
            f"{root}/gold",
            f"{listing_schema}, sources array<string>",
            keys,
            "fetch_date",
        )

    def arrivals(self) -> DataFrame:
        snapshots_df = (
            super()
            .arrivals()
            .where(F.col("tag").isin(self.catalog.gold_tags(POSTS.source)))
        )
        return fill_nulls(apply_rules(snapshots_df)).withColumn(
            "fetch_date", F.to_date("fetched_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = self.listings.append_new(batch_df, batch_id, identity=ROW_ID_COLUMNS)
        existing_df = self.gold.read(
            self.listings.days(batch_id), matching=new_df.select(*self.gold.keys)
        )
        sources_col = F.array(F.concat(F.lit(f"{POSTS.source}_"), "tag"))
        candidates_df = new_df.withColumn("sources", sources_col).unionByName(
            existing_df
        )
        value_cols = [name for name in new_df.columns if name not in self.gold.keys]
        self.gold.upsert(
            merge_listings(candidates_df, POSTS, self.catalog, value_cols), batch_id
        )

    def result(self) -> DataFrame:
        value_cols = ["title", "url", "score", "source_file", "sources"]
        return self.gold.read().select(*self.gold.keys, *value_cols)


def stream_gold_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming post snapshots into gold, updating individual rows instead of whole days."""
    root = f"{resolve_output_folder(spark, out_dir)}/gold_upsert"
    return GoldUpsert(spark, root, read_catalog(spark, data_dir)).replay(data_dir)


class CommunityActivity(StreamJob):
    """Counts each community's listings in 24-hour windows that slide every six hours.

    Rows loaded more than `max_delay_hours` after their fetch are routed to the `too_late` table.
    Unlike a watermark, this check depends only on the row and not on batch boundaries.
    """

    inputs = {"post_snapshots": "loaded_at"}

    def __init__(self, spark: SparkSession, root: str, max_delay_hours: int = 24):
        super().__init__(spark, root)
        self.max_delay_hours = max_delay_hours
        self.too_late = BatchLog(
            spark,
            f"{root}/too_late",
            SCHEMAS["post_snapshots"],
            "loaded_at",
            ["source_file"],
        )
        self.sightings = BatchLog(
            spark,
            f"{root}/sightings",
            f"{POST_OBSERVATION_SCHEMA}, community_name string, score bigint",
            dated_by="fetched_at",
            bucket_by=["community_name"],
        )
        self.windows = KeyedTable(
            spark,
            f"{root}/windows",
            "window_start timestamp_ntz, community_name string, "
            "sightings bigint, posts bigint, top_score bigint",
            keys=["window_start", "community_name"],
            dated_by="window_start",
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        is_late = F.col("loaded_at") > F.col("fetched_at") + hours(self.max_delay_hours)
        valid_df = batch_df.where(
            ~is_late & (F.col("post_id") > 0) & has_text("community_name")
        )
        new_df, _ = run_concurrently(
            self.spark,
            partial(self.sightings.append, valid_df, batch_id),
            partial(self.too_late.append_new, batch_df.where(is_late), batch_id),
        )

        keys = self.windows.keys
        affected_keys_df = new_df.select(_window_start(), "community_name").distinct()
        dates_to_read = expand_days(self.sightings.days(batch_id), -1, 1)
        windowed_df = (
            self.sightings.read(dates_to_read, matching=new_df.select("community_name"))
            .distinct()
            .select(_window_start(), "community_name", "post_id", "score")
        )
        metrics_df = windowed_df.groupBy(*keys).agg(
            F.count("*").alias("sightings"),
            F.count_distinct("post_id").alias("posts"),
            F.max("score").alias("top_score"),
        )
        self.windows.upsert(
            metrics_df.join(affected_keys_df, keys, "left_semi"), batch_id
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_community_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each community's listing activity over 24-hour sliding windows."""
    job = CommunityActivity(
        spark, f"{resolve_output_folder(spark, out_dir)}/community_activity"
    )
    return job.replay(data_dir)


def _window_start() -> Column:
    return F.window("fetched_at", "24 hours", "6 hours").start.alias("window_start")
