"""Incrementally merged tables: current post state and SCD Type 2 community history."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import Run
from feedlake.functions.text import is_filled
from feedlake.functions.times import truncate_to_date, timestamp_ntz_lit
from feedlake.operators.periods import split_into_periods
from feedlake.operators.picks import ROW_ID_COLUMNS, distinct_rows, get_last_rows
from feedlake.operators.quality import fill_nulls
from feedlake.schemas import COMMUNITIES, POSTS
from feedlake.sources.batches import BatchLog, KeyedTable
from feedlake.sources.tables import read_snapshots
from feedlake.sources.workspace import resolve_output_folder

_POST_VALUES = ("title", "url", "community_name", "score", "num_comments")
_TRACKED_COLUMNS = ("title", "description", "is_nsfw")


class PostState:
    """Current state of each post, with first and last seen times, snapshot count and peak score."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            "post_id bigint, title string, url string, community_name string, score bigint, "
            "num_comments bigint, source_file string, pos int, first_seen timestamp_ntz, "
            "last_seen timestamp_ntz, sightings bigint, peak_score bigint",
            keys=["post_id"],
        )

    def applied_days(self) -> dict[date, datetime]:
        """Return the `loaded_at` high watermark of each merged load date."""
        watermarks = sorted(map(datetime.fromisoformat, self.table.applied()))
        return {watermark.date(): watermark for watermark in watermarks}

    def merge_days(
        self, snapshots: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Merge the snapshots loaded on the given days (default: all), one batch per day.

        Days can be merged in any order. A partially merged day resumes after its `loaded_at`
        watermark, so rows with the same `loaded_at` must arrive together. The latest values are
        chosen by fetch time, not load time, so late-arriving rows never overwrite newer data.
        """
        watermarks = self.applied_days()
        loaded_at = F.col("loaded_at")
        selected = (
            snapshots
            if days is None
            else snapshots.where(truncate_to_date(loaded_at).isin(list(days)))
        )
        for day, max_loaded_at in sorted(
            selected.groupBy(truncate_to_date(loaded_at))
            .agg(F.max(loaded_at))
            .collect()
        ):
            watermark = watermarks.get(day) or datetime.combine(
                day - timedelta(days=1), time.max
            )
            if max_loaded_at > watermark:
                is_new = (loaded_at > timestamp_ntz_lit(watermark)) & (
                    loaded_at <= timestamp_ntz_lit(max_loaded_at)
                )
                self._merge(
                    snapshots.where(is_new).where("post_id > 0"),
                    max_loaded_at.isoformat(),
                )

    def read(self) -> DataFrame:
        """Return the current row for each post."""
        return self.table.read().drop("pos")

    def _merge(self, snapshots: DataFrame, batch_id: str) -> None:
        updates = distinct_rows(
            snapshots, "post_id", "fetched_at", *_POST_VALUES
        ).selectExpr(
            "* EXCEPT (fetched_at)",
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
            "1L AS sightings",
            "score AS peak_score",
        )
        merged = get_last_rows(
            updates.unionByName(self.table.read(matching=snapshots.select("post_id"))),
            ["post_id"],
            [*_POST_VALUES, *ROW_ID_COLUMNS, "last_seen"],
            F.min("first_seen").alias("first_seen"),
            F.sum("sightings").alias("sightings"),
            F.max("peak_score").alias("peak_score"),
            order=["last_seen", *ROW_ID_COLUMNS],
        )
        self.table.upsert(merged, batch_id)


def post_state_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all unprocessed snapshots into the post state table, day by day, and return it."""
    state = PostState(spark, f"{resolve_output_folder(spark, out_dir)}/post_state")
    state.merge_days(read_snapshots(spark, data_dir, POSTS))
    return state.read()


def build_scd2_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from one snapshot per url and fetch, collapsing consecutive repeats.

    The number of fetches bounds the rows per url, so a single task can sort them.
    """
    url_window = Window.partitionBy("url").orderBy("valid_from")
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    return (
        snapshots.withColumnRenamed("fetched_at", "valid_from")
        .withColumn(
            "is_repeat",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(url_window)),
        )
        .where("NOT is_repeat")
        .withColumn("version_no", F.row_number().over(url_window))
        .withColumn("valid_to", F.lead("valid_from").over(url_window))
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop("is_repeat")
    )


class CommunityHistory:
    """SCD Type 2 history of each community's title, description and NSFW flag.

    A late-arriving row can split a version, whose second part then starts at the next snapshot.
    Snapshots are therefore also stored by day in `readings`. A merge reads them only from the
    earliest fetch date in its batch onward.
    """

    def __init__(self, spark: SparkSession, path: str):
        tracked_schema = "title string, description string, is_nsfw boolean"
        self.readings = BatchLog(
            spark,
            f"{path}/readings",
            f"url string, fetched_at timestamp_ntz, source_file string, pos int, {tracked_schema}",
            dated_by="fetched_at",
            bucket_by=["url"],
        )
        self.versions = KeyedTable(
            spark,
            f"{path}/versions",
            f"url string, version_no int, {tracked_schema}, valid_from timestamp_ntz, "
            "valid_to timestamp_ntz, is_current boolean",
            keys=["url", "version_no"],
            bucket_by=["url"],
        )

    def merge(self, snapshots: DataFrame, batch_id: str) -> None:
        """Idempotently merge a batch of snapshots, closing, splitting and renumbering stored versions."""
        valid_snapshots = fill_nulls(snapshots.where(is_filled("url")))
        urls = self.readings.append(
            _get_latest_per_fetch(valid_snapshots), batch_id
        ).select("url")
        start_date = min(self.readings.days(batch_id), default=date.max)
        recent_snapshots = self.readings.read_since(start_date, matching=urls)
        existing_versions = self.versions.read(matching=urls)
        earlier_versions = existing_versions.where(
            truncate_to_date("valid_from") < start_date
        ).selectExpr("url", "valid_from AS fetched_at", *_TRACKED_COLUMNS)
        latest_per_fetch = _get_latest_per_fetch(recent_snapshots).drop(*ROW_ID_COLUMNS)
        versions = build_scd2_versions(earlier_versions.unionByName(latest_per_fetch))
        self.versions.upsert(versions, batch_id, replacing=existing_versions)

    def read(self) -> DataFrame:
        """Return all versions of every community."""
        return self.versions.read()


def community_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, merges: int = 2
) -> DataFrame:
    """Build the community history by merging snapshots in batches ordered by load time."""
    history = CommunityHistory(
        spark, f"{resolve_output_folder(spark, out_dir)}/community_history"
    )
    snapshots = read_snapshots(spark, data_dir, COMMUNITIES)
    run = Run()
    for index, period in enumerate(split_into_periods(snapshots, "loaded_at", merges)):
        history.merge(
            snapshots.where(period.holds("loaded_at")), f"{run.run_id}_{index}"
        )
    return history.read()


def _get_latest_per_fetch(df: DataFrame) -> DataFrame:
    return get_last_rows(
        df,
        ["url", "fetched_at"],
        [*ROW_ID_COLUMNS, *_TRACKED_COLUMNS],
        order=ROW_ID_COLUMNS,
    )
