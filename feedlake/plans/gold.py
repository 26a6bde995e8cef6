"""Silver to gold: one row per item and day, with the streams that listed it."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import EXPORTED_AT, Run
from feedlake.errors import MissingInputError
from feedlake.functions.times import truncate_to_date, day_partition, timestamp_ntz_lit
from feedlake.operators.merge import to_gold
from feedlake.operators.picks import union_all
from feedlake.plans.silver import load_snapshots
from feedlake.schemas import COMMUNITIES, POSTS, Entity, get_entity
from feedlake.session import run_concurrently
from feedlake.sources.lake import Lake, Layers
from feedlake.sources.tables import read_catalog, read_snapshots
from feedlake.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# The popularity metric column for each entity.
POPULARITY = {POSTS: "score", COMMUNITIES: "subscribers"}


@dataclass(frozen=True)
class GoldReport:
    """Gold build summary: rows written and, per day, silver row counts by tag and missing tags."""

    rows: int
    tags_found: dict[date, dict[str, int]]
    tags_missing: dict[date, list[str]]


def build_gold(
    lake: Lake,
    source: str,
    run: Run,
    days: Collection[date] | None = None,
    allow_empty: bool = False,
) -> GoldReport:
    """Merge silver for the given days (default: all) and overwrite only those gold partitions.

    Only the partitions for the gold tags and the given days are listed and read. Rows that came
    from the other source's folder are excluded. A day with no silver data raises an error before
    anything is written, unless `allow_empty` is set, in which case its gold partition is cleared.
    """
    entity = get_entity(source)
    tags = lake.catalog.gold_tags(source)
    day_partitions = [()] if days is None else [day_partition(day) for day in days]
    silver = (
        lake.silver(entity)
        .read((tag, *partition) for tag in tags for partition in day_partitions)
        .where(F.col("source") == F.concat(F.lit(f"{source}_"), "tag"))
    )

    tag_counts: dict[date, dict[str, int]] = {day: {} for day in days or ()}
    for day, tag, row_count in (
        silver.groupBy(truncate_to_date("fetched_at"), "tag").count().collect()
    ):
        tag_counts.setdefault(day, {})[tag] = row_count
    empty_days = sorted(day.isoformat() for day in tag_counts if not tag_counts[day])
    if not allow_empty and (empty_days or not tag_counts):
        raise MissingInputError(
            f"no silver {source} for {', '.join(empty_days) or 'any day'}"
        )

    gold = to_gold(silver, entity, lake.catalog, run, lake.settings)
    write_result = lake.gold(entity).replace(
        gold, covering=[day_partition(day) for day in tag_counts]
    )
    missing_tags = {
        day: [tag for tag in tags if tag not in tag_counts[day]] for day in tag_counts
    }
    for day in sorted(tag_counts):
        log.info(
            "gold %s %s: found %s, missing %s",
            source,
            day,
            tag_counts[day],
            missing_tags[day],
        )
    return GoldReport(write_result.rows, tag_counts, missing_tags)


def refresh_gold(
    lake: Lake, run: Run, days: Mapping[str, Collection[date]]
) -> dict[str, GoldReport]:
    """Rebuild each source's gold partitions for the days whose silver data has changed."""
    sources = [source for source in days if days[source]]
    builds = [
        partial(build_gold, lake, source, run, days[source], True) for source in sources
    ]
    return dict(zip(sources, run_concurrently(lake.spark, *builds), strict=True))


def merge_snapshots(lake: Lake, entity: Entity, snapshots: DataFrame, run: Run) -> None:
    """Load flattened snapshots into silver and rebuild gold for the affected days."""
    refresh_gold(
        lake, run, {entity.source: load_snapshots(lake, entity, snapshots, run)}
    )


def gold_overview(lake: Lake) -> DataFrame:
    """Union both gold tables in a common schema; `popularity` is the score or subscriber count."""
    return union_all(
        lake.gold(entity)
        .read()
        .selectExpr(
            f"'{entity.source}' AS source",
            "fetch_date",
            f"string({entity.key}) AS entity_key",
            "title",
            "url",
            "created_date",
            f"{popularity_column} AS popularity",
            "source_file",
            "sources",
            "run_id",
        )
        for entity, popularity_column in POPULARITY.items()
    )


def gold_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the post snapshots into silver and merge them into one gold row per post and day."""
    return _merge_export(spark, data_dir, out_dir, POSTS)


def gold_communities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the community snapshots into silver and merge them into one row per name and day."""
    return _merge_export(spark, data_dir, out_dir, COMMUNITIES)


def gold_day_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_build_at: datetime = datetime(2026, 2, 2),
) -> DataFrame:
    """Build gold posts from early data, then rebuild only the days with late-arriving data.

    `run_id` identifies which run, 'first' or 'rebuild', last wrote each day. Apart from that
    column, the result matches a single full build.
    """
    lake = create_bulk_load_lake(spark, data_dir, out_dir)
    snapshots = read_snapshots(spark, data_dir, POSTS)
    is_early = F.col("loaded_at") < timestamp_ntz_lit(first_build_at)
    for run_id, arrival_filter in (("first", is_early), ("rebuild", ~is_early)):
        merge_snapshots(
            lake, POSTS, snapshots.where(arrival_filter), Run(run_id, EXPORTED_AT)
        )
    gold = lake.gold(POSTS).read()
    return gold.select(
        "fetch_date", "post_id", "score", "source_file", "sources", "run_id"
    )


def create_bulk_load_lake(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Lake:
    """Create a lake for the exported streams, partitioned for loading many days at once."""
    layers = Layers.under(resolve_output_folder(spark, out_dir))
    return Lake(spark, layers, read_catalog(spark, data_dir), hourly=False)


def _merge_export(
    spark: SparkSession, data_dir: str, out_dir: str | None, entity: Entity
) -> DataFrame:
    lake = create_bulk_load_lake(spark, data_dir, out_dir)
    run = Run(as_of=EXPORTED_AT)
    merge_snapshots(lake, entity, read_snapshots(spark, data_dir, entity), run)
    return lake.gold(entity).read().select(*entity.gold)
