"""Standalone jobs for inspecting the output of each bronze-to-silver step."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import DEFAULT_SETTINGS, EXPORTED_AT, Run, Settings
from feedlake.functions.keys import parent_prefix
from feedlake.operators.clean import filter_quarantined
from feedlake.operators.enrich import with_community_features, with_post_features
from feedlake.operators.extract import (
    choose_files,
    classify_files,
    flatten_pages,
    parse_pages,
)
from feedlake.operators.picks import distinct_rows, union_all
from feedlake.operators.quality import apply_rules, fill_nulls, with_rule_violations
from feedlake.plans.silver import restore_bronze
from feedlake.schemas import COMMUNITIES, ENTITIES, POSTS, Entity
from feedlake.session import run_concurrently
from feedlake.sources.lake import Lake, Layers
from feedlake.sources.tables import read_snapshots, read_table
from feedlake.sources.workspace import (
    checkpoint,
    materialize,
    resolve_output_folder,
    save_table,
    repartition_small_scan,
)

log = logging.getLogger(__name__)


def summarize_folders(files: DataFrame) -> DataFrame:
    """Return each folder's selected file, that file's kind, and counts of the skipped files."""
    readable_key = "if(status = 'readable', object_key, NULL)"
    return (
        classify_files(files)
        .groupBy(parent_prefix("object_key").alias("folder"))
        .agg(
            F.expr(f"min({readable_key}) AS source_file"),
            F.expr(f"min_by(kind, {readable_key}) AS kind"),
            F.expr("count_if(status = 'ignored') AS ignored"),
            F.expr("count_if(status = 'unreadable') AS unreadable"),
            F.expr("greatest(count_if(status = 'readable') - 1, 0) AS surplus"),
        )
    )


def bronze_file_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the selected file in each bronze folder and the number of skipped files by reason."""
    return summarize_folders(
        restore_bronze(spark, data_dir, out_dir).bronze.read(ending=".json")
    )


def extract_rows(
    files: DataFrame, entity: Entity, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return an entity's flattened rows from each folder's selected file, before any cleaning."""
    other_entity_cols = [other.source for other in ENTITIES if other is not entity]
    parsed = parse_pages(files, settings, [entity]).drop("content", *other_entity_cols)
    pages = choose_files(materialize(parsed))
    return flatten_pages(pages, entity, settings).select(
        "source_file", "pos", *entity.flat, "source"
    )


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw post pages, including text posts. Missing counts become 0; explicit nulls are kept."""
    return extract_rows(
        repartition_small_scan(read_table(spark, data_dir, "bronze_files")), POSTS
    )


def extract_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw community pages, keeping the first occurrence of each name in a page."""
    return extract_rows(
        repartition_small_scan(read_table(spark, data_dir, "bronze_files")), COMMUNITIES
    )


def silver_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine bronze files that cannot be loaded into silver, with their content and the reason."""
    lake = Lake(
        spark, Layers.under(resolve_output_folder(spark, out_dir)), hourly=False
    )
    run = Run()
    parsed = parse_pages(
        repartition_small_scan(read_table(spark, data_dir, "bronze_files"))
    )
    pages = choose_files(checkpoint(parsed.drop("posts", "communities")))
    quarantined = filter_quarantined(pages).withColumn("run_id", F.lit(run.run_id))
    write_result = lake.record("quarantine", quarantined, "fetch_hour", run.run_id)
    stored_rows = lake.audit("quarantine").read(write_result.partitions)
    return stored_rows.select("object_key", "source", "tag", "reason")


def enrich_posts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Derive engagement, discussion, content type, length and age for every post snapshot."""
    enriched = with_post_features(read_snapshots(spark, data_dir, POSTS), as_of)
    return distinct_rows(enriched, "post_id", "created_date", *POSTS.enrichment)


def enrich_communities(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPORTED_AT,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Derive description length, the activity flag and age for every community snapshot."""
    snapshots = read_snapshots(spark, data_dir, COMMUNITIES)
    enriched = with_community_features(snapshots, as_of, settings.active_threshold)
    return distinct_rows(
        enriched, "community_name", "created_date", *COMMUNITIES.enrichment
    )


def split_by_rules(snapshots: DataFrame, path: str) -> DataFrame:
    """Write valid rows to `kept` and invalid rows to `rejected`, and return the rejected rows.

    Both outputs are deduplicated. Nulls are filled only in the valid rows.
    """
    # Split before deduplicating so that each row is shuffled only once.
    valid_df = apply_rules(snapshots)
    invalid_df = with_rule_violations(snapshots).where("size(reasons) > 0")
    accepted_df, rejected_df = run_concurrently(
        snapshots.sparkSession,
        partial(save_table, fill_nulls(valid_df.distinct()), f"{path}/kept"),
        partial(save_table, invalid_df.distinct(), f"{path}/rejected"),
    )
    accepted_count = accepted_df.count()
    rejected_count = rejected_df.count()
    log.info(
        "%s: %d rows, %d kept, %d dropped",
        path,
        accepted_count + rejected_count,
        accepted_count,
        rejected_count,
    )
    return rejected_df


def rule_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the business rules to the snapshots and return each rejected row with all its violations."""
    out_dir = resolve_output_folder(spark, out_dir)

    def validate_entity(entity: Entity) -> DataFrame:
        snapshots = read_snapshots(spark, data_dir, entity)
        return split_by_rules(snapshots, f"{out_dir}/rules/{entity.source}").selectExpr(
            f"'{entity.source}' AS source",
            "source_file",
            "pos",
            "community_name",
            "url",
            "reasons[0] AS reason",
            "reasons",
        )

    return union_all(
        run_concurrently(
            spark, *[partial(validate_entity, entity) for entity in ENTITIES]
        )
    )
