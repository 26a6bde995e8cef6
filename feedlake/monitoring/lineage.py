"""Gold lineage reports: the listings merged into each row and each stream's contribution.

The reports use the output of `to_gold_listings` rather than the gold tables, so they do not
require gold to be built and shuffle only key and lineage columns.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.catalog import StreamCatalog
from feedlake.functions.numbers import null_to_zero
from feedlake.functions.text import has_text, is_filled
from feedlake.functions.times import truncate_to_date
from feedlake.operators.listings import to_gold_listings
from feedlake.operators.picks import (
    ROW_ID_COLUMNS,
    FETCH_ORDER,
    distinct_rows,
    union_all,
)
from feedlake.operators.running import (
    RunningAggregate,
    row_count,
    with_skew_aware_running_aggregates,
)
from feedlake.schemas import COMMUNITIES, ENTITIES
from feedlake.sources.tables import read_catalog, read_snapshots
from feedlake.sources.workspace import create_local_dataframe

_DAY_KEYS = ["source", "fetch_date"]
_GOLD_KEYS = [*_DAY_KEYS, "entity_key"]
_MERGE_ORDER = ["gold_rank", *FETCH_ORDER]


def read_merged_listings(
    spark: SparkSession, data_dir: str, catalog: StreamCatalog
) -> DataFrame:
    """Read the snapshot rows from both sources that feed into gold, including duplicates."""
    return union_all(
        to_gold_listings(read_snapshots(spark, data_dir, entity), entity, catalog)
        for entity in ENTITIES
    )


def count_daily_stream_contributions(listings: DataFrame) -> DataFrame:
    """Count each stream's daily `silver_rows` and the gold rows it contributes to.

    `reached` counts all gold rows the stream contributes to, `supplied` those that take their
    values from it, and `sole` those for which it is the only contributor.
    """
    return (
        distinct_rows(listings, *_GOLD_KEYS, "gold_rank", "fetched_at", "tag")
        .groupBy(*_GOLD_KEYS, "tag")
        .agg(
            F.min(F.struct(*_MERGE_ORDER)).alias("earliest"),
            F.count("*").alias("listed"),
        )
        .groupBy(*_GOLD_KEYS)
        .agg(
            F.expr("sort_array(collect_list(struct(earliest, tag, listed))) AS streams")
        )
        .selectExpr(
            *_DAY_KEYS, "size(streams) AS tags", "posexplode(streams) AS (turn, own)"
        )
        .groupBy(*_DAY_KEYS, "own.earliest.gold_rank", "own.tag")
        .agg(
            F.sum("own.listed").alias("silver_rows"),
            F.count("*").alias("reached"),
            F.expr("count_if(turn = 0) AS supplied"),
            F.expr("count_if(tags = 1) AS sole"),
        )
    )


def count_merges(listings: DataFrame, catalog: StreamCatalog) -> DataFrame:
    """Report row counts by tag, missing tags and merged duplicates per source and day."""
    configured_tags = create_local_dataframe(
        listings.sparkSession,
        [(entity.source, catalog.gold_tags(entity.source)) for entity in ENTITIES],
        "source string, tags array<string>",
    )
    return (
        count_daily_stream_contributions(listings)
        .groupBy(*_DAY_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(gold_rank, tag, silver_rows))) AS found"
            ),
            F.sum("silver_rows").alias("combined_rows"),
            F.sum("supplied").alias("unique_rows"),
        )
        .join(F.broadcast(configured_tags), "source")
        .selectExpr(
            *_DAY_KEYS,
            "found.tag AS tags_found",
            "found.silver_rows AS tag_rows",
            "array_except(tags, found.tag) AS tags_missing",
            "combined_rows",
            "unique_rows",
            "combined_rows - unique_rows AS duplicates_merged",
        )
    )


def gold_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily merge: tags found and missing, rows combined and duplicates merged."""
    catalog = read_catalog(spark, data_dir)
    return count_merges(read_merged_listings(spark, data_dir, catalog), catalog)


def tag_count_shares(listings: DataFrame) -> DataFrame:
    """Compute the share of gold rows with exactly N and at least N tags, per source and day."""
    day_window = Window.partitionBy(*_DAY_KEYS)
    total_count = F.sum("entities").over(day_window)
    cumulative_count = F.sum("entities").over(day_window.orderBy(F.desc("tag_count")))
    return (
        listings.groupBy(*_GOLD_KEYS)
        .agg(F.size(F.collect_set("tag")).alias("tag_count"))
        .groupBy(*_DAY_KEYS, "tag_count")
        .agg(F.count("*").alias("entities"))
        .withColumns(
            {
                "share": F.col("entities") / total_count,
                "share_at_least": cumulative_count / total_count,
            }
        )
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each day's gold rows by the number of tags that listed them."""
    return tag_count_shares(
        read_merged_listings(spark, data_dir, read_catalog(spark, data_dir))
    )


def compute_tag_overlap(listings: DataFrame, catalog: StreamCatalog) -> DataFrame:
    """Compute gold row counts, overlap and Jaccard similarity for each pair of configured tags.

    Gold rows are pre-aggregated by tag set, so only the few distinct sets are joined to the pairs.
    """
    tag_sets = (
        listings.groupBy(*_GOLD_KEYS)
        .agg(F.sort_array(F.collect_set("tag")).alias("tags"))
        .groupBy("source", "tags")
        .count()
    )
    pairs = [
        (entity.source, *pair)
        for entity in ENTITIES
        for pair in combinations(catalog.gold_tags(entity.source), 2)
    ]
    has_a = "array_contains(tags, tag_a)"
    has_b = "array_contains(tags, tag_b)"
    return (
        create_local_dataframe(
            listings.sparkSession, pairs, "source string, tag_a string, tag_b string"
        )
        .join(tag_sets, "source", "left")
        .groupBy("source", "tag_a", "tag_b")
        .agg(
            F.expr(f"sum(if({has_a}, count, 0)) AS size_a"),
            F.expr(f"sum(if({has_b}, count, 0)) AS size_b"),
            F.expr(f"sum(if({has_a} AND {has_b}, count, 0)) AS shared"),
        )
        .withColumn("jaccard", F.expr("try_divide(shared, size_a + size_b - shared)"))
    )


def tag_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each pair of streams to identify redundant streams."""
    catalog = read_catalog(spark, data_dir)
    return compute_tag_overlap(read_merged_listings(spark, data_dir, catalog), catalog)


def trace_gold_lineage(listings: DataFrame) -> DataFrame:
    """Return each listing's `ordinal` in its gold row and the file that supplied the row's values.

    All of a day's posts without an ID merge into one gold row, so keys can be arbitrarily skewed.
    """
    lineage = listings.select(
        *ROW_ID_COLUMNS, *_GOLD_KEYS, "gold_rank", "fetched_at", "tag", "run_id"
    )
    running_aggs = {
        "ordinal": row_count(),
        "kept": RunningAggregate("min", F.struct(*_MERGE_ORDER)),
    }
    return with_skew_aware_running_aggregates(
        lineage, _GOLD_KEYS, _MERGE_ORDER, running_aggs
    ).selectExpr(
        "source",
        *ROW_ID_COLUMNS,
        "fetch_date",
        "entity_key",
        "int(ordinal) AS ordinal",
        "tag",
        "run_id",
        "kept.source_file AS gold_source_file",
        "ordinal = 1 AS is_kept",
    )


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every gold row back to the silver rows, bronze files and runs that produced it."""
    return trace_gold_lineage(
        read_merged_listings(spark, data_dir, read_catalog(spark, data_dir))
    )


def summarize_stream_contributions(
    listings: DataFrame, catalog: StreamCatalog
) -> DataFrame:
    """Sum `count_daily_stream_contributions` per configured stream and add its share of gold."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("silver_rows", "reached", "supplied", "sole")
    ]
    contributions = (
        count_daily_stream_contributions(listings)
        .groupBy("source", "tag")
        .agg(*sum_exprs)
    )
    total_gold_rows = F.sum("supplied").over(Window.partitionBy("source"))
    return (
        catalog.to_frame(listings.sparkSession)
        .select("source", "tag")
        .join(contributions, ["source", "tag"], "left")
        .fillna(0)
        .withColumn("reach_share", F.try_divide("reached", total_gold_rows))
    )


def tag_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold rows each stream contributes to, supplies values for or alone provides."""
    catalog = read_catalog(spark, data_dir)
    return summarize_stream_contributions(
        read_merged_listings(spark, data_dir, catalog), catalog
    )


def find_name_collisions(communities: DataFrame) -> DataFrame:
    """Find community names with multiple URLs and count the days on which gold merges them."""
    daily_urls = (
        communities.where(has_text("community_name") & is_filled("url"))
        .groupBy("community_name", "url", truncate_to_date("fetched_at").alias("day"))
        .agg(F.max(null_to_zero("subscribers")).alias("subscribers"))
    )
    collisions = (
        daily_urls.groupBy("community_name")
        .agg(
            F.sort_array(F.collect_set("url")).alias("urls"),
            F.expr("min_by(url, struct(~subscribers, url)) AS largest_url"),
        )
        .where("size(urls) > 1")
    )
    collision_days = (
        daily_urls.groupBy("community_name", "day")
        .agg(F.expr("min(url) != max(url) AS is_folded"))
        .groupBy("community_name")
        .agg(F.count_if("is_folded").alias("days_folded"))
    )
    return collisions.join(collision_days, "community_name").selectExpr(
        "community_name",
        "bigint(size(urls)) AS url_count",
        "urls",
        "days_folded",
        "largest_url",
    )


def community_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by distinct communities, which deduplication by name merges into one."""
    return find_name_collisions(read_snapshots(spark, data_dir, COMMUNITIES))
