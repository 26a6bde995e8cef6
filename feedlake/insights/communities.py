"""Community subscriber growth and rankings by listing appearances.

Community names are not unique, so growth metrics are keyed by URL.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import ARCHIVE_END
from feedlake.functions.numbers import SCORE_DECIMALS, score_desc
from feedlake.functions.text import has_text, is_filled
from feedlake.functions.times import (
    truncate_to_date,
    parse_iso_timestamp,
    timestamp_ntz_lit,
    truncate_to_week,
)
from feedlake.operators.picks import distinct_rows, get_last_rows, top_k
from feedlake.operators.running import row_count, with_running_aggregates
from feedlake.schemas import COMMUNITIES, POSTS
from feedlake.sources.tables import read_snapshots
from feedlake.sources.workspace import checkpoint

NEW_COMMUNITY_CUTOFF = ARCHIVE_END - timedelta(days=60)


def get_latest_daily_snapshots(communities: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest valid name, subscribers and `extra_cols` per `url` and `fetch_date`."""
    valid = communities.where(is_filled("url") & (F.col("subscribers") >= 0))
    dated = valid.withColumn("fetch_date", truncate_to_date("fetched_at"))
    return get_last_rows(
        dated, ["url", "fetch_date"], ["community_name", "subscribers", *extra_cols]
    )


def daily_growth(communities: DataFrame) -> DataFrame:
    """Compute subscriber growth between successive daily snapshots, which may be days apart."""
    date_window = Window.partitionBy("url").orderBy("fetch_date")
    return (
        get_latest_daily_snapshots(communities)
        .withColumn("previous_date", F.lag("fetch_date").over(date_window))
        .withColumn(
            "gained", F.col("subscribers") - F.lag("subscribers").over(date_window)
        )
        .withColumn(
            "gained_per_day", F.expr("gained / datediff(fetch_date, previous_date)")
        )
        .withColumn("growth_rate", F.expr("try_divide(gained, subscribers - gained)"))
    )


def community_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily subscriber growth for each community."""
    return daily_growth(read_snapshots(spark, data_dir, COMMUNITIES))


def weekly_movers(communities: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` subscriber gains and losses from each week's first to last snapshot."""
    weekly_subscribers = get_last_rows(
        get_latest_daily_snapshots(communities).withColumn(
            "week_start", truncate_to_week("fetch_date")
        ),
        ["week_start", "url"],
        ["community_name", F.col("subscribers").alias("last_subscribers")],
        F.min_by("subscribers", "fetch_date").alias("first_subscribers"),
        order=["fetch_date"],
    )
    changes = (
        weekly_subscribers.withColumn(
            "gained", F.col("last_subscribers") - F.col("first_subscribers")
        )
        .where("gained != 0")
        .withColumn("direction", F.expr("if(gained > 0, 'gaining', 'losing')"))
    )
    return top_k(
        changes, ["week_start", "direction"], [F.abs("gained").desc(), "url"], k
    ).select(
        "week_start",
        "direction",
        "place",
        "url",
        "community_name",
        "first_subscribers",
        "last_subscribers",
        "gained",
    )


def community_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's top ten communities by subscriber gain and top ten by subscriber loss."""
    return weekly_movers(read_snapshots(spark, data_dir, COMMUNITIES))


def fastest_growing(
    communities: DataFrame, founded_since: datetime, k: int = 100, min_days: int = 3
) -> DataFrame:
    """Return the top `k` new communities by `daily_growth`, keeping only positive growth.

    Growth is the least-squares slope of log subscribers over days. This makes communities of
    different sizes comparable and limits the influence of any single snapshot.
    """
    trends = get_last_rows(
        get_latest_daily_snapshots(communities, "published_date"),
        ["url"],
        ["community_name", "subscribers", "published_date"],
        F.count("*").alias("days_seen"),
        F.expr(
            "regr_slope(ln(subscribers + 1D), unix_date(fetch_date)) AS daily_growth"
        ),
        order=["fetch_date"],
    )
    growing = trends.where(
        (parse_iso_timestamp("published_date") >= timestamp_ntz_lit(founded_since))
        & (F.col("days_seen") >= min_days)
        & (F.round("daily_growth", SCORE_DECIMALS) > 0)
    )
    return top_k(growing, [], [score_desc("daily_growth"), "url"], k).select(
        "place", "url", "community_name", "subscribers", "days_seen", "daily_growth"
    )


def emerging_communities(
    spark: SparkSession, data_dir: str, founded_since: datetime = NEW_COMMUNITY_CUTOFF
) -> DataFrame:
    """List the 100 new communities with the fastest subscriber growth."""
    return fastest_growing(read_snapshots(spark, data_dir, COMMUNITIES), founded_since)


def rank_communities_by_week(posts: DataFrame, k: int = 20) -> DataFrame:
    """Return the weekly top `k` communities by listing count, with the prior week's overall rank."""
    appearances = distinct_rows(
        posts.where((F.col("post_id") > 0) & has_text("community_name")),
        truncate_to_week("fetched_at").alias("week_start"),
        "community_name",
        "post_id",
        F.expr("featured_community OR featured_local AS is_featured"),
    )
    group_keys = ["week_start", "community_name"]
    weekly = checkpoint(
        appearances.groupBy(*group_keys, "post_id")
        .agg(
            F.count("*").alias("sightings"),
            F.bool_or("is_featured").alias("is_featured"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("sightings").alias("sightings"),
            F.count("*").alias("posts"),
            F.count_if("is_featured").alias("featured_posts"),
        )
    )
    rank_order = [F.desc("sightings"), "community_name"]
    ranked = with_running_aggregates(
        weekly, ["week_start"], rank_order, {"place": row_count()}
    )
    previous_ranks = ranked.selectExpr(
        "date_add(week_start, 7) AS week_start",
        "community_name",
        "int(place) AS previous_place",
    )
    totals = weekly.groupBy("week_start").agg(F.sum("sightings").alias("all_sightings"))
    return (
        top_k(weekly, ["week_start"], rank_order, k)
        .join(totals, "week_start")
        .join(previous_ranks, group_keys, "left")
        .selectExpr(
            "week_start",
            "place",
            "community_name",
            "sightings",
            "posts",
            "featured_posts",
            "sightings / all_sightings AS share",
            "previous_place",
        )
    )


def featured_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by weekly listing appearances, alongside the previous week's rank."""
    return rank_communities_by_week(read_snapshots(spark, data_dir, POSTS))
