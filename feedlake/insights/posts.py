"""Post analytics: trending terms, posting times and engagement."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.numbers import score_desc, null_to_zero
from feedlake.functions.text import content_type, has_text, terms
from feedlake.functions.times import parse_iso_timestamp, truncate_to_week
from feedlake.operators.enrich import UPVOTE_SHARE
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import (
    FETCH_ORDER,
    get_first_rows,
    get_last_rows,
    latest_posts,
    top_k,
)
from feedlake.operators.running import RunningAggregate, with_running_aggregates
from feedlake.schemas import COMMUNITIES, POSTS
from feedlake.sources.tables import read_snapshots
from feedlake.sources.workspace import checkpoint, publish


def rising_terms(posts: DataFrame, k: int = 20, min_posts: int = 3) -> DataFrame:
    """Return each week's top `k` title terms by week-over-week lift in their share of new posts.

    Each post uses the week and title of its first snapshot. `lift` is the ratio of the two weekly
    shares, with add-one smoothing on the previous count so that it is defined for new terms.
    """
    week_start = truncate_to_week("fetched_at").alias("week_start")
    first_seen = get_first_rows(
        posts.where("post_id > 0"), ["post_id"], ["title", week_start]
    )
    # Add an empty sentinel term to every post; its count gives the weekly post total.
    title_terms = F.array_append(F.array_distinct(terms("title")), "")
    term_counts = checkpoint(
        first_seen.select("week_start", F.explode(title_terms).alias("term"))
        .groupBy("week_start", "term")
        .agg(F.count("*").alias("posts"))
    )
    previous_week_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous = term_counts.withColumn(
        "previous_posts", null_to_zero(F.sum("posts").over(previous_week_window))
    )
    weekly_totals = with_previous.where("term = '' AND previous_posts > 0").selectExpr(
        "week_start", "posts AS all_posts", "previous_posts AS all_previous"
    )
    frequent_terms = with_previous.where(f"term != '' AND posts >= {min_posts}")
    with_lift = lookup_join(frequent_terms, weekly_totals, ["week_start"]).withColumn(
        "lift", F.expr("(posts / all_posts) / ((previous_posts + 1) / all_previous)")
    )
    return top_k(with_lift, ["week_start"], [score_desc("lift"), "term"], k).select(
        "week_start", "place", "term", "posts", "previous_posts", "lift"
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the title terms with the highest week-over-week lift."""
    return rising_terms(read_snapshots(spark, data_dir, POSTS))


def summarize_periods(posts: DataFrame) -> DataFrame:
    """Aggregate weekly and monthly metrics by community; a null name marks the period total.

    A post is counted once per period in which it was listed, using its latest snapshot in it.
    """
    value_cols = {
        "community_name": F.col("community_name"),
        "creator_id": F.col("creator_id"),
        "score": null_to_zero("score"),
        "comments": null_to_zero("num_comments"),
        "engagement": F.expr(f"coalesce({UPVOTE_SHARE}, 0.5D)"),
        "content_type": content_type("url"),
    }
    period_keys = ["period_kind", "period_start"]
    posts_by_period = (
        posts.where((F.col("post_id") > 0) & has_text("community_name"))
        .withColumns(value_cols)
        .selectExpr(
            "post_id",
            *FETCH_ORDER,
            *value_cols,
            """stack(2, 'week', trunc(date(fetched_at), 'week'),
                'month', trunc(date(fetched_at), 'month')) AS (period_kind, period_start)""",
        )
    )
    group_keys = [*period_keys, "community_name"]
    return (
        get_last_rows(posts_by_period, [*period_keys, "post_id"], list(value_cols))
        .groupingSets([group_keys, period_keys], *group_keys)
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("creator_id").alias("creators"),
            F.sum("score").alias("total_score"),
            F.sum("comments").alias("total_comments"),
            F.avg("engagement").alias("mean_engagement"),
            F.expr("count_if(content_type = 'text') AS text_posts"),
            F.expr("count_if(content_type = 'image') AS image_posts"),
            F.expr("max_by(post_id, struct(score, -post_id)) AS top_post_id"),
        )
    )


def period_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write weekly and monthly summaries of posts, votes, comments and content types."""
    summaries = summarize_periods(read_snapshots(spark, data_dir, POSTS))
    return publish(
        summaries, out_dir, "period_summary", ["period_kind", "period_start"]
    )


def busiest_hours(posts: DataFrame, k: int = 3) -> DataFrame:
    """Return each community's top `k` hours of the day (UTC) by number of posts published."""
    hourly = (
        latest_posts(posts, "community_name", "published_date", "score")
        .withColumn("hour_of_day", F.hour(parse_iso_timestamp("published_date")))
        .where(has_text("community_name") & F.col("hour_of_day").isNotNull())
        .groupBy("community_name", "hour_of_day")
        .agg(
            F.count("*").alias("posts"),
            F.avg(null_to_zero("score")).alias("mean_score"),
        )
        .withColumn(
            "share", F.expr("posts / sum(posts) OVER (PARTITION BY community_name)")
        )
    )
    return top_k(
        hourly, ["community_name"], [F.desc("posts"), "hour_of_day"], k
    ).select("community_name", "place", "hour_of_day", "posts", "share", "mean_score")


def best_browse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three peak posting hours for each community."""
    return busiest_hours(read_snapshots(spark, data_dir, POSTS))


def score_by_audience(posts: DataFrame, communities: DataFrame) -> DataFrame:
    """Normalize each post's latest score by its community's subscriber count as of that fetch.

    The as-of join unions posts with community snapshots, orders them by time and forward-fills
    the latest snapshot, so each post matches at most one snapshot.
    """
    post_scores = latest_posts(
        posts, "community_name", "fetched_at", null_to_zero("score").alias("score")
    )
    subscriber_snapshots = get_last_rows(
        communities.where(has_text("community_name") & (F.col("subscribers") >= 0)),
        ["community_name", "fetched_at"],
        [F.struct("fetched_at", "subscribers").alias("reading")],
    )
    # Subscriber snapshots have a null post_id, so they sort before posts with the same fetched_at.
    timeline = with_running_aggregates(
        post_scores.unionByName(subscriber_snapshots, allowMissingColumns=True),
        ["community_name"],
        ["fetched_at", "post_id"],
        {"known": RunningAggregate("max", F.col("reading"))},
    )
    return timeline.where("post_id IS NOT NULL").selectExpr(
        "post_id",
        "community_name",
        "fetched_at AS seen_at",
        "score",
        "known.fetched_at AS reading_at",
        "known.subscribers AS subscribers",
        "1000D * score / if(known.subscribers = 0, 1, known.subscribers) AS score_per_thousand",
    )


def post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize scores by community size at fetch time to surface small communities' top posts."""
    return score_by_audience(
        read_snapshots(spark, data_dir, POSTS),
        read_snapshots(spark, data_dir, COMMUNITIES),
    )
