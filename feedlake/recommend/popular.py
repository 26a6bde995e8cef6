"""Popularity-based recommendations: top communities for new users and weekly post digests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.numbers import null_to_zero
from feedlake.functions.text import has_text, null_to_empty
from feedlake.functions.times import truncate_to_week
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import get_last_rows, top_k
from feedlake.operators.running import (
    RunningAggregate,
    row_count,
    with_running_aggregates,
    explode_steps,
)
from feedlake.ratings.current import (
    COLD_START_MIN_RATINGS,
    IS_LIKE_OR_DISLIKE,
    current_ratings,
    get_first_ratings,
)
from feedlake.recommend.communities import LIST_LENGTH
from feedlake.schemas import COMMUNITIES, POSTS
from feedlake.sources.tables import read_snapshots, read_table
from feedlake.sources.workspace import checkpoint, publish

_COMMUNITY_WEEK_KEYS = ["community_name", "week_start"]
_DIGEST_KEYS = ["user_id", "week_start"]


def recommend_popular_to_new_users(
    rating_log: DataFrame, communities: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the `k` most subscribed unrated communities to users below the cold-start threshold.

    These users have so few ratings that one short popularity ranking covers all of them.
    """
    top_communities = (
        _get_latest_subscriber_counts(communities)
        .orderBy(*_popularity_order())
        .take(k + COLD_START_MIN_RATINGS - 1)
    )
    names = F.lit([row.community_name for row in top_communities]).cast("array<string>")
    subscribers = F.lit([row.subscribers for row in top_communities]).cast(
        "array<bigint>"
    )

    rated = rating_log.selectExpr(
        "user_id", f"if({IS_LIKE_OR_DISLIKE}, community_name, NULL) AS name"
    ).distinct()
    new_users = (
        rated.withColumn(
            "charted", F.when(F.array_contains(names, F.col("name")), F.col("name"))
        )
        .groupBy("user_id")
        .agg(F.count("name").alias("rated"), F.collect_list("charted").alias("known"))
        .where(F.col("rated") < COLD_START_MIN_RATINGS)
    )
    recommendations = F.posexplode(F.slice(F.array_except(names, "known"), 1, k))
    return new_users.select(
        "user_id", recommendations.alias("turn", "community_name")
    ).select(
        "user_id",
        (F.col("turn") + 1).alias("place"),
        "community_name",
        F.map_from_arrays(names, subscribers)[F.col("community_name")].alias(
            "subscribers"
        ),
    )


def recommend_popular_unrated(
    users: DataFrame, ratings: DataFrame, communities: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend to each given user the `k` most subscribed communities with no current rating.

    Each user's candidates are limited to the top `k` plus one per community they have rated.
    """
    rank_aggregate = {"step": RunningAggregate("sum", F.lit(1), inclusive=False)}
    ranked_communities = with_running_aggregates(
        checkpoint(_get_latest_subscriber_counts(communities)),
        [],
        _popularity_order(),
        rank_aggregate,
    )
    rating_counts = users.join(ratings.groupBy("user_id").count(), "user_id", "left")
    candidate_ranks = explode_steps(
        rating_counts.selectExpr("user_id", f"{k} + zeroifnull(count) AS depth"),
        "depth",
    )
    candidates = lookup_join(candidate_ranks, ranked_communities, ["step"])
    unrated = candidates.join(ratings, ["user_id", "community_name"], "left_anti")
    return top_k(unrated, ["user_id"], ["step"], k).select(
        "user_id", "place", "community_name"
    )


def popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the largest communities to users with too few ratings for personalization."""
    rating_log = read_table(spark, data_dir, "community_ratings")
    return recommend_popular_to_new_users(
        rating_log, read_snapshots(spark, data_dir, COMMUNITIES)
    )


def build_weekly_digests(
    community_log: DataFrame, post_log: DataFrame, posts: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` new unrated posts per user and week, from communities liked as of that week.

    To avoid joining users to every post of a community, posts are ranked once per community and
    week. A user's candidates are the top `k` of each ranking, plus one per post they have rated.
    """
    ranked_posts = checkpoint(_rank_weekly_posts(posts))
    rated_posts = lookup_join(
        get_first_ratings(post_log, "post_id"), ranked_posts, ["post_id"]
    ).where(truncate_to_week("rated_at") <= F.col("week_start"))
    rated_counts = rated_posts.groupBy("user_id", *_COMMUNITY_WEEK_KEYS).agg(
        F.count("*").alias("seen")
    )
    user_community_weeks = (
        lookup_join(
            _get_like_intervals(community_log),
            ranked_posts.where("rank = 1"),
            ["community_name"],
        )
        .where("week_start >= since AND (until IS NULL OR week_start < until)")
        .select("user_id", *_COMMUNITY_WEEK_KEYS, "score", "post_id")
        .join(rated_counts, ["user_id", *_COMMUNITY_WEEK_KEYS], "left")
    )

    # Among communities where the user rated none of the week's posts, only the k with the
    # highest-scoring top post can contribute to the digest.
    post_order = [F.desc("score"), "post_id"]
    grouped = user_community_weeks.withColumn(
        "apart", F.expr("if(seen IS NULL, NULL, community_name)")
    )
    depths = top_k(grouped, [*_DIGEST_KEYS, "apart"], post_order, k).selectExpr(
        "user_id", *_COMMUNITY_WEEK_KEYS, f"{k} + zeroifnull(seen) AS depth"
    )
    candidate_ranks = (
        explode_steps(depths, "depth")
        .selectExpr("user_id", *_COMMUNITY_WEEK_KEYS, "step + 1 AS rank")
        .join(rated_posts, ["user_id", *_COMMUNITY_WEEK_KEYS, "rank"], "left_anti")
    )
    return top_k(
        lookup_join(candidate_ranks, ranked_posts, [*_COMMUNITY_WEEK_KEYS, "rank"]),
        _DIGEST_KEYS,
        post_order,
        k,
    ).select(*_DIGEST_KEYS, "place", "post_id", "community_name", "title", "score")


def weekly_digest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each user's weekly digest: the top five new posts from the communities they like."""
    digests = build_weekly_digests(
        read_table(spark, data_dir, "community_ratings"),
        read_table(spark, data_dir, "post_ratings"),
        read_snapshots(spark, data_dir, POSTS),
    )
    return publish(digests, out_dir, "weekly_digest", ["week_start"])


def _get_latest_subscriber_counts(communities: DataFrame) -> DataFrame:
    valid_snapshots = communities.where(
        has_text("community_name") & (F.col("subscribers") >= 0)
    )
    return get_last_rows(valid_snapshots, ["community_name"], ["subscribers"])


def _popularity_order() -> list[Column]:
    return [F.desc("subscribers"), F.col("community_name")]


def _rank_weekly_posts(posts: DataFrame) -> DataFrame:
    """Return each post's latest snapshot with its `rank` within its community and first-seen week."""
    latest = get_last_rows(
        posts.where("post_id > 0"),
        ["post_id"],
        [
            "community_name",
            null_to_empty("title").alias("title"),
            null_to_zero("score").alias("score"),
        ],
        truncate_to_week(F.min("fetched_at")).alias("week_start"),
    ).where("community_name IS NOT NULL")
    return with_running_aggregates(
        latest,
        _COMMUNITY_WEEK_KEYS,
        [F.desc("score"), "post_id"],
        {"rank": row_count()},
    )


def _get_like_intervals(rating_log: DataFrame) -> DataFrame:
    """Return the week intervals [`since`, `until`) where a user's latest community rating is a like."""
    ratings_with_week = rating_log.withColumn("since", truncate_to_week("rated_at"))
    weekly_ratings = current_ratings(ratings_with_week, "community_name", "since")
    history_window = Window.partitionBy("user_id", "community_name").orderBy("since")
    return weekly_ratings.withColumn(
        "until", F.lead("since").over(history_window)
    ).where("rating = 1")
