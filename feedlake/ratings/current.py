"""Deduplication of the rating logs into one current rating per user and item.

Only likes (1) and dislikes (-1) are considered; skips, nulls and other values neither add nor
remove a rating. The latest rating is kept, and timestamp ties resolve to the dislike.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sources.tables import read_table

# Minimum number of rated communities for cold-start and warm-start recommendations.
COLD_START_MIN_RATINGS = 30
WARM_START_MIN_RATINGS = 50

# SQL predicate: the log row is a like or a dislike.
IS_LIKE_OR_DISLIKE = "rating IN (1, -1)"

# SQL aggregate: the latest of a group's likes and dislikes, with ties resolving to the dislike.
LATEST_RATING = """if(max(if(rating = -1, rated_at, NULL)) <=> max(rated_at), -1, 1)"""


def mode_sql(count_sql: str) -> str:
    """Return SQL mapping a rated-community count to a recommendation mode: 'none', 'cold' or 'warm'."""
    return f"""CASE WHEN {count_sql} >= {WARM_START_MIN_RATINGS} THEN 'warm'
        WHEN {count_sql} >= {COLD_START_MIN_RATINGS} THEN 'cold' ELSE 'none' END"""


def current_ratings(rating_log: DataFrame, *item_keys: str) -> DataFrame:
    """Return the current `rating` and its `rated_at` per `user_id` and `item_keys`."""
    return (
        rating_log.where(IS_LIKE_OR_DISLIKE)
        .groupBy("user_id", *item_keys)
        .agg(F.expr(LATEST_RATING).alias("rating"), F.max("rated_at").alias("rated_at"))
    )


def get_first_ratings(rating_log: DataFrame, *item_keys: str) -> DataFrame:
    """Return the `rated_at` of the first like or dislike per `user_id` and `item_keys`."""
    return (
        rating_log.where(IS_LIKE_OR_DISLIKE)
        .groupBy("user_id", *item_keys)
        .agg(F.min("rated_at").alias("rated_at"))
    )


def repartition_by_user(ratings: DataFrame) -> DataFrame:
    """Repartition ratings by user, splitting skewed users such as bots across partitions.

    Shuffling while rows are narrow lets vectors be joined and partially aggregated within each
    partition, so one vector per user is shuffled instead of one per rating.
    """
    return ratings.hint("rebalance", "user_id")


def union_rating_logs(community_log: DataFrame, post_log: DataFrame) -> DataFrame:
    """Union the community and post logs, identifying items by `item_kind` and a string `item_key`."""
    common_columns = ["user_id", "rating", "rated_at"]
    return community_log.selectExpr(
        "'community' AS item_kind", "community_name AS item_key", *common_columns
    ).union(post_log.selectExpr("'post'", "string(post_id)", *common_columns))


def read_community_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rating for each user and community."""
    return current_ratings(
        read_table(spark, data_dir, "community_ratings"), "community_name"
    )


def read_post_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rating for each user and post."""
    return current_ratings(read_table(spark, data_dir, "post_ratings"), "post_id")
