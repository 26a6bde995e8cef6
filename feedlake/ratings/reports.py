"""Reports on the rating logs: user progress, rating distribution, preference drift and engagement."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.times import truncate_to_week
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import with_grand_total
from feedlake.ratings.current import (
    COLD_START_MIN_RATINGS,
    IS_LIKE_OR_DISLIKE,
    LATEST_RATING,
    union_rating_logs,
    get_first_ratings,
    mode_sql,
    read_community_ratings,
)
from feedlake.ratings.sessions import aggregate_activity_windows, merge_sessions
from feedlake.sources.tables import read_table


def track_progress(rating_log: DataFrame) -> DataFrame:
    """Return current rating counts, ratings still `needed` and `mode` per user in the community log."""
    # Group other rows under a null name so that users who only ever skipped stay in the output.
    rated_name = F.expr(f"if({IS_LIKE_OR_DISLIKE}, community_name, NULL) AS rated_name")
    return (
        rating_log.groupBy("user_id", rated_name)
        .agg(F.expr(LATEST_RATING).alias("rating"))
        .groupBy("user_id")
        .agg(
            F.expr("count(if(rating = 1, rated_name, NULL)) AS likes"),
            F.expr("count(if(rating = -1, rated_name, NULL)) AS dislikes"),
            F.count("rated_name").alias("rated"),
        )
        .selectExpr(
            "*",
            f"greatest({COLD_START_MIN_RATINGS} - rated, 0) AS needed",
            f"{mode_sql('rated')} AS mode",
            "try_divide(likes, rated) AS like_share",
        )
    )


def rating_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's number of rated communities and the recommendation mode they qualify for."""
    return track_progress(read_table(spark, data_dir, "community_ratings"))


def count_by_category(ratings: DataFrame, categories: DataFrame) -> DataFrame:
    """Count current ratings by category and week; a null category or week marks a total row."""
    totals = (
        lookup_join(ratings, categories, ["community_name"], "left")
        .fillna({"category": "unknown"})
        .withColumn("week_start", truncate_to_week("rated_at"))
        .cube("category", "week_start")
        .agg(
            F.expr("count_if(rating = 1) AS likes"),
            F.expr("count_if(rating = -1) AS dislikes"),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("like_share", F.expr("try_divide(likes, likes + dislikes)"))
    )
    return with_grand_total(
        totals, ["category", "week_start"], ["likes", "dislikes", "users"]
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likes and dislikes by category and week, with totals."""
    categories = read_table(spark, data_dir, "community_categories")
    return count_by_category(read_community_ratings(spark, data_dir), categories)


def compute_weekly_drift(rating_log: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the top category and preference drift for each user and week with likes.

    `drift` is the total variation distance (0 to 1) between the category distributions of that
    week and the user's previous week with likes.
    """
    likes = rating_log.where("rating = 1").select(
        "user_id", truncate_to_week("rated_at").alias("week_start"), "community_name"
    )
    categorized = lookup_join(
        likes, categories.where("category IS NOT NULL"), ["community_name"]
    )
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    return (
        categorized.distinct()
        .groupBy("user_id", "week_start", "category")
        .count()
        .groupBy("user_id", "week_start")
        .agg(
            F.sum("count").alias("likes"),
            F.expr("min_by(category, struct(-count, category)) AS top_category"),
            F.expr("max(count) / sum(count) AS top_share"),
            F.expr("map_from_entries(collect_list(struct(category, count))) AS counts"),
        )
        .withColumn(
            "mix", F.expr("transform_values(counts, (_, count) -> count / likes)")
        )
        .withColumn("previous_week", F.lag("week_start").over(user_window))
        .withColumn("previous_mix", F.lag("mix").over(user_window))
        .selectExpr(
            "* EXCEPT (counts, mix, previous_mix)",
            """aggregate(
                map_values(map_zip_with(
                    mix, previous_mix, (_, a, b) -> abs(zeroifnull(a) - zeroifnull(b)))),
                0D, (total, change) -> total + change) / 2 AS drift""",
        )
    )


def preference_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each user's liked categories shift from one active week to the next."""
    categories = read_table(spark, data_dir, "community_categories")
    return compute_weekly_drift(
        read_table(spark, data_dir, "community_ratings"), categories
    )


def compute_cohort_engagement(
    events: DataFrame,
    activation_threshold: int = 30,
    return_threshold: int = 3,
    retention_hours: int = 168,
) -> DataFrame:
    """Count activated, returning and retained users per weekly cohort.

    Activated users (`strong_starters`) rate more than `activation_threshold` items in their first
    session, `returners` have more than `return_threshold` later sessions, and `retained` users are
    still active `retention_hours` after their first event.
    """
    # First ratings duplicate existing events, so the union does not change session boundaries.
    first_ratings = get_first_ratings(events, "item_kind", "item_key")
    flagged = events.selectExpr("user_id", "rated_at", "false AS is_new").union(
        first_ratings.selectExpr("user_id", "rated_at", "true")
    )
    user_stats = (
        merge_sessions(
            aggregate_activity_windows(
                flagged, F.count_if("is_new").alias("new_items")
            ),
            ["new_items"],
        )
        .groupBy("user_id")
        .agg(
            F.min("started_at").alias("joined_at"),
            F.max("ended_at").alias("last_at"),
            F.count("*").alias("sessions"),
            F.min_by("new_items", "session_no").alias("first_items"),
        )
    )
    return user_stats.groupBy(truncate_to_week("joined_at").alias("cohort_week")).agg(
        F.count("*").alias("users"),
        F.expr(f"count_if(first_items > {activation_threshold}) AS strong_starters"),
        F.expr(f"count_if(sessions - 1 > {return_threshold}) AS returners"),
        F.expr(
            f"count_if(last_at >= joined_at + INTERVAL {retention_hours} HOURS) AS retained"
        ),
        F.avg("sessions").alias("mean_sessions"),
    )


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activation, repeat usage and one-week retention for each weekly cohort."""
    rating_logs = [
        read_table(spark, data_dir, name)
        for name in ("community_ratings", "post_ratings")
    ]
    return compute_cohort_engagement(union_rating_logs(*rating_logs))
