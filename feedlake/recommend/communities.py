"""Community recommendations based on embedding similarity to a user's likes.

The functions take the current `ratings` and the communities' unit `vectors`. All rank by score
and then by name. They exclude communities a user has rated, or the `excluded` pairs if given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.numbers import SCORE_DECIMALS, score_desc
from feedlake.functions.vectors import dot, vector_sum
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import latest_posts, top_k
from feedlake.operators.search import VectorSearch
from feedlake.operators.vectors import with_unit_vector
from feedlake.ratings.current import (
    COLD_START_MIN_RATINGS,
    WARM_START_MIN_RATINGS,
    read_post_ratings,
)
from feedlake.recommend.tastes import (
    compute_liked_profiles,
    read_post_vectors,
    read_rated_communities,
    with_vectors,
)
from feedlake.schemas import POSTS
from feedlake.sources.tables import read_snapshots, read_table
from feedlake.sources.workspace import checkpoint, publish

LIST_LENGTH = 10
LIST_COLUMNS = ("user_id", "place", "community_name", "score")

_PAIR_KEYS = ["user_id", "community_name"]


def filter_users_by_rating_count(
    ratings: DataFrame, min_ratings: int, upper_bound: int | None = None
) -> DataFrame:
    """Return each `user_id` with at least `min_ratings` ratings and, if set, fewer than `upper_bound`."""
    users = ratings.groupBy("user_id").count().where(F.col("count") >= min_ratings)
    return (users.where(F.col("count") < upper_bound) if upper_bound else users).select(
        "user_id"
    )


def recommend_by_nearest_like(
    ratings: DataFrame,
    vectors: DataFrame,
    k: int = LIST_LENGTH,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Rank by maximum similarity to any like, for cold-start users whose mean vector is still noisy."""
    cold_start_users = filter_users_by_rating_count(
        ratings, COLD_START_MIN_RATINGS, WARM_START_MIN_RATINGS
    )
    likes = lookup_join(
        ratings.where("rating = 1"), cold_start_users, ["user_id"], "left_semi"
    )
    queries = (
        with_vectors(likes, vectors)
        .groupBy("user_id")
        .agg(F.collect_list("vector").alias("vector"))
    )
    matches = VectorSearch(*_PAIR_KEYS, k).in_catalogue(
        queries, vectors, excluded or ratings
    )
    return matches.select(*LIST_COLUMNS)


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ten recommended communities for each user with 30 to 49 ratings."""
    recommendations = recommend_by_nearest_like(
        *read_rated_communities(spark, data_dir)
    )
    return publish(recommendations, out_dir, "cold_start_recommendations")


def recommend_by_mean_like(
    ratings: DataFrame,
    vectors: DataFrame,
    min_ratings: int,
    k: int = LIST_LENGTH,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Rank by similarity to each user's mean liked vector, and include `rated` and `consistency`."""
    queries = (
        compute_liked_profiles(ratings, vectors)
        .where(F.col("rated") >= min_ratings)
        .select("user_id", "rated", "consistency", "vector")
    )
    matches = VectorSearch(*_PAIR_KEYS, k).in_catalogue(
        queries, vectors, excluded or ratings
    )
    return matches.select(*LIST_COLUMNS, "rated", "consistency")


def warm_start_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ten recommended communities for each user with 50 or more ratings."""
    recommendations = recommend_by_mean_like(
        *read_rated_communities(spark, data_dir), WARM_START_MIN_RATINGS
    )
    return publish(
        recommendations.select(*LIST_COLUMNS), out_dir, "warm_start_recommendations"
    )


def recommend_with_dislike_penalty(
    ratings: DataFrame, vectors: DataFrame, penalty: float = 0.5, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank by similarity to the mean like minus `penalty` times similarity to the nearest dislike.

    Each user's collected dislikes are bounded by the number of community vectors, not the log size.
    """
    disliked_vectors = (
        with_vectors(ratings.where("rating = -1"), vectors)
        .groupBy("user_id")
        .agg(F.collect_list("vector").alias("avoid"))
    )
    queries = (
        compute_liked_profiles(ratings, vectors)
        .where(F.col("rated") >= COLD_START_MIN_RATINGS)
        .select("user_id", "vector")
        .join(disliked_vectors, "user_id", "left")
    )
    matches = VectorSearch(*_PAIR_KEYS, k, avoid_weight=penalty).in_catalogue(
        queries, vectors, ratings
    )
    return matches.select(*LIST_COLUMNS, "attraction", "repulsion")


def dislike_aware_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend communities similar to a user's likes and dissimilar to their dislikes."""
    return recommend_with_dislike_penalty(*read_rated_communities(spark, data_dir))


def recommend_across_categories(
    ratings: DataFrame,
    vectors: DataFrame,
    categories: DataFrame,
    num_close: int = 8,
    max_per_category: int = 2,
    num_adjacent: int = 2,
) -> DataFrame:
    """Recommend `num_close` top matches, capped per category, then `num_adjacent` for exploration.

    Adjacent items are the best remaining matches from known categories where the user has no likes.
    """
    queries = compute_liked_profiles(ratings, vectors).where(
        F.col("rated") >= COLD_START_MIN_RATINGS
    )
    liked_categories = (
        lookup_join(ratings.where("rating = 1"), categories, ["community_name"])
        .groupBy("user_id")
        .agg(F.collect_set("category").alias("liked"))
    )
    categorized = vectors.join(categories, "community_name", "left").fillna(
        {"category": "unknown"}
    )
    candidates = VectorSearch(
        *_PAIR_KEYS, max_per_category + num_adjacent, per="category"
    ).in_catalogue(
        queries.select("user_id", "vector").join(liked_categories, "user_id", "left"),
        categorized,
        ratings,
    )

    window_sql = "OVER (PARTITION BY user_id ORDER BY merit DESC, community_name)"
    is_new_category = (
        "category != 'unknown' AND array_contains(liked, category) IS NOT TRUE"
    )
    selected = (
        candidates.withColumn("merit", F.round("score", SCORE_DECIMALS))
        .withColumn("leads", F.col("place") <= max_per_category)
        .withColumn(
            "is_close", F.expr(f"leads AND count_if(leads) {window_sql} <= {num_close}")
        )
        .withColumn("strays", F.expr(f"NOT is_close AND {is_new_category}"))
        .withColumn(
            "is_adjacent",
            F.expr(f"strays AND count_if(strays) {window_sql} <= {num_adjacent}"),
        )
        .where("is_close OR is_adjacent")
    )
    order = ["is_adjacent", F.desc("merit"), "community_name"]
    return top_k(selected, ["user_id"], order, num_close + num_adjacent).selectExpr(
        *LIST_COLUMNS, "category", "if(is_close, 'close', 'adjacent') AS pick"
    )


def diverse_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend eight close matches spread across categories, and two from new categories."""
    categories = read_table(spark, data_dir, "community_categories")
    return recommend_across_categories(
        *read_rated_communities(spark, data_dir), categories
    )


def blend_signals(
    ratings: DataFrame,
    vectors: DataFrame,
    post_ratings: DataFrame,
    post_vectors: DataFrame,
    posts: DataFrame,
    post_weight: int = 2,
    max_boost: float = 0.1,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank by a profile of community and post ratings, boosting communities with `liked_posts`.

    A boost never lowers a score, so only the `k` nearest and the boosted communities need scoring.
    """
    signals = with_vectors(ratings, vectors).select("user_id", "vector", "rating")
    post_signals = with_vectors(post_ratings, post_vectors).select(
        "user_id", "vector", F.col("rating") * post_weight
    )
    sums = (
        signals.union(post_signals)
        .groupBy("user_id")
        .agg(vector_sum("vector", "rating"))
    )
    eligible = sums.toDF("user_id", "total").join(
        filter_users_by_rating_count(ratings, COLD_START_MIN_RATINGS), "user_id"
    )
    profiles = checkpoint(with_unit_vector(eligible, "total").drop("length"))

    post_communities = latest_posts(posts, "community_name")
    liked_post_counts = (
        lookup_join(post_ratings.where("rating = 1"), post_communities, ["post_id"])
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("liked_posts"))
        .join(ratings, _PAIR_KEYS, "left_anti")
    )
    boosted = lookup_join(
        with_vectors(liked_post_counts, vectors),
        profiles.withColumnRenamed("vector", "taste"),
        ["user_id"],
    ).select(*_PAIR_KEYS, dot("vector", "taste").alias("cosine"), "liked_posts")
    nearest = VectorSearch(*_PAIR_KEYS, k).in_catalogue(profiles, vectors, ratings)
    scored = (
        boosted.union(nearest.selectExpr(*_PAIR_KEYS, "score", "0L"))
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("cosine").alias("cosine"), F.max("liked_posts").alias("liked_posts"))
        .withColumn(
            "score", F.expr(f"cosine + {max_boost}D * liked_posts / (liked_posts + 1)")
        )
    )
    ranked = top_k(scored, ["user_id"], [score_desc("score"), "community_name"], k)
    return ranked.select(*LIST_COLUMNS, "liked_posts")


def blended_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend communities from both community and post ratings, giving posts double weight."""
    return blend_signals(
        *read_rated_communities(spark, data_dir),
        read_post_ratings(spark, data_dir),
        read_post_vectors(spark, data_dir),
        read_snapshots(spark, data_dir, POSTS),
    )
