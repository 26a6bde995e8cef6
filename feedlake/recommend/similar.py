"""Nearest neighbours among communities, posts and users, and embedding-based post recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.numbers import SCORE_DECIMALS
from feedlake.operators.neighbours import NeighbourSearch
from feedlake.operators.picks import top_k
from feedlake.operators.search import VectorSearch
from feedlake.ratings.current import read_post_ratings
from feedlake.recommend.communities import LIST_LENGTH
from feedlake.recommend.tastes import (
    compute_liked_profiles,
    read_community_vectors,
    read_post_vectors,
    read_rated_communities,
    compute_signed_profiles,
)
from feedlake.sources.workspace import checkpoint, publish


def find_nearest_communities(vectors: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each community's exact `k` nearest neighbours as `other_name`, excluding itself."""
    candidates = vectors.withColumnRenamed("community_name", "other_name")
    self_pairs = vectors.selectExpr("community_name", "community_name AS other_name")
    matches = VectorSearch("community_name", "other_name", k).in_catalogue(
        vectors, candidates, self_pairs
    )
    return matches.select("community_name", "place", "other_name", "score")


def similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each community's ten nearest neighbours by description embedding."""
    return find_nearest_communities(read_community_vectors(spark, data_dir))


def find_approximate_neighbours(
    vectors: DataFrame, key: str, k: int = LIST_LENGTH, **search_options
) -> DataFrame:
    """Return each row's `k` approximate nearest neighbours as `other_id`; see `NeighbourSearch`."""
    checkpointed = checkpoint(vectors.select(key, "vector"))
    search = NeighbourSearch(VectorSearch(key, "other_id", k + 1), **search_options)
    matches = search.run(checkpointed, checkpointed.withColumnRenamed(key, "other_id"))
    neighbours = _round_scores(matches.where(F.col(key) != F.col("other_id")))
    ranked = top_k(neighbours, [key], [F.desc("score"), "other_id"], k)
    return ranked.select(key, "other_id", "place", "score")


def similar_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each post's ten nearest neighbours by embedding."""
    neighbours = find_approximate_neighbours(
        read_post_vectors(spark, data_dir), "post_id"
    )
    return publish(neighbours, out_dir, "similar_posts")


def similar_users(
    spark: SparkSession, data_dir: str, min_ratings: int = 5
) -> DataFrame:
    """Find the ten most similar users by preference vector for each user with enough ratings."""
    profiles = compute_signed_profiles(*read_rated_communities(spark, data_dir))
    return find_approximate_neighbours(
        profiles.where(f"likes + dislikes >= {min_ratings}"), "user_id"
    )


def recommend_posts_by_mean_like(
    ratings: DataFrame, vectors: DataFrame, k: int = LIST_LENGTH, **search_options
) -> DataFrame:
    """Recommend the `k` unrated posts nearest to the mean embedding of each user's liked posts.

    The search is approximate; see `NeighbourSearch`.
    """
    profiles = compute_liked_profiles(ratings.where("rating = 1"), vectors).select(
        "user_id", "vector"
    )
    search = NeighbourSearch(VectorSearch("user_id", "post_id", k), **search_options)
    matches = _round_scores(search.run(profiles, vectors, ratings))
    return matches.select("user_id", "post_id", "place", "score")


def post_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ten post recommendations per user, based on the embeddings of the posts they like."""
    recommendations = recommend_posts_by_mean_like(
        read_post_ratings(spark, data_dir), read_post_vectors(spark, data_dir)
    )
    return publish(recommendations, out_dir, "post_recommendations")


def _round_scores(matches: DataFrame) -> DataFrame:
    """Round scores to the precision used for ranking, so identical vectors get identical scores."""
    return matches.withColumn("score", F.round("score", SCORE_DECIMALS))
