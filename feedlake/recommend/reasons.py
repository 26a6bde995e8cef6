"""Confidence scores and explanations for recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.numbers import score_desc
from feedlake.functions.vectors import dot
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import top_k
from feedlake.ratings.current import COLD_START_MIN_RATINGS
from feedlake.recommend.communities import LIST_COLUMNS, recommend_by_mean_like
from feedlake.recommend.tastes import read_rated_communities, with_vectors


def with_confidence(recommendations: DataFrame) -> DataFrame:
    """Add `confidence`: the geometric mean of three factors between 0 and 1.

    The factors increase with the cosine `score`, the number of communities `rated` (0.5 at the
    cold-start threshold), and the `consistency` of the user's likes. A single low factor is
    enough to lower the confidence.
    """
    similarity = F.expr("least(greatest((1 + score) / 2, 0D), 1D)")
    support = F.expr(f"rated / (rated + {COLD_START_MIN_RATINGS})")
    consistency = F.expr("least(consistency, 1D)")
    return recommendations.withColumn(
        "confidence", F.cbrt(similarity * support * consistency)
    )


def recommendation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten communities, with confidence scores, to users with 30 or more ratings."""
    return with_confidence(
        recommend_by_mean_like(
            *read_rated_communities(spark, data_dir), COLD_START_MIN_RATINGS
        )
    )


def with_explanations(
    recommendations: DataFrame,
    ratings: DataFrame,
    vectors: DataFrame,
    max_reasons: int = 2,
) -> DataFrame:
    """Add `because`, the user's likes most similar to each recommendation, and an `explanation`."""
    likes = with_vectors(ratings.where("rating = 1"), vectors).selectExpr(
        "user_id", "community_name AS liked", "vector AS liked_vector"
    )
    recommendation_vectors = with_vectors(
        recommendations.withColumn("offer", F.struct(*recommendations.columns)), vectors
    )
    pair_keys = ["user_id", "community_name"]
    similarities = lookup_join(
        likes, recommendation_vectors.select(*pair_keys, "offer", "vector"), ["user_id"]
    ).select(
        *pair_keys, "offer", "liked", dot("vector", "liked_vector").alias("cosine")
    )
    return (
        top_k(similarities, pair_keys, [score_desc("cosine"), "liked"], max_reasons)
        .groupBy(*pair_keys)
        .agg(
            F.first("offer").alias("offer"),
            F.expr("sort_array(collect_list(struct(place, liked))).liked AS because"),
        )
        .selectExpr(
            "offer.*",
            "because",
            "'Recommended because you liked ' || array_join(because, ' and ') AS explanation",
        )
    )


def recommendation_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten communities per user and explain each with the two most similar liked ones."""
    ratings, vectors = read_rated_communities(spark, data_dir)
    recommendations = recommend_by_mean_like(
        ratings, vectors, COLD_START_MIN_RATINGS
    ).select(*LIST_COLUMNS)
    return with_explanations(recommendations, ratings, vectors)
