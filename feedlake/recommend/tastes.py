"""User preference profiles, aggregated from the embeddings of rated items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.vectors import divide_by_scalar, norm, vector_sum
from feedlake.operators.joins import lookup_join
from feedlake.operators.vectors import unit_vectors, with_unit_vector
from feedlake.ratings.current import repartition_by_user, read_community_ratings
from feedlake.session import run_concurrently
from feedlake.sources.tables import read_table
from feedlake.sources.workspace import checkpoint, publish


def read_community_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and checkpoint the unit vector of each community with a valid embedding."""
    embeddings = read_table(spark, data_dir, "community_vectors")
    return checkpoint(unit_vectors(embeddings, "community_name"))


def read_post_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unit vector of each post with a valid embedding."""
    return unit_vectors(read_table(spark, data_dir, "post_vectors"), "post_id")


def read_rated_communities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read and checkpoint the current community ratings and the community unit vectors."""
    ratings, vectors = run_concurrently(
        spark,
        lambda: checkpoint(
            repartition_by_user(read_community_ratings(spark, data_dir))
        ),
        lambda: read_community_vectors(spark, data_dir),
    )
    return ratings, vectors


def with_vectors(
    ratings: DataFrame, vectors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each rating to the `vector` of the rated community or post."""
    return lookup_join(
        ratings, vectors, [name for name in vectors.columns if name != "vector"], how
    )


def sum_preference_vectors(ratings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Aggregate rating counts and vector sums per user.

    `rated` counts all ratings, while `likes` and `dislikes` count only items with a vector.
    `liked_sum` sums the liked vectors; `signed_sum` also subtracts the disliked ones.
    """
    return (
        with_vectors(ratings, vectors, "left")
        .selectExpr("*", "double(rating) AS sign", "double(rating = 1) AS liked")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rated"),
            F.expr("count_if(rating = 1 AND vector IS NOT NULL) AS likes"),
            F.expr("count_if(rating = -1 AND vector IS NOT NULL) AS dislikes"),
            vector_sum("vector", "liked").alias("liked_sum"),
            vector_sum("vector", "sign").alias("signed_sum"),
        )
    )


def compute_liked_profiles(ratings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each user's mean liked vector as a unit `vector`, with its norm as `consistency`."""
    profiles = with_unit_vector(
        sum_preference_vectors(ratings, vectors).drop("signed_sum"), "liked_sum"
    )
    return profiles.withColumn("consistency", F.try_divide("length", "likes")).drop(
        "length"
    )


def compute_signed_profiles(ratings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each user's sum of liked minus disliked vectors, normalized to a unit `vector`."""
    sums = sum_preference_vectors(ratings, vectors).drop("liked_sum")
    return with_unit_vector(sums, "signed_sum").drop("length")


def compute_mean_profiles(ratings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Convert the `sum_preference_vectors` sums to means for users who rated an item with a vector."""
    return (
        sum_preference_vectors(ratings, vectors)
        .where("likes + dislikes > 0")
        .select(
            "user_id",
            "likes",
            "dislikes",
            divide_by_scalar("liked_sum", "likes").alias("liked_mean"),
            divide_by_scalar("signed_sum", "likes + dislikes").alias("signed_mean"),
        )
        .withColumn("consistency", norm("liked_mean"))
    )


def preference_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each user's profile: the mean liked vector and the signed mean of likes and dislikes."""
    profiles = compute_mean_profiles(*read_rated_communities(spark, data_dir))
    return publish(profiles, out_dir, "preference_vectors")
