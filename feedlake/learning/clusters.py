"""K-means clustering of user vectors into segments and post vectors into topics."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import truncate_to_week
from feedlake.functions.vectors import distance, divide_by_scalar, vector_sum
from feedlake.recommend.tastes import (
    compute_liked_profiles,
    read_post_vectors,
    read_rated_communities,
)
from feedlake.schemas import POSTS
from feedlake.sources.tables import read_snapshots
from feedlake.sources.workspace import counted, resolve_output_folder, save_table

_ROWS_PER_TASK = 25_000
_MIN_TASKS, _MAX_TASKS = 4, 20_000


def assign_clusters(
    points: DataFrame, key: str, cluster_col: str, k: int, centroids_path: str
) -> DataFrame:
    """Add each point's cluster ID as `cluster_col`, and its `distance` to the cluster centroid.

    Centroids are saved with their `members` count. Spark's k-means initialization samples per
    partition, so the points are first repartitioned and sorted by key for reproducibility.
    """
    materialized, num_points = counted(points)
    num_partitions = min(max(ceil(num_points / _ROWS_PER_TASK), _MIN_TASKS), _MAX_TASKS)
    features = (
        materialized.repartition(num_partitions, key)
        .sortWithinPartitions(key)
        .withColumn("features", array_to_vector("vector"))
    )
    if num_points:
        k_means = KMeans(k=k, predictionCol=cluster_col, seed=1, maxIter=50, tol=1e-3)
        assignments = k_means.fit(features).transform(features).drop("features")
    else:
        assignments = materialized.withColumn(cluster_col, F.lit(0))

    sums = assignments.groupBy(cluster_col).agg(
        F.count("*").alias("members"), vector_sum("vector").alias("total")
    )
    centroids = sums.select(
        cluster_col, "members", divide_by_scalar("total", "members").alias("centre")
    )
    return (
        assignments.join(
            F.broadcast(save_table(centroids, centroids_path)), cluster_col
        )
        .withColumn("distance", distance("vector", "centre"))
        .drop("members", "centre")
    )


def taste_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segments: int = 8,
    min_likes: int = 5,
) -> DataFrame:
    """Segment users with at least `min_likes` likes by preference profile and save the centroids."""
    profiles = compute_liked_profiles(*read_rated_communities(spark, data_dir))
    points = profiles.where(F.col("likes") >= min_likes).select(
        "user_id", "likes", "vector"
    )
    path = f"{resolve_output_folder(spark, out_dir)}/segment_centres"
    segmented = assign_clusters(points, "user_id", "segment", segments, path)
    return segmented.select("user_id", "likes", "segment", "distance")


def weekly_topic_shares(topics: DataFrame) -> DataFrame:
    """Count new posts by week and topic, with each topic's share of the weekly total."""
    return (
        topics.where("week_start IS NOT NULL")
        .groupBy("week_start", "topic")
        .agg(F.count("*").alias("posts"))
        .withColumn(
            "share", F.expr("posts / sum(posts) OVER (PARTITION BY week_start)")
        )
    )


def post_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topics: int = 20
) -> DataFrame:
    """Assign each embedded post a topic and first-seen week; save centroids and weekly shares."""
    out_dir = resolve_output_folder(spark, out_dir)
    first_seen_weeks = (
        read_snapshots(spark, data_dir, POSTS)
        .groupBy("post_id")
        .agg(truncate_to_week(F.min("fetched_at")).alias("week_start"))
    )
    vectors = read_post_vectors(spark, data_dir)
    assignments = (
        assign_clusters(vectors, "post_id", "topic", topics, f"{out_dir}/topic_centres")
        .select("post_id", "topic", "distance")
        .join(first_seen_weeks, "post_id", "left")
    )
    saved_assignments = save_table(assignments, f"{out_dir}/post_topics")
    save_table(weekly_topic_shares(saved_assignments), f"{out_dir}/weekly_topics")
    return saved_assignments
