"""Candidate selection for blind tests, and offline backtesting on historical ratings."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.numbers import SCORE_DECIMALS, score_desc
from feedlake.functions.vectors import dot
from feedlake.operators.picks import top_k
from feedlake.operators.search import VectorSearch
from feedlake.ratings.current import (
    COLD_START_MIN_RATINGS,
    repartition_by_user,
    mode_sql,
)
from feedlake.recommend.communities import LIST_LENGTH, filter_users_by_rating_count
from feedlake.recommend.tastes import (
    read_rated_communities,
    compute_signed_profiles,
    sum_preference_vectors,
    with_vectors,
)
from feedlake.sources.workspace import checkpoint, publish

_USER_COMMUNITY_KEYS = ["user_id", "community_name"]


def select_test_candidates(
    ratings: DataFrame, vectors: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Select the `k` most and `k` least similar unrated communities for each user profile."""
    queries = (
        compute_signed_profiles(ratings, vectors)
        .where(F.col("rated") >= COLD_START_MIN_RATINGS)
        .withColumn("predicted", F.explode(F.lit([1, -1])))
        .selectExpr(
            "user_id", "predicted", "transform(vector, x -> predicted * x) AS vector"
        )
    )
    # With few candidates the two lists can overlap. A community in both stays a predicted like,
    # and the predicted dislikes are filled from the extra `k` search results.
    candidates = (
        VectorSearch(*_USER_COMMUNITY_KEYS, 2 * k)
        .in_catalogue(queries, vectors, ratings)
        .where(f"predicted = -1 OR place <= {k}")
        .groupBy(*_USER_COMMUNITY_KEYS)
        .agg(
            F.max("predicted").alias("predicted"),
            F.max_by("score", "predicted").alias("score"),
        )
    )
    order_by = [score_desc("score"), "community_name"]
    return top_k(candidates, ["user_id", "predicted"], order_by, k).selectExpr(
        "user_id", "predicted", "place", "community_name", "predicted * score AS score"
    )


def validation_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ten predicted likes and ten predicted dislikes per user for a blind test."""
    candidates = select_test_candidates(*read_rated_communities(spark, data_dir))
    return publish(candidates, out_dir, "validation_sets")


def hold_out_latest(
    ratings: DataFrame, holdout_size: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Split community ratings into training and holdout sets.

    A user's latest `holdout_size` ratings are held out if the rest meet the cold-start minimum.
    """
    newest_first = [F.desc("rated_at"), F.desc("community_name")]
    holdout = checkpoint(
        top_k(ratings, ["user_id"], newest_first, holdout_size)
        .join(
            filter_users_by_rating_count(
                ratings, COLD_START_MIN_RATINGS + holdout_size
            ),
            "user_id",
            "left_semi",
        )
        .drop("place")
    )
    return ratings.join(holdout, _USER_COMMUNITY_KEYS, "left_anti"), holdout


def backtest(ratings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute per-user holdout accuracy using profiles built from the training ratings."""
    train, holdout = hold_out_latest(ratings)
    profiles = sum_preference_vectors(repartition_by_user(train), vectors).select(
        "user_id", "rated", "signed_sum"
    )
    is_like = F.round(dot("vector", "signed_sum"), SCORE_DECIMALS) > 0
    return (
        with_vectors(holdout, vectors, "left")
        .join(profiles, "user_id")
        .withColumn(
            "predicted", F.when(is_like, 1).when(F.col("vector").isNotNull(), -1)
        )
        .groupBy("user_id", F.expr(mode_sql("rated")).alias("mode"))
        .agg(
            F.count("predicted").alias("tested"),
            F.expr("count_if(predicted = 1) AS predicted_likes"),
            F.expr("count_if(predicted = rating) AS correct"),
        )
        .withColumn("accuracy", F.try_divide("correct", "tested"))
    )


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the embedding recommender by predicting each user's ten latest ratings."""
    return backtest(*read_rated_communities(spark, data_dir))


def compute_roc_auc(predictions: DataFrame) -> float:
    """Compute ROC AUC: the probability that a like has a higher `score` than a dislike."""
    labelled = predictions.selectExpr("score", "double(rating = 1) AS label")
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )
