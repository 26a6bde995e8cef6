"""Predict post like probability with logistic regression on preference and engagement features."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.errors import MissingInputError
from feedlake.evaluation.offline import compute_roc_auc
from feedlake.functions.numbers import PREDICTION_DECIMALS
from feedlake.functions.times import timestamp_ntz_lit
from feedlake.functions.vectors import dot, vector_sum
from feedlake.operators.enrich import UPVOTE_SHARE
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import latest_posts
from feedlake.ratings.current import repartition_by_user, current_ratings
from feedlake.recommend.tastes import (
    read_community_vectors,
    read_post_vectors,
    with_vectors,
)
from feedlake.schemas import POSTS
from feedlake.sources.tables import read_snapshots, read_table
from feedlake.sources.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2026, 2, 5)

# Additive smoothing for small samples: each mean includes this many extra neutral ratings.
_SMOOTHING = 5

# Feature SQL expressions. `own` is the example's rating if the aggregates include it, else 0.
# Subtracting it (leave-one-out) prevents target leakage in training examples.
_FEATURES = {
    "taste_match": f"(match - own) / (user_vectors - abs(own) + {_SMOOTHING})",
    "user_generosity": f"(user_total - own) / (user_ratings - abs(own) + {_SMOOTHING})",
    "post_appeal": f"(post_total - own) / (post_ratings - abs(own) + {_SMOOTHING})",
    "community_verdict": "community_rating",
    "was_listed": "int(is_listed)",
    "log_score": "asinh(listed_score)",
    "log_comments": "asinh(num_comments)",
    "approval": "least(greatest(coalesce(upvote_share, 0.5D), 0D), 1D)",
}


def build_like_features(
    examples: DataFrame,
    post_ratings: DataFrame,
    post_vectors: DataFrame,
    community_ratings: DataFrame,
    community_vectors: DataFrame,
    posts: DataFrame,
) -> DataFrame:
    """Add feature columns to rows with `user_id`, `post_id` and `own`, filling nulls with 0."""
    rating_cols = ["user_id", "rating", "vector"]
    user_stats = (
        with_vectors(post_ratings, post_vectors, "left")
        .select(*rating_cols)
        .union(
            with_vectors(
                repartition_by_user(community_ratings), community_vectors, "left"
            ).select(*rating_cols)
        )
        .groupBy("user_id")
        .agg(
            F.sum("rating").alias("user_total"),
            F.count("*").alias("user_ratings"),
            F.count("vector").alias("user_vectors"),
            vector_sum("vector", "rating").alias("taste"),
        )
    )
    post_stats = post_ratings.groupBy("post_id").agg(
        F.sum("rating").alias("post_total"), F.count("*").alias("post_ratings")
    )
    engagement = latest_posts(
        posts,
        "community_name",
        "num_comments",
        F.col("score").alias("listed_score"),
        F.expr(UPVOTE_SHARE).alias("upvote_share"),
        F.lit(True).alias("is_listed"),
    )
    post_features = engagement.join(post_stats, "post_id", "full").join(
        post_vectors, "post_id", "full"
    )
    community_features = community_ratings.selectExpr(
        "user_id", "community_name", "rating community_rating"
    )

    enriched = lookup_join(examples, post_features, ["post_id"], "left")
    enriched = lookup_join(
        enriched, community_features, ["user_id", "community_name"], "left"
    )
    enriched = lookup_join(enriched, user_stats, ["user_id"], "left").withColumn(
        "match", dot("vector", "taste")
    )
    feature_exprs = [
        f"double(zeroifnull({sql})) AS {name}" for name, sql in _FEATURES.items()
    ]
    return enriched.selectExpr(*examples.columns, *feature_exprs)


def fit_like_model(features: DataFrame) -> PipelineModel:
    """Fit the model on the output of `build_like_features`, deriving labels from `rating`."""
    if features.isEmpty():
        raise MissingInputError("there are no post ratings to learn from")
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        features.withColumn("label", F.expr("double(rating = 1)"))
    )


def like_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on data before `training_cutoff`, save the model, and score the held-out ratings.

    If no post was rated before the cutoff, no model is trained and every score is 0.5.
    """
    post_log = read_table(spark, data_dir, "post_ratings")
    community_log = read_table(spark, data_dir, "community_ratings")
    posts = read_snapshots(spark, data_dir, POSTS)
    is_train = F.col("rated_at") < timestamp_ntz_lit(training_cutoff)
    train_ratings = current_ratings(post_log.where(is_train), "post_id")
    test_ratings = current_ratings(post_log.where(~is_train), "post_id")
    features = checkpoint(
        build_like_features(
            train_ratings.selectExpr("*", "rating AS own").union(
                test_ratings.selectExpr("*", "0")
            ),
            train_ratings,
            checkpoint(read_post_vectors(spark, data_dir)),
            current_ratings(community_log.where(is_train), "community_name"),
            read_community_vectors(spark, data_dir),
            posts.where(F.col("fetched_at") < timestamp_ntz_lit(training_cutoff)),
        )
    )

    if features.where(is_train).isEmpty():
        return test_ratings.select(
            "user_id", "post_id", "rating", F.lit(0.5).alias("score")
        )
    model_path = f"{resolve_output_folder(spark, out_dir)}/like_model"
    fit_like_model(features.where(is_train)).save(model_path)
    like_probability = F.round(vector_to_array("probability")[1], PREDICTION_DECIMALS)
    predictions = (
        PipelineModel.load(model_path)
        .transform(features.where(~is_train))
        .select("user_id", "post_id", "rating", like_probability.alias("score"))
    )
    log.info(
        "a later like outscores a later dislike with chance %.3f",
        compute_roc_auc(predictions),
    )
    return predictions
