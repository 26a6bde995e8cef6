"""Collaborative filtering with biases and latent factors, fit by alternating least squares (ALS).

Spark's built-in ALS processes all of a community's ratings in one task, and ratings are heavily
skewed toward a few communities. This module reduces each least-squares problem to sums that are
partially aggregated before the shuffle, so a task holds only a small matrix per user or community.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.evaluation.offline import hold_out_latest, compute_roc_auc
from feedlake.functions.numbers import PREDICTION_DECIMALS
from feedlake.functions.vectors import dot, elementwise
from feedlake.operators.joins import lookup_join
from feedlake.operators.matrices import as_matrix
from feedlake.operators.neighbours import NeighbourSearch
from feedlake.operators.search import VectorSearch
from feedlake.ratings.current import repartition_by_user, read_community_ratings
from feedlake.recommend.communities import LIST_COLUMNS, LIST_LENGTH
from feedlake.session import run_concurrently
from feedlake.sources.workspace import (
    BROADCAST_BYTES,
    checkpoint,
    create_local_dataframe,
    resolve_output_folder,
    save_table,
)

log = logging.getLogger(__name__)

# Factor vectors are low-dimensional, so a search task can hold this many users or communities.
_BLOCK_ROWS = 1 << 17


@dataclass(frozen=True)
class FactorModel:
    """Matrix factorization model: rating = `mean` + both biases + dot product of the `factors`."""

    mean: float
    rank: int
    users: DataFrame
    communities: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, rank: int = 8, reg_param: float = 6.0, sweeps: int = 4
    ) -> "FactorModel":
        """Fit on ratings of 1 and -1. `reg_param` shrinks weights with few ratings toward zero."""
        ratings = checkpoint(
            repartition_by_user(ratings.select("user_id", "community_name", "rating"))
        )
        mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
        centred = ratings.withColumn("rating", F.col("rating") - mean)
        initial_factors = elementwise(
            "xxhash64(community_name, {i}) / pow(2, 64)", rank
        )
        communities = checkpoint(
            ratings.select("community_name")
            .distinct()
            .withColumns({"factors": initial_factors, "bias": F.lit(0.0)})
        )
        size_bytes = communities.agg(
            F.sum(F.octet_length("community_name") + 8 * (rank + 1))
        ).first()[0]
        for _ in range(sweeps):
            with_factors = _with_community_factors(
                centred, communities, (size_bytes or 0) <= BROADCAST_BYTES
            )
            users = checkpoint(_solve_factors(with_factors, "user_id", rank, reg_param))
            with_factors = lookup_join(centred, users, ["user_id"])
            communities = checkpoint(
                _solve_factors(with_factors, "community_name", rank, reg_param)
            )
        return cls(mean, rank, users, communities)

    def save(self, path: str) -> None:
        """Write the model as three small tables."""
        spark = self.users.sparkSession
        summary = create_local_dataframe(
            spark, [(self.mean, self.rank)], "mean double, rank int"
        )
        run_concurrently(
            spark,
            lambda: save_table(summary, f"{path}/summary"),
            lambda: save_table(self.users, f"{path}/users"),
            lambda: save_table(self.communities, f"{path}/communities"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Read a saved model."""
        summary, users, communities = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("summary", "users", "communities")
        )
        return cls(*summary.first(), users, communities)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the predicted rating as `score`. Unknown users and communities get zero weights."""
        users = self.users.selectExpr(
            "user_id", "factors AS taste", "bias AS user_bias"
        )
        with_factors = lookup_join(pairs, users, ["user_id"], "left")
        with_factors = lookup_join(
            with_factors, self.communities, ["community_name"], "left"
        )
        components = [
            F.col("user_bias"),
            F.col("bias"),
            dot("taste", "factors", self.rank),
        ]
        score = F.round(
            sum(map(F.zeroifnull, components), F.lit(self.mean)), PREDICTION_DECIMALS
        )
        return with_factors.select(*pairs.columns, score.alias("score"))

    def recommend(self, rated_pairs: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Return the top `k` communities for each user, excluding `rated_pairs`."""
        search = NeighbourSearch(
            VectorSearch("user_id", "community_name", k), block_rows=_BLOCK_ROWS
        )
        matches = search.run(
            self.users.selectExpr("user_id", "array_append(factors, 1D) AS vector"),
            self.communities.selectExpr(
                "community_name", "array_append(factors, bias) AS vector"
            ),
            rated_pairs,
        )
        return (
            matches.join(self.users.select("user_id", "bias"), "user_id")
            .withColumn("score", F.col("score") + F.col("bias") + self.mean)
            .select(*LIST_COLUMNS)
        )


def collaborative_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on ratings only, save the model and recommendations, and score held-out ratings.

    The 10 latest ratings of each user with at least 40 ratings are held out from training.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    ratings = checkpoint(read_community_ratings(spark, data_dir))
    train, held_out = hold_out_latest(ratings)
    FactorModel.fit(train).save(f"{out_dir}/factor_model")

    model = FactorModel.load(spark, f"{out_dir}/factor_model")
    scored = checkpoint(
        model.score(held_out.select("user_id", "community_name", "rating"))
    )
    auc, _ = run_concurrently(
        spark,
        lambda: compute_roc_auc(scored),
        lambda: save_table(
            model.recommend(ratings), f"{out_dir}/collaborative_recommendations"
        ),
    )
    log.info("a held-out like outscores a held-out dislike with chance %.3f", auc)
    return scored


def _with_community_factors(
    ratings: DataFrame, communities: DataFrame, broadcast: bool
) -> DataFrame:
    """Join community `factors` and `bias` onto ratings, keeping them partitioned by user.

    If partitioned by community, partial aggregation would shuffle nearly one matrix per rating.
    """
    if broadcast:
        return lookup_join(ratings, F.broadcast(communities), ["community_name"])
    return repartition_by_user(
        lookup_join(ratings, communities, ["community_name"]).drop("community_name")
    )


def _solve_factors(
    ratings: DataFrame, key: str, rank: int, reg_param: float
) -> DataFrame:
    """Solve a ridge regression per key of its ratings on the fixed `factors` and an intercept."""
    features = [*(f"get(factors, {i})" for i in range(rank)), "1D"]
    upper = np.triu_indices(len(features))
    products = [f"{features[i]} * {features[j]}" for i, j in zip(*upper, strict=True)]
    products += [f"{feature} * (rating - bias)" for feature in features]

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        gram, moments = np.split(as_matrix(sums), [len(upper[0])], axis=1)
        gram_matrices = np.empty((len(sums), len(features), len(features)))
        gram_matrices[:, upper[0], upper[1]] = gram_matrices[:, upper[1], upper[0]] = (
            gram
        )
        weights = np.linalg.solve(
            gram_matrices + reg_param * np.eye(len(features)), moments[..., None]
        )
        solutions = pa.FixedSizeListArray.from_arrays(weights.ravel(), len(features))
        return solutions.cast(pa.list_(pa.float64()))

    sums = F.expr(f"array({', '.join(f'sum({product})' for product in products)})")
    return (
        ratings.groupBy(key)
        .agg(sums.alias("sums"))
        .withColumn("weights", solve("sums"))
        .selectExpr(
            key, f"slice(weights, 1, {rank}) AS factors", f"weights[{rank}] AS bias"
        )
    )
