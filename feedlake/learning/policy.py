"""Learn each user's exploration rate with a two-armed bandit over the blind validation trials.

The exploit arm shows items predicted to be liked, the explore arm shows the rest, and the reward is
a like. The worse arm's share is set by inverse gap weighting (Foster and Rakhlin, 2020): the lower
its expected regret and the less data on the user, the more often it is chosen. Exploration is thus
high for cold-start users and users with inaccurate predictions, and low for well-modelled users.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.ratings.current import union_rating_logs, current_ratings
from feedlake.recommend.communities import LIST_LENGTH
from feedlake.sources.tables import read_table
from feedlake.sources.workspace import checkpoint, publish

_ARMS = {"exploit": "predicted = 1", "explore": "predicted != 1"}


def learn_policy(
    trials: DataFrame,
    ratings: DataFrame,
    prior_trials: float = 8.0,
    slots: int = LIST_LENGTH,
) -> DataFrame:
    """Compute each user's trials and expected like rate per arm, and exploration share and slots.

    Each arm's prior is its global like rate, adjusted for the user's like rate in the current
    `ratings`. The prior has the same weight as `prior_trials` of the user's own trials.
    """
    trials_by_user = trials.where("answer IN (1, -1)").groupBy("user_id")
    count_exprs = [
        F.expr(f"count_if({arm_filter}{reward_filter}) AS {arm}_{metric}")
        for arm, arm_filter in _ARMS.items()
        for metric, reward_filter in (("trials", ""), ("likes", " AND answer = 1"))
    ]
    rating_counts = ratings.groupBy("user_id").agg(
        F.count("*").alias("log_trials"), F.expr("count_if(rating = 1) AS log_likes")
    )
    user_stats = checkpoint(
        trials_by_user.agg(*count_exprs)
        .join(rating_counts, "user_id", "full")
        .fillna(0)
    )
    global_rates = user_stats.selectExpr(
        *[
            f"(zeroifnull(sum({arm}_likes)) + 1) / (zeroifnull(sum({arm}_trials)) + 2) AS {arm}"
            for arm in (*_ARMS, "log")
        ]
    ).first()

    def estimate_rate(arm: str, prior: Column | float) -> Column:
        num_likes = F.col(f"{arm}_likes")
        num_trials = F.col(f"{arm}_trials")
        return (num_likes + prior_trials * prior) / (num_trials + prior_trials)

    user_odds_ratio = _odds(estimate_rate("log", global_rates["log"])) / _odds(
        global_rates["log"]
    )
    priors = {
        arm: 1 - 1 / (1 + _odds(global_rates[arm]) * user_odds_ratio) for arm in _ARMS
    }
    gap = F.col("exploit_rate") - F.col("explore_rate")
    gap_weight = F.expr("sqrt(2 * (log_trials + exploit_trials + explore_trials))")
    worse_arm_share = 1 / (2 + gap_weight * F.abs(gap))
    explore_share = F.when(gap >= 0, worse_arm_share).otherwise(1 - worse_arm_share)
    return user_stats.withColumns(
        {f"{arm}_rate": estimate_rate(arm, priors[arm]) for arm in _ARMS}
    ).select(
        "user_id",
        F.col("log_trials").alias("rated"),
        *[f"{arm}_{metric}" for arm in _ARMS for metric in ("trials", "rate")],
        explore_share.alias("explore_share"),
        F.ceil(explore_share * slots).cast("int").alias("explore_slots"),
    )


def read_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all validation trials and both rating logs, and learn the policy from them."""
    logs = [
        read_table(spark, data_dir, name)
        for name in ("community_ratings", "post_ratings")
    ]
    ratings = current_ratings(union_rating_logs(*logs), "item_kind", "item_key")
    return learn_policy(read_table(spark, data_dir, "validation_trials"), ratings)


def feedback_policy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the number of exploration slots for each user's next recommendation list."""
    return publish(read_policy(spark, data_dir), out_dir, "feedback_policy")


def _odds(probability: Column | float) -> Column | float:
    return probability / (1 - probability)
