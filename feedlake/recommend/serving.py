"""Select a recommender for each user and build the final list that the site serves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.learning.policy import read_policy
from feedlake.ratings.current import WARM_START_MIN_RATINGS
from feedlake.recommend.communities import (
    LIST_COLUMNS,
    LIST_LENGTH,
    recommend_by_nearest_like,
    recommend_by_mean_like,
)
from feedlake.recommend.popular import recommend_popular_unrated
from feedlake.recommend.tastes import read_rated_communities
from feedlake.schemas import COMMUNITIES
from feedlake.sources.tables import read_snapshots, read_table
from feedlake.sources.workspace import checkpoint, publish

MAX_EXPLORATION_SLOTS = 5

_PAIR_KEYS = ["user_id", "community_name"]


def build_personalized_lists(
    ratings: DataFrame,
    vectors: DataFrame,
    k: int = LIST_LENGTH,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the top `k` communities per cold-start or warm-start user, labelled with `mode`."""
    cold_start = recommend_by_nearest_like(ratings, vectors, k, excluded)
    warm_start = recommend_by_mean_like(
        ratings, vectors, WARM_START_MIN_RATINGS, k, excluded
    ).select(*LIST_COLUMNS)
    return cold_start.withColumn("mode", F.lit("cold")).union(
        warm_start.withColumn("mode", F.lit("warm"))
    )


def get_exploration_slots(policy: DataFrame) -> DataFrame:
    """Return each user's `explore_slots`, clamped between one and half the list length."""
    return policy.selectExpr(
        "user_id",
        f"least(greatest(explore_slots, 1), {MAX_EXPLORATION_SLOTS}) AS explore_slots",
    )


def build_exploration_lists(
    ratings: DataFrame,
    vectors: DataFrame,
    slots: DataFrame,
    impressions: DataFrame | None = None,
) -> DataFrame:
    """Build personalized lists that reserve the last `explore_slots` positions for exploration.

    These slots go to the highest-ranked communities outside the user's top ten and their past
    `impressions`. Unfilled slots keep their top-ten entries. `pick` is 'explore' or 'exploit'.
    """
    top_ranked = checkpoint(build_personalized_lists(ratings, vectors))
    excluded = ratings[_PAIR_KEYS].union(top_ranked[_PAIR_KEYS])
    candidates = build_personalized_lists(
        ratings,
        vectors,
        MAX_EXPLORATION_SLOTS,
        excluded if impressions is None else excluded.union(impressions[_PAIR_KEYS]),
    )
    exploratory = candidates.join(slots, "user_id").where("place <= explore_slots")[
        top_ranked.columns
    ]
    combined = top_ranked.selectExpr("*", "'exploit' AS pick").union(
        exploratory.selectExpr("*", "'explore'")
    )
    explore_count = F.count_if(F.col("pick") == "explore").over(
        Window.partitionBy("user_id")
    )
    return (
        combined.withColumn("kept", (LIST_LENGTH - explore_count).cast("int"))
        .where("pick = 'explore' OR place <= kept")
        .withColumn("place", F.expr("if(pick = 'explore', kept + place, place)"))
        .drop("kept")
    )


def served_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    explore: bool = False,
) -> DataFrame:
    """Publish one cold-start or warm-start list per user, falling back to popularity.

    `mode` is 'cold', 'warm' or 'none'. 'none' applies to users with too few ratings, or with no
    like that has an embedding; their lists have no `score`. With `explore`, personalized lists
    reserve the number of exploration slots learned by `feedback_policy`, marked in `pick`.
    """
    ratings, vectors = read_rated_communities(spark, data_dir)
    if explore:
        personalized = build_exploration_lists(
            ratings, vectors, get_exploration_slots(read_policy(spark, data_dir))
        )
    else:
        personalized = build_personalized_lists(ratings, vectors)
    personalized = checkpoint(personalized)
    users = (
        read_table(spark, data_dir, "community_ratings").select("user_id").distinct()
    )
    fallback_users = users.join(personalized, "user_id", "left_anti")
    popular = recommend_popular_unrated(
        fallback_users, ratings, read_snapshots(spark, data_dir, COMMUNITIES)
    )
    served = personalized.unionByName(popular.withColumn("mode", F.lit("none")), True)
    return publish(served, out_dir, "served_recommendations")
