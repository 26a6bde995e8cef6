"""Sampling of candidate communities for each user to rate next.

Avoids a cross join between users and the catalogue. Each category's communities form a ring (a
circular list) in seeded random order. For each user, one slice of each ring is scanned from a
seeded offset. The slice is just long enough to fill the category's quota even if it contains all
the communities the user has rated there, so the cost is O(users + ratings).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.text import has_text
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import top_k
from feedlake.operators.running import with_shuffled_index, explode_steps
from feedlake.ratings.current import IS_LIKE_OR_DISLIKE
from feedlake.schemas import COMMUNITIES
from feedlake.sources.tables import read_snapshots, read_table
from feedlake.sources.workspace import checkpoint, counted


def sample_candidates(
    rating_log: DataFrame,
    communities: DataFrame,
    categories: DataFrame,
    seed: int,
    sample_size: int = 10,
    max_per_category: int = 2,
) -> DataFrame:
    """Sample `sample_size` unrated communities for each user in the log.

    Each category contributes at most `max_per_category`; uncategorized communities are not capped.
    The sample is deterministic given the input rows and `seed`.
    """
    community_names = (
        communities.where(has_text("community_name"))
        .select("community_name")
        .distinct()
    )
    categorized = checkpoint(community_names.join(categories, "community_name", "left"))
    category_sizes = categorized.groupBy("category").agg(F.count("*").alias("size"))
    rings, ring_count = counted(
        with_shuffled_index(category_sizes, [], "category").withColumnRenamed(
            "index", "ring"
        )
    )
    ring_positions = lookup_join(
        with_shuffled_index(categorized, ["category"], "community_name", seed),
        rings.select("category", "ring"),
        ["category"],
    )

    rated = (
        rating_log.where(IS_LIKE_OR_DISLIKE)
        .select("user_id", "community_name")
        .distinct()
    )
    rated_counts = (
        lookup_join(rated, categorized, ["community_name"])
        .groupBy("user_id", "category")
        .count()
    )
    user_rings = rating_log.select("user_id").distinct()
    user_rings = user_rings.withColumn(
        "ring", F.expr(f"explode(sequence(0L, {ring_count - 1}))")
    )
    quota_sql = f"if(category IS NULL, {sample_size}, {max_per_category})"
    ring_stats = lookup_join(
        lookup_join(user_rings, rings, ["ring"]),
        rated_counts,
        ["user_id", "category"],
        "left",
    )
    slices = ring_stats.selectExpr(
        "user_id",
        "ring",
        "size",
        f"least(size, {quota_sql} + zeroifnull(count)) AS length",
    )
    index = F.expr(f"pmod((xxhash64({seed}L, user_id, ring) >> 1) + step, size)")
    scanned_positions = explode_steps(slices, "length").withColumn("index", index)

    # A position is scanned with probability length/size. Scaling its random sort key (`lot`) by
    # that gives every community the same chance of a low key, regardless of category size.
    sort_key_sql = (
        f"(xxhash64({seed}L, user_id, community_name) >>> 11) * (length / size)"
    )
    candidates = (
        lookup_join(scanned_positions, ring_positions, ["ring", "index"])
        .join(rated, ["user_id", "community_name"], "left_anti")
        .withColumn("lot", F.expr(sort_key_sql))
    )
    order = ["lot", "community_name"]
    within_quota = top_k(candidates, ["user_id", "ring"], order, sample_size).where(
        f"place <= {quota_sql}"
    )
    return top_k(within_quota, ["user_id"], order, sample_size).selectExpr(
        "user_id", "place AS slot", "community_name", "category"
    )


def rating_candidates(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample ten communities for each user to rate next, spread across categories."""
    return sample_candidates(
        read_table(spark, data_dir, "community_ratings"),
        read_snapshots(spark, data_dir, COMMUNITIES),
        read_table(spark, data_dir, "community_categories"),
        seed,
    )
