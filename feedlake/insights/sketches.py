"""Approximate distinct counts and quantiles using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.text import has_text
from feedlake.functions.times import truncate_to_date, truncate_to_week
from feedlake.operators.picks import latest_posts, with_grand_total
from feedlake.schemas import POSTS
from feedlake.sources.tables import read_snapshots
from feedlake.sources.workspace import publish

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# SQL expressions for distinct counts. Names are prefixed because sketches ignore empty strings.
_DISTINCT_COUNT_EXPRS = {
    "posts": "post_id",
    "creators": "creator_id",
    "communities": "'c/' || community_name",
}


def daily_sketches(posts: DataFrame) -> DataFrame:
    """Build row counts and mergeable sketches of posts, creators and communities by tag and day."""
    return posts.groupBy("tag", truncate_to_date("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("sightings"),
        *[
            F.hll_sketch_agg(F.expr(sql), SKETCH_LG_CONFIG_K).alias(name)
            for name, sql in _DISTINCT_COUNT_EXPRS.items()
        ],
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct counts by tag and week; null keys mark totals."""
    totals = (
        sketches.withColumn("week_start", truncate_to_week("fetch_date"))
        .cube("tag", "week_start")
        .agg(
            F.sum("sightings").alias("sightings"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_EXPRS
            ],
        )
    )
    return with_grand_total(
        totals, ["tag", "week_start"], ["sightings", *_DISTINCT_COUNT_EXPRS]
    )


def approx_distinct_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate weekly distinct counts for each stream."""
    sketches = daily_sketches(read_snapshots(spark, data_dir, POSTS))
    return estimate_reach(publish(sketches, out_dir, "reach_sketches"))


def score_quantiles(posts: DataFrame) -> DataFrame:
    """Compute min, max and percentiles of latest scores by community; null marks the grand total."""
    totals = (
        latest_posts(posts, "community_name", "score")
        .where(has_text("community_name") & F.col("score").isNotNull())
        .rollup("community_name")
        .agg(
            F.count("*").alias("posts"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        .selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p50", "cuts[1] AS p90", "cuts[2] AS p99"
        )
    )
    return with_grand_total(totals, ["community_name"], ["posts"])


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of post scores as a benchmark."""
    return score_quantiles(read_snapshots(spark, data_dir, POSTS))
