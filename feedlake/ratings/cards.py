"""Community cards and post previews shown to users when they are asked for a rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.numbers import null_to_zero
from feedlake.functions.text import content_type, has_text, null_to_empty
from feedlake.operators.picks import get_last_rows, latest_posts
from feedlake.operators.quality import fill_nulls
from feedlake.schemas import COMMUNITIES, POSTS
from feedlake.sources.tables import read_snapshots


def build_community_cards(communities: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each community name's latest label, description, subscribers and top-scoring post."""
    cards = get_last_rows(
        fill_nulls(communities.where(has_text("community_name"))),
        ["community_name"],
        [
            F.expr("community_name || '@' || instance AS label"),
            "description",
            "subscribers",
        ],
    )
    current_posts = latest_posts(
        posts,
        "community_name",
        null_to_empty("title").alias("top_post_title"),
        null_to_zero("score").alias("top_post_score"),
    )
    top_posts = get_last_rows(
        current_posts,
        ["community_name"],
        [F.col("post_id").alias("top_post_id"), "top_post_title", "top_post_score"],
        order=["top_post_score", -F.col("post_id")],
    )
    return cards.join(top_posts, "community_name", "left")


def rating_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card shown when a user rates a community."""
    return build_community_cards(
        read_snapshots(spark, data_dir, COMMUNITIES),
        read_snapshots(spark, data_dir, POSTS),
    )


def build_post_previews(posts: DataFrame, snippet_length: int = 200) -> DataFrame:
    """Return the title, body snippet and thumbnail (images only) from each post's latest snapshot."""
    return latest_posts(
        posts,
        null_to_empty("title").alias("title"),
        "community_name",
        F.expr(f"left(coalesce(body, ''), {snippet_length}) AS snippet"),
        F.expr(f"coalesce(length(body) > {snippet_length}, false) AS is_cut"),
        "url",
    ).select(
        "post_id",
        "title",
        "community_name",
        "snippet",
        "is_cut",
        content_type("url").alias("content_type"),
        F.when(content_type("url") == "image", F.col("url")).alias("thumbnail"),
    )


def post_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the preview shown when a user rates a post."""
    return build_post_previews(read_snapshots(spark, data_dir, POSTS))
