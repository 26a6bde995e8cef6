"""Exported input tables: one Parquet file or directory per table, read with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.catalog import STREAM_SCHEMA, StreamCatalog
from feedlake.schemas import COMMUNITIES, POSTS, SNAPSHOT_LINEAGE, Entity, to_ddl

SCHEMAS = {
    "feed_streams": f"stream_name string, {STREAM_SCHEMA}",
    "api_responses": (
        "response_id bigint, source string, tag string, page int, run_id string, attempt int, "
        "fetched_at timestamp_ntz, status int, elapsed_ms int, body string"
    ),
    "bronze_files": (
        "object_key string, source string, tag string, fetch_hour timestamp_ntz, "
        "landed_at timestamp_ntz, content string"
    ),
    "post_snapshots": to_ddl({**POSTS.flat, **SNAPSHOT_LINEAGE}),
    "community_snapshots": to_ddl({**COMMUNITIES.flat, **SNAPSHOT_LINEAGE}),
    "community_ratings": (
        "user_id string, community_name string, rating int, rated_at timestamp_ntz"
    ),
    "post_ratings": "user_id string, post_id bigint, rating int, rated_at timestamp_ntz",
    "community_vectors": "community_name string, embedding array<float>, embedded_at timestamp_ntz",
    "post_vectors": "post_id bigint, embedding array<float>, embedded_at timestamp_ntz",
    "community_categories": "community_name string, category string",
    "validation_trials": (
        "trial_id bigint, session_id bigint, user_id string, variant string, "
        "community_name string, post_id bigint, predicted int, like_score double, answer int, "
        "asked_at timestamp_ntz"
    ),
    "post_texts": (
        "post_id bigint, community_name string, published_at timestamp_ntz, title string, "
        "body string"
    ),
    "post_labels": "post_id bigint, mood int, abusive boolean",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_snapshots(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read the flattened but uncleaned snapshots of posts or communities."""
    return read_table(spark, data_dir, f"{entity.kind}_snapshots")


def read_catalog(spark: SparkSession, data_dir: str) -> StreamCatalog:
    """Read the configured streams."""
    return StreamCatalog.from_table(read_table(spark, data_dir, "feed_streams"))
