"""Derived columns for flattened post and community rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import content_type
from feedlake.functions.times import (
    truncate_to_date,
    parse_iso_timestamp,
    timestamp_ntz_lit,
    whole_hours_between,
)

_UPVOTES = "double(coalesce(upvotes, 0))"
_VOTES = f"({_UPVOTES} + coalesce(downvotes, 0))"

# SQL for the ratio of upvotes to total votes; null if the total is 0.
UPVOTE_SHARE = f"try_divide({_UPVOTES}, {_VOTES})"

# Posts without votes default to a neutral 0.5. Non-zero counts that sum to 0 give signed infinity.
_ENGAGEMENT = f"""coalesce(
    {UPVOTE_SHARE}, if({_UPVOTES} = 0, 0.5D, {_UPVOTES} * double('Infinity')))"""


def with_age(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add `created_date` (UTC) and whole `age_hours`, both null if `published_date` is invalid."""
    as_of_utc = timestamp_ntz_lit(as_of.astimezone(UTC).replace(tzinfo=None))
    derived_columns = {
        "created_date": truncate_to_date("_published").cast("string"),
        "age_hours": whole_hours_between(F.col("_published"), as_of_utc).cast("double"),
    }
    parsed = df.withColumn("_published", parse_iso_timestamp("published_date"))
    return parsed.withColumns(derived_columns).drop("_published")


def with_post_features(posts: DataFrame, as_of: datetime) -> DataFrame:
    """Add engagement ratio, comment-to-score ratio, content type, body length and age."""
    return with_age(posts, as_of).withColumns(
        {
            "engagement_ratio": F.expr(_ENGAGEMENT),
            "comment_density": F.expr("coalesce(num_comments, 0) / greatest(score, 1)"),
            "content_type": content_type("url"),
            "body_length": F.expr("bigint(coalesce(length(body), 0))"),
        }
    )


def with_community_features(
    communities: DataFrame, as_of: datetime, active_threshold: int
) -> DataFrame:
    """Add description length, age and a flag for weekly active users above the threshold."""
    return with_age(communities, as_of).withColumns(
        {
            "description_length": F.expr("bigint(coalesce(length(description), 0))"),
            "is_active_community": F.expr("coalesce(users_active_week, 0)")
            > active_threshold,
        }
    )
