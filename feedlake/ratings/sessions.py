"""Sessionization of user events. A gap of more than 30 minutes starts a new session.

Events in the same 30-minute tumbling window always share a session. They are pre-aggregated per
window, so even a bot contributes at most 48 rows a day to the per-user sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP = "30 minutes"


def aggregate_activity_windows(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `started_at`, `ended_at` and the given aggregates per user and 30-minute window."""
    return (
        events.groupBy(
            "user_id", F.window("rated_at", SESSION_GAP).start.alias("_half_hour")
        )
        .agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            *aggregates,
        )
        .drop("_half_hour")
    )


def merge_sessions(intervals: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """Merge activity windows or existing sessions, summing `count_columns` per new `session_no`."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("started_at") <= max_previous_end + F.expr(
        f"INTERVAL {SESSION_GAP}"
    )
    return (
        intervals.withColumn("_starts", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_starts").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
    )
