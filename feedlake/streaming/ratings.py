"""Streaming jobs that process incoming ratings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.picks import top_k
from feedlake.ratings.current import (
    COLD_START_MIN_RATINGS,
    IS_LIKE_OR_DISLIKE,
    LATEST_RATING,
    WARM_START_MIN_RATINGS,
    union_rating_logs,
    mode_sql,
)
from feedlake.ratings.sessions import aggregate_activity_windows, merge_sessions
from feedlake.session import run_concurrently
from feedlake.sources.batches import BatchLog, KeyedTable
from feedlake.sources.tables import SCHEMAS
from feedlake.sources.workspace import resolve_output_folder
from feedlake.streaming.job import StreamJob

# SQL aggregate expressions for the per-session counts.
_SESSION_COUNT_EXPRS = {
    "community_actions": "count_if(item_kind = 'community')",
    "post_actions": "count_if(item_kind = 'post')",
    "likes": "count_if(rating = 1)",
    "dislikes": "count_if(rating = -1)",
    "skips": f"count_if(({IS_LIKE_OR_DISLIKE}) IS NOT TRUE)",
}


class BaseRatingsJob(StreamJob):
    """Base class for jobs that read both rating streams and persist a log for each."""

    inputs = {"community_ratings": "rated_at", "post_ratings": "rated_at"}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.logs = {
            name: BatchLog(
                spark, f"{root}/{name}", SCHEMAS[name], "rated_at", ["user_id"]
            )
            for name in self.inputs
        }

    def log_new(self, batch_df: DataFrame, batch_id: str) -> DataFrame:
        """Append previously unseen rows to their logs and return them via `union_rating_logs`."""
        append_tasks = [
            partial(log.append_new, batch_df.where(F.col("input") == name), batch_id)
            for name, log in self.logs.items()
        ]
        return union_rating_logs(*run_concurrently(self.spark, *append_tasks))


class RatingsStore(BaseRatingsJob):
    """Maintains the latest rating per user and item. A late row never overwrites a newer one."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.current = KeyedTable(
            spark,
            f"{root}/current_ratings",
            "item_kind string, user_id string, item_key string, rating int, "
            "rated_at timestamp_ntz, first_rated_at timestamp_ntz, times_rated bigint",
            keys=["item_kind", "user_id", "item_key"],
            bucket_by=["user_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = self.log_new(batch_df, batch_id).where(IS_LIKE_OR_DISLIKE)
        merged_df = (
            new_df.selectExpr("*", "rated_at AS first_rated_at", "1L AS times_rated")
            .unionByName(self.current.read(matching=new_df.select(*self.current.keys)))
            .groupBy(*self.current.keys)
            .agg(
                F.expr(LATEST_RATING).alias("rating"),
                F.max("rated_at").alias("rated_at"),
                F.min("first_rated_at").alias("first_rated_at"),
                F.sum("times_rated").alias("times_rated"),
            )
        )
        self.current.upsert(merged_df, batch_id)

    def result(self) -> DataFrame:
        return self.current.read()


def ratings_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append incoming ratings to the rating logs and upsert the current ratings table."""
    job = RatingsStore(spark, f"{resolve_output_folder(spark, out_dir)}/ratings_store")
    return job.replay(data_dir)


class RatingSessions(BaseRatingsJob):
    """Sessionizes ratings. A late-arriving rating may extend an existing session or merge two.

    Sessions are partitioned by end date, so a batch skips those that ended too early to be affected.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        counts_schema = ", ".join(f"{name} bigint" for name in _SESSION_COUNT_EXPRS)
        self.sessions = KeyedTable(
            spark,
            f"{root}/sessions",
            f"user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, {counts_schema}",
            keys=["user_id", "ended_at"],
            dated_by="ended_at",
            bucket_by=["user_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = self.log_new(batch_df, batch_id)
        batch_dates = [day for log in self.logs.values() for day in log.days(batch_id)]
        if not batch_dates:
            return
        dates_to_read = [
            day
            for day in self.sessions.days()
            if day >= min(batch_dates) - timedelta(1)
        ]
        existing_df = self.sessions.read(
            dates_to_read, matching=new_df.select("user_id")
        )
        windows_df = aggregate_activity_windows(
            new_df,
            *[F.expr(sql).alias(name) for name, sql in _SESSION_COUNT_EXPRS.items()],
        )
        merged_df = merge_sessions(
            windows_df.unionByName(existing_df), list(_SESSION_COUNT_EXPRS)
        )
        self.sessions.upsert(merged_df, batch_id, replacing=existing_df)

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group incoming community and post ratings into user sessions."""
    job = RatingSessions(
        spark, f"{resolve_output_folder(spark, out_dir)}/rating_sessions"
    )
    return job.replay(data_dir)


class RatingMilestones(StreamJob):
    """Records when a user's rated community count reaches the cold-start and warm-start thresholds.

    Late data can only move a milestone earlier, so ratings beyond a user's first 50 communities
    never affect the result. State is therefore limited to those 50.
    """

    inputs = {"community_ratings": "rated_at"}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.beginnings = KeyedTable(
            spark,
            f"{root}/beginnings",
            "user_id string, firsts array<struct<rated_at:timestamp_ntz,community_name:string>>",
            keys=["user_id"],
        )
        self.milestones = KeyedTable(
            spark,
            f"{root}/milestones",
            "user_id string, milestone int, mode string, reached_at timestamp_ntz, "
            "community_name string",
            keys=["user_id", "milestone"],
        )

    def arrivals(self) -> DataFrame:
        return super().arrivals().where(IS_LIKE_OR_DISLIKE).drop("rating")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        order_cols = ["rated_at", "community_name"]
        existing_state_df = self.beginnings.read(matching=batch_df.select("user_id"))
        first_ratings_df = (
            batch_df.unionByName(
                existing_state_df.select("user_id", F.inline("firsts"))
            )
            .groupBy("user_id", "community_name")
            .agg(F.min("rated_at").alias("rated_at"))
        )
        updated_state_df = (
            top_k(first_ratings_df, ["user_id"], order_cols, WARM_START_MIN_RATINGS)
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("firsts"))
        )
        milestones_df = (
            self.beginnings.upsert(updated_state_df, batch_id)
            .withColumn(
                "milestone",
                F.explode(F.lit([COLD_START_MIN_RATINGS, WARM_START_MIN_RATINGS])),
            )
            .where("size(firsts) >= milestone")
            .selectExpr(
                "user_id",
                "milestone",
                f"{mode_sql('milestone')} AS mode",
                "firsts[milestone - 1].rated_at AS reached_at",
                "firsts[milestone - 1].community_name AS community_name",
            )
        )
        self.milestones.upsert(milestones_df, batch_id)

    def result(self) -> DataFrame:
        return self.milestones.read()


def stream_rating_milestones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record when a user reaches the recommendation thresholds of 30 and 50 rated communities."""
    job = RatingMilestones(
        spark, f"{resolve_output_folder(spark, out_dir)}/rating_milestones"
    )
    return job.replay(data_dir)
