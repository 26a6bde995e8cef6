"""Attribution of post ratings to the listings that showed the post in the preceding 24 hours."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import truncate_to_date, expand_days
from feedlake.operators.joins import lookup_join
from feedlake.ratings.current import IS_LIKE_OR_DISLIKE
from feedlake.session import run_concurrently
from feedlake.sources.batches import BatchLog, KeyedTable
from feedlake.sources.tables import SCHEMAS
from feedlake.sources.workspace import checkpoint, resolve_output_folder
from feedlake.streaming.job import StreamJob
from feedlake.streaming.listings import POST_OBSERVATION_SCHEMA

_POST_DAY_KEYS = ["post_id", "rating_day"]

# Explodes an observation into the two dates covered by its 24-hour attribution window.
_RATING_DAYS_EXPR = (
    "explode(array(date(fetched_at), date(fetched_at) + 1)) AS rating_day"
)


def attribute_ratings(ratings_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Enrich each rating with its post's `sightings`, `tags` and `last_seen` over the prior 24 hours.

    Deduplicated observations are pre-aggregated to a count per fetch. The fetch schedule bounds the
    number of fetches in two days, so each rating joins to one small array regardless of how often
    its post was listed.
    """
    exposures_df = (
        observations_df.groupBy("post_id", "fetched_at", "tag")
        .count()
        .selectExpr("*", _RATING_DAYS_EXPR)
        .groupBy(*_POST_DAY_KEYS)
        .agg(F.expr("collect_list(struct(fetched_at, tag, count)) AS fetches"))
    )
    lookback_predicate = (
        "f -> f.fetched_at BETWEEN rated_at - INTERVAL 24 HOURS AND rated_at"
    )
    return (
        lookup_join(
            ratings_df.withColumn("rating_day", truncate_to_date("rated_at")),
            exposures_df,
            _POST_DAY_KEYS,
            "left",
        )
        .withColumn(
            "fetches",
            F.expr(f"filter(coalesce(fetches, array()), {lookback_predicate})"),
        )
        .selectExpr(
            *ratings_df.columns,
            "aggregate(fetches.count, 0L, (total, count) -> total + count) AS sightings",
            "sort_array(array_distinct(fetches.tag)) AS tags",
            "array_max(fetches.fetched_at) AS last_seen",
        )
    )


class RatingAttribution(StreamJob):
    """Joins post ratings with post snapshots, regardless of arrival order.

    Each batch attributes its new ratings and recomputes any stored ratings its snapshots may affect.
    """

    inputs = {"post_ratings": "rated_at", "post_snapshots": "loaded_at"}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ratings = BatchLog(
            spark, f"{root}/ratings", SCHEMAS["post_ratings"], "rated_at", ["post_id"]
        )
        self.sightings = BatchLog(
            spark,
            f"{root}/sightings",
            f"{POST_OBSERVATION_SCHEMA}, tag string",
            "fetched_at",
            ["post_id"],
        )
        self.attributed = KeyedTable(
            spark,
            f"{root}/attributed_ratings",
            "user_id string, post_id bigint, rated_at timestamp_ntz, rating int, "
            "sightings bigint, tags array<string>, last_seen timestamp_ntz",
            keys=["user_id", "post_id", "rated_at", "rating"],
            dated_by="rated_at",
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_ratings_df = batch_df.where(
            f"input = 'post_ratings' AND {IS_LIKE_OR_DISLIKE}"
        )
        batch_snapshots_df = batch_df.where("input = 'post_snapshots' AND post_id > 0")
        new_ratings_df, new_observations_df = run_concurrently(
            self.spark,
            partial(self.ratings.append, batch_ratings_df, batch_id),
            partial(self.sightings.append, batch_snapshots_df, batch_id),
        )
        affected_keys_df = (
            new_ratings_df.select(
                "post_id", truncate_to_date("rated_at").alias("rating_day")
            )
            .union(new_observations_df.selectExpr("post_id", _RATING_DAYS_EXPR))
            .distinct()
        )
        affected_dates = self.ratings.days(batch_id) | expand_days(
            self.sightings.days(batch_id), 1
        )
        existing_df = self.ratings.read(
            affected_dates, matching=affected_keys_df.select("post_id")
        )
        with_day_df = existing_df.withColumn("rating_day", truncate_to_date("rated_at"))
        affected_df = lookup_join(
            with_day_df, affected_keys_df, _POST_DAY_KEYS, "left_semi"
        )
        ratings_df = checkpoint(affected_df.drop("rating_day").distinct())
        observations_df = self.sightings.read(
            expand_days(affected_dates, -1), ratings_df.select("post_id")
        )
        self.attributed.upsert(
            attribute_ratings(ratings_df, observations_df.distinct()), batch_id
        )

    def result(self) -> DataFrame:
        return self.attributed.read()


def stream_rating_attribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join incoming post ratings to preceding listings to measure which streams generate likes."""
    job = RatingAttribution(
        spark, f"{resolve_output_folder(spark, out_dir)}/rating_attribution"
    )
    return job.replay(data_dir)
