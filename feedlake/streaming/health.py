"""Hourly request success metrics for each stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import truncate_to_hour
from feedlake.monitoring.fetches import SUCCESS_TARGET
from feedlake.plans.ingest import with_outcome
from feedlake.sources.batches import BatchLog, KeyedTable
from feedlake.sources.workspace import resolve_output_folder
from feedlake.streaming.job import StreamJob

_HOURLY_KEY_SCHEMA = "source string, tag string, hour timestamp_ntz"
_METRICS_SCHEMA = "requests bigint, successes bigint, slowest_ms int"


class RequestHealth(StreamJob):
    """Incrementally aggregates request and success counts per stream and hour.

    Hourly windows are never finalized: late responses are always included, and duplicates are
    counted only once.
    """

    inputs = {"api_responses": "fetched_at"}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        keys = ["source", "tag", "hour"]
        self.counted = BatchLog(
            spark,
            f"{root}/counted",
            f"response_id bigint, {_HOURLY_KEY_SCHEMA}, {_METRICS_SCHEMA}",
            "hour",
            keys,
        )
        self.hours = KeyedTable(
            spark,
            f"{root}/hours",
            f"{_HOURLY_KEY_SCHEMA}, {_METRICS_SCHEMA}, meets_target boolean",
            keys,
            "hour",
        )

    def arrivals(self) -> DataFrame:
        return with_outcome(super().arrivals()).withColumns(
            {
                "hour": truncate_to_hour("fetched_at"),
                "requests": F.expr("1L"),
                "successes": F.expr("bigint(outcome = 'success')"),
                "slowest_ms": F.col("elapsed_ms"),
            }
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = self.counted.append_new(batch_df, batch_id).drop("response_id")
        existing_df = self.hours.read(
            self.counted.days(batch_id), new_df.select(*self.hours.keys)
        )
        totals_df = (
            new_df.unionByName(existing_df.drop("meets_target"))
            .groupBy(*self.hours.keys)
            .agg(
                F.sum("requests").alias("requests"),
                F.sum("successes").alias("successes"),
                F.max("slowest_ms").alias("slowest_ms"),
            )
        )
        meets_target = F.col("successes") / F.col("requests") > SUCCESS_TARGET
        self.hours.upsert(totals_df.withColumn("meets_target", meets_target), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


def stream_request_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each stream's hourly request success metrics as responses arrive."""
    job = RequestHealth(
        spark, f"{resolve_output_folder(spark, out_dir)}/request_health"
    )
    return job.replay(data_dir, deliveries=2)
