"""Run duration and storage usage reports for each stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.times import truncate_to_date
from feedlake.operators.extract import choose_files, classify_files
from feedlake.sources.tables import read_table
from feedlake.sources.workspace import checkpoint, repartition_small_scan

_STREAM_KEYS = ["source", "tag"]


def measure_run_durations(
    responses: DataFrame, slowdown_factor: float = 1.5, trailing_days: int = 7
) -> DataFrame:
    """Aggregate run durations, from the first request to the last retry, per stream and day.

    `is_slow` is true when the daily mean exceeds `slowdown_factor` times the trailing mean.
    """
    ended_at = F.max(F.timestamp_add("MILLISECOND", "elapsed_ms", "fetched_at"))
    runs = responses.groupBy(*_STREAM_KEYS, "run_id").agg(
        truncate_to_date(F.min("fetched_at")).alias("fetch_date"),
        F.call_function(
            "div", ended_at - F.min("fetched_at"), F.expr("INTERVAL '0.001' SECOND")
        ),
    )
    trailing_window = (
        Window.partitionBy(*_STREAM_KEYS)
        .orderBy(F.unix_date("fetch_date"))
        .rangeBetween(-trailing_days, -1)
    )
    return (
        runs.toDF(*_STREAM_KEYS, "run_id", "fetch_date", "ms")
        .groupBy(*_STREAM_KEYS, "fetch_date")
        .agg(
            F.count("*").alias("runs"),
            F.sum("ms").alias("total_ms"),
            F.max("ms").alias("max_ms"),
        )
        .withColumn("mean_ms", F.col("total_ms") / F.col("runs"))
        .withColumn(
            "trailing_ms",
            F.sum("total_ms").over(trailing_window)
            / F.sum("runs").over(trailing_window),
        )
        .withColumn(
            "is_slow", F.expr(f"(mean_ms > {slowdown_factor}D * trailing_ms) IS TRUE")
        )
    )


def task_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each stream's daily fetch run durations to detect slowdowns."""
    return measure_run_durations(read_table(spark, data_dir, "api_responses"))


def measure_bronze_storage(files: DataFrame) -> DataFrame:
    """Compute landed bytes, bytes in unused files and cumulative bytes per stream and day."""
    file_sizes = classify_files(files).select(
        "object_key",
        *_STREAM_KEYS,
        "status",
        truncate_to_date("fetch_hour").alias("fetch_date"),
        F.zeroifnull(F.octet_length("content")).alias("size"),
    )
    cumulative_window = Window.partitionBy(*_STREAM_KEYS).orderBy("fetch_date")
    return (
        choose_files(checkpoint(file_sizes))
        .groupBy(*_STREAM_KEYS, "fetch_date")
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("landed_bytes"),
            F.expr("sum(if(status = 'chosen', 0, size)) AS unused_bytes"),
        )
        .withColumn("stored_bytes", F.sum("landed_bytes").over(cumulative_window))
    )


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream's daily bronze storage growth and how much of it is unused."""
    return measure_bronze_storage(
        repartition_small_scan(read_table(spark, data_dir, "bronze_files"))
    )
