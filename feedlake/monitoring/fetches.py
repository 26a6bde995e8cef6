"""Fetch reliability, freshness and volume reports for each stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.catalog import StreamCatalog
from feedlake.config import ARCHIVE_END, ARCHIVE_START
from feedlake.functions.times import (
    truncate_to_date,
    truncate_to_hour,
    hours,
    timestamp_ntz_lit,
    whole_hours_between,
)
from feedlake.operators.listings import to_listings
from feedlake.operators.picks import distinct_rows, union_all
from feedlake.plans.ingest import with_outcome
from feedlake.schemas import ENTITIES
from feedlake.sources.tables import read_catalog, read_snapshots, read_table
from feedlake.sources.workspace import repartition_small_scan

SUCCESS_TARGET = 0.99

_STREAM_KEYS = ["source", "tag"]
_OUTCOME_COUNTS = {
    "successes": "success",
    "network_errors": "network_error",
    "rate_limited": "rate_limited",
    "http_errors": "http_error",
    "bad_bodies": "bad_body",
}


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key and lineage columns of all snapshot rows from both sources."""
    return union_all(
        to_listings(read_snapshots(spark, data_dir, entity), entity)
        for entity in ENTITIES
    )


def request_health(responses: DataFrame, target: float = SUCCESS_TARGET) -> DataFrame:
    """Compute request counts by outcome, success rate and exact p95 latency per stream and day.

    The percentile comes from a per-millisecond histogram, whose size is bounded by the request
    timeout.
    """
    keys = [*_STREAM_KEYS, "fetch_date"]
    count_exprs = {
        "requests": "count(*)",
        **{
            name: f"count_if(outcome = '{outcome}')"
            for name, outcome in _OUTCOME_COUNTS.items()
        },
        "retries": "count_if(attempt > 1)",
    }
    histogram = (
        with_outcome(responses)
        .withColumn("fetch_date", truncate_to_date("fetched_at"))
        .groupBy(*keys, "elapsed_ms")
        .agg(*[F.expr(expr).alias(name) for name, expr in count_exprs.items()])
    )
    day_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("requests").over(day_window.orderBy("elapsed_ms"))
    total_count = F.sum("requests").over(day_window)
    success_rate = F.col("successes") / F.col("requests")
    return (
        histogram.withColumn(
            "slow_ms",
            F.when(100 * cumulative_count >= 95 * total_count, F.col("elapsed_ms")),
        )
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.min("slow_ms").alias("p95_ms"),
        )
        .withColumns(
            {"success_rate": success_rate, "meets_target": success_rate > target}
        )
        .select(*keys, *count_exprs, "success_rate", "meets_target", "p95_ms")
    )


def api_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream's daily request success rate, failure causes and latency."""
    return request_health(
        repartition_small_scan(read_table(spark, data_dir, "api_responses"))
    )


def check_freshness(
    listings: DataFrame, catalog: StreamCatalog, checked_at: datetime
) -> DataFrame:
    """Return the latest fetch hour and staleness of each configured stream.

    A stream is stale if it has no data or its latest fetch hour is more than one interval old.
    """
    latest_fetches = (
        listings.where(catalog.is_configured())
        .groupBy(*_STREAM_KEYS)
        .agg(truncate_to_hour(F.max("fetched_at")).alias("newest_hour"))
    )
    return (
        catalog.to_frame(listings.sparkSession)
        .select(*_STREAM_KEYS, "interval_hours")
        .join(latest_fetches, _STREAM_KEYS, "left")
        .withColumn(
            "age_hours",
            whole_hours_between(F.col("newest_hour"), timestamp_ntz_lit(checked_at)),
        )
        .withColumn("is_stale", F.expr("coalesce(age_hours > interval_hours, true)"))
    )


def stream_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = ARCHIVE_END
) -> DataFrame:
    """Flag streams whose latest data is older than their fetch interval."""
    return check_freshness(
        read_listings(spark, data_dir), read_catalog(spark, data_dir), checked_at
    )


def find_fetch_gaps(
    listings: DataFrame, catalog: StreamCatalog, start: datetime, end: datetime
) -> DataFrame:
    """Find gaps of consecutive missed schedule slots in [start, end) for each configured stream.

    A slot is covered by any fetch within one interval of its start. `is_open` marks a gap that
    includes the last slot. The first aggregation leaves at most one row per stream and hour.
    """
    streams = catalog.to_frame(listings.sparkSession).select(
        *_STREAM_KEYS, "interval_hours"
    )
    slot_window = Window.partitionBy(*_STREAM_KEYS).orderBy("slot")
    scheduled_slots = (
        streams.withColumn(
            "slot",
            F.explode(
                F.sequence(timestamp_ntz_lit(start), timestamp_ntz_lit(end), hours(1))
            ),
        )
        .where(
            (F.col("slot") < timestamp_ntz_lit(end))
            & F.expr("hour(slot) % interval_hours = 0")
        )
        .withColumn("slot_no", F.row_number().over(slot_window))
        .withColumn("is_last", F.lead("slot").over(slot_window).isNull())
    )
    covered_slots = (
        listings.select(*_STREAM_KEYS, truncate_to_hour("fetched_at").alias("hour"))
        .distinct()
        .join(F.broadcast(streams), _STREAM_KEYS)
        .withColumn("delay", F.expr("explode(sequence(0, interval_hours - 1))"))
        .selectExpr(*_STREAM_KEYS, "timestampadd(HOUR, -delay, hour) AS slot")
    )
    return (
        scheduled_slots.join(covered_slots, [*_STREAM_KEYS, "slot"], "left_anti")
        .withColumn("stretch", F.col("slot_no") - F.row_number().over(slot_window))
        .groupBy(*_STREAM_KEYS, "stretch")
        .agg(
            F.min("slot").alias("first_missed"),
            F.max("slot").alias("last_missed"),
            F.count("*").alias("missed_slots"),
            F.bool_or("is_last").alias("is_open"),
        )
        .drop("stretch")
    )


def schedule_gaps(
    spark: SparkSession,
    data_dir: str,
    start: datetime = ARCHIVE_START,
    end: datetime = ARCHIVE_END,
) -> DataFrame:
    """Find periods in which a stream had fetches scheduled but delivered no data."""
    catalog = read_catalog(spark, data_dir)
    return find_fetch_gaps(read_listings(spark, data_dir), catalog, start, end)


def detect_volume_anomalies(
    listings: DataFrame,
    trailing_fetches: int = 8,
    min_history: int = 4,
    tolerance: float = 4.0,
) -> DataFrame:
    """Compare each fetch's row count with the rolling median of the stream's preceding fetches.

    `verdict` is 'low' or 'high' when the count deviates by more than a factor of `tolerance`, and
    'unknown' while the stream has too little history. Using the median prevents a single outlier
    from skewing the baseline for later fetches.
    """
    trailing_window = (
        Window.partitionBy(*_STREAM_KEYS)
        .orderBy("fetched_at")
        .rowsBetween(-trailing_fetches, -1)
    )
    has_min_history = F.count("*").over(trailing_window) >= min_history
    ratio = F.col("ratio")
    return (
        distinct_rows(listings, *_STREAM_KEYS, "fetched_at")
        .groupBy(*_STREAM_KEYS, "fetched_at")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "baseline",
            F.when(
                has_min_history, F.percentile("row_count", 0.5).over(trailing_window)
            ),
        )
        .withColumn("ratio", F.col("row_count") / F.col("baseline"))
        .withColumn(
            "verdict",
            F.when(ratio.isNull(), "unknown")
            .when(ratio < 1 / tolerance, "low")
            .when(ratio > tolerance, "high")
            .otherwise("normal"),
        )
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fetches that returned far fewer or far more rows than the stream's recent fetches."""
    return detect_volume_anomalies(read_listings(spark, data_dir))


def audit_runs(listings: DataFrame) -> DataFrame:
    """Summarize total and distinct rows, files, entities, tags and load delay per run and source.

    A file is late if any of its rows was loaded more than an hour after it was fetched.
    """
    keys = ["run_id", "source"]
    file_stats = listings.groupBy(*keys, "source_file", "tag").agg(
        F.count("*").alias("delivered"),
        F.count_distinct("pos").alias("positions"),
        F.min("fetched_at").alias("fetched_at"),
        F.max("loaded_at").alias("loaded_at"),
        F.bool_or(F.col("loaded_at") > F.col("fetched_at") + hours(1)).alias("is_late"),
    )
    run_stats = file_stats.groupBy(*keys).agg(
        F.sum("delivered").alias("delivered_rows"),
        F.sum("positions").alias("distinct_rows"),
        F.count_distinct("source_file").alias("files"),
        F.sort_array(F.collect_set("tag")).alias("tags"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.expr("count(DISTINCT if(is_late, source_file, NULL)) AS late_files"),
    )
    entity_counts = listings.groupBy(*keys).agg(
        F.count_distinct("entity_key").alias("entities")
    )
    return run_stats.join(entity_counts, keys).select(
        *keys,
        "delivered_rows",
        "distinct_rows",
        "files",
        "entities",
        "tags",
        "first_fetched_at",
        "last_loaded_at",
        "late_files",
    )


def filter_by_run(df: DataFrame, run_id: str) -> DataFrame:
    """Return the rows that the given run wrote to a snapshot, silver, gold or audit table."""
    return df.where(F.col("run_id") == run_id)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's streams, files, rows, duplicates and load delay."""
    return audit_runs(read_listings(spark, data_dir))
