"""Streaming alerts for pages with consecutive fetch failures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import truncate_to_date
from feedlake.operators.picks import top_k
from feedlake.operators.running import RunningAggregate, with_running_aggregates
from feedlake.plans.ingest import PAGE_KEYS, RESPONSE_ORDER, with_outcome
from feedlake.sources.batches import BatchLog, KeyedTable
from feedlake.sources.workspace import resolve_output_folder
from feedlake.streaming.job import StreamJob

ALERT_FAILURE_THRESHOLD = 3

_PAGE_KEY_SCHEMA = "source string, tag string, page int"
_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, response_id bigint"


def find_failure_streaks(
    outcomes_df: DataFrame, alert_threshold: int = ALERT_FAILURE_THRESHOLD
) -> DataFrame:
    """Return one row per streak of consecutive failures for each page.

    In `outcomes_df`, `failures` is null for a success and otherwise the number of failures the row
    represents. In the result, `alerted_at` is null until the streak reaches `alert_threshold`. Each
    streak includes its first responses (`opening`) and per-day counts (`daily`) so it can be resumed.
    """
    prior_successes = RunningAggregate(
        "sum", F.expr("int(failures IS NULL)"), inclusive=False
    )
    with_streak_df = with_running_aggregates(
        outcomes_df, PAGE_KEYS, RESPONSE_ORDER, {"streak": prior_successes}
    )
    streak_keys = [*PAGE_KEYS, "streak"]
    totals_df = (
        with_streak_df.groupBy(
            *streak_keys, truncate_to_date("fetched_at").alias("day")
        )
        .agg(
            F.sum("failures").alias("failures"),
            F.expr("max(if(failures IS NULL, fetched_at, NULL)) AS recovered_at"),
        )
        .groupBy(*streak_keys)
        .agg(
            F.collect_list(F.struct("day", "failures")).alias("daily"),
            F.sum("failures").alias("failures"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )
    failures_df = with_streak_df.where(
        "failures IS NOT NULL AND response_id IS NOT NULL"
    )
    return (
        top_k(failures_df, streak_keys, RESPONSE_ORDER, alert_threshold)
        .groupBy(*streak_keys)
        .agg(F.sort_array(F.collect_list(F.struct(*RESPONSE_ORDER))).alias("opening"))
        .join(totals_df, streak_keys)
        .selectExpr(
            "* EXCEPT (streak)",
            "opening[0].response_id AS first_response_id",
            "opening[0].fetched_at AS started_at",
            f"get(opening, {alert_threshold - 1}).fetched_at AS alerted_at",
        )
    )


class FailureAlerts(StreamJob):
    """Opens an incident on a page's third consecutive failure and closes it on the next success.

    Each batch recomputes the affected pages from the start of its earliest date, so a late response
    can still split or extend an incident. Streaks that began earlier resume from a stored summary.
    """

    inputs = {"api_responses": "fetched_at"}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        outcome_schema = f"{_PAGE_KEY_SCHEMA}, {_RESPONSE_SCHEMA}, failures bigint"
        self.outcomes = BatchLog(
            spark, f"{root}/outcomes", outcome_schema, "fetched_at", PAGE_KEYS
        )
        self.streaks = KeyedTable(
            spark,
            f"{root}/streaks",
            f"first_response_id bigint, {_PAGE_KEY_SCHEMA}, started_at timestamp_ntz, "
            "alerted_at timestamp_ntz, failures bigint, recovered_at timestamp_ntz, "
            f"opening array<struct<{_RESPONSE_SCHEMA}>>, daily array<struct<day date, failures bigint>>",
            keys=["first_response_id", *PAGE_KEYS],
            bucket_by=PAGE_KEYS,
        )

    def arrivals(self) -> DataFrame:
        failure_count = F.expr("if(outcome = 'success', NULL, 1L)")
        return (
            with_outcome(super().arrivals())
            .withColumn("failures", failure_count)
            .drop("body")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        page_keys_df = self.outcomes.append(batch_df, batch_id).select(*PAGE_KEYS)
        start_date = min(self.outcomes.days(batch_id), default=date.max)
        recent_df = self.outcomes.read_since(
            start_date, matching=page_keys_df
        ).distinct()
        recovered_before_start = F.coalesce(
            truncate_to_date("recovered_at") < start_date, F.lit(False)
        )
        affected_streaks_df = self.streaks.read(matching=page_keys_df).where(
            ~recovered_before_start
        )
        history_df = _expand_streaks_to_outcomes(affected_streaks_df).where(
            truncate_to_date("fetched_at") < start_date
        )
        self.streaks.upsert(
            find_failure_streaks(recent_df.unionByName(history_df)),
            batch_id,
            replacing=affected_streaks_df,
        )

    def result(self) -> DataFrame:
        return (
            self.streaks.read().where("alerted_at IS NOT NULL").drop("opening", "daily")
        )


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Open an incident when a stream's page fails three times in a row and close it on recovery."""
    job = FailureAlerts(
        spark, f"{resolve_output_folder(spark, out_dir)}/failure_alerts"
    )
    return job.replay(data_dir)


def _expand_streaks_to_outcomes(streaks_df: DataFrame) -> DataFrame:
    """Explode streaks into their first responses (with a zero count) and daily failure counts."""
    first_responses_df = streaks_df.selectExpr(
        *PAGE_KEYS, "inline(opening)", "0L AS failures"
    )
    daily_counts_df = streaks_df.selectExpr(*PAGE_KEYS, "inline(daily)")
    return first_responses_df.union(
        daily_counts_df.selectExpr(*PAGE_KEYS, "day::timestamp_ntz", "NULL", "failures")
    )
