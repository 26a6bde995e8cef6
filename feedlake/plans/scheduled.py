"""Scheduled per-stream job: fetch with retries, land in bronze, clean into silver.

`land_stream` and `clean_stream` are its two tasks. `replay_runs` backfills any number of
runs in a single pass, for example after an outage.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import EXPORTED_AT, Run
from feedlake.errors import MissingInputError
from feedlake.functions.keys import parent_prefix, parse_key, key_prefix, object_key
from feedlake.functions.times import partition_columns
from feedlake.operators.clean import filter_accepted, read_pages, with_page_counts
from feedlake.operators.extract import parse_pages
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import get_last_rows, top_k
from feedlake.plans.ingest import (
    PAGE_KEYS,
    RESPONSE_ORDER,
    land_classified_responses,
    with_outcome,
)
from feedlake.plans.silver import SilverReport, store_pages
from feedlake.schemas import ENTITIES
from feedlake.session import run_concurrently
from feedlake.sources.lake import Lake, Layers
from feedlake.sources.tables import read_catalog, read_table
from feedlake.sources.workspace import (
    broadcast_if_small,
    checkpoint,
    materialize,
    resolve_output_folder,
    repartition_small_scan,
    staging,
)

MAX_ATTEMPTS = 3

_TASK_KEYS = (*PAGE_KEYS, "run_id")


def get_effective_attempts(responses: DataFrame) -> DataFrame:
    """Return up to `MAX_ATTEMPTS` attempts per run and page, stopping after the first success.

    Response bodies are dropped. `place` is the 1-based rank of each attempt.
    """
    classified = with_outcome(responses).drop("body")
    attempts = top_k(classified, _TASK_KEYS, ["attempt", "response_id"], MAX_ATTEMPTS)
    first_success_rank = F.min(F.expr("if(outcome = 'success', place, NULL)"))
    with_cutoff = attempts.withColumn(
        "_last", first_success_rank.over(Window.partitionBy(*_TASK_KEYS))
    )
    return with_cutoff.where("_last IS NULL OR place <= _last").drop("_last")


def land_stream(
    lake: Lake, responses: DataFrame, source: str, tag: str, run_id: str
) -> int:
    """Land the responses of one run and stream in bronze and return the number of landed pages."""
    lake.catalog.stream(source, tag)
    run_responses = responses.where(
        (F.col("source") == source)
        & (F.col("tag") == tag)
        & (F.col("run_id") == run_id)
    )
    return land_classified_responses(
        lake,
        run_responses,
        get_effective_attempts(run_responses),
        f"{run_id}_{source}_{tag}",
    ).count()


def clean_stream(
    lake: Lake, source: str, tag: str, run: Run, hour: datetime
) -> SilverReport:
    """Clean one hour of a stream's bronze data. A failed page keeps its existing silver rows.

    The hour is passed in rather than read from the clock, so a page landed at 13:59 is not missed.
    """
    lake.catalog.stream(source, tag)
    hour_of_day = hour.hour if lake.settings.bronze_by_hour else None
    folder = key_prefix(source, tag, hour.date(), hour_of_day)
    with staging():
        pages = read_pages(lake.bronze.read([folder], ".json"), lake.settings)
        if pages.isEmpty():
            raise MissingInputError(f"no bronze in {folder}")
        run_pages = pages.withColumn("run_id", F.lit(run.run_id))
        batch_id = f"{run.run_id}_{source}_{tag}_{hour.hour:02d}"
        return store_pages(
            lake, run_pages, filter_accepted(run_pages), run, ENTITIES, batch_id
        )


def replay_runs(lake: Lake, responses: DataFrame, run: Run) -> DataFrame:
    """Backfill bronze and silver to the state that sequential scheduled runs would have produced.

    The result is independent of replay order: a run that is backfilled later never overwrites a
    newer page. Unchanged pages are landed too, and silver rows carry the id of the run that fetched
    them.

    Returns one row per run and page with its `outcome`: 'fetch_failed', 'transform_failed',
    'empty' or 'written'.
    """
    configured = responses.where(lake.catalog.is_configured())
    attempts = checkpoint(get_effective_attempts(configured))
    replay_lake = replace(lake, settings=replace(lake.settings, skip_unchanged=False))
    landed, pages = run_concurrently(
        lake.spark,
        lambda: land_classified_responses(
            replay_lake, configured, attempts, run.run_id
        ),
        lambda: _parse_successes(lake, configured, attempts),
    )

    candidate_cols = ["folder", *RESPONSE_ORDER]
    candidates = (
        pages.where("reason IS NULL")
        .select(*candidate_cols)
        .union(_find_responses_in_silver(lake, pages)[candidate_cols])
    )
    latest_per_folder = get_last_rows(
        candidates, ["folder"], [F.expr("response_id AS _final")], order=RESPONSE_ORDER
    )
    status = F.expr("if(reason IS NULL AND response_id != _final, 'surplus', 'chosen')")
    classified = pages.join(
        broadcast_if_small(latest_per_folder), "folder", "left"
    ).withColumn("status", status)
    landed_ids = broadcast_if_small(landed.select("response_id"))
    landed_pages = classified.join(landed_ids, "response_id", "left_semi")
    store_pages(
        lake,
        classified,
        filter_accepted(classified),
        run,
        ENTITIES,
        run.run_id,
        rechecked=landed_pages,
    )

    tasks = attempts.groupBy(*_TASK_KEYS).agg(
        F.expr("max(if(outcome = 'success', response_id, NULL)) AS response_id"),
        F.max("place").alias("attempts"),
    )
    page_results = pages.select("response_id", "reason", "output_rows")
    return tasks.join(page_results, "response_id", "left").selectExpr(
        *_TASK_KEYS,
        "response_id",
        "attempts",
        """CASE WHEN response_id IS NULL THEN 'fetch_failed'
            WHEN reason IS NOT NULL THEN 'transform_failed'
            WHEN output_rows = 0 THEN 'empty' ELSE 'written' END AS outcome""",
        "if(reason IS NULL, coalesce(output_rows, 0), 0) AS silver_rows",
    )


def scheduled_stream_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay every scheduled run into bronze and silver and return the outcome per run and page."""
    lake = Lake(
        spark,
        Layers.under(resolve_output_folder(spark, out_dir)),
        read_catalog(spark, data_dir),
    )
    responses = repartition_small_scan(read_table(spark, data_dir, "api_responses"))
    return replay_runs(lake, responses, Run(as_of=EXPORTED_AT))


def _find_responses_in_silver(lake: Lake, pages: DataFrame) -> DataFrame:
    """Return the response currently loaded in silver for each `folder` in the hours of `pages`."""
    metrics = lake.audit("quality_metrics")
    history = lake.audit("responses")
    with_partition_cols = pages.withColumns(partition_columns("fetch_hour"))
    partitions = metrics.stored(metrics.partitions_of(with_partition_cols))
    cleaned_files = metrics.read(partitions).selectExpr(
        "source_file AS object_key", "run_id AS cleaned_by"
    )
    cleaned_files = cleaned_files.withColumn("folder", parent_prefix("object_key"))
    successes = history.read({partition[2:5] for partition in partitions}).where(
        "outcome = 'success'"
    )
    # If a page was cleaned under a separate run id, assume it came from the latest response not in `pages`.
    prior_successes = successes.join(pages, "response_id", "left_anti").withColumn(
        "is_earlier", F.lit(True)
    )
    is_same_run = F.col("run_id") == F.col("cleaned_by")
    candidates = lookup_join(
        successes.unionByName(prior_successes, True), cleaned_files, ["object_key"]
    )
    return get_last_rows(
        candidates.where(is_same_run | F.col("is_earlier")),
        ["folder"],
        RESPONSE_ORDER,
        order=[is_same_run, *RESPONSE_ORDER],
    )


def _parse_successes(
    lake: Lake, responses: DataFrame, attempts: DataFrame
) -> DataFrame:
    success_ids = broadcast_if_small(
        attempts.where("outcome = 'success'").select("response_id")
    )
    with_object_key = responses.withColumn(
        "object_key", object_key(lake.settings.bronze_by_hour)
    )
    files = with_object_key.join(success_ids, "response_id", "left_semi").select(
        "source",
        "tag",
        "run_id",
        *RESPONSE_ORDER,
        "object_key",
        parent_prefix("object_key").alias("folder"),
        parse_key("object_key")["fetch_hour"].alias("fetch_hour"),
        F.col("body").alias("content"),
    )
    return materialize(
        with_page_counts(parse_pages(files, lake.settings), lake.settings)
    )
