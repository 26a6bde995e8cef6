"""Plan API requests and land their responses in bronze."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.catalog import StreamCatalog
from feedlake.config import DEFAULT_SETTINGS, Run, Settings
from feedlake.functions.json import with_parsed_json
from feedlake.functions.keys import object_key
from feedlake.functions.times import (
    timestamp_at_hour,
    truncate_to_date,
    day_partition,
    expand_days,
)
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import get_last_rows
from feedlake.operators.running import RunningAggregate, with_running_aggregates
from feedlake.sources.lake import Lake, Layers
from feedlake.sources.tables import read_catalog, read_table
from feedlake.sources.workspace import (
    broadcast_if_small,
    checkpoint,
    resolve_output_folder,
    repartition_small_scan,
)

log = logging.getLogger(__name__)

# The columns that identify a requested page, and the sort order of its responses.
PAGE_KEYS = ("source", "tag", "page")
RESPONSE_ORDER = ("fetched_at", "response_id")


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add `outcome`: 'success' for status 200 with a JSON body, otherwise the failure type.

    Also adds the hash of the body as `content_sha256`.
    """
    outcome = F.expr("""CASE WHEN status IS NULL THEN 'network_error'
            WHEN status = 429 THEN 'rate_limited'
            WHEN status != 200 THEN 'http_error'
            WHEN is_json THEN 'success' ELSE 'bad_body' END""")
    new_columns = {"outcome": outcome, "content_sha256": F.sha2("body", 256)}
    return (
        with_parsed_json(responses, "body")
        .withColumns(new_columns)
        .drop("json", "is_json")
    )


def get_latest_responses(successes: DataFrame) -> DataFrame:
    """Return the latest response per `object_key`, with the number it supersedes in `replaced`."""
    return get_last_rows(
        successes,
        ["object_key"],
        ["source", "tag", "response_id", "run_id"],
        (F.count("*") - 1).alias("replaced"),
        order=RESPONSE_ORDER,
    )


def land_responses(lake: Lake, responses: DataFrame, batch_id: str) -> DataFrame:
    """Store the latest success for each stream, hour and page; see `land_classified_responses`."""
    return land_classified_responses(lake, responses, with_outcome(responses), batch_id)


def land_classified_responses(
    lake: Lake, responses: DataFrame, outcomes: DataFrame, batch_id: str
) -> DataFrame:
    """Land responses with known `outcomes` and return the latest success per affected object key.

    Every response is recorded in the 'responses' audit table with its hash and outcome. The outcome
    is 'unknown_stream' for unconfigured streams and 'unchanged' if skipped by `skip_unchanged`.
    The latest responses are selected from that table, so a late or replayed batch never overwrites
    a newer document. The selection does not shuffle response bodies.
    """
    outcome = F.when(lake.catalog.is_configured(), F.col("outcome")).otherwise(
        "unknown_stream"
    )
    key = object_key(lake.settings.bronze_by_hour)
    classified = outcomes.withColumns({"outcome": outcome, "object_key": key})
    if lake.settings.skip_unchanged:
        classified = _with_unchanged(lake, checkpoint(classified.drop("body")))
    write_result = lake.record("responses", classified, "fetched_at", batch_id)

    audit_records = lake.audit("responses").read(
        {partition[:-1] for partition in write_result.partitions}
    )
    successes = audit_records.where("outcome = 'success'")
    affected_keys = (
        successes.where(F.col("batch") == batch_id).select("object_key").distinct()
    )
    candidates = (
        lookup_join(successes, affected_keys, ["object_key"], "left_semi")
        .drop("batch")
        .distinct()
    )
    latest_responses = checkpoint(get_latest_responses(candidates))
    stored_count = _store_bodies(lake, responses, latest_responses)
    log.info(
        "batch %s: %d responses, %d documents stored",
        batch_id,
        write_result.rows,
        stored_count,
    )
    return latest_responses


def bronze_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land fetched pages in bronze, then read each document back and return its metadata.

    There is one document per stream, hour and page, holding the latest successful response. A
    later failure never overwrites it, and landing the same responses again is idempotent.
    """
    lake = Lake(
        spark,
        Layers.under(resolve_output_folder(spark, out_dir)),
        read_catalog(spark, data_dir),
    )
    responses = repartition_small_scan(read_table(spark, data_dir, "api_responses"))
    landed = land_responses(lake, responses, Run().run_id)
    document_metadata = lake.bronze.get(landed).selectExpr(
        "object_key",
        "bigint(octet_length(content)) AS content_bytes",
        "sha2(content, 256) AS content_sha256",
    )
    return landed.join(document_metadata, "object_key")


def mark_unchanged(responses: DataFrame) -> DataFrame:
    """Return each success, flagging bodies that match the previous one for the stream and page.

    `stored_response_id` is the latest response at or before it that was not `skipped`.
    """
    classified = with_outcome(responses).selectExpr(
        *PAGE_KEYS,
        *RESPONSE_ORDER,
        "outcome",
        "content_sha256",
        "bigint(octet_length(body)) AS content_bytes",
    )
    flagged = _flag_unchanged_fetches(
        checkpoint(classified).where("outcome = 'success'")
    )
    last_stored_agg = {
        "stored": RunningAggregate(
            "max", F.when(~F.col("skipped"), F.struct(*RESPONSE_ORDER))
        )
    }
    return with_running_aggregates(
        flagged, PAGE_KEYS, RESPONSE_ORDER, last_stored_agg
    ).selectExpr(
        "response_id",
        *PAGE_KEYS,
        "fetched_at",
        "content_sha256",
        "skipped",
        "stored.response_id AS stored_response_id",
        "if(skipped, content_bytes, 0) AS bytes_saved",
    )


def unchanged_response_skip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land only the responses that changed since the previous fetch, and report those skipped."""
    lake = Lake(spark, Layers.under(resolve_output_folder(spark, out_dir)))
    responses = repartition_small_scan(read_table(spark, data_dir, "api_responses"))
    flagged = mark_unchanged(responses)
    changed = flagged.where("NOT skipped").withColumn("object_key", object_key())
    latest_responses = get_last_rows(
        changed, ["object_key"], ["response_id"], order=RESPONSE_ORDER
    )
    _store_bodies(lake, responses, latest_responses)
    return flagged.drop("fetched_at")


def plan_requests(
    catalog: StreamCatalog, responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the `url` and next due time of each stream's first page and previously seen pages.

    A page is due at the first full hour after its `last_success` whose hour of day is a multiple
    of the stream's interval. If it has never succeeded, `next_due` is null, meaning it is due now.
    """
    streams = catalog.to_frame(responses.sparkSession)
    fetch_history = responses.selectExpr(
        *PAGE_KEYS, "if(status = 200, fetched_at, NULL) AS last_success"
    )
    pages = (
        fetch_history.unionByName(
            streams.selectExpr("source", "tag", "1 AS page"), allowMissingColumns=True
        )
        .groupBy(*PAGE_KEYS)
        .agg(F.max("last_success").alias("last_success"))
    )
    request_path = F.expr("""concat(
            if(source = 'posts', '/post/list', '/community/list'),
            '?sort=', sort_order, '&limit=', string(page_limit), '&type_=All',
            if(page > 1, concat('&page=', string(page)), ''))""")
    due_hour = F.expr(
        "least((hour(last_success) div interval_hours + 1) * interval_hours, 24)"
    )
    return pages.join(F.broadcast(streams), ["source", "tag"]).select(
        *PAGE_KEYS,
        F.concat(F.lit(settings.api_base_url), request_path).alias("url"),
        "last_success",
        timestamp_at_hour(truncate_to_date("last_success"), due_hour).alias("next_due"),
    )


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next request and its due time for every configured stream and page."""
    responses = read_table(spark, data_dir, "api_responses")
    return plan_requests(read_catalog(spark, data_dir), responses)


def _with_unchanged(lake: Lake, classified: DataFrame) -> DataFrame:
    """Mark a success 'unchanged' if its hash matches the previous one in the batch or audit log."""
    days = expand_days(
        classified.agg(F.collect_set(truncate_to_date("fetched_at"))).first()[0], -1
    )
    fetch_history = classified.unionByName(
        lake.audit("responses").read(map(day_partition, days)), True
    )
    fetches = fetch_history.where("outcome IN ('success', 'unchanged')").select(
        *PAGE_KEYS, *RESPONSE_ORDER, "content_sha256"
    )
    skip_flags = _flag_unchanged_fetches(fetches.distinct()).select(
        "response_id", "skipped"
    )
    outcome = F.expr("if(skipped AND outcome = 'success', 'unchanged', outcome)")
    return classified.join(skip_flags, "response_id", "left").withColumn(
        "outcome", outcome
    )


def _flag_unchanged_fetches(fetches: DataFrame) -> DataFrame:
    """Add `skipped`: whether the content hash matches the previous fetch of the same page."""
    fetch_struct = F.struct(*RESPONSE_ORDER, "content_sha256")
    previous_fetch_agg = {
        "previous": RunningAggregate("max", fetch_struct, inclusive=False)
    }
    return (
        with_running_aggregates(fetches, PAGE_KEYS, RESPONSE_ORDER, previous_fetch_agg)
        .withColumn("skipped", F.expr("content_sha256 <=> previous.content_sha256"))
        .drop("previous")
    )


def _store_bodies(lake: Lake, responses: DataFrame, latest_responses: DataFrame) -> int:
    object_keys = broadcast_if_small(
        latest_responses.select("response_id", "object_key")
    )
    bodies = responses.selectExpr("response_id", "body AS content")
    return lake.bronze.put(bodies.join(object_keys, "response_id"))
