"""Incremental polling: ingest only the pages that are due and whose content has changed.

A stream's *slots* start at each hour of the day that is a multiple of its polling interval. A page
is due until it has been fetched successfully in the current slot. Slots can therefore be evaluated
independently, and no task has to scan all responses for a page sequentially.
"""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import EXPORTED_AT, Run
from feedlake.functions.keys import object_key
from feedlake.functions.times import (
    timestamp_at_hour,
    truncate_to_date,
    timestamp_ntz_lit,
)
from feedlake.operators.joins import lookup_join
from feedlake.operators.periods import split_into_periods
from feedlake.operators.picks import get_first_rows, get_last_rows, union_all
from feedlake.plans.ingest import PAGE_KEYS, RESPONSE_ORDER, plan_requests, with_outcome
from feedlake.plans.pipeline import run_pipeline
from feedlake.schemas import ENTITIES
from feedlake.sources.batches import BatchLog, KeyedTable
from feedlake.sources.lake import Lake, Layers
from feedlake.sources.tables import read_catalog, read_table
from feedlake.sources.workspace import (
    broadcast_if_small,
    checkpoint,
    resolve_output_folder,
    repartition_small_scan,
)

_FETCH_SCHEMA = (
    "source string, tag string, page int, fetched_at timestamp_ntz, response_id bigint, "
    "content_sha256 string, object_key string"
)
_SLOT_KEYS = [*PAGE_KEYS, "slot"]


class Poller:
    """Classifies each response and persists the polling state in the lake's audit layer.

    Attributes:
        history: Every response with its `outcome`: 'not_due', 'failed', 'unchanged' or 'landed'.
        pages: Each page's latest successful fetch, with the hash and key of its last landed content.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        root = f"{lake.layers.audit}/polling"
        self.history = BatchLog(
            lake.spark,
            f"{root}/history",
            f"{_FETCH_SCHEMA}, outcome string",
            "fetched_at",
            PAGE_KEYS,
        )
        self.pages = KeyedTable(lake.spark, f"{root}/pages", _FETCH_SCHEMA, PAGE_KEYS)

    def due_requests(self, now: datetime) -> DataFrame:
        """Return the requests from `plan_requests` that are due at `now`, a naive UTC datetime."""
        successes = self.pages.read().withColumn("status", F.lit(200))
        planned = plan_requests(self.lake.catalog, successes, self.lake.settings)
        return planned.where(
            F.col("next_due").isNull() | (F.col("next_due") <= timestamp_ntz_lit(now))
        )

    def take(self, responses: DataFrame, run: Run) -> DataFrame:
        """Process one poll's changed pages through to gold and return its responses' history rows.

        Responses from unknown streams are ignored. Previously classified responses keep their
        outcome, so a poll can safely be rerun, including after a crash.
        """
        configured = responses.where(self.lake.catalog.is_configured())
        batch_id = uuid4().hex
        days = configured.agg(F.collect_set(truncate_to_date("fetched_at"))).first()[0]
        response_keys = configured.select(*PAGE_KEYS, *RESPONSE_ORDER)
        existing_history = self.history.read(days, matching=response_keys)
        hashed = with_outcome(configured).drop("body")
        new_responses = checkpoint(
            hashed.join(existing_history, response_keys.columns, "left_anti")
        )
        page_state = checkpoint(self.pages.read(matching=configured.select(*PAGE_KEYS)))
        classified = existing_history.unionByName(
            self.history.append(self._judge(new_responses, page_state), batch_id)
        )
        classified = checkpoint(classified.distinct())

        changed_ids = broadcast_if_small(
            classified.where("outcome = 'landed'").select("response_id")
        )
        run_pipeline(
            self.lake, configured.join(changed_ids, "response_id", "left_semi"), run
        )
        successes = (
            classified.where("object_key IS NOT NULL")
            .drop("outcome")
            .unionByName(page_state)
        )
        value_cols = [*RESPONSE_ORDER, "content_sha256", "object_key"]
        self.pages.upsert(
            get_last_rows(successes, PAGE_KEYS, value_cols, order=RESPONSE_ORDER),
            batch_id,
        )
        return classified

    def _judge(self, responses: DataFrame, page_state: DataFrame) -> DataFrame:
        streams = F.broadcast(self.lake.catalog.to_frame(self.lake.spark))
        last_successes = page_state.selectExpr(*PAGE_KEYS, "fetched_at AS last_success")
        with_slots = (
            lookup_join(
                responses.join(streams, ["source", "tag"]),
                last_successes,
                PAGE_KEYS,
                "left",
            )
            .withColumn("slot", _slot())
            .withColumn(
                "is_open", F.expr("last_success IS NULL OR last_success < slot")
            )
        )
        first_successes = get_first_rows(
            with_slots.where("is_open AND outcome = 'success'"),
            _SLOT_KEYS,
            [*RESPONSE_ORDER, "content_sha256"],
            order=RESPONSE_ORDER,
        )

        # A page has at most one first success per slot, so the slot count bounds each window partition.
        page_window = Window.partitionBy(*PAGE_KEYS).orderBy("fetched_at")
        is_changed = ~F.col("content_sha256").eqNullSafe(
            F.lag("content_sha256").over(page_window)
        )
        new_key = F.when(
            F.col("is_changed"), object_key(self.lake.settings.bronze_by_hour)
        )
        slot_results = (
            first_successes.unionByName(page_state, allowMissingColumns=True)
            .withColumn("is_changed", is_changed)
            .withColumn(
                "key", F.last(F.coalesce("object_key", new_key), True).over(page_window)
            )
            .select(
                *_SLOT_KEYS,
                F.struct(*RESPONSE_ORDER).alias("first"),
                "is_changed",
                "key",
            )
        )
        sort_key = F.struct(*RESPONSE_ORDER)
        first_success = F.col("first")
        outcome = (
            F.when(~F.col("is_open") | (sort_key > first_success), "not_due")
            .when(F.col("outcome") != "success", "failed")
            .when(F.col("is_changed"), "landed")
            .otherwise("unchanged")
        )
        outcome_cols = {
            "outcome": outcome,
            "object_key": F.when(sort_key == first_success, F.col("key")),
        }
        return lookup_join(with_slots, slot_results, _SLOT_KEYS, "left").withColumns(
            outcome_cols
        )


def polling_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, polls: int = 2
) -> DataFrame:
    """Replay the responses as consecutive polls into one lake and return each response's outcome.

    `silver_rows` and `gold_rows` count the stored rows that come from a landed response's file.
    """
    lake = Lake(
        spark,
        Layers.under(resolve_output_folder(spark, out_dir)),
        read_catalog(spark, data_dir),
    )
    poller = Poller(lake)
    responses = repartition_small_scan(read_table(spark, data_dir, "api_responses"))
    for period in split_into_periods(responses, "fetched_at", polls):
        poller.take(responses.where(period.holds("fetched_at")), Run(as_of=EXPORTED_AT))

    stored_rows = union_all(
        layer(entity).read().select("source_file", F.lit(is_gold).alias("is_gold"))
        for entity in ENTITIES
        for layer, is_gold in ((lake.silver, False), (lake.gold, True))
    )
    counts = stored_rows.groupBy(F.col("source_file").alias("object_key")).agg(
        F.expr("count_if(NOT is_gold) AS silver_rows"),
        F.expr("count_if(is_gold) AS gold_rows"),
    )
    landed_counts = counts.withColumn("outcome", F.lit("landed"))
    return lookup_join(
        poller.history.read(), landed_counts, ["object_key", "outcome"], "left"
    ).selectExpr(
        "response_id",
        *PAGE_KEYS,
        "outcome",
        "object_key",
        "zeroifnull(silver_rows) AS silver_rows",
        "zeroifnull(gold_rows) AS gold_rows",
    )


def _slot() -> Column:
    """Return the start of the polling slot that contains `fetched_at`."""
    hour = F.expr("hour(fetched_at) div interval_hours * interval_hours")
    return timestamp_at_hour(truncate_to_date("fetched_at"), hour)
