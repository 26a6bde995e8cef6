"""Deduplicate listings into one gold row per item and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake import __version__
from feedlake.catalog import StreamCatalog
from feedlake.config import DEFAULT_SETTINGS, Run, Settings
from feedlake.functions.times import DAY_PARTS, truncate_to_date, partition_columns
from feedlake.operators.picks import FETCH_ORDER, get_first_rows, get_last_rows
from feedlake.operators.quality import require_columns, validate
from feedlake.schemas import Entity


def merge_listings(
    df: DataFrame,
    entity: Entity,
    catalog: StreamCatalog,
    value_columns: Sequence[str],
    pick: str = "first",
) -> DataFrame:
    """Merge distinct rows with a configured tag into one row per `fetch_date` and entity key.

    All `value_columns` come from one listing: the first by tag precedence, fetch time, file and
    position, or the last fetched if `pick="latest"`. `sources` lists each listing's stream in
    precedence order, including duplicates. Null keys form one group. Input rows that already have
    `sources`, such as previous merge results, count as all the listings recorded there.

    `sources` is built from one counter per tag instead of a collected list, so the aggregation
    state has a fixed size and is partially aggregated before the single shuffle.
    """
    tags = catalog.gold_tags(entity.source)

    def build_tag_sources(tag: str) -> Column:
        stream = f"{entity.source}_{tag}"
        count = F.count_if(F.col("tag") == tag)
        if "sources" in df.columns:
            count = F.sum(F.size("sources") - F.size(F.array_remove("sources", stream)))
        return F.array_repeat(F.lit(stream), count.cast("int"))

    sources = F.concat(
        F.array().cast("array<string>"), *map(build_tag_sources, tags)
    ).alias("sources")
    listings = df.where(F.col("tag").isin(tags)).withColumn(
        "fetch_date", truncate_to_date("fetched_at")
    )
    keys = ["fetch_date", entity.key]
    if pick == "latest":
        return get_last_rows(listings, keys, value_columns, sources)
    order = [catalog.gold_rank(entity.source), *FETCH_ORDER]
    return get_first_rows(listings, keys, value_columns, sources, order=order)


def to_gold(
    silver: DataFrame,
    entity: Entity,
    catalog: StreamCatalog,
    run: Run,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge silver rows, add run metadata and date partition columns, and validate the result."""
    generated_columns = ("fetch_date", entity.key, "run_id", "sources")
    value_columns = [name for name in entity.gold if name not in generated_columns]
    gold = merge_listings(
        silver, entity, catalog, value_columns, settings.gold_pick
    ).withColumns(
        {
            "run_id": F.lit(run.run_id),
            "pipeline_version": F.lit(__version__),
            **partition_columns("fetch_date", DAY_PARTS),
        }
    )
    return require_columns(
        validate(gold, "gold", settings), entity.gold, f"gold {entity.source}"
    )
