"""Compaction of a live lake that is still receiving late-arriving files."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import EXPORTED_AT, Run
from feedlake.functions.keys import parse_key
from feedlake.functions.times import truncate_to_date, timestamp_ntz_lit
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import union_all
from feedlake.plans.compaction import compact_table
from feedlake.plans.gold import POPULARITY, refresh_gold
from feedlake.plans.silver import get_partition_dates
from feedlake.schemas import ENTITIES, Entity
from feedlake.session import run_concurrently
from feedlake.sources.lake import FILE_COLUMNS, Lake, Layers
from feedlake.sources.partitioned import Partition
from feedlake.sources.tables import read_catalog, read_table
from feedlake.sources.workspace import checkpoint, resolve_output_folder
from feedlake.streaming.refresh import LakeRefresh

_STREAM_DAY_KEYS = ["kind", "source", "tag", "fetch_date"]


def compact_lake(lake: Lake, before: date = date.max) -> dict[str, set[Partition]]:
    """Compact the silver, quarantine and quality metrics partitions dated earlier than `before`.

    Returns the rewritten partitions by table. Gold is not refreshed, since compaction changes no rows.
    """
    tables = {
        e.source: (lake.silver(e), ["fetched_at", "source_file"]) for e in ENTITIES
    }
    tables |= {
        name: (lake.audit(name), [file_col]) for name, file_col in FILE_COLUMNS.items()
    }
    jobs = [
        partial(compact_table, table, sort_cols, before)
        for table, sort_cols in tables.values()
    ]
    return dict(zip(tables, run_concurrently(lake.spark, *jobs), strict=True))


def describe_silver(lake: Lake) -> DataFrame:
    """Return row counts, file counts and total popularity per silver table (`kind`), stream and day."""
    silver_df = union_all(
        _with_origin(lake.silver(entity).read(files=True), entity).select(
            *_STREAM_DAY_KEYS,
            "source_file",
            "file_path",
            F.col(POPULARITY[entity]).alias("popularity"),
        )
        for entity in ENTITIES
    )
    file_stats = silver_df.groupBy(*_STREAM_DAY_KEYS, "source_file", "file_path").agg(
        F.count("*").alias("rows"), F.sum("popularity").alias("popularity")
    )
    return file_stats.groupBy(*_STREAM_DAY_KEYS).agg(
        F.sum("rows").alias("silver_rows"),
        F.count_distinct("source_file").alias("source_files"),
        F.sum("popularity").alias("popularity_sum"),
        F.count_distinct("file_path").alias("data_files"),
    )


def lake_maintenance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_compaction_at: datetime = datetime(2026, 2, 11),
) -> DataFrame:
    """Compact a lake, ingest late-arriving files, compact again, and summarize each stream and day.

    `early_rows` is the silver row count after the first compaction. Gold is merged from the compacted
    silver tables, and `gold_rows` counts the gold rows that originate from each stream and day.
    """
    lake = Lake(
        spark,
        Layers.under(resolve_output_folder(spark, out_dir)),
        read_catalog(spark, data_dir),
    )
    files = read_table(spark, data_dir, "bronze_files")
    run = Run(as_of=EXPORTED_AT)
    is_early = F.col("landed_at") < timestamp_ntz_lit(first_compaction_at)
    refresh = LakeRefresh(lake, run)

    refresh.deliver("bronze_files", files.where(is_early))
    refresh.catch_up()
    first_pass = compact_lake(lake, first_compaction_at.date())
    early_counts = checkpoint(
        describe_silver(lake).selectExpr(*_STREAM_DAY_KEYS, "silver_rows AS early_rows")
    )

    refresh.deliver("bronze_files", files.where(~is_early))
    refresh.catch_up()
    second_pass = compact_lake(lake)
    refresh_gold(
        lake,
        run,
        {
            e.source: get_partition_dates(first_pass[e.source] | second_pass[e.source])
            for e in ENTITIES
        },
    )

    gold_df = union_all(
        _with_origin(lake.gold(e).read(), e).select(*_STREAM_DAY_KEYS) for e in ENTITIES
    )
    gold_counts = gold_df.groupBy(*_STREAM_DAY_KEYS).agg(
        F.count("*").alias("gold_rows")
    )
    report = lookup_join(describe_silver(lake), early_counts, _STREAM_DAY_KEYS, "left")
    return lookup_join(report, gold_counts, _STREAM_DAY_KEYS, "left").selectExpr(
        *_STREAM_DAY_KEYS,
        "zeroifnull(early_rows) AS early_rows",
        "silver_rows",
        "source_files",
        "popularity_sum",
        "zeroifnull(gold_rows) AS gold_rows",
        "data_files",
    )


def _with_origin(df: DataFrame, entity: Entity) -> DataFrame:
    key_parts = parse_key("source_file")
    origin_cols = {
        "kind": F.lit(entity.source),
        "fetch_date": truncate_to_date(key_parts.pop("fetch_hour")),
        **key_parts,
    }
    return df.withColumns(origin_cols)
