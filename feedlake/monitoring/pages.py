"""Monitor field coverage of raw pages and reconcile their views from bronze to silver."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import EXPORTED_AT, Run
from feedlake.functions.json import json_type, json_extract_sql
from feedlake.functions.keys import parse_key
from feedlake.functions.times import truncate_to_date
from feedlake.operators.clean import count_pages, compute_page_metrics, read_pages
from feedlake.operators.extract import VIEW_OBJECTS, choose_files, classify_files
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import union_all
from feedlake.plans.silver import store_pages
from feedlake.schemas import ENTITIES
from feedlake.sources.lake import AUDIT_COLUMNS, Lake, Layers
from feedlake.sources.tables import read_table
from feedlake.sources.workspace import (
    checkpoint,
    resolve_output_folder,
    repartition_small_scan,
)

_STREAM_DAY_KEYS = ["source", "tag", "fetch_date"]
_IS_ACCEPTED = "status = 'chosen' AND reason IS NULL"

# SQL for the number of views dropped from a parsed file, attributed to the first matching reason.
_DROP_COUNT_EXPRS = {
    "in_surplus": "if(status = 'surplus', input_views, 0)",
    "in_quarantine": "if(status = 'chosen' AND reason IS NOT NULL, input_views, 0)",
    "not_extracted": f"if({_IS_ACCEPTED}, input_views - extracted, 0)",
    "rule_dropped": f"if({_IS_ACCEPTED}, extracted - output_rows, 0)",
}


def compute_field_coverage(files: DataFrame) -> DataFrame:
    """Compute view counts and the first-seen date per kind, day, field `path` and JSON type.

    Most views in a page share a schema, so views are grouped by their set of typed fields and
    only the distinct sets are exploded.
    """
    typed_fields_sql = ", ".join(
        f"""transform(map_entries(coalesce(view.{name}, map())),
            f -> named_struct('path', '{name}.' || f.key, 'type', schema_of_variant(f.value)))"""
        for name in VIEW_OBJECTS
    )
    view_schema = ",".join(f"{name}:map<string,variant>" for name in VIEW_OBJECTS)
    views_sql = json_extract_sql("'.' || kind", f"array<struct<{view_schema}>>")
    # Keep a row for files without views, since they can still be the chosen file of their folder.
    file_schemas = (
        classify_files(files)
        .withColumn(
            "view", F.expr(f"explode_outer(if(kind != 'unknown', {views_sql}, NULL))")
        )
        .withColumn("fields", F.expr(f"concat({typed_fields_sql})"))
        .groupBy(
            "object_key",
            "status",
            "kind",
            truncate_to_date("fetch_hour").alias("fetch_date"),
            "fields",
        )
        .agg(F.count("view").alias("views"))
    )
    chosen_schemas = choose_files(checkpoint(file_schemas)).where("status = 'chosen'")
    day_keys = ["kind", "fetch_date"]
    field_counts = (
        chosen_schemas.select(*day_keys, "views", F.inline("fields"))
        .groupBy(*day_keys, "path", json_type(F.col("type")).alias("json_type"))
        .agg(F.sum("views").alias("views"))
    )
    first_date = F.min("fetch_date").over(
        Window.partitionBy("kind", "path", "json_type")
    )
    return (
        lookup_join(
            field_counts,
            chosen_schemas.groupBy(*day_keys).agg(F.sum("views").alias("all_views")),
            day_keys,
        )
        .withColumns(
            {"share": F.col("views") / F.col("all_views"), "first_date": first_date}
        )
        .drop("all_views")
    )


def raw_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily field coverage of raw views to detect missing, new and mistyped fields."""
    return compute_field_coverage(
        repartition_small_scan(read_table(spark, data_dir, "bronze_files"))
    )


def quality_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record input, output, null and per-rule drop counts for each page accepted into silver."""
    lake = Lake(
        spark, Layers.under(resolve_output_folder(spark, out_dir)), hourly=False
    )
    run = Run()
    pages = count_pages(
        repartition_small_scan(read_table(spark, data_dir, "bronze_files"))
    )
    metrics = compute_page_metrics(pages).withColumn("run_id", F.lit(run.run_id))
    write_result = lake.record("quality_metrics", metrics, "fetch_hour", run.run_id)
    stored_metrics = lake.audit("quality_metrics").read(write_result.partitions)
    return stored_metrics.select(*AUDIT_COLUMNS["quality_metrics"]).drop(
        "run_id", "null_counts"
    )


def reconcile(pages: DataFrame, lake: Lake) -> DataFrame:
    """Count the views of parsed pages by outcome, per stream and day.

    The four drop counts come from the pages, while `silver_rows` is counted from the stored tables.
    If the five counts do not sum to `bronze_views`, rows were lost or duplicated in storage.
    """
    bronze_counts = pages.groupBy(
        "source", "tag", truncate_to_date("fetch_hour").alias("fetch_date")
    ).agg(
        F.expr("count_if(status = 'unreadable') AS unreadable_files"),
        F.sum("input_views").alias("bronze_views"),
        *[
            F.expr(f"sum({count_sql}) AS {reason}")
            for reason, count_sql in _DROP_COUNT_EXPRS.items()
        ],
    )
    key_columns = [
        parse_key("source_file")["source"],
        "tag",
        truncate_to_date("fetched_at"),
    ]
    silver_counts = (
        union_all(lake.silver(entity).read().select(key_columns) for entity in ENTITIES)
        .toDF(*_STREAM_DAY_KEYS)
        .groupBy(*_STREAM_DAY_KEYS)
        .agg(F.count("*").alias("silver_rows"))
    )
    return (
        bronze_counts.join(silver_counts, _STREAM_DAY_KEYS, "left")
        .fillna({"silver_rows": 0})
        .withColumn("yield_rate", F.try_divide("silver_rows", "bronze_views"))
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write silver, then reconcile bronze views against stored rows and drop counts by reason."""
    lake = Lake(
        spark, Layers.under(resolve_output_folder(spark, out_dir)), hourly=False
    )
    run = Run(as_of=EXPORTED_AT)
    pages = read_pages(
        repartition_small_scan(read_table(spark, data_dir, "bronze_files"))
    )
    pages_with_run_id = pages.withColumn("run_id", F.lit(run.run_id))
    store_pages(lake, pages_with_run_id, pages_with_run_id, run, ENTITIES, run.run_id)
    return reconcile(pages, lake)
