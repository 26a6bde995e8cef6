"""End-to-end pipeline from API responses through bronze and silver to gold."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedlake.config import EXPORTED_AT, Run
from feedlake.functions.keys import parent_prefix
from feedlake.plans.gold import GoldReport, gold_overview, refresh_gold
from feedlake.plans.ingest import land_responses
from feedlake.plans.silver import SilverReport, clean_bronze
from feedlake.session import step
from feedlake.sources.lake import Lake, Layers
from feedlake.sources.tables import read_catalog, read_table
from feedlake.sources.workspace import resolve_output_folder, repartition_small_scan

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineReport:
    """Per-layer results of a pipeline run."""

    documents: int
    silver: SilverReport
    gold: dict[str, GoldReport]

    def row_counts(self) -> dict[str, int]:
        """Return the bronze document count and the silver and gold row counts."""
        gold_rows = sum(report.rows for report in self.gold.values())
        return {
            "bronze": self.documents,
            "silver": self.silver.written,
            "gold": gold_rows,
        }


def run_pipeline(lake: Lake, responses: DataFrame, run: Run) -> PipelineReport:
    """Process the responses of all streams through bronze, silver and gold under one run id.

    Each layer is built from the previous layer's persisted output, and only the affected folders
    and days are read or written. Failed responses and malformed files do not block the run.
    """
    with step(lake.spark, "bronze"):
        landed = land_responses(lake, responses, run.run_id)
    with step(lake.spark, "silver"):
        silver_report = clean_bronze(
            lake, run, landed.select(parent_prefix("object_key").alias("folder"))
        )
    with step(lake.spark, "gold"):
        gold_reports = refresh_gold(lake, run, silver_report.days)
    report = PipelineReport(landed.count(), silver_report, gold_reports)
    log.info("run %s: %s", run.run_id, report.row_counts())
    return report


def full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the whole pipeline over the fetched responses and return both gold tables."""
    lake = Lake(
        spark,
        Layers.under(resolve_output_folder(spark, out_dir)),
        read_catalog(spark, data_dir),
    )
    responses = repartition_small_scan(read_table(spark, data_dir, "api_responses"))
    run_pipeline(lake, responses, Run(as_of=EXPORTED_AT))
    return gold_overview(lake)
