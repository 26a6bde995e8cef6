"""Clean flattened rows into silver and compute per-page quality metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake import __version__
from feedlake.config import DEFAULT_SETTINGS, Run, Settings
from feedlake.functions.times import partition_columns
from feedlake.operators.enrich import with_community_features, with_post_features
from feedlake.operators.extract import choose_files, parse_pages
from feedlake.operators.quality import (
    RULES,
    fill_nulls,
    require_columns,
    get_applicable_rules,
    validate,
)
from feedlake.schemas import ENTITIES, POSTS, Entity
from feedlake.sources.workspace import checkpoint, materialize


def to_silver(
    df: DataFrame, entity: Entity, run: Run, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add features, run metadata and `fetched_at` partition columns, then fill nulls and validate.

    An existing `run_id`, which identifies the run that fetched the row, is preserved.
    """
    if entity is POSTS:
        enriched = with_post_features(df, run.as_of)
    else:
        enriched = with_community_features(df, run.as_of, settings.active_threshold)
    metadata = {
        "processed_at": F.lit(run.processed_at),
        "pipeline_version": F.lit(__version__),
    }
    if "run_id" not in df.columns:
        metadata["run_id"] = F.lit(run.run_id)
    filled = fill_nulls(
        enriched.withColumns({**metadata, **partition_columns("fetched_at")})
    )
    return require_columns(
        validate(filled, "silver", settings), entity.silver, f"silver {entity.source}"
    )


def with_page_counts(
    pages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add row counts by cleaning outcome to parsed pages.

    `extracted` is the sum of `output_rows` and one `dropped_*` count per rule. A dropped row counts
    towards the first rule it fails. `null_counts` maps columns to their null counts before filling.
    """
    with_outcomes = pages.withColumns(
        {
            "_fates": F.coalesce(
                *[_row_outcomes(entity, settings) for entity in ENTITIES], F.array()
            ),
            "null_counts": F.coalesce(*[_null_counts(entity) for entity in ENTITIES]),
        }
    )
    counts = {
        outcome: F.expr(f"bigint(size(filter(_fates, fate -> fate = '{outcome}')))")
        for outcome in (*[rule.metric for rule in RULES], "output_rows")
    }
    counts["extracted"] = F.expr("bigint(size(_fates))")
    return with_outcomes.withColumns(counts).drop("_fates")


def read_pages(
    files: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Parse raw files once, add counts, materialize the result and choose one page per folder.

    Silver, quarantine and metrics each read only the columns they need from the materialized pages.
    """
    pages = with_page_counts(parse_pages(files, settings, entities), settings)
    return choose_files(materialize(pages))


def count_pages(files: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Like `read_pages`, but keep only each file's validation result and counts."""
    pages = with_page_counts(parse_pages(files, settings), settings)
    return choose_files(checkpoint(pages.drop("content", "posts", "communities")))


def filter_quarantined(pages: DataFrame) -> DataFrame:
    """Return the files to quarantine: unreadable files and chosen files that failed validation."""
    return pages.where("status IN ('unreadable', 'chosen') AND reason IS NOT NULL")


def filter_accepted(pages: DataFrame) -> DataFrame:
    """Return the chosen, valid pages that are loaded into silver."""
    return pages.where("status = 'chosen' AND reason IS NULL")


def compute_page_metrics(pages: DataFrame) -> DataFrame:
    """Return the accepted pages with `source_file`, `null_values` and `pass_rate` added."""
    return filter_accepted(pages).withColumns(
        {
            "source_file": F.col("object_key"),
            "null_values": F.expr(
                "aggregate(map_values(null_counts), 0L, (sum, n) -> sum + n)"
            ),
            "pass_rate": F.try_divide("output_rows", "input_views"),
        }
    )


def _row_outcomes(entity: Entity, settings: Settings) -> Column:
    def classify_row(row: Column) -> Column:
        drop_reasons = [
            F.when(~rule.passes(row[rule.column]), rule.metric)
            for rule in get_applicable_rules(entity.flat, settings)
        ]
        return F.coalesce(*drop_reasons, F.lit("output_rows"))

    return F.transform(entity.source, classify_row)


def _null_counts(entity: Entity) -> Column:
    counts = ", ".join(
        f"'{field.name}', size(filter({entity.source}, flat -> flat.{field.name} IS NULL))"
        for field in entity.fields
        if field.path
    )
    return F.expr(
        f"CASE WHEN kind = '{entity.source}' THEN map_filter(map({counts}), (_, n) -> n > 0) END"
    )
