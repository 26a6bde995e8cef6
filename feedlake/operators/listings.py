"""Project post and community snapshots to a common narrow schema for cross-entity reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.catalog import StreamCatalog
from feedlake.operators.quality import apply_rules
from feedlake.schemas import SNAPSHOT_LINEAGE, Entity


def to_listings(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Select `source`, `fetch_date`, `entity_key` (the gold key as a string) and lineage."""
    return snapshots.selectExpr(
        f"'{entity.source}' AS source",
        "date(fetched_at) AS fetch_date",
        f"string({entity.key}) AS entity_key",
        *SNAPSHOT_LINEAGE,
    )


def to_gold_listings(
    snapshots: DataFrame, entity: Entity, catalog: StreamCatalog
) -> DataFrame:
    """Return listings that pass all quality rules and have a gold tag, with their `gold_rank`."""
    eligible = apply_rules(snapshots).where(
        F.col("tag").isin(catalog.gold_tags(entity.source))
    )
    return to_listings(eligible, entity).withColumn(
        "gold_rank", catalog.gold_rank(entity.source)
    )
