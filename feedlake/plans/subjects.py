"""Gold tables partitioned by community category and day, so a category read scans only its files."""

import hashlib
import re
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import EXPORTED_AT, Run
from feedlake.functions.text import has_text
from feedlake.functions.times import DAY_PARTS, day_partition
from feedlake.operators.joins import lookup_join
from feedlake.operators.layout import into_files
from feedlake.operators.picks import union_all
from feedlake.plans.gold import POPULARITY, create_bulk_load_lake, merge_snapshots
from feedlake.schemas import ENTITIES, Entity
from feedlake.session import run_concurrently
from feedlake.sources.lake import Lake
from feedlake.sources.partitioned import PartitionedTable, WriteResult
from feedlake.sources.tables import read_snapshots, read_table
from feedlake.sources.workspace import broadcast_if_small

UNKNOWN = "unknown"

# Target uncompressed file size. Row size is estimated as its string bytes plus a fixed overhead.
FILE_BYTES = 1 << 30
_ROW_BYTES = 200

_PARTITION_COLUMNS = ("category_key", *DAY_PARTS)
_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9]"


class CategoryLayout:
    """A copy of a gold table, partitioned by category and day.

    The partition key is the category's alphanumeric characters plus a hash. Each category thus gets
    its own directory, regardless of name length, special characters or file system case sensitivity.
    """

    def __init__(self, lake: Lake, entity: Entity):
        self.gold, self.entity = lake.gold(entity), entity
        path = f"{lake.layers.gold}/by_category/{entity.source}"
        columns = {**self.gold.columns, "category": "string"}
        self.table = PartitionedTable(lake.spark, path, columns, _PARTITION_COLUMNS)

    def publish(
        self, categories: DataFrame, days: Collection[date] | None = None
    ) -> WriteResult:
        """Rewrite the given days (default: all) from gold, removing rows from outdated categories.

        `categories` has one row per `community_name`. Communities that are missing from it, or have
        a null or blank `category`, default to 'unknown'.
        """
        day_partitions = None if days is None else {day_partition(day) for day in days}
        category_lookup = categories.where(has_text("category")).select(
            "community_name", "category"
        )
        categorized = (
            lookup_join(
                self.gold.read(day_partitions),
                broadcast_if_small(category_lookup),
                ["community_name"],
                "left",
            )
            .fillna({"category": UNKNOWN})
            .withColumn("category_key", _key_column("category"))
        )
        string_columns = [
            name for name, dtype in categorized.dtypes if dtype == "string"
        ]
        estimated_bytes = F.sum(
            F.octet_length(F.concat_ws("", *string_columns)) + _ROW_BYTES
        )
        file_counts = categorized.groupBy(*_PARTITION_COLUMNS).agg(
            F.ceil(estimated_bytes / FILE_BYTES).alias("files")
        )
        existing = self.table.below((), len(_PARTITION_COLUMNS))
        return self.table.replace(
            into_files(categorized, file_counts, _PARTITION_COLUMNS, [self.entity.key]),
            covering=[
                values
                for values in existing
                if day_partitions is None or values[1:] in day_partitions
            ],
            laid_out=True,
        )

    def read(self, category: str, days: Collection[date] | None = None) -> DataFrame:
        """Read one category for the given days (default: all) without listing other partitions."""
        day_partitions = [()] if days is None else [day_partition(day) for day in days]
        return self.table.read(
            (_key(category), *values) for values in day_partitions
        ).drop(*_PARTITION_COLUMNS)

    def describe(self) -> DataFrame:
        """Return summary statistics for each stored category and day."""
        return (
            self.table.read(files=True)
            .groupBy(
                F.lit(self.entity.source).alias("source"), "category", "fetch_date"
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("community_name").alias("communities"),
                F.sum(F.size("sources")).alias("sightings"),
                F.sum(POPULARITY[self.entity]).alias("popularity_sum"),
                F.count_distinct("file_path").alias("data_files"),
            )
        )


def category_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both gold tables by community category and day, and summarize each partition."""
    lake = create_bulk_load_lake(spark, data_dir, out_dir)
    run = Run(as_of=EXPORTED_AT)

    def publish_entity(entity: Entity) -> DataFrame:
        merge_snapshots(lake, entity, read_snapshots(spark, data_dir, entity), run)
        layout = CategoryLayout(lake, entity)
        layout.publish(read_table(spark, data_dir, "community_categories"))
        return layout.describe()

    return union_all(
        run_concurrently(
            spark, *[partial(publish_entity, entity) for entity in ENTITIES]
        )
    )


def _key(category: str) -> str:
    digest = hashlib.sha256(category.encode()).hexdigest()
    return f"{re.sub(_UNSAFE_CHARS_PATTERN, '', category)[:32]}-{digest[:16]}"


def _key_column(column: str) -> Column:
    prefix_sql = f"left(regexp_replace({column}, '{_UNSAFE_CHARS_PATTERN}', ''), 32)"
    return F.expr(f"concat({prefix_sql}, '-', left(sha2({column}, 256), 16))")
