"""Data lake configuration and table definitions."""

import tomllib
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import __version__
from feedlake.catalog import DEFAULT_CATALOG, Stream, StreamCatalog
from feedlake.config import DEFAULT_SETTINGS, Settings
from feedlake.functions.times import (
    DAY_PARTS,
    HOUR_PARTS,
    truncate_to_date,
    partition_columns,
)
from feedlake.schemas import Entity
from feedlake.sources.bronze import BronzeStore
from feedlake.sources.compacted import CompactableTable
from feedlake.sources.partitioned import PartitionedTable, WriteResult

_FILE_LINEAGE_COLUMNS = {
    "source": "string",
    "tag": "string",
    "fetch_date": "date",
    "run_id": "string",
}

# Audit table schemas: request outcomes, quarantined files and data quality metrics.
AUDIT_COLUMNS = {
    "responses": {
        "response_id": "bigint",
        "object_key": "string",
        **_FILE_LINEAGE_COLUMNS,
        "page": "int",
        "fetched_at": "timestamp_ntz",
        "content_sha256": "string",
        "outcome": "string",
    },
    "quarantine": {
        "object_key": "string",
        **_FILE_LINEAGE_COLUMNS,
        "reason": "string",
        "content": "string",
    },
    "quality_metrics": {
        "source_file": "string",
        **_FILE_LINEAGE_COLUMNS,
        "input_views": "bigint",
        "extracted": "bigint",
        "null_values": "bigint",
        "null_counts": "map<string,int>",
        "dropped_name": "bigint",
        "dropped_subscribers": "bigint",
        "dropped_url": "bigint",
        "output_rows": "bigint",
        "pass_rate": "double",
    },
}

# Audit tables that hold the latest record per bronze file, mapped to their file key column.
FILE_COLUMNS = {"quarantine": "object_key", "quality_metrics": "source_file"}


@dataclass(frozen=True)
class Layers:
    """The root path of each layer. Layers may be in different buckets."""

    bronze: str
    silver: str
    gold: str
    audit: str

    @classmethod
    def under(cls, root: str) -> "Layers":
        """Build layer paths as subdirectories of `root`."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/audit")


@dataclass(frozen=True)
class Lake:
    """The context for a pipeline step: layer paths, stream catalog and settings.

    Attributes:
        hourly: Partition silver and its audit tables by hour, which suits scheduled fetches.
            For bulk loads, one partition per tag and day performs better.
    """

    spark: SparkSession
    layers: Layers
    catalog: StreamCatalog = DEFAULT_CATALOG
    settings: Settings = DEFAULT_SETTINGS
    hourly: bool = True

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Lake":
        """Load a TOML file with `[layers]` and optional `[settings]`, `[[streams]]`, `[gold_tags]`.

        See `config/lake.example.toml` for an example of each section.
        """
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        streams = [Stream(**stream) for stream in config.pop("streams", [])]
        layers = Layers(**config.pop("layers"))
        settings = Settings(**config.pop("settings", {}))
        catalog = StreamCatalog(
            streams or DEFAULT_CATALOG.streams, config.pop("gold_tags", None)
        )
        return cls(spark, layers, catalog, settings, **config)

    @property
    def bronze(self) -> BronzeStore:
        """The raw document store."""
        return BronzeStore(self.spark, self.layers.bronze)

    def silver(self, entity: Entity) -> CompactableTable:
        """Return the entity's silver table, with one cleaned row per listed view."""
        columns = {
            **entity.silver,
            "fetched_at": "timestamp_ntz",
            "pipeline_version": "string",
        }
        partition_by = ("tag", *self._time_parts)
        return CompactableTable(
            self.spark, f"{self.layers.silver}/{entity.source}", columns, partition_by
        )

    def gold(self, entity: Entity) -> PartitionedTable:
        """Return the entity's gold table, with one merged row per item and day."""
        columns = {**entity.gold, "pipeline_version": "string"}
        path = f"{self.layers.gold}/{entity.source}"
        return PartitionedTable(self.spark, path, columns, DAY_PARTS)

    def audit(self, name: str) -> CompactableTable:
        """Return an audit table by name.

        File-level tables are partitioned like silver. 'responses' is partitioned by day and then
        by batch to preserve history.
        """
        columns = {
            **AUDIT_COLUMNS[name],
            "pipeline_version": "string",
            "batch": "string",
        }
        partition_by = (*DAY_PARTS, "batch")
        if name in FILE_COLUMNS:
            columns = {**columns, "kind": "string"}
            partition_by = ("source", "tag", *self._time_parts)
        return CompactableTable(
            self.spark, f"{self.layers.audit}/{name}", columns, partition_by
        )

    def record(self, name: str, rows: DataFrame, time: str, batch: str) -> WriteResult:
        """Add audit columns to `rows` and overwrite the matching partitions of an audit table."""
        return self.audit(name).replace(with_audit_columns(rows, time, batch))

    @property
    def _time_parts(self) -> tuple[str, ...]:
        return HOUR_PARTS if self.hourly else DAY_PARTS


def with_audit_columns(rows: DataFrame, time: str, batch: str) -> DataFrame:
    """Add the batch and pipeline version, plus date and partition columns derived from `time`."""
    audit_cols = {"batch": F.lit(batch), "pipeline_version": F.lit(__version__)}
    return rows.withColumns(
        {**audit_cols, "fetch_date": truncate_to_date(time), **partition_columns(time)}
    )
