"""Schema evolution for stored community snapshots: write a version, read all as one table.

Adding a column bumps the minor version. Changing or removing one would bump the major version
and require rewriting existing files, so `read_versions` rejects files with an incompatible schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.errors import DataQualityError, MissingInputError
from feedlake.operators.picks import union_all
from feedlake.operators.quality import require_columns
from feedlake.schemas import COMMUNITIES, SNAPSHOT_LINEAGE, Columns
from feedlake.sources.files import Location

# Columns added by each schema version, oldest first.
COLUMNS_ADDED_BY_VERSION = {
    "1.0.0": (),
    "1.1.0": ("users_active_week", "icon", "banner"),
}
LATEST_VERSION = list(COLUMNS_ADDED_BY_VERSION)[-1]


def get_version_columns(version: str) -> Columns:
    """Return the column names and types of a schema version, including `schema_version`."""
    if version not in COLUMNS_ADDED_BY_VERSION:
        raise DataQualityError(f"unknown schema version {version!r}")
    versions = list(COLUMNS_ADDED_BY_VERSION)
    added_later = {
        name
        for v in versions[versions.index(version) + 1 :]
        for name in COLUMNS_ADDED_BY_VERSION[v]
    }
    latest_schema = {**COMMUNITIES.flat, **SNAPSHOT_LINEAGE, "schema_version": "string"}
    return {
        name: dtype for name, dtype in latest_schema.items() if name not in added_later
    }


def write_version(
    snapshots: DataFrame, path: str, version: str = LATEST_VERSION
) -> None:
    """Append snapshots with exactly the columns of `version`, setting `schema_version` on each row."""
    columns = get_version_columns(version)
    versioned = snapshots.withColumn("schema_version", F.lit(version))
    validated = require_columns(versioned, columns, f"version {version}")
    validated.select(*columns).write.mode("append").parquet(f"{path}/v{version}")


def upgrade_schema(df: DataFrame, version: str) -> DataFrame:
    """Upgrade rows from `version` to the latest schema, filling new columns with typed nulls."""
    source_schema = get_version_columns(version)
    latest_schema = get_version_columns(LATEST_VERSION)
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in latest_schema.items()
        if name not in source_schema
    }
    return (
        require_columns(df, source_schema, f"version {version}")
        .withColumns(null_columns)
        .select(*latest_schema)
    )


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read the files of all versions as one table with the latest schema."""
    versions = [
        name[1:] for name in Location(spark, path).names() if name.startswith("v")
    ]
    if not versions:
        raise MissingInputError(f"no versioned snapshots in {path}")
    snapshots = union_all(
        upgrade_schema(spark.read.parquet(f"{path}/v{v}"), v) for v in versions
    )
    return require_columns(
        snapshots, get_version_columns(LATEST_VERSION), f"version {LATEST_VERSION}"
    )
