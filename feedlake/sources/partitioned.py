"""Hive-partitioned Parquet tables with dynamic partition overwrite."""

from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlake.schemas import Columns, to_ddl
from feedlake.session import small_tasks
from feedlake.sources.files import Location
from feedlake.sources.workspace import create_local_dataframe

Partition = tuple[str, ...]

# Characters that Spark percent-encodes in partition paths, in addition to control characters.
_CHARS_TO_ESCAPE = "\"#%'*/:=?[\\]^{\x7f"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteResult(NamedTuple):
    """The row count and affected partitions of a write."""

    rows: int
    partitions: set[Partition]


class PartitionedTable:
    """A table with a fixed schema and string partition values.

    Tables are partitioned by stream and time, so partition lists stay small regardless of data
    volume. Each partition supports only one writer at a time.

    Every row has a `run_id`. Spark overwrites only partitions that receive rows, so a partition
    is truncated by writing a single all-null placeholder row, which `read` filters out.

    Writes rebalance their input, producing one file for a small partition and splitting a large one
    across tasks. Set `laid_out` to skip the rebalance and keep the caller's partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.columns = {**columns, **dict.fromkeys(partition_by, "string")}

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return Location(self.spark, self.path).exists()

    def read(
        self, partitions: Iterable[Partition] | None = None, files: bool = False
    ) -> DataFrame:
        """Read the whole table, or list and read only the given partition prefixes.

        Missing paths read as empty. Corrupt files raise an error. Set `files` to include the
        `file_path` and `file_size` metadata columns.
        """
        prefixes = [()] if partitions is None else set(partitions)
        return self._scan(
            self.path, [self._folder(prefix) for prefix in prefixes], files
        )

    def stored(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Return the subset of `partitions` that exist and may contain rows."""
        root = Location(self.spark, self.path)
        return [values for values in set(partitions) if root.has(self._folder(values))]

    def below(self, prefix: Partition, depth: int) -> set[Partition]:
        """List the partitions under `prefix`, truncated to their first `depth` values."""
        if len(prefix) == depth:
            return {prefix}
        names = Location(self.spark, f"{self.path}/{self._folder(prefix)}").names()
        dir_prefix = f"{self.partition_by[len(prefix)]}="
        values = [
            _unescape(n.removeprefix(dir_prefix))
            for n in names
            if n.startswith(dir_prefix)
        ]
        return {
            partition
            for value in values
            for partition in self.below((*prefix, value), depth)
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in `df`."""
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def is_among(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching the given partition prefixes, which must have equal length."""
        prefix_cols = self.partition_by[: max(map(len, partitions), default=0)]
        key = F.concat_ws("\0", *[F.coalesce(name, F.lit("")) for name in prefix_cols])
        return key.isin(
            ["\0".join(value or "" for value in values) for values in partitions]
        )

    def append(self, df: DataFrame, laid_out: bool = False) -> WriteResult:
        """Append rows to their partitions. Unlike `replace`, this needs exclusive table access."""
        return self._write(df if laid_out else self._rebalanced(df), "append")

    def replace(
        self,
        df: DataFrame,
        covering: Collection[Partition] = (),
        laid_out: bool = False,
    ) -> WriteResult:
        """Overwrite the partitions present in `df`, and truncate any others in `covering`."""
        result = self._write(df if laid_out else self._rebalanced(df), "overwrite")
        if to_truncate := self.stored(set(covering) - result.partitions):
            nulls_df = create_local_dataframe(
                self.spark,
                to_truncate,
                to_ddl(dict.fromkeys(self.partition_by, "string")),
            )
            self._write(
                self.read([]).unionByName(nulls_df, allowMissingColumns=True),
                "overwrite",
            )
        return WriteResult(result.rows, result.partitions.union(to_truncate))

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, mode: str) -> WriteResult:
        observation = Observation()
        partitions = F.collect_set(F.struct(*self.partition_by))
        writer = (
            df.select(*self.columns)
            .observe(
                observation, F.count("*").alias("rows"), partitions.alias("partitions")
            )
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by)
        )
        with small_tasks(df.sparkSession):
            writer.parquet(self.path)
        metrics = observation.get
        return WriteResult(
            metrics["rows"], {tuple(values) for values in metrics["partitions"]}
        )

    def _scan(self, base_path: str, dirs: Iterable[str], files: bool) -> DataFrame:
        metadata_schema = (
            {"file_path": "string", "file_size": "bigint"} if files else {}
        )
        root = Location(self.spark, base_path)
        paths = [f"{base_path}/{subdir}" for subdir in dirs if root.has(subdir)]
        if not paths:
            return create_local_dataframe(
                self.spark, [], to_ddl(self.columns | metadata_schema)
            )
        df = (
            self.spark.read.schema(to_ddl(self.columns))
            .option("basePath", base_path)
            .parquet(*paths)
        )
        metadata_cols = [f"_metadata.{name}" for name in metadata_schema]
        return df.where("run_id IS NOT NULL").select(*self.columns, *metadata_cols)

    def _folder(self, values: Partition) -> str:
        partition_spec = zip(self.partition_by, values, strict=False)
        return "/".join(f"{name}={_escape(value)}" for name, value in partition_spec)


def _escape(value: str | None) -> str:
    if not value:
        return _HIVE_DEFAULT_PARTITION
    return "".join(
        f"%{ord(c):02X}" if c < " " or c in _CHARS_TO_ESCAPE else c for c in value
    )


def _unescape(value: str) -> str | None:
    return None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
