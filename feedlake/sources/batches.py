"""Parquet tables that apply changes in named batches with exactly-once semantics.

Each batch is written to its own directory and becomes visible once a commit file references it.
Nothing is overwritten or deleted, so a job that fails midway leaves the table unchanged, and
replaying a committed batch is a no-op. A table supports only one writer at a time.

Rows are grouped into *cells* by day and by the hash bucket of their key. A commit lists the cells
it wrote and has one directory per bucket, sorted by day and key. Reads filtered by key or day open
only the relevant files, and a cell fragmented across many commits is compacted independently.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions.times import truncate_to_date
from feedlake.operators.joins import bloom_semi_join, lookup_join
from feedlake.operators.picks import get_last_rows
from feedlake.sources.files import Location
from feedlake.sources.workspace import create_local_dataframe

# Session config key for the bucket count of new tables. Existing tables keep their bucket count.
BUCKETS_SETTING = "spark.feedlake.buckets"
DEFAULT_BUCKETS = 8

_UNDATED = "all"
_SUMMARY_INTERVAL = 16

Cell = tuple[str, int]


class Segment(NamedTuple):
    """The rows written by one commit to one (day, bucket) cell."""

    folder: str
    day: str
    bucket: int


class BatchLog:
    """An append-only table.

    Args:
        dated_by: Column whose date is used to prune reads by day.
        bucket_by: Columns hashed into buckets, used to prune reads by key.
        max_layers: Maximum number of segments a cell can have before it is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str | None = None,
        bucket_by: Sequence[str] = (),
        max_layers: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        self.columns = list(self.types)
        self.dated_by = dated_by
        self.bucket_by = list(bucket_by)
        self.max_layers = max_layers
        self._commits = _Commits(spark, path)

    def applied(self) -> set[str]:
        """Return the IDs of all committed batches."""
        return set(self._commits.refreshed().batches)

    def days(self, batch_id: str | None = None) -> set[date]:
        """Return the dates with rows in one batch or in the whole table. Requires `dated_by`."""
        commits = self._commits.refreshed()
        segments = commits.live if batch_id is None else commits.layers_of([batch_id])
        return {date.fromisoformat(seg.day) for seg in segments}

    def read(
        self, days: Collection[date] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `days` and semi-joined with `matching`."""
        segments = self._layers(days, matching)
        df = self._scan(segments)
        if matching is not None:
            df = bloom_semi_join(df, matching)
        return self._current(df, segments)

    def read_since(
        self, start_date: date, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read rows dated on or after `start_date`."""
        return self.read([day for day in self.days() if day >= start_date], matching)

    def append(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        return self._apply(df.select(*self.columns), [batch_id])

    def append_new(
        self, df: DataFrame, batch_id: str, identity: Sequence[str] = ()
    ) -> DataFrame:
        """Like `append`, but deduplicate within the batch and against existing rows.

        If `identity` columns are given, only those are read from the table to detect duplicates.
        """
        new_df = df.select(*self.columns).distinct()
        if self._commits.refreshed().live and batch_id not in self.applied():
            cells = df.agg(
                F.collect_set(F.struct(self._day(), self._bucket()))
            ).first()[0]
            existing_df = self._read_cells({tuple(cell) for cell in cells})
            new_df = lookup_join(
                new_df, existing_df, identity or self.columns, "left_anti"
            )
        return self.append(new_df, batch_id)

    def _apply(self, changes_df: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
        applied = self.applied().intersection(batch_ids)
        if applied and applied != set(batch_ids):
            raise ValueError(
                f"some of the batches are applied already: {sorted(applied)}"
            )
        if not applied:
            self._write(changes_df, batch_ids)
            seg_counts = Counter(seg[1:] for seg in self._commits.live)
            if to_compact := {
                cell for cell in seg_counts if seg_counts[cell] > self.max_layers
            }:
                self._write(self._read_cells(to_compact), [], replacing=to_compact)
        stored_df = self._scan(self._commits.layers_of(batch_ids))
        return stored_df.where("_removed IS NOT TRUE").select(*self.columns)

    def _current(self, df: DataFrame, segments: Collection[Segment]) -> DataFrame:
        return df.select(*self.columns)

    def _day(self) -> Column:
        return (
            truncate_to_date(self.dated_by).cast("string")
            if self.dated_by
            else F.lit(_UNDATED)
        )

    def _bucket(self) -> Column:
        bucket_cols = [F.col(name).cast(self.types[name]) for name in self.bucket_by]
        return F.pmod(F.xxhash64(F.lit(0), *bucket_cols), self._commits.buckets).cast(
            "int"
        )

    def _layers(
        self, days: Collection[date] | None, matching: DataFrame | None
    ) -> list[Segment]:
        dates = None if days is None else {str(day) for day in days}
        segments = [
            s for s in self._commits.refreshed().live if dates is None or s.day in dates
        ]
        has_bucket_cols = matching is not None and set(self.bucket_by) <= set(
            matching.columns
        )
        if segments and self.bucket_by and has_bucket_cols:
            buckets = set(matching.agg(F.collect_set(self._bucket())).first()[0])
            return [seg for seg in segments if seg.bucket in buckets]
        return segments

    def _read_cells(self, cells: Collection[Cell]) -> DataFrame:
        segments = [seg for seg in self._commits.live if seg[1:] in cells]
        return self._current(self._scan(segments), segments)

    def _scan(self, segments: Collection[Segment]) -> DataFrame:
        schema = (
            f"{self.schema}, _removed boolean, day string, commit string, bucket int"
        )
        if not segments:
            return create_local_dataframe(self.spark, [], schema)
        paths = {
            f"{self.path}/commit={seg.folder}/bucket={seg.bucket}" for seg in segments
        }
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        # The first predicate is pushed down to Parquet; the second excludes superseded segments.
        days = _sql_list(seg.day for seg in segments)
        segment_ids = _sql_list(" ".join(map(str, seg)) for seg in segments)
        return df.where(
            f"day IN {days} AND concat_ws(' ', commit, day, bucket) IN {segment_ids}"
        )

    def _write(
        self, df: DataFrame, batch_ids: Sequence[str], replacing: Collection[Cell] = ()
    ) -> None:
        commit_dir = f"{self._commits.count:010d}-{uuid4().hex}"
        observation = Observation()
        (
            df.withColumns({"day": self._day(), "bucket": self._bucket()})
            .hint("rebalance", "bucket")
            .observe(
                observation, F.collect_set(F.struct("day", "bucket")).alias("cells")
            )
            .sortWithinPartitions("bucket", "day", *self.bucket_by)
            .write.partitionBy("bucket")
            .parquet(f"{self.path}/commit={commit_dir}")
        )
        self._commits.add(commit_dir, batch_ids, observation.get["cells"], replacing)


class KeyedTable(BatchLog):
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Reads return the latest row for each key. Compacting a cell drops older row versions and
    tombstones. `dated_by` and `bucket_by` (which defaults to all keys) must be key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        dated_by: str | None = None,
        bucket_by: Sequence[str] = (),
        max_layers: int = 16,
    ):
        super().__init__(spark, path, schema, dated_by, bucket_by or keys, max_layers)
        self.keys = list(keys)

    def upsert(
        self, df: DataFrame, *batch_ids: str, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Idempotently upsert rows with unique keys, and return them as stored.

        Existing rows passed as `replacing` are deleted unless their key also appears in `df`.
        """
        changes_df = df.select(*self.columns, F.lit(False).alias("_removed"))
        if replacing is not None:
            tombstones_df = replacing.select(*self.keys, F.lit(True).alias("_removed"))
            combined_df = changes_df.unionByName(
                tombstones_df, allowMissingColumns=True
            )
            changes_df = self._last_by(combined_df, ~F.col("_removed"))
        return self._apply(changes_df, batch_ids)

    def _current(self, df: DataFrame, segments: Collection[Segment]) -> DataFrame:
        has_overlap = len({seg[1:] for seg in segments}) < len(segments)
        latest_df = self._last_by(df, F.col("commit")) if has_overlap else df
        return latest_df.where("_removed IS NOT TRUE").select(*self.columns)

    def _last_by(self, df: DataFrame, order_col: Column) -> DataFrame:
        value_cols = [name for name in self.columns if name not in self.keys]
        return get_last_rows(
            df, self.keys, [*value_cols, "_removed"], order=[order_col]
        )


class _Commits:
    """A table's commit log. Periodic summaries avoid replaying the full log on restart."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.count = 0
        self.buckets = int(spark.conf.get(BUCKETS_SETTING, None) or DEFAULT_BUCKETS)
        self.batches: dict[str, int] = {}
        self.live: list[Segment] = []

    def refreshed(self) -> "_Commits":
        if not self.count:
            if names := Location(self.spark, f"{self.path}/_summaries").names(".json"):
                self.count = int(names[-1].removesuffix(".json"))
                summary = json.loads(self._file("_summaries", self.count).read_text())
                self.buckets, self.batches = summary["buckets"], summary["batches"]
                self.live = [Segment(*seg) for seg in summary["live"]]
        while (commit_file := self._file("_commits", self.count)).exists():
            commit = json.loads(commit_file.read_text())
            replaced_cells = {tuple(cell) for cell in commit["replacing"]}
            self.live = [seg for seg in self.live if seg[1:] not in replaced_cells]
            self.live += [Segment(commit["folder"], *cell) for cell in commit["cells"]]
            self.batches |= dict.fromkeys(commit["batches"], self.count)
            self.count, self.buckets = self.count + 1, commit["buckets"]
        return self

    def layers_of(self, batch_ids: Iterable[str]) -> list[Segment]:
        committed = self.refreshed().batches
        versions = {
            committed[batch_id] for batch_id in batch_ids if batch_id in committed
        }
        commits = [
            json.loads(self._file("_commits", version).read_text())
            for version in versions
        ]
        return [
            Segment(commit["folder"], *cell)
            for commit in commits
            for cell in commit["cells"]
        ]

    def add(
        self,
        commit_dir: str,
        batch_ids: Sequence[str],
        cells: Iterable[Cell],
        replacing: Iterable[Cell],
    ) -> None:
        commit = {
            "folder": commit_dir,
            "batches": list(batch_ids),
            "buckets": self.buckets,
        }
        commit |= {"cells": sorted(cells), "replacing": sorted(replacing)}
        self._file("_commits", self.count).create_text(
            json.dumps(commit), f".{commit_dir}"
        )
        if self.refreshed().count % _SUMMARY_INTERVAL == 0:
            summary = {
                "buckets": self.buckets,
                "batches": self.batches,
                "live": self.live,
            }
            self._file("_summaries", self.count).create_text(
                json.dumps(summary), f".{commit_dir}"
            )

    def _file(self, subdir: str, version: int) -> Location:
        return Location(self.spark, f"{self.path}/{subdir}/{version:010d}.json")


def _sql_list(values: Iterable[str]) -> str:
    return "('" + "', '".join(sorted(set(values))) + "')"
