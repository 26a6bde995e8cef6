"""Partitioned tables that support per-day file compaction without affecting concurrent readers.

Compacted files are written to a separate *generation* and become visible once a manifest maps the
day to it. A later write to a compacted day goes to its regular partition and marks it *reopened*;
readers then load that partition from its regular path and the rest of the day from the compacted
files. Nothing is deleted: superseded files are retained for in-flight readers.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable
from contextlib import suppress
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame

from feedlake.sources.files import Location
from feedlake.sources.partitioned import Partition, PartitionedTable, WriteResult


class CompactableTable(PartitionedTable):
    """A table with a `day` partition column; a *day* is the partition prefix ending at it."""

    def read(
        self, partitions: Iterable[Partition] | None = None, files: bool = False
    ) -> DataFrame:
        generations = self._generations()
        if not generations:
            return super().read(partitions, files)
        reopened = self._reopened(generations)
        uncompacted = set()
        compacted = set()
        for values in self._down_to_days(
            [()] if partitions is None else partitions, generations
        ):
            day = values[: self._depth]
            if day not in generations or values in reopened[day]:
                uncompacted.add(values)
            else:
                compacted.add(values)
                uncompacted.update(reopened[day] if values == day else ())

        days = {values[: self._depth] for values in compacted}
        is_requested = self.is_among(compacted & days) | self.is_among(compacted - days)
        is_superseded = self.is_among(
            {values for day in days for values in reopened[day]}
        )
        compacted_df = self.read_generations(
            {day: generations[day] for day in days}, files
        )
        return (
            super()
            .read(uncompacted, files)
            .union(compacted_df.where(is_requested & ~is_superseded))
        )

    def stored(self, partitions: Iterable[Partition]) -> list[Partition]:
        requested = set(partitions)
        generations = self._generations()
        compacted = {
            values for values in requested if values[: self._depth] in generations
        }
        return [*compacted, *super().stored(requested - compacted)]

    def loose_days(self) -> set[Partition]:
        """Return the days that were never compacted or have had writes since compaction."""
        generations = self._generations()
        return (self.below((), self._depth) - generations.keys()) | set(
            self._reopened(generations)
        )

    def write_generation(self, df: DataFrame) -> str:
        """Write an unpublished generation by day, without repartitioning, and return its name."""
        generation = f"g{uuid4().hex}"
        writer = df.select(*self.columns).write.partitionBy(
            *self.partition_by[: self._depth]
        )
        writer.parquet(f"{self.path}/_compacted/generation={generation}")
        return generation

    def read_generations(
        self, generations: dict[Partition, str], files: bool = False
    ) -> DataFrame:
        """Read each day from the generation it is mapped to."""
        dirs = [
            f"generation={name}/{self._folder(day)}"
            for day, name in generations.items()
        ]
        return self._scan(f"{self.path}/_compacted", dirs, files)

    def switch(self, days: Collection[Partition], generation: str) -> None:
        """Atomically publish a manifest that maps `days` to `generation`."""
        manifest = json.dumps(
            [*(self._generations() | dict.fromkeys(days, generation)).items()]
        )
        manifest_path = f"manifests/{len(self._manifests()):010d}.json"
        self._bookkeeping(manifest_path).create_text(manifest, f".{generation}")

    @property
    def _depth(self) -> int:
        return self.partition_by.index("day") + 1

    def _write(self, df: DataFrame, mode: str) -> WriteResult:
        result = super()._write(df, mode)
        generations = self._generations()
        for values in result.partitions:
            if generation := generations.get(values[: self._depth]):
                marker = quote(json.dumps([generation, *values]), safe="")
                with suppress(FileExistsError):
                    self._bookkeeping(f"reopened/{marker}.json").create_text(
                        "", f".{uuid4().hex}"
                    )
        return result

    def _down_to_days(
        self, partitions: Iterable[Partition], compacted_days: Collection[Partition]
    ) -> set[Partition]:
        expanded = set()
        for values in partitions:
            expanded |= (
                self.below(values, self._depth)
                if len(values) < self._depth
                else {values}
            )
            expanded |= {day for day in compacted_days if day[: len(values)] == values}
        return expanded

    def _generations(self) -> dict[Partition, str]:
        if not (manifests := self._manifests()):
            return {}
        entries = json.loads(
            self._bookkeeping(f"manifests/{manifests[-1]}").read_text()
        )
        return {tuple(day): generation for day, generation in entries}

    def _reopened(
        self, generations: dict[Partition, str]
    ) -> dict[Partition, set[Partition]]:
        reopened = defaultdict(set)
        for marker in self._bookkeeping("reopened").names(".json"):
            generation, *values = json.loads(unquote(marker.removesuffix(".json")))
            if generations.get(day := tuple(values[: self._depth])) == generation:
                reopened[day].add(tuple(values))
        return reopened

    def _manifests(self) -> list[str]:
        return self._bookkeeping("manifests").names(".json")

    def _bookkeeping(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.path}/_compacted/{relative_path}")
