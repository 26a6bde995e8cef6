"""Remove boilerplate, defined as lines that appear in many documents.

`LineIndex` stores line hashes and their document counts as sorted runs organised in levels, like an
LSM tree. Each batch of documents is sort-merge anti-joined against the runs to filter out known
boilerplate, and the remaining lines are written as a new run. When a level is full, its runs are
compacted into one run at the next level. All runs use the same bucketing, so the stored side of the
join is never shuffled.

Texts are split on line feeds. Lines are normalised by trimming ASCII whitespace and lowercasing A
to Z, then compared by their SHA-256 hash truncated to 128 bits. Blank lines are never removed.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.expressions import (
    WHITE_SPACE,
    ascii_lower,
    left_join_lookup,
    document_key,
    let,
    text_or_empty,
    with_text,
)
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import union_all
from feedlake.sources.files import Location
from feedlake.sources.workspace import new_temp_folder, create_local_dataframe

MIN_DOCUMENTS = 10

_RUN_SCHEMA = "line_hash binary, documents bigint"


class Run(NamedTuple):
    """A persisted sorted run: its compaction level and its subfolder within the index."""

    level: int
    name: str


class LineIndex:
    """An incremental index of document counts per line, stored in a folder. Single-writer only.

    A batch is committed when its manifest is written, so an interrupted batch leaves the index
    unchanged. Compacted runs are retained on disk for readers that still reference them.

    Args:
        min_documents: Minimum number of documents a line must appear in to count as boilerplate.
        fan_in: Number of runs in a level that triggers compaction.
        buckets: Number of bucket files per run. Defaults to the session's shuffle partitions. An
            existing index keeps its original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1, and fan_in at least 2")
        self.spark = spark
        self.folder = Location(spark, folder).qualified()
        self.min_documents = min_documents
        self.fan_in = fan_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[Run] = []
        file_names = Location(spark, f"{folder}/manifests").names()
        self.batches = sum(name.endswith(".json") for name in file_names)
        if self.batches:
            manifest = json.loads(self._manifest(self.batches - 1).read_text())
            if manifest["min_documents"] != min_documents:
                raise ValueError(
                    f"this index counts up to {manifest['min_documents']} documents"
                )
            self.buckets = manifest["buckets"]
            self.runs = [Run(*run) for run in manifest["runs"]]

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of `explode_line_hashes` output to the index.

        Batch ids must be consecutive from 0. Replaying a committed batch is a no-op.
        """
        if batch_id < self.batches:
            return
        if batch_id > self.batches:
            raise ValueError(f"batch {self.batches} must come before batch {batch_id}")
        counts = lines.groupBy("line_hash").agg(
            F.count_distinct("document").alias("documents")
        )
        new_counts = counts.repartition(self.buckets, "line_hash")
        for run in self.runs:
            known_boilerplate = self._read(run).where(
                F.col("documents") >= self.min_documents
            )
            new_counts = new_counts.join(
                known_boilerplate.hint("merge"), "line_hash", "left_anti"
            )
        runs = self._compacted([*self.runs, self._write(new_counts, level=0)])
        manifest = {
            "min_documents": self.min_documents,
            "buckets": self.buckets,
            "runs": runs,
        }
        self._manifest(batch_id).create_text(json.dumps(manifest), f".{uuid4().hex}")
        self.runs, self.batches = runs, batch_id + 1

    def boilerplate(self) -> DataFrame:
        """Return the `line_hash` of every line found in at least `min_documents` documents."""
        totals = self._merged(self.runs)
        return totals.where(F.col("documents") >= self.min_documents).select(
            "line_hash"
        )

    def locate(self, lines: DataFrame) -> DataFrame:
        """Find the boilerplate lines in the output of `explode_line_hashes`.

        Returns one row per `document` that contains boilerplate, with the matching line `numbers`.
        """
        matched_lines = lookup_join(
            lines, self.boilerplate(), ["line_hash"], "left_semi"
        )
        return matched_lines.groupBy("document").agg(
            F.collect_set("number").alias("numbers")
        )

    def strip(self, documents: DataFrame) -> DataFrame:
        """Remove the currently indexed boilerplate from documents, as `drop_common_lines` does."""
        return _strip_located_lines(
            documents, self.locate(explode_line_hashes(documents))
        )

    def _compacted(self, runs: list[Run]) -> list[Run]:
        while len(runs) >= self.fan_in and runs[-self.fan_in].level == runs[-1].level:
            older_runs = runs[: -self.fan_in]
            runs_to_merge = runs[-self.fan_in :]
            runs = [
                *older_runs,
                self._write(self._merged(runs_to_merge), runs_to_merge[0].level + 1),
            ]
        return runs

    def _merged(self, runs: list[Run]) -> DataFrame:
        run_dfs = [self._read(run) for run in runs] or [
            create_local_dataframe(self.spark, [], _RUN_SCHEMA)
        ]
        # Spark 4.1 treats a union of bucketed scans as bucketed and would aggregate each file
        # separately. Group by a struct to force a shuffle.
        grouped = union_all(run_dfs).groupBy(F.struct("line_hash").alias("key"))
        return grouped.agg(F.sum("documents").alias("documents")).select(
            "key.*", "documents"
        )

    def _write(self, counts: DataFrame, level: int) -> Run:
        run = Run(level, f"level-{level}-{uuid4().hex}")
        writer = counts.repartition(self.buckets, "line_hash").write
        with self._table_name() as table:
            writer.bucketBy(self.buckets, "line_hash").sortBy("line_hash").saveAsTable(
                table, format="parquet", path=f"{self.folder}/{run.name}"
            )
        return run

    def _read(self, run: Run) -> DataFrame:
        path = f"{self.folder}/{run.name}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION '{path}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark keeps bucketing metadata only in the catalog, so a run has to be temporarily
        registered as an external table.
        """
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _manifest(self, batch_id: int) -> Location:
        return Location(self.spark, f"{self.folder}/manifests/{batch_id:010d}.json")


def explode_line_hashes(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with `document`, zero-based `number` and `line_hash`."""
    keyed = documents.select(document_key().alias("document"), "text")
    line_array = F.split(ascii_lower(text_or_empty()), "\n")
    lines = keyed.select("document", F.posexplode(line_array).alias("number", "line"))
    digest = F.unhex(F.sha2(F.btrim("line", F.lit(WHITE_SPACE)), 256))
    return lines.where(F.col("line").rlike(f"[^{WHITE_SPACE}]")).select(
        "document", "number", F.substring(digest, 1, 16).alias("line_hash")
    )


def find_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = 4
) -> DataFrame:
    """Find the boilerplate lines in each document.

    Returns one row per input row with `doc_id`, `n_lines`, `dropped` (sorted boilerplate line
    numbers) and `kept` (the remaining text).

    The whole corpus is added to a new index in `batches` batches before any line is classified, so
    the result does not depend on the batch count. A null or empty text counts as one empty line.
    Rows with the same id and text, including null ids, count as one document and get identical
    results. Extra columns are ignored.
    """
    joined, numbers_col = left_join_lookup(
        documents,
        document_key(),
        _locate_common_lines(documents, min_documents, batches),
    )
    dropped_numbers = F.coalesce(F.sort_array(numbers_col), F.array())
    return joined.select(
        "doc_id",
        F.size(F.split(text_or_empty(), "\n")).cast("long").alias("n_lines"),
        dropped_numbers.alias("dropped"),
        _remove_lines(text_or_empty(), F.col(numbers_col)).alias("kept"),
    )


def drop_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = 4
) -> DataFrame:
    """Remove the boilerplate lines identified by `find_common_lines`.

    All rows and columns are preserved. A null text stays null, and a text with all of its lines
    removed becomes an empty string.
    """
    return _strip_located_lines(
        documents, _locate_common_lines(documents, min_documents, batches)
    )


def _locate_common_lines(
    documents: DataFrame, min_documents: int, batches: int
) -> DataFrame:
    spark = documents.sparkSession
    folder = new_temp_folder(spark, "lines")
    batched_lines = explode_line_hashes(documents).withColumn(
        "batch", F.pmod(F.hash("document"), batches)
    )
    batched_lines.write.partitionBy("batch").parquet(f"{folder}/hashed")
    lines = spark.read.schema(batched_lines.schema).parquet(f"{folder}/hashed")
    index = LineIndex(spark, f"{folder}/index", min_documents)
    for batch_id in range(batches):
        index.add(lines.where(F.col("batch") == batch_id), batch_id)
    return index.locate(lines)


def _strip_located_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    joined, numbers_col = left_join_lookup(documents, document_key(), lines_to_drop)
    return with_text(joined, _remove_lines(F.col("text"), F.col(numbers_col))).drop(
        numbers_col
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )
