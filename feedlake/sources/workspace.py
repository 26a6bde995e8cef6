"""Utilities for persisting intermediate results so that they survive executor loss.

Results are stored under the shared directory configured in `spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake.sources.files import Location

# Broadcast size threshold, measured on the JSON-serialized rows.
BROADCAST_BYTES = 32 << 20

_staged: ContextVar[list[Location] | None] = ContextVar("staged", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="feedlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/feedlake/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new temporary path."""
    return out_dir.rstrip("/") if out_dir else new_temp_folder(spark, "run")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    return _materialize_with_metric(frame, F.count("*"))


def materialize(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet. Unlike `checkpoint`, this allows column pruning on wide data."""
    folder = new_temp_folder(frame.sparkSession, "stage")
    if (staged_folders := _staged.get()) is not None:
        staged_folders.append(Location(frame.sparkSession, folder))
    return save_table(frame, folder)


@contextmanager
def staging() -> Iterator[None]:
    """Track the directories that `materialize` creates in this context and delete them on exit."""
    staged_folders: list[Location] = []
    token = _staged.set(staged_folders)
    try:
        yield
    finally:
        _staged.reset(token)
        for folder in staged_folders:
            folder.remove()


def save_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists.

    Within a partition, rows with the same `cluster_by` values are stored contiguously in one file.
    """
    output_df = frame
    if cluster_by:
        layout_cols = (*partition_by, *cluster_by)
        output_df = frame.repartition(*layout_cols).sortWithinPartitions(*layout_cols)
    elif partition_by:
        output_df = frame.hint("rebalance", *partition_by)
    output_df.write.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def publish(
    frame: DataFrame, out_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a job's result to the table `name` in its output directory and read it back."""
    return save_table(
        frame,
        f"{resolve_output_folder(frame.sparkSession, out_dir)}/{name}",
        partition_by,
    )


def broadcast_if_small(frame: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint a narrow join input and add a broadcast hint if it fits in `max_bytes`.

    Larger inputs get a sort-merge hint. Adaptive query execution can also switch to a broadcast
    join, but only after it has shuffled the other side.
    """
    checkpointed_df, size_bytes = _materialize_with_metric(
        frame, F.sum(F.octet_length(F.to_json(F.struct(*frame.columns))))
    )
    return (
        F.broadcast(checkpointed_df)
        if size_bytes <= max_bytes
        else checkpointed_df.hint("merge")
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a small scan so costly per-row work uses all cores. Large scans are unchanged."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if scan_df.rdd.getNumPartitions() < parallelism
        else scan_df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame of config rows whose size the optimizer knows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    observation = Observation()
    checkpointed_df = checkpoint(frame.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"] or 0
