"""Base class for streaming jobs, providing file sources, checkpointing and table replay."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.periods import split_into_periods
from feedlake.operators.picks import union_all
from feedlake.session import run_concurrently
from feedlake.sources.files import Location
from feedlake.sources.tables import SCHEMAS, read_table


class StreamJob(ABC):
    """A streaming job that reads one inbox directory per input and stores its tables under `root`.

    Spark logs each micro-batch's files before processing them, so a restart replays the same files
    with the same batch ID. As long as `apply` is idempotent, no rows are lost or duplicated.

    Attributes:
        inputs: Maps each input table name to its arrival timestamp column.
        max_batch_bytes: Maximum bytes read per input in each micro-batch when processing a backlog.
    """

    inputs: Mapping[str, str]
    max_batch_bytes = 64 << 30

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the job's tables with one micro-batch from `arrivals`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def arrivals(self) -> DataFrame:
        """Return the input stream. Multiple inputs are unioned and tagged with an `input` column."""
        if len(self.inputs) == 1:
            return self.watch(*self.inputs)
        streams = [
            self.watch(name).withColumn("input", F.lit(name)) for name in self.inputs
        ]
        return reduce(lambda left, right: left.unionByName(right, True), streams)

    def watch(self, table: str) -> DataFrame:
        """Read a table's inbox directory as a stream, using its declared schema."""
        Location(self.spark, self._inbox(table)).make_folder()
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self.max_batch_bytes
        )
        return reader.schema(SCHEMAS[table]).parquet(self._inbox(table))

    def deliver(self, table: str, df: DataFrame) -> None:
        """Append rows to a table's inbox directory."""
        df.write.mode("append").parquet(self._inbox(table))

    def start(self, **trigger_options: Any) -> StreamingQuery:
        """Start or resume the job with a Spark trigger, such as `processingTime="5 minutes"`."""
        return (
            self.arrivals()
            .writeStream.foreachBatch(self._apply_numbered)
            .outputMode("update")
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def replay(self, data_dir: str, deliveries: int = 3) -> DataFrame:
        """Replay exported tables through the job in arrival order and return the result.

        The query stops after each delivery and restarts from its checkpoint for the next one.
        """
        tables = {name: read_table(self.spark, data_dir, name) for name in self.inputs}
        timestamps_df = union_all(
            tables[name].select(time_col).toDF("at")
            for name, time_col in self.inputs.items()
        )
        for period in split_into_periods(timestamps_df, "at", deliveries):
            write_tasks = [
                partial(self.deliver, name, tables[name].where(period.holds(time_col)))
                for name, time_col in self.inputs.items()
            ]
            run_concurrently(self.spark, *write_tasks)
            self.catch_up()
        return self.result()

    def _apply_numbered(self, batch_df: DataFrame, epoch_id: int) -> None:
        # Epoch IDs restart from zero if the checkpoint is lost. The query ID changes too, so using
        # it as a prefix keeps new batches from being mistaken for ones already applied.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.apply(batch_df, f"{query_id}_{epoch_id}")

    def _inbox(self, table: str) -> str:
        return f"{self.root}/inbox/{table}"
