"""SparkSession builders and helpers for running named steps and concurrent actions."""

import logging
import sys
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Tuning only: every job returns the same rows on a session with Spark's defaults.
_SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Favour GC throughput over pause times, and use vfork to cheaply spawn the `chmod` that Hadoop
# runs per local file.
_LINUX_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork "
    "-Xlog:disable -Xlog:all=warning:stderr"
)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Reference count of active `small_tasks` contexts per session.
_small_task_blocks: Counter[SparkSession] = Counter()
_small_task_lock = Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session for the master set by `spark-submit`, with config `overrides` applied."""
    options = {**_SPARK_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("feedlake").config(map=options).getOrCreate()


def local_session(
    cores: int = 8, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session for development and tests."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.ui.explainMode": "simple",
    }
    if sys.platform == "linux":
        local_config["spark.driver.extraJavaOptions"] = _LINUX_JVM_OPTIONS
    return build_session({**local_config, **(overrides or {})})


@contextmanager
def step(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the block's Spark job description, log its duration, and add `name` to any exception."""
    sc = spark.sparkContext
    start_time = time.monotonic()
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(name)
    try:
        yield
    except Exception as error:
        error.add_note(f"in step {name!r}")
        raise
    finally:
        sc.setJobDescription(previous_description)
    log.info("%s took %.1f s", name, time.monotonic() - start_time)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower AQE's minimum partition size so that small datasets use all cores.

    The cost of writing many partitions depends on file count rather than data size. An existing
    session setting is left unchanged. When contexts overlap across threads, the last one to exit
    restores the config.
    """
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with _small_task_lock:
        owns_override = (
            spark in _small_task_blocks or spark.conf.get(config_key, None) is None
        )
        if owns_override:
            _small_task_blocks[spark] += 1
            spark.conf.set(config_key, "16KB")
    try:
        yield
    finally:
        with _small_task_lock:
            if owns_override:
                _small_task_blocks[spark] -= 1
                if not _small_task_blocks[spark]:
                    del _small_task_blocks[spark]
                    spark.conf.unset(config_key)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for text processing, unless already configured.

    With Spark's default, every task holds a few hundred megabytes of off-heap executor memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4MB")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps the straggler tasks and commit of one write with the work of the others. All
    actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
