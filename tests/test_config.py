"""Tests for the stream catalog, settings, paths and Spark session helpers."""

from datetime import date, datetime
from pathlib import Path

import pytest

from feedlake.catalog import DEFAULT_CATALOG, StreamCatalog
from feedlake.config import DEFAULT_SETTINGS, Run, Settings
from feedlake.errors import UnknownStreamError
from feedlake.functions.keys import key_prefix
from feedlake.session import run_concurrently, small_tasks, step
from feedlake.sources.lake import Lake
from feedlake.sources.tables import read_catalog
from feedlake.sources.workspace import broadcast_if_small, new_temp_folder

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "config" / "lake.example.toml"


def test_default_streams_match_sample_tables(spark, tiny_tables):
    assert read_catalog(spark, tiny_tables).streams == DEFAULT_CATALOG.streams
    assert DEFAULT_CATALOG.tags("posts")[:3] == ["hot", "new", "scaled"]


def test_rejects_invalid_configuration():
    with pytest.raises(UnknownStreamError):
        DEFAULT_CATALOG.stream("communities", "scaled")
    with pytest.raises(ValueError, match="twice"):
        StreamCatalog(2 * DEFAULT_CATALOG.streams)
    with pytest.raises(ValueError, match="bad_files"):
        Settings(bad_files="ignore")
    with pytest.raises(ValueError, match="time zone"):
        Run(as_of=datetime(2026, 1, 1))


def test_example_config_loads(spark):
    lake = Lake.from_file(spark, str(EXAMPLE_CONFIG_PATH))
    assert lake.settings == DEFAULT_SETTINGS
    assert lake.catalog.tags("communities") == ["new"]
    assert lake.layers.silver == "s3a://example-silver/feeds"


def test_partition_paths_are_zero_padded():
    assert (
        key_prefix("posts", "hot", date(2026, 1, 5))
        == "posts/hot/year=2026/month=01/day=05"
    )
    assert key_prefix("posts", "hot", date(2026, 1, 5), 0).endswith("day=05/hour=00")


def test_temp_folders_are_under_checkpoint_dir(spark):
    assert new_temp_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_limit(spark, capsys, limit, join):
    spark.range(5).join(broadcast_if_small(spark.range(100), limit), "id").explain()
    assert join in capsys.readouterr().out


def test_concurrent_failure_reports_step_and_waits_for_other_actions(spark):
    completed = []
    with pytest.raises(ZeroDivisionError) as exc_info, step(spark, "gold"):
        run_concurrently(spark, lambda: 1 / 0, lambda: completed.append(True))
    assert exc_info.value.__notes__ == ["in step 'gold'"] and completed


def test_small_tasks_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with small_tasks(spark), small_tasks(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf
