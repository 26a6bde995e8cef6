"""Test post state, community history, compaction and schema versioning."""

import pytest
from pyspark.sql import functions as F

from feedlake.definitions import load_definition
from feedlake.errors import DataQualityError
from feedlake.functions.times import partition_columns
from feedlake.plans import compaction
from feedlake.plans.compaction import compact_table, silver_compaction, snapshot_archive
from feedlake.plans.gold import gold_overview
from feedlake.plans.maintenance import compact_lake, lake_maintenance
from feedlake.plans.state import CommunityHistory, PostState, post_state_upsert
from feedlake.plans.versions import (
    LATEST_VERSION,
    get_version_columns,
    read_versions,
    write_version,
)
from feedlake.schemas import ENTITIES
from feedlake.sources.batches import KeyedTable
from feedlake.sources.lake import Lake, Layers
from tests.compare import assert_matches_sql
from tests.costs import count_shuffled_rows
from tests.rows import at, data_files, day, make_snapshot, table, values, write_tables


def test_merge_days_is_order_independent_and_idempotent(spark, tmp_path):
    latest_row = make_snapshot(30, title=None, score=2)
    late_arriving_row = make_snapshot(5, title="old", score=9, loaded_at=at(days=2))
    snapshots_df = table(
        spark,
        "post_snapshots",
        [make_snapshot(1), latest_row, latest_row, late_arriving_row],
    )
    load_dates = [day(offset) for offset in (1, 2, 1, 0)]
    for load_date in load_dates:
        PostState(spark, str(tmp_path)).merge_days(snapshots_df, [load_date])

    state = PostState(spark, str(tmp_path))
    assert state.applied_days().keys() == set(load_dates)
    columns = ("title", "score", "first_seen", "last_seen", "sightings", "peak_score")
    assert values(state.read(), *columns) == [
        (None, 2, at(hours=1), at(hours=30), 3, 9)
    ]


def test_upsert_picks_up_rows_added_after_partial_day_run(spark, tmp_path):
    rows = [
        make_snapshot(1, score=1),
        make_snapshot(30, score=2),
        make_snapshot(40, score=3),
    ]
    for run_name, available_rows in (
        ("noon", rows[:2]),
        ("night", rows),
        ("again", rows),
    ):
        input_tables = write_tables(
            tmp_path / run_name, post_snapshots=2 * available_rows
        )
        state_df = post_state_upsert(spark, input_tables, str(tmp_path / "out"))
        assert values(state_df, "sightings", "score") == [
            (len(available_rows), len(available_rows))
        ]


def test_key_lookup_does_not_shuffle_stored_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    keyed_table = KeyedTable(
        session, str(tmp_path), "id bigint, version int", keys=["id"]
    )
    for version in (1, 2):
        batch_df = session.range(5_000).selectExpr(
            "nullif(id, 0) AS id", f"{version} AS version"
        )
        keyed_table.upsert(batch_df, f"batch{version}")

    keys_df = session.range(0, 6_000, 100).selectExpr("int(nullif(id, 0)) AS id")
    matched_df = keyed_table.read(matching=keys_df.union(keys_df))
    assert values(matched_df) == [
        (row_id or None, 2) for row_id in range(0, 5_000, 100)
    ]
    assert 0 < count_shuffled_rows(matched_df) < 1_000


def test_late_arriving_rows_split_and_merge_history_versions(spark, tmp_path):
    history = CommunityHistory(spark, str(tmp_path))

    def merge(batch_id, titles):
        rows = [
            make_snapshot(24 * offset, title=title) for offset, title in titles.items()
        ]
        history.merge(table(spark, "community_snapshots", rows), batch_id)
        versions = values(
            history.read(), "version_no", "title", "valid_from", "is_current"
        )
        return [
            (title, (valid_from - at()).days, is_current)
            for _, title, valid_from, is_current in versions
        ]

    assert merge("early", {0: "a", 2: "a", 4: "a"}) == [("a", 0, True)]
    assert merge("late", {3: "b"}) == [("a", 0, False), ("b", 3, False), ("a", 4, True)]
    assert merge("corrected", {3: "a"}) == merge("nothing", {}) == [("a", 0, True)]


@pytest.fixture
def archive(spark, tmp_path):
    """Create a snapshot archive with six hourly files on each of two days and one on a third."""
    archive_table = snapshot_archive(spark, str(tmp_path))
    rows = [
        make_snapshot(24 * (n % 2) + n % 12 // 2, body=f"body {n}", tag="a=b")
        for n in range(30)
    ]
    archive_table.replace(hourly(spark, [*rows, make_snapshot(48)]))
    return archive_table


def hourly(spark, rows):
    return table(spark, "post_snapshots", rows).withColumns(
        partition_columns("fetched_at")
    )


def test_compaction_preserves_data_and_rewrites_only_eligible_partitions(archive):
    rows_before = values(archive.read())
    assert compact_table(archive, ["pos"], before=day(1)) == {
        ("a=b", "2026", "01", "12")
    }
    assert compact_table(archive, ["pos"]) == {("a=b", "2026", "01", "13")}
    assert values(archive.read()) == rows_before and len(rows_before) == 31
    assert len(archive.read().inputFiles()) == 3
    assert archive.read([("a=b", "2026", "01", "12", "05")]).count() == 2

    compacted_files = data_files(archive.path)
    assert (
        compact_table(archive, ["pos"]) == set()
        and data_files(archive.path) == compacted_files
    )


def test_compacted_day_supports_hourly_overwrite_delete_and_append(spark, archive):
    compact_table(archive, ["pos"])
    day_partition = ("a=b", "2026", "01", "12")
    archive.replace(
        hourly(spark, [make_snapshot(0, tag="a=b")]), covering=[(*day_partition, "01")]
    )
    archive.append(
        hourly(spark, [make_snapshot(2, tag="a=b"), make_snapshot(9, tag="a=b")])
    )
    expected = [("00", 1), ("02", 4), ("03", 2), ("04", 2), ("05", 2), ("09", 1)]
    assert values(archive.read([day_partition]).groupBy("hour").count()) == expected
    assert compact_table(archive, ["pos"]) == {day_partition}
    assert values(archive.read([day_partition]).groupBy("hour").count()) == expected


def test_compaction_keeps_original_files_active_on_row_loss_or_crash(
    archive, monkeypatch
):
    original_files = set(archive.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(DataQualityError):
        patch.setattr(compaction, "into_files", lambda df, *_: df.where("hour > '00'"))
        compact_table(archive, ["pos"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive, "switch", lambda *_: 1 / 0)
        compact_table(archive, ["pos"])
    assert (
        set(archive.read().inputFiles()) == original_files
        and archive.read().count() == 31
    )


def test_incrementally_maintained_lake_matches_full_build(
    spark, awkward_tables, tmp_path
):
    report_df = lake_maintenance(spark, awkward_tables, str(tmp_path)).cache()
    lake = Lake(spark, Layers.under(str(tmp_path)))
    for entity in ENTITIES:
        silver_df = lake.silver(entity).read().select(*entity.silver)
        assert_matches_sql(
            silver_df, load_definition(f"silver_{entity.source}"), awkward_tables
        )
    gold_df = gold_overview(lake)
    assert_matches_sql(gold_df, load_definition("incremental_refresh"), awkward_tables)
    quarantine_df = (
        lake.audit("quarantine").read().select("object_key", "source", "tag", "reason")
    )
    assert_matches_sql(
        quarantine_df, load_definition("silver_quarantine"), awkward_tables
    )

    cleaned_row_count = (
        lake.audit("quality_metrics").read().agg(F.sum("output_rows")).first()[0]
    )
    totals_df = report_df.selectExpr(
        "sum(silver_rows)", "sum(gold_rows)", "max(data_files)"
    )
    assert values(totals_df) == [(cleaned_row_count, gold_df.count(), 1)]
    assert not report_df.where(
        "fetch_date < '2026-02-11' AND early_rows != silver_rows"
    ).isEmpty()
    assert not any(compact_lake(lake).values())


def test_compaction_produces_one_file_per_tag_and_day(spark, tiny_tables):
    report_df = silver_compaction(spark, tiny_tables)
    assert report_df.where("files_before < hours OR files_after != 1").isEmpty()
    contents_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(contents_df, load_definition("archive_contents"), tiny_tables)


def test_all_schema_versions_are_read_with_latest_schema(spark, tmp_path):
    snapshots_df = table(
        spark, "community_snapshots", [make_snapshot(icon="i", subscribers=4)]
    )
    write_version(snapshots_df, str(tmp_path), "1.0.0")
    write_version(snapshots_df, str(tmp_path))

    assert "icon" not in spark.read.parquet(str(tmp_path / "v1.0.0")).columns
    combined_df = read_versions(spark, str(tmp_path))
    assert dict(combined_df.dtypes) == get_version_columns(LATEST_VERSION)
    assert values(combined_df, "schema_version", "icon", "subscribers") == [
        ("1.0.0", None, 4),
        ("1.1.0", "i", 4),
    ]
    with pytest.raises(DataQualityError, match="subscribers is double"):
        write_version(snapshots_df.withColumn("subscribers", F.lit(0.5)), str(tmp_path))
    with pytest.raises(DataQualityError, match="unknown schema version"):
        write_version(snapshots_df, str(tmp_path), "2.0.0")
