"""Test that streaming jobs produce the same tables regardless of batching and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedlake.catalog import DEFAULT_CATALOG
from feedlake.definitions import load_definition
from feedlake.sources.tables import read_table
from feedlake.sources.workspace import get_shared_folder
from feedlake.streaming.alerts import FailureAlerts
from feedlake.streaming.attribution import RatingAttribution
from feedlake.streaming.health import RequestHealth
from feedlake.streaming.listings import CommunityActivity, GoldUpsert
from feedlake.streaming.ratings import RatingMilestones, RatingSessions, RatingsStore
from feedlake.streaming.refresh import LakeRefresh
from tests.compare import assert_matches_sql
from tests.rows import (
    at,
    data_files,
    documents,
    key,
    make_post_page,
    response,
    make_snapshot,
    table,
    values,
)

# Maps each SQL definition name to its job factory and the last table written in a micro-batch.
JOBS = {
    "stream_gold_upsert": (
        lambda spark, root: GoldUpsert(spark, root, DEFAULT_CATALOG),
        "gold",
    ),
    "stream_community_activity": (CommunityActivity, "windows"),
    "ratings_store": (RatingsStore, "current"),
    "stream_rating_sessions": (RatingSessions, "sessions"),
    "stream_rating_milestones": (RatingMilestones, "milestones"),
    "stream_rating_attribution": (RatingAttribution, "attributed"),
    "stream_failure_alerts": (FailureAlerts, "streaks"),
    "stream_request_health": (RequestHealth, "hours"),
}


def crash(*_, **__):
    raise RuntimeError("made-up crash")


def crash_before_writing(job, last_table):
    getattr(job, last_table).upsert = crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_job_tolerates_out_of_order_rows_duplicates_and_mid_batch_crash(
    spark, awkward_tables, tmp_path, name
):
    job_factory, last_table = JOBS[name]

    def make_job_with_sample(lower_bound, upper_bound):
        job = job_factory(spark, str(tmp_path))
        for source in job.inputs:
            source_df = read_table(spark, awkward_tables, source).withColumn(
                "lot", F.rand(1)
            )
            job.deliver(
                source,
                source_df.where(F.col("lot").between(lower_bound, upper_bound)).drop(
                    "lot"
                ),
            )
        return job

    make_job_with_sample(0.0, 0.6).catch_up()
    crash_before_writing(make_job_with_sample(0.4, 1.0), last_table)
    restarted_job = job_factory(spark, str(tmp_path))
    restarted_job.catch_up()
    assert_matches_sql(restarted_job.result(), load_definition(name), awkward_tables)


def test_rows_over_one_day_late_are_routed_to_late_data_table(spark, tmp_path):
    job = CommunityActivity(spark, str(tmp_path))
    boundary_row = make_snapshot(6, post_id=1, loaded_at=at(hours=30))
    late_row = make_snapshot(6, post_id=2, loaded_at=at(hours=30, microseconds=1))
    job.apply(
        table(spark, "post_snapshots", [boundary_row, late_row, late_row]), "only"
    )
    assert values(job.too_late.read(), "post_id") == [(2,)]
    assert values(job.result(), "window_start", "posts") == [
        (at(hours=start), 1) for start in (-12, -6, 0, 6)
    ]


def test_incident_spans_days_and_is_split_by_late_arriving_success(spark, tmp_path):
    job = FailureAlerts(spark, str(tmp_path))

    def process_statuses(status_by_hour):
        rows = [
            response("{}", 60 * hour, status=status)
            for hour, status in status_by_hour.items()
        ]
        job.deliver("api_responses", table(spark, "api_responses", rows))
        job.catch_up()
        return values(
            job.result(), "started_at", "alerted_at", "failures", "recovered_at"
        )

    assert process_statuses({0: 500, 1: 500, 2: 200, 3: 500}) == []
    incident_times = (at(hours=3), at(hours=26))
    assert process_statuses({25: 500, 26: 429, 27: None}) == [
        (*incident_times, 4, None)
    ]
    assert process_statuses({49: 500, 50: 200}) == [(*incident_times, 5, at(hours=50))]
    assert process_statuses({24: 200}) == [
        (at(hours=25), at(hours=27), 4, at(hours=50))
    ]


def test_job_processes_new_rows_after_checkpoint_loss(spark, tmp_path):
    job = RatingMilestones(spark, str(tmp_path / "first"))
    for indices in (range(20), range(10, 30)):
        rows = [("ash", f"c{index}", 1, at(minutes=index)) for index in indices]
        job.deliver("community_ratings", table(spark, "community_ratings", rows))
        job.catch_up()
        job.root = str(tmp_path / "without_progress")
    assert values(job.result(), "milestone", "community_name") == [(30, "c29")]


def test_failure_arriving_ten_hours_late_updates_hourly_health(spark, tmp_path):
    def make_job_with_responses(*rows):
        job = RequestHealth(spark, str(tmp_path))
        job.deliver("api_responses", table(spark, "api_responses", rows))
        return job

    first_response = response("{}", 0)
    make_job_with_responses(first_response, response("{}", 70)).catch_up()
    latest_response = response("{}", 600, tag="new")
    crash_before_writing(
        make_job_with_responses(response("{}", 59), latest_response), "hours"
    )
    RequestHealth(spark, str(tmp_path)).catch_up()
    job = make_job_with_responses(first_response, response(None, 1, status=500))
    job.catch_up()
    assert values(job.result(), "hour", "requests", "successes", "meets_target") == [
        (at(hours=0), 3, 2, False),
        (at(hours=1), 1, 1, True),
        (at(hours=10), 1, 1, True),
    ]


def test_gap_of_exactly_thirty_minutes_does_not_split_session(job):
    after_timeout = at(minutes=60, microseconds=1)
    sessions_df = job(
        "stream_rating_sessions",
        community_ratings=[("ash", "a", 1, at()), ("ash", "b", None, after_timeout)],
        post_ratings=[("ash", 1, -1, at(minutes=30))],
    )
    assert values(
        sessions_df, "ended_at", "community_actions", "post_actions", "skips"
    ) == [
        (at(minutes=30), 1, 1, 0),
        (after_timeout, 1, 0, 1),
    ]


def test_one_day_attribution_window_includes_both_bounds(job):
    snapshots = [
        make_snapshot(hours, tag=f"at {hours}") for hours in (0.99, 1, 25, 25.01)
    ]
    ratings = [("ash", 1, 1, at(hours=25)), ("ash", 2, -1, at(hours=25))]
    attributed_df = job(
        "stream_rating_attribution", post_snapshots=snapshots, post_ratings=ratings
    )
    assert values(attributed_df, "post_id", "tags", "last_seen") == [
        (1, ["at 1", "at 25"], at(hours=25)),
        (2, [], None),
    ]


def test_late_file_from_external_writer_supersedes_files_in_its_folder(
    spark, lake, monkeypatch
):
    pages = {
        key(day=12): make_post_page(1),
        key(day=13): make_post_page(2),
        key(day=14): make_post_page(3),
    }
    lake.bronze.put(documents(spark, pages))
    LakeRefresh(lake, watch_folders=True).catch_up()
    unaffected_files = {
        path for path in data_files(lake.layers.gold) if "day=12" in path.parts
    }

    Path(lake.layers.bronze, key(day=13, name="a.json")).write_text(make_post_page(4))
    Path(lake.layers.bronze, key(day=14, name="a.json")).write_text(
        make_post_page(None)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("feedlake.streaming.refresh.refresh_gold", crash)
        LakeRefresh(lake, watch_folders=True).catch_up()
    LakeRefresh(lake, watch_folders=True).catch_up()

    assert values(LakeRefresh(lake).result(), "entity_key") == [("1",), ("4",)]
    assert unaffected_files and unaffected_files < data_files(lake.layers.gold)
    assert values(lake.audit("quarantine").read(), "reason") == [("shape",)]


def test_reprocessing_folder_keeps_one_audit_record_per_file_and_removes_staging(
    spark, lake
):
    initial_staging_dirs = set(Path(get_shared_folder(spark)).glob("feedlake/stage-*"))
    initial_files = {
        key(): make_post_page(1, 2),
        key(name="b.json"): "{",
        key(page=2): make_post_page(None),
    }
    late_files = {
        key(name="a.json"): make_post_page(3),
        key(page=2, name="a.json"): make_post_page(4),
    }
    for files in (initial_files, late_files):
        lake.bronze.put(documents(spark, files))
        LakeRefresh(lake).catch_up()

    assert values(lake.audit("quarantine").read(), "object_key") == [
        (key(name="b.json"),)
    ]
    assert values(
        lake.audit("quality_metrics").read(), "source_file", "output_rows"
    ) == [
        (key(name="a.json"), 1),
        (key(page=2, name="a.json"), 1),
    ]
    assert (
        set(Path(get_shared_folder(spark)).glob("feedlake/stage-*"))
        == initial_staging_dirs
    )
