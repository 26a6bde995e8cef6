"""Test that polling lands only responses that are due and have changed, regardless of batching."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from feedlake.config import Run, Settings
from feedlake.definitions import load_definition
from feedlake.plans.polling import Poller, polling_run
from feedlake.schemas import POSTS
from tests.compare import run_sql
from tests.rows import key, make_post_page, response, table, values


def compute_reference_outcomes(responses):
    """Process responses sequentially and return the expected outcome and object key of each."""
    next_due_at, last_landed, outcomes = {}, {}, {}
    for row in sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        page_key = (row["source"], row["tag"], row["page"])
        fetched_at = row["fetched_at"]
        if fetched_at < next_due_at.get(page_key, datetime.min):
            outcomes[row["response_id"]] = ("not_due", None)
        elif not row["succeeded"]:
            outcomes[row["response_id"]] = ("failed", None)
        else:
            has_changed = (
                page_key not in last_landed or last_landed[page_key][0] != row["body"]
            )
            if has_changed:
                prefix = f"{row['source']}/{row['tag']}/{fetched_at:year=%Y/month=%m/day=%d/hour=%H}"
                last_landed[page_key] = (
                    row["body"],
                    f"{prefix}/page={row['page']:05d}/data.json",
                )
            outcomes[row["response_id"]] = (
                "landed" if has_changed else "unchanged",
                last_landed[page_key][1],
            )
            next_due_at[page_key] = fetched_at.replace(
                minute=0, second=0, microsecond=0
            ) + timedelta(hours=1)
            while next_due_at[page_key].hour % row["interval_hours"]:
                next_due_at[page_key] += timedelta(hours=1)
    return sorted((response_id, *result) for response_id, result in outcomes.items())


def test_polling_matches_sequential_reference(spark, awkward_tables):
    query = (
        f"{load_definition('checked_responses')} JOIN feed_streams USING (source, tag)"
    )
    expected = compute_reference_outcomes(run_sql(query, awkward_tables).to_pylist())
    one_poll_df, three_polls_df = (
        polling_run(spark, awkward_tables, polls=polls) for polls in (1, 3)
    )
    assert values(one_poll_df, "response_id", "outcome", "object_key") == expected
    assert values(three_polls_df) == values(one_poll_df)
    assert {outcome for _, outcome, _ in expected} == {
        "not_due",
        "failed",
        "unchanged",
        "landed",
    }


def test_row_counts_include_only_landed_responses(job):
    responses = [
        response(None, 10, status=500),
        response(make_post_page(1, 1, 2), 15),
        response(make_post_page(3), 179),
        response(make_post_page(1, 1, 2), 180),
        response(make_post_page(2, 4), 360),
    ]
    report_df = job("polling_run", api_responses=responses)
    assert [
        row[1:] for row in values(report_df, "response_id", *report_df.columns[4:])
    ] == [
        ("failed", None, 0, 0),
        ("landed", key(), 3, 2),
        ("not_due", None, 0, 0),
        ("unchanged", key(), 0, 0),
        ("landed", key(hour=6), 2, 1),
    ]


def test_poll_is_idempotent_after_crash_and_after_later_polls(spark, lake, monkeypatch):
    first_df = table(spark, "api_responses", [response(make_post_page(1), 0)])
    second_df = table(spark, "api_responses", [response(make_post_page(2), 200)])
    third_df = table(spark, "api_responses", [response(make_post_page(2), 400)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("feedlake.plans.polling.run_pipeline", lambda *_: 1 / 0)
        Poller(lake).take(first_df, Run())
    for responses_df in (first_df, second_df, first_df, third_df):
        Poller(lake).take(responses_df, Run("always the same"))
    outcomes = values(Poller(lake).history.read(), "fetched_at", "outcome")
    assert [outcome for _, outcome in outcomes] == ["landed", "landed", "unchanged"]
    gold_rows = values(lake.gold(POSTS).read(), "post_id", "sources")
    assert gold_rows == [(1, ["posts_hot"]), (2, ["posts_hot"])]


def test_daily_bronze_partitioning_keeps_latest_document(spark, lake):
    daily_lake = replace(lake, settings=Settings(bronze_by_hour=False))
    responses = [response(make_post_page(1), 0), response(make_post_page(2), 200)]
    Poller(daily_lake).take(table(spark, "api_responses", responses), Run())
    assert Path(
        lake.layers.bronze, key().replace("hour=00/", "")
    ).read_text() == make_post_page(2)
    assert values(lake.gold(POSTS).read(), "post_id") == [(2,)]
