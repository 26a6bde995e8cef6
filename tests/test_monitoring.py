"""Test the monitoring jobs against hand-computed results, focusing on boundary conditions."""

from pytest import approx

from tests.rows import at, day, key, make_post_page, response, make_snapshot, values

HOT_POSTS_FILTER = "source = 'posts' AND tag = 'hot'"


def test_p95_uses_nearest_rank(job):
    hot_responses = [response("{}", elapsed_ms=ms) for ms in range(1, 21)]
    new_responses = [response("{}", elapsed_ms=ms, tag="new") for ms in range(1, 22)]
    rates_df = job("api_success_rate", api_responses=hot_responses + new_responses)
    assert values(rates_df, "tag", "p95_ms") == [("hot", 19), ("new", 20)]


def test_each_response_has_one_class_and_99_percent_misses_target(job):
    failures = [response("{}", status=status, tag="new") for status in (None, 429, 404)]
    failures += [response(None, tag="new"), response("{", tag="new", attempt=2)]
    mostly_successful = [response("[]", status=200 if n else 500) for n in range(100)]
    rates_df = job("api_success_rate", api_responses=failures + mostly_successful)
    assert values(rates_df, "tag", *rates_df.columns[3:12]) == [
        ("hot", 100, 99, 0, 0, 1, 0, 0, 0.99, False),
        ("new", 5, 0, 1, 1, 1, 2, 1, 0.0, False),
    ]


def test_null_rates_round_half_to_even(job):
    rows = [
        make_snapshot(
            source_file="f",
            pos=n,
            title=None if n < 1 else "",
            score=None if n < 3 else 0,
        )
        for n in range(16)
    ]
    profile_df = job("null_profile", post_snapshots=2 * rows).where(
        "null_count < total_rows"
    )
    assert values(profile_df, "column_name", "total_rows", "null_rate") == [
        ("score", 16, 0.188),
        ("title", 16, 0.062),
    ]


def test_spike_exceeds_trailing_7_day_rate_by_over_10_percentage_points(job):
    missing_by_day = {0: 0, 7: 1, 8: 3, 16: 9}
    rows = [
        make_snapshot(24 * offset, title=[None, " "][n % 2] if n < count else "t")
        for offset, count in missing_by_day.items()
        for n in range(10)
    ]
    trend_df = job("completeness_trend", post_snapshots=rows).where(
        "column_name = 'title'"
    )
    assert values(
        trend_df, "fetch_date", "nulls", "blanks", "trailing_rate", "is_spike"
    ) == [
        (day(0), 0, 0, None, False),
        (day(7), 1, 0, 0.0, False),
        (day(8), 2, 1, 0.1, True),
        (day(16), 5, 4, None, False),
    ]


def test_text_posts_pass_quality_checks_and_95_percent_misses_target(job):
    date_fields = {"published_date": "2026-01-01T00:00:00Z"}
    rows = [make_snapshot(url=None, **date_fields) for _ in range(19)]
    rows.append(make_snapshot(post_id=0, community_name=" "))
    scores_df = job("data_quality_score", post_snapshots=rows)
    assert values(scores_df, *scores_df.columns[3:]) == [(20, 1, 1, 1, 0.95, False)]


def test_stream_is_stale_when_age_strictly_exceeds_interval(job):
    rows = [make_snapshot(28 * 24 - 2.01), make_snapshot(28 * 24 - 3.01, tag="scaled")]
    freshness_df = job("stream_freshness", post_snapshots=rows)
    filtered_df = freshness_df.where("source = 'posts' AND interval_hours = 3")
    assert values(filtered_df, "tag", "age_hours", "is_stale") == [
        ("active", None, True),
        ("hot", 3, False),
        ("scaled", 4, True),
    ]


def test_schedule_slots_are_half_open_intervals(job):
    gaps_df = job(
        "schedule_gaps", post_snapshots=[make_snapshot(5.99), make_snapshot(12)]
    ).where(HOT_POSTS_FILTER)
    assert values(gaps_df, *gaps_df.columns[2:]) == [
        (at(hours=0), at(hours=0), 1, False),
        (at(hours=6), at(hours=9), 2, False),
        (at(hours=15), at(days=27, hours=21), 219, True),
    ]


def test_volume_is_anomalous_below_a_quarter_or_above_four_times_the_median(job):
    row_counts = [8, 8, 8, 8, 2, 1, 32, 33]
    rows = [
        make_snapshot(hour)
        for hour, count in enumerate(row_counts)
        for _ in range(count)
    ]
    verdicts = values(
        job("volume_anomalies", post_snapshots=rows), "fetched_at", "verdict"
    )
    assert [v for _, v in verdicts] == [
        *["unknown"] * 4,
        "normal",
        "low",
        "normal",
        "high",
    ]


def test_file_is_late_when_load_delay_exceeds_one_hour(job):
    on_time = make_snapshot(loaded_at=at(hours=1))
    late = make_snapshot(post_id=None, tag="new", loaded_at=at(hours=1, microseconds=1))
    audit_df = job("run_audit", post_snapshots=[on_time, on_time, late])
    assert values(audit_df, *audit_df.columns[2:7], "late_files") == [
        (3, 2, 2, 1, ["hot", "new"], 1)
    ]


def test_run_duration_includes_last_retry(job):
    rows = [
        response(None, 0, run_id="a", elapsed_ms=10),
        response("{}", 1, run_id="a", attempt=2, elapsed_ms=40_000),
        response("{}", 1440, run_id="b", elapsed_ms=150_000),
        response("{}", 2880, run_id="c", elapsed_ms=187_501),
    ]
    trend_df = job("task_duration_trend", api_responses=rows)
    assert values(trend_df, "mean_ms", "trailing_ms", "is_slow") == [
        (100_000, None, False),
        (150_000, 100_000, False),
        (187_501, 125_000, True),
    ]


def test_storage_footprint_counts_unselected_files_as_unused(job):
    page = make_post_page(1)
    contents = {
        key(): page,
        key(name="z.json"): "{}",
        key(name="a.txt"): "é",
        key(day=13): None,
    }
    files = [
        (object_key, "posts", "hot", at(days="day=13" in object_key), at(), content)
        for object_key, content in contents.items()
    ]
    footprint_df = job("storage_footprint", bronze_files=files)
    assert values(footprint_df, *footprint_df.columns[2:]) == [
        (day(0), 3, len(page) + 4, 4, len(page) + 4),
        (day(1), 1, 0, 0, len(page) + 4),
    ]


def listings():
    """Build snapshots with post 1 in `new` then `hot`, post 2 twice in `new`, and one null ID."""
    return [
        make_snapshot(0, post_id=1, tag="new", source_file="a"),
        make_snapshot(5, post_id=1, tag="hot", source_file="b"),
        make_snapshot(1, post_id=2, tag="new", source_file="c"),
        make_snapshot(2, post_id=2, tag="new", source_file="d"),
        make_snapshot(0, post_id=None, tag="hot", source_file="e"),
        make_snapshot(0, post_id=3, tag="hot", url=""),
        make_snapshot(0, post_id=2, tag="unheard_of"),
    ]


def test_overlap_counts_distinct_tags(job):
    overlap_df = job("source_overlap", post_snapshots=listings())
    assert values(overlap_df, "tag_count", "entities", "share_at_least") == [
        (1, 2, 1.0),
        (2, 1, approx(1 / 3)),
    ]
    pairs_df = job("tag_pair_overlap", post_snapshots=listings()).where("shared > 0")
    assert values(pairs_df) == [("posts", "hot", "new", 2, 2, 1, approx(1 / 3))]


def test_gold_source_row_is_selected_by_tag_precedence_before_fetch_time(job):
    contributions_df = job("tag_contribution", post_snapshots=listings()).where(
        "silver_rows > 0"
    )
    assert values(
        contributions_df, "tag", "silver_rows", "reached", "supplied", "sole"
    ) == [
        ("hot", 2, 2, 2, 1),
        ("new", 3, 2, 1, 1),
    ]
    lineage_df = job("gold_lineage", post_snapshots=2 * listings())
    assert values(lineage_df, "source_file", "ordinal", "gold_source_file") == [
        ("a", 2, "b"),
        ("b", 1, "b"),
        ("c", 1, "c"),
        ("d", 2, "c"),
        ("e", 1, "e"),
    ]
