"""Test trend reports, rating reports and trial statistics against hand-computed results."""

from math import log, sqrt

from pytest import approx

from tests.rows import at, day, make_snapshot, values


def reading(url, offset, subscribers, **changes):
    return make_snapshot(24 * offset, url=url, subscribers=subscribers, **changes)


def make_trial(user_id, predicted, answer, offset=0, variant="control", **changes):
    defaults = {
        "trial_id": 1,
        "session_id": 1,
        "community_name": "kites",
        "asked_at": at(days=offset),
    }
    fields = {
        "user_id": user_id,
        "variant": variant,
        "predicted": predicted,
        "answer": answer,
    }
    return defaults | fields | changes


def make_user_trials(user_id, correct, incorrect, **changes):
    return [
        make_trial(user_id, 1, answer, **changes)
        for answer in [1] * correct + [-1] * incorrect + [0, None]
    ]


def test_previous_rank_can_exceed_twenty_but_only_uses_prior_week(job):
    rows = [make_snapshot(0, community_name=f"c{n:02d}") for n in range(25)]
    rows += [make_snapshot(24 * offset, community_name="c24") for offset in (7, 21)]
    featured_df = job("featured_communities", post_snapshots=rows)
    assert featured_df.count() == 22
    assert values(
        featured_df.where("community_name = 'c24'"), "week_start", "previous_place"
    ) == [
        (day(7), 25),
        (day(21), None),
    ]


def test_growth_uses_latest_snapshot_per_day(job):
    rows = [
        reading("a", 0, 0),
        reading("a", 1, 99),
        reading("a", 1.5, 10),
        reading("a", 1.6, -1),
    ]
    rows += [
        reading("a", 5, 2),
        reading("b", 0, 7),
        reading("b", 6, 1),
        reading("b", 7, 50),
    ]
    growth_df = job("community_growth", community_snapshots=rows).where("url = 'a'")
    assert values(
        growth_df, "fetch_date", "gained", "gained_per_day", "growth_rate"
    ) == [
        (day(0), None, None, None),
        (day(1), 10, 10.0, None),
        (day(5), -8, -2.0, -0.8),
    ]
    movers_df = job("community_movers", community_snapshots=rows)
    assert values(movers_df, "url", "direction", "gained") == [
        ("a", "gaining", 2),
        ("b", "losing", -6),
    ]


def test_emerging_communities_are_recent_growing_and_have_three_days_of_snapshots(job):
    published_dates = {
        "young": "2025-12-11T00:00:00Z",
        "old": "2025-12-11T00:59:59+01:00",
    }
    rows = [
        reading(url, offset, 2**offset - 1, published_date=published)
        for url, published in published_dates.items()
        for offset in range(3)
    ]
    rows += [
        reading("brief", n, 99 * n, published_date=published_dates["young"])
        for n in (0, 1)
    ]
    emerging_df = job("emerging_communities", community_snapshots=rows)
    assert values(emerging_df, "url", "daily_growth") == [("young", approx(log(2)))]


def test_trending_terms_compare_share_week_over_week(job):
    titles = {0: ["kite", None], 7: ["Kite, kite!", "kite of oak", "KITE oak", "of of"]}
    rows = [
        make_snapshot(24 * offset, post_id=10 * offset + n + 1, title=title)
        for offset in titles
        for n, title in enumerate(titles[offset])
    ]
    assert values(job("trending_terms", post_snapshots=rows)) == [
        (day(7), 1, "kite", 3, 1, 0.75)
    ]


def test_browse_times_use_utc_and_break_ties_by_earliest_hour(job):
    published_times = [
        "01:30:00+02:00",
        "23:00:00",
        "05:00:00Z",
        "04:00:00Z",
        "06:00:00Z",
        "junk",
    ]
    rows = [
        make_snapshot(
            post_id=n + 1, published_date=f"2026-01-02T{time}", score=n or None
        )
        for n, time in enumerate(published_times)
    ]
    browse_times_df = job("best_browse_times", post_snapshots=rows)
    assert values(
        browse_times_df, "place", "hour_of_day", "posts", "share", "mean_score"
    ) == [
        (1, 23, 2, 0.4, 0.5),
        (2, 4, 1, 0.2, 3),
        (3, 5, 1, 0.2, 2),
    ]


def test_reach_uses_subscriber_count_as_of_post_snapshot(job):
    reach_df = job(
        "post_reach",
        post_snapshots=[
            make_snapshot(24 * n, post_id=n + 1, score=3) for n in range(3)
        ],
        community_snapshots=[
            reading("a", 1, 0),
            reading("a", 1.5, 500),
            reading("a", 2.1, 9),
        ],
    )
    assert values(reach_df, "post_id", "score_per_thousand") == [
        (1, None),
        (2, 3000.0),
        (3, 6.0),
    ]


def test_mode_thresholds_are_thirty_and_fifty_ratings(job):
    ratings = [
        (f"u{count}", f"c{n}", 1, at())
        for count in (29, 30, 49, 50)
        for n in range(count)
    ]
    ratings += [
        ("torn", "c", 1, at()),
        ("torn", "c", -1, at()),
        ("torn", "c", 0, at(days=1)),
    ]
    progress_df = job("rating_progress", community_ratings=ratings)
    assert values(progress_df, "user_id", "needed", "mode", "like_share") == [
        ("torn", 29, "none", 0),
        ("u29", 1, "none", 1),
        ("u30", 0, "cold", 1),
        ("u49", 0, "cold", 1),
        ("u50", 0, "warm", 1),
    ]


def test_distribution_uses_latest_ratings_and_drift_uses_all_likes(job):
    ratings = [
        ("ash", "cats", 1, at()),
        ("ash", "kites", 1, at()),
        ("bo", "other", 1, at()),
    ]
    ratings += [("ash", "dogs", 1, at(days=14)), ("ash", "kites", -1, at(days=14))]
    inputs = {
        "community_ratings": ratings,
        "community_categories": [("cats", "pets"), ("dogs", "pets"), ("kites", "sky")],
    }
    totals_df = job("rating_distribution", **inputs).where("week_start IS NULL")
    assert values(totals_df, "category", "likes", "dislikes", "users") == [
        (None, 3, 1, 2),
        ("pets", 2, 0, 1),
        ("sky", 0, 1, 1),
        ("unknown", 1, 0, 1),
    ]
    assert values(job("preference_drift", **inputs)) == [
        ("ash", day(0), 2, "pets", 0.5, None, None),
        ("ash", day(14), 1, "pets", 1.0, day(0), 0.5),
    ]


def test_engagement_thresholds_are_over_thirty_items_over_three_return_visits_and_a_full_week(
    job,
):
    def make_ratings(user_id, item_count, return_hours):
        first_session = [
            (user_id, f"c{n}", 1, at(minutes=30 * (n % 2))) for n in range(item_count)
        ]
        return first_session + [
            (user_id, "c0", 0, at(hours=hours)) for hours in return_hours
        ]

    ratings = make_ratings("just", 31, [2, 4, 6, 168]) + make_ratings(
        "nearly", 30, [2, 4, 167.99]
    )
    assert values(job("user_engagement", community_ratings=ratings)) == [
        (day(), 2, 1, 1, 1, 4.5)
    ]


def test_session_accuracy_must_exceed_half_to_beat_chance(job):
    outcomes = [(1, 1), (1, 1), (1, -1), (-1, -1), (-1, 1), (-1, 1), (1, 0), (1, None)]
    trials = [make_trial("ash", *outcome) for outcome in outcomes] + [
        make_trial("bo", 1, None)
    ]
    metrics_df = job("validation_accuracy", validation_trials=trials)
    assert values(metrics_df, *metrics_df.columns[1:]) == [
        ("ash", 8, 2, 1, 1, 2, approx(2 / 3), approx(1 / 3), 0.5, 0.5, False),
        ("bo", 1, 0, 0, 0, 0, None, None, None, None, False),
    ]


def test_precision_recall_curve_groups_tied_scores(job):
    scored_answers = [
        (0.9, 1),
        (0.5, 1),
        (0.5, -1),
        (0.1, -1),
        (None, 1),
        (float("nan"), 1),
        (0.7, 0),
    ]
    trials = [
        make_trial("ash", -1, answer, like_score=score)
        for score, answer in scored_answers
    ]
    curve_df = job("precision_recall_curve", validation_trials=trials)
    assert values(
        curve_df, "threshold", "like_precision", "like_recall", "false_alarm_rate"
    ) == [
        (0.1, 0.5, 1.0, 1.0),
        (0.5, approx(2 / 3), 1.0, 0.5),
        (0.9, 1.0, 0.5, 0.0),
    ]


def test_ab_test_weights_users_equally_and_excludes_users_in_both_variants(job):
    trials = (
        make_user_trials("a", 9, 0)
        + make_user_trials("b", 0, 1)
        + make_user_trials("both", 1, 0)
    )
    for user_id, correct, incorrect in (("c", 1, 0), ("d", 1, 1), ("both", 0, 9)):
        trials += make_user_trials(user_id, correct, incorrect, variant="candidate")
    result_df = job("variant_ab_test", validation_trials=trials).where(
        "scope != 'community'"
    )
    standard_error = sqrt(0.5 / 2 + 0.125 / 2)
    assert values(result_df) == [
        (
            "all",
            2,
            2,
            0.5,
            0.75,
            0.25,
            approx(standard_error),
            approx(0.25 / standard_error),
        ),
        ("post", 0, 0, None, None, None, None, None),
    ]


def test_weekly_accuracy_lower_bound_reflects_between_user_variance(job):
    trials = make_user_trials("a", 50, 0) + make_user_trials("b", 0, 50)
    trials += make_user_trials("a", 3, 1, offset=7) + make_user_trials(
        "b", 3, 1, offset=7
    )
    trials += make_user_trials("a", 1, 0, offset=21)
    weekly_df = job("weekly_accuracy", validation_trials=trials)
    assert values(weekly_df, "week_start", "accuracy", "at_least", "change") == [
        (day(0), 0.5, approx(0.5 - 1.96 * 0.5), None),
        (day(7), 0.75, 0.75, 0.25),
        (day(21), 1.0, None, None),
    ]
