"""Test served recommendations and the weekly cycle against a per-user reference implementation."""

from collections import defaultdict
from datetime import datetime, time

import numpy as np
import pytest

from feedlake.definitions import load_definition
from feedlake.recommend.cycle import (
    RUN_DATES,
    RecommendationCycle,
    recommendation_cycle,
)
from feedlake.recommend.serving import served_recommendations
from tests.compare import assert_same_rows, collect_records, run_sql
from tests.rows import at, data_files, make_snapshot, values

RATINGS_SQL = """
    SELECT * FROM (
        SELECT user_id, community_name, rated_at, rating FROM community_ratings
        UNION ALL SELECT user_id, community_name, asked_at, answer FROM validation_trials
    ) WHERE community_name IS NOT NULL AND rating IN (1, -1) ORDER BY rated_at, rating DESC"""


def rank_candidates(ratings, vectors):
    """Return a user's mode and ranked candidates, or None if ineligible for personalization."""
    liked_vectors = np.array(
        [vectors[name] for name in ratings if ratings[name] == 1 and name in vectors]
    )
    if len(ratings) < 30 or not len(liked_vectors):
        return None
    if len(ratings) >= 50:
        liked_vectors = liked_vectors.sum(axis=0, keepdims=True) / np.linalg.norm(
            liked_vectors.sum(axis=0)
        )
    scores = {
        name: (liked_vectors @ vectors[name]).max()
        for name in vectors.keys() - ratings.keys()
    }
    ranked_names = sorted(scores, key=lambda name: (-round(scores[name], 9), name))
    return "warm" if len(ratings) >= 50 else "cold", [
        (name, scores[name]) for name in ranked_names
    ]


def test_cycle_history_matches_reference_and_reruns_are_idempotent(
    spark, tables, tmp_path
):
    history = collect_records(recommendation_cycle(spark, tables, str(tmp_path)))
    cycle = RecommendationCycle(spark, str(tmp_path / "recommendation_cycle"))
    explore_slots = {
        (r.run_date, r.user_id): r.explore_slots for r in cycle.places.read().collect()
    }
    unit_vectors = run_sql(
        f"{load_definition('unit_vectors')} WHERE community_name IS NOT NULL", tables
    )
    vectors = {
        row["community_name"]: np.array(row["vector"])
        for row in unit_vectors.to_pylist()
    }
    ratings_by_user = defaultdict(list)
    for row in run_sql(RATINGS_SQL, tables).to_pylist():
        ratings_by_user[row["user_id"]].append(
            (row["rated_at"], row["rating"], row["community_name"])
        )

    expected = []
    for user_id, ratings in ratings_by_user.items():
        shown = set()
        for run_date in RUN_DATES:
            cutoff = datetime.combine(run_date, time.min)
            if ranking := rank_candidates(
                {n: r for rated_at, r, n in ratings if rated_at < cutoff}, vectors
            ):
                (mode, candidates), explore_count = (
                    ranking,
                    explore_slots[run_date.isoformat(), user_id],
                )
                explore_items = [
                    entry for entry in candidates[10:] if entry[0] not in shown
                ][:explore_count]
                for rank, (name, score) in enumerate(
                    candidates[: 10 - len(explore_items)] + explore_items, 1
                ):
                    later_ratings = [
                        entry
                        for entry in ratings
                        if entry[2] == name and entry[0] >= cutoff
                    ]
                    strategy = (
                        "explore" if (name, score) in explore_items else "exploit"
                    )
                    outcome = min(later_ratings)[1] if later_ratings else None
                    expected.append(
                        (
                            run_date,
                            user_id,
                            rank,
                            mode,
                            name,
                            strategy,
                            float(score),
                            outcome,
                        )
                    )
                    shown.add(name)
    assert_same_rows(
        history, [dict(zip(history[0], row, strict=True)) for row in expected]
    )
    assert 1 < len(set(explore_slots.values())) and set(explore_slots.values()) <= {
        1,
        2,
        3,
        4,
        5,
    }
    assert sum(likes for (likes,) in values(cycle.report.read(), "likes")) == sum(
        row["outcome"] == 1 for row in history
    )

    other_run_files = {
        path
        for path in data_files(cycle.history.path)
        if str(RUN_DATES[2]) not in str(path)
    }
    rerun_df = recommendation_cycle(spark, tables, str(tmp_path), [RUN_DATES[2]])
    assert_same_rows(collect_records(rerun_df), history)
    assert other_run_files < data_files(cycle.history.path)


@pytest.mark.parametrize("dislikes", [0, 35, 60])
def test_user_without_likes_falls_back_to_largest_unrated_communities(job, dislikes):
    snapshots = [
        make_snapshot(community_name=f"c{n}", subscribers=99 - n) for n in range(80)
    ]
    served_df = job(
        "served_recommendations",
        community_snapshots=snapshots,
        community_ratings=[
            ("ash", f"c{n}", -1 if n < dislikes else 0, at()) for n in range(70)
        ],
    )
    assert values(served_df, "place", "community_name", "mode") == [
        (n + 1, f"c{dislikes + n}", "none") for n in range(10)
    ]


def test_exploration_replaces_lowest_ranked_recommendations(spark, tables):
    baseline_df = served_recommendations(spark, tables)
    explore_df = served_recommendations(spark, tables, explore=True)
    slot_columns = ("user_id", "place", "mode")
    assert values(explore_df, *slot_columns) == values(baseline_df, *slot_columns)
    changed_df = explore_df.join(
        baseline_df, ["user_id", "community_name"], "left_anti"
    )
    assert values(changed_df.select("pick").distinct()) == [("explore",)]
    personalized_list_count = baseline_df.where("place = 10 AND mode != 'none'").count()
    assert changed_df.where("place = 10").count() == personalized_list_count
