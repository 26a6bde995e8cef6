"""Test edge cases in candidate sampling, confidence scores, digests and validation lists."""

from collections import Counter, defaultdict
from itertools import product

from feedlake.definitions import load_definition
from feedlake.evaluation.offline import select_test_candidates
from feedlake.evaluation.trials import validation_accuracy
from feedlake.ratings.candidates import sample_candidates, rating_candidates
from feedlake.recommend.popular import build_weekly_digests
from feedlake.recommend.reasons import recommendation_confidence, with_confidence
from feedlake.sources.workspace import create_local_dataframe
from tests.compare import assert_matches_sql, run_sql
from tests.rows import (
    at,
    make_clustered_vectors,
    make_snapshot,
    table,
    values,
    make_vector_dataframe,
)


def draw(spark, ratings, categories, seed=0, partitions=1):
    snapshots = [
        make_snapshot(community_name=name)
        for name in [*categories, *50 * ["c0"], " ", None]
    ]
    return values(
        sample_candidates(
            table(spark, "community_ratings", ratings).repartition(partitions),
            table(spark, "community_snapshots", snapshots).repartition(partitions),
            table(spark, "community_categories", list(categories.items())),
            seed,
        )
    )


def test_candidate_samples_are_valid_maximal_uniform_and_deterministic(spark):
    categories = {f"c{n}": f"k{n % 30}" if n < 90 else None for n in range(120)}
    ratings = [(f"u{n}", "c0", 0, at()) for n in range(1200)]
    unrated = {"c1", "c31", "c61", "c100"}
    ratings += [("nearly done", name, -1, at()) for name in categories.keys() - unrated]
    ratings += [("done", name, 1, at()) for name in categories]
    sampled_rows = draw(spark, ratings, categories)

    candidates_by_user = defaultdict(list)
    for user_id, slot, name, category in sampled_rows:
        candidates_by_user[user_id].append(name)
        assert (slot, category) == (len(candidates_by_user[user_id]), categories[name])
    remaining = set(candidates_by_user.pop("nearly done"))
    assert len(remaining) == 3 and {"c100"} < remaining < unrated
    assert len(candidates_by_user) == 1200
    for names in candidates_by_user.values():
        assert len(set(names)) == 10
        assert max(Counter(categories[name] or name for name in names).values()) <= 2

    sample_counts = Counter(
        name for names in candidates_by_user.values() for name in names
    )
    assert all(60 < sample_counts[name] < 140 for name in categories)
    assert draw(spark, ratings[::-1], categories, partitions=3) == sampled_rows
    assert draw(spark, ratings, categories, seed=1) != sampled_rows


def test_each_user_gets_maximum_allowed_candidates(spark, tiny_tables):
    query = r"""SELECT user_id, community_name, category
        FROM (FROM (SELECT DISTINCT user_id FROM community_ratings),
                   (SELECT DISTINCT community_name FROM community_snapshots))
        ANTI JOIN (FROM community_ratings WHERE rating IN (1, -1)) USING (user_id, community_name)
        LEFT JOIN community_categories USING (community_name)
        WHERE regexp_matches(community_name, '[^\s\pZ]')"""
    eligible_rows = {
        tuple(row.values()) for row in run_sql(query, tiny_tables).to_pylist()
    }
    max_counts = Counter()
    for (user_id, category), count in Counter(
        (row[0], row[2]) for row in eligible_rows
    ).items():
        max_counts[user_id] = min(
            10, max_counts[user_id] + (min(count, 2) if category else count)
        )

    sampled_rows = values(rating_candidates(spark, tiny_tables).drop("slot"))
    assert (
        set(sampled_rows) <= eligible_rows
        and Counter(user_id for user_id, _, _ in set(sampled_rows)) == max_counts
    )


def test_trial_answers_are_written_as_ratings_per_item_kind(
    spark, tiny_tables, tmp_path
):
    validation_accuracy(spark, tiny_tables, str(tmp_path))
    for kind, item_col in (("community", "community_name"), ("post", "post_id")):
        expected_sql = f"""SELECT user_id, {item_col}, answer AS rating, asked_at AS rated_at
            FROM validation_trials WHERE answer IS NOT NULL AND {item_col} IS NOT NULL"""
        stored_df = spark.read.parquet(str(tmp_path / f"new_{kind}_ratings"))
        assert_matches_sql(stored_df, expected_sql, tiny_tables)


def test_confidence_increases_with_score_rating_count_and_consistency(spark):
    grid = list(product([-0.5, 0.1, 1.0], [30, 31, 10**6], [0.01, 0.5, 1.0]))
    recommendations_df = create_local_dataframe(
        spark, grid, "score double, rated bigint, consistency double"
    )
    confidence = {
        row[:3]: row[3] for row in values(with_confidence(recommendations_df))
    }
    for low, high in product(grid, grid):
        if low != high and all(a <= b for a, b in zip(low, high, strict=True)):
            assert 0 < confidence[low] < confidence[high] < 1


def test_confidence_is_added_without_changing_recommendations(spark, awkward_tables):
    expected_sql = (
        f"SELECT * EXCLUDE (vector) FROM ({load_definition('closeness_to_likes')})"
    )
    result_df = recommendation_confidence(spark, awkward_tables).where(
        "confidence BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        result_df.drop("confidence"),
        f"{expected_sql} WHERE place <= 10",
        awkward_tables,
    )


def test_digest_uses_lower_ranked_posts_when_top_posts_are_already_rated(spark):
    posts = [
        make_snapshot(post_id=post_id, score=-post_id) for post_id in range(1, 1300)
    ]
    ratings = [("ash", post_id, -1, at(days=6)) for post_id in range(2, 1200)]
    digests_df = build_weekly_digests(
        table(spark, "community_ratings", [("ash", "kites", 1, at())]),
        table(spark, "post_ratings", [*ratings, ("ash", 1200, 1, at(days=7))]),
        table(spark, "post_snapshots", posts),
    )
    assert values(digests_df, "place", "post_id") == [
        *enumerate([1, 1200, 1201, 1202, 1203], 1)
    ]


def test_predicted_likes_take_priority_when_candidates_are_limited(spark):
    vectors_df = make_vector_dataframe(
        spark, make_clustered_vectors(43, 4, seed=1), "id"
    )
    ratings_df = table(
        spark, "community_ratings", [("ash", str(n), 1, at()) for n in range(30)]
    )
    candidates_df = select_test_candidates(
        ratings_df, vectors_df.selectExpr("string(id) community_name", "vector")
    )
    rows = values(candidates_df, "score", "predicted", "place")
    assert [row[1:] for row in rows] == [
        *[(-1, rank) for rank in (1, 2, 3)],
        *[(1, rank) for rank in range(10, 0, -1)],
    ]
