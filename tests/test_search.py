"""Test vector search against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.definitions import load_definition
from feedlake.operators import neighbours
from feedlake.operators.neighbours import NeighbourSearch
from feedlake.operators.search import VectorSearch
from feedlake.recommend.similar import (
    post_recommendations,
    similar_posts,
    similar_users,
)
from feedlake.sources.workspace import create_local_dataframe
from tests.compare import run_sql
from tests.costs import count_shuffled_rows
from tests.rows import make_clustered_vectors, values, make_vector_dataframe

PAIRS_SCHEMA = "query bigint, item bigint"


def group_matches_by_query(matches_df, query_col, item_col):
    matches = defaultdict(list)
    for query_id, rank, item_id, score in values(
        matches_df, query_col, "place", item_col, "score"
    ):
        matches[query_id].append((item_id, score))
        assert rank == len(matches[query_id])
    return matches


def recall(matches, queries, items, excluded, k=10):
    """Validate each query's match count, exclusions, scores and order, then return recall@k."""
    assert matches.keys() == queries.keys()
    item_ids = list(items)
    item_matrix = np.array(list(items.values()))
    hits = []
    for query_id, vector in queries.items():
        exact_scores = dict(zip(item_ids, (item_matrix @ vector).tolist(), strict=True))
        for item_id in excluded.get(query_id, ()):
            exact_scores.pop(item_id, None)
        top_scores = sorted(exact_scores.values())[-k:]
        assert len(dict(matches[query_id])) == len(top_scores)
        assert matches[query_id] == sorted(
            matches[query_id], key=lambda entry: (-round(entry[1], 9), entry[0])
        )
        assert all(
            abs(score - exact_scores[item_id]) < 1e-9
            for item_id, score in matches[query_id]
        )
        hits += [score >= top_scores[0] - 1e-6 for _, score in matches[query_id]]
    return np.mean(hits)


@pytest.mark.parametrize("tile_rows", [1000, 40], ids=["broadcast", "tiles"])
def test_exact_search_handles_ties_groups_exclusions_and_negative_vectors(
    spark, tile_rows
):
    items = np.tile(make_clustered_vectors(50, 5, seed=1), (3, 1))
    queries = [
        (q, items[q : q + 1 + q % 3], items[q + 5 : q + 5 + q % 4]) for q in range(140)
    ]
    excluded = {
        (q, item) for q in range(140) for item in range(-1, 150) if item <= q + 9
    }
    queries_df = create_local_dataframe(
        spark,
        [
            (q, positives.tolist(), negatives.tolist() or None)
            for q, positives, negatives in queries
        ],
        "query bigint, vector array<array<double>>, avoid array<array<double>>",
    )
    matches_df = VectorSearch("query", "item", 4, "half", 0.5, tile_rows).in_catalogue(
        queries_df,
        make_vector_dataframe(spark, items, "item").withColumn(
            "half", F.col("item") % 2
        ),
        create_local_dataframe(spark, excluded, PAIRS_SCHEMA),
    )

    expected = []
    for q, positives, negatives in queries:
        scores = (positives @ items.T).max(axis=0) - 0.5 * (negatives @ items.T).max(
            axis=0, initial=0
        )
        for group in (0, 1):
            candidates = [
                item for item in range(group, 150, 2) if (q, item) not in excluded
            ]
            top_items = sorted(candidates, key=lambda item: -round(scores[item], 9))[:4]
            expected += [
                (q, group, rank, item) for rank, item in enumerate(top_items, 1)
            ]
    assert values(matches_df, "query", "half", "place", "item") == expected


def test_empty_queries_or_items_return_no_matches(spark):
    non_empty = make_clustered_vectors(3, 1, seed=1)
    empty = make_clustered_vectors(0, 1, seed=1)
    search = VectorSearch("query", "item", 2)
    for queries, items in ((non_empty, empty), (empty, non_empty)):
        input_dfs = make_vector_dataframe(
            spark, queries, "query"
        ), make_vector_dataframe(spark, items, "item")
        assert search.in_catalogue(*input_dfs).collect() == []
        assert NeighbourSearch(search).run(*input_dfs).collect() == []


@pytest.mark.parametrize("noise", [0.5, 50], ids=["clustered", "shapeless"])
def test_index_meets_recall_target_when_a_third_of_items_are_duplicates(spark, noise):
    items = make_clustered_vectors(3000, 20, seed=1, noise=noise)
    queries = make_clustered_vectors(700, 20, seed=2, noise=noise)
    items[:1000] = queries[:3] = items[0]
    excluded = {1: range(995), 2: range(2996)}
    search = NeighbourSearch(
        VectorSearch("query", "item", 10, tile_rows=120), cell_items=100
    )
    matches_df = search.run(
        make_vector_dataframe(spark, queries, "query"),
        make_vector_dataframe(spark, items, "item"),
        create_local_dataframe(
            spark, [(q, item) for q in excluded for item in excluded[q]], PAIRS_SCHEMA
        ),
    )

    matches = group_matches_by_query(matches_df, "query", "item")
    assert (
        recall(matches, dict(enumerate(queries)), dict(enumerate(items)), excluded)
        > 0.95
    )
    assert [matches[q][0][0] for q in (0, 1)] == [0, 995]


def test_index_meets_recall_target_with_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    items = rng.normal(size=(4000, 9)) * rng.lognormal(size=(4000, 1))
    queries = np.hstack([rng.normal(size=(900, 8)), np.ones((900, 1))])
    matches_df = NeighbourSearch(VectorSearch("query", "item", 10), cells=40).run(
        make_vector_dataframe(spark, queries, "query"),
        make_vector_dataframe(spark, items, "item"),
    )
    matches = group_matches_by_query(matches_df, "query", "item")
    assert recall(matches, dict(enumerate(queries)), dict(enumerate(items)), {}) > 0.95


def test_block_search_matches_cell_search_with_fewer_shuffled_rows(spark, monkeypatch):
    rng = np.random.default_rng(1)
    # Small integers produce many tied scores and some duplicate vectors.
    items, queries = rng.integers(-2, 3, (2, 600, 5)).astype(float)
    excluded = [
        (query, item) for query in range(600) for item in range(query % 7, 600, 40)
    ]
    input_dfs = (
        make_vector_dataframe(spark, queries, "query"),
        make_vector_dataframe(spark, items, "item"),
        create_local_dataframe(spark, excluded, PAIRS_SCHEMA),
    )
    shuffled_row_counts = []
    original_checkpoint = neighbours.checkpoint

    def checkpoint_with_metrics(df):
        if "place" in df.columns:
            shuffled_row_counts.append(count_shuffled_rows(df))
        return original_checkpoint(df)

    monkeypatch.setattr(neighbours, "checkpoint", checkpoint_with_metrics)
    search = VectorSearch("query", "item", 3, tile_rows=20)
    by_cell_df, by_block_df = (
        NeighbourSearch(search, cells=24, visits=12, block_rows=block_rows).run(
            *input_dfs
        )
        for block_rows in (None, 400)
    )
    assert values(by_block_df) == values(by_cell_df)
    assert shuffled_row_counts[-1] < shuffled_row_counts[0] - 5_000


def load_normalized_vectors(sql, tables, key_col, vector_col):
    rows = run_sql(sql, tables).to_pylist()
    vectors = {
        row[key_col]: np.array(row[vector_col])
        for row in rows
        if row[key_col] is not None
    }
    return {key: vector / np.linalg.norm(vector) for key, vector in vectors.items()}


@pytest.fixture(scope="module")
def posts(awkward_tables):
    return load_normalized_vectors(
        load_definition("unit_vectors"), awkward_tables, "post_id", "vector"
    )


def test_similar_posts(spark, awkward_tables, posts):
    matches = group_matches_by_query(
        similar_posts(spark, awkward_tables), "post_id", "other_id"
    )
    assert (
        recall(matches, posts, posts, {post_id: [post_id] for post_id in posts}) >= 0.95
    )


def test_similar_users(spark, awkward_tables):
    sql = f"{load_definition('preference_vectors')} WHERE likes + dislikes >= 5"
    user_vectors = load_normalized_vectors(
        sql, awkward_tables, "user_id", "signed_mean"
    )
    matches = group_matches_by_query(
        similar_users(spark, awkward_tables), "user_id", "other_id"
    )
    assert (
        recall(
            matches,
            user_vectors,
            user_vectors,
            {user_id: [user_id] for user_id in user_vectors},
        )
        >= 0.95
    )


def test_post_recommendations(spark, awkward_tables, posts):
    rated_posts = defaultdict(list)
    liked_vector_sums = defaultdict(float)
    for row in run_sql(load_definition("post_verdicts"), awkward_tables).to_pylist():
        rated_posts[row["user_id"]].append(row["post_id"])
        if row["rating"] == 1 and row["post_id"] in posts:
            liked_vector_sums[row["user_id"]] += posts[row["post_id"]]
    user_vectors = {
        user_id: total / np.linalg.norm(total)
        for user_id, total in liked_vector_sums.items()
    }
    matches = group_matches_by_query(
        post_recommendations(spark, awkward_tables), "user_id", "post_id"
    )
    assert recall(matches, user_vectors, posts, rated_posts) >= 0.95
