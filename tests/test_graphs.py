"""Check shared-fan similarity, connected components and PageRank against brute-force results."""

from collections import defaultdict
from math import sqrt
from random import Random

import pytest

from feedlake.definitions import load_definition
from feedlake.operators.components import connected_components
from feedlake.recommend.influence import community_influence, compute_pagerank
from feedlake.recommend.shared_fans import SharedFanSimilarity
from feedlake.sources.workspace import create_local_dataframe
from tests.compare import run_sql
from tests.rows import values

LIKES_SCHEMA = "user_id string, community_name string"
BOTS = ("bot1", "bot2", "bot3", "bot4", "c0")


@pytest.fixture(scope="module")
def likes():
    """Generate random likes, plus five bots that like every numbered community.

    One bot's user ID collides with a community name.
    """
    rng = Random(1)
    names = [f"c{i}" for i in range(60)]
    user_likes = {
        (f"u{rng.randrange(80)}", names[int(60 * rng.random() ** 3)])
        for _ in range(400)
    }
    bot_likes = {(user, name) for user in BOTS for name in names}
    return sorted(user_likes | bot_likes | {("x", "alone")})


@pytest.mark.parametrize("absent", [(), BOTS], ids=["with bots", "without"])
@pytest.mark.parametrize(
    ("light_likes", "task_likes"),
    [(32, 10_000), (7, 10_000), (3, 100)],
    ids=["mostly pairs", "whole tiles", "split tiles"],
)
def test_shared_fan_similarity_matches_brute_force(
    spark, likes, light_likes, task_likes, absent
):
    likes = [(user, name) for user, name in likes if user not in absent]
    fans = defaultdict(set)
    for user, name in likes:
        fans[name].add(user)
    expected = []
    for name, fan_ids in sorted(fans.items()):
        overlap = {other: len(fan_ids & fans[other]) for other in fans if other != name}
        neighbors = sorted(
            (-round(count / sqrt(len(fan_ids) * len(fans[other])), 9), other)
            for other, count in overlap.items()
            if count >= 2
        )
        expected += [
            (name, rank, other, overlap[other])
            for rank, (_, other) in enumerate(neighbors[:5], 1)
        ]

    similarity = SharedFanSimilarity(
        5, light_likes, block_size=16, task_likes=task_likes
    )
    result = similarity.closest(create_local_dataframe(spark, likes, LIKES_SCHEMA))
    assert (
        values(result, "community_name", "place", "other_name", "shared_fans")
        == expected
    )


def test_connected_components_separates_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    edges = create_local_dataframe(
        spark, [*chain, *star, (2000, 2001), (2001, 2000)], "a int, b int"
    )
    members = defaultdict(list)
    for node, component in values(connected_components(edges)):
        members[component].append(node)
    assert sorted(members.values()) == [
        [*range(301)],
        [*range(1000, 1200)],
        [2000, 2001],
    ]


def compute_reference_ranks(likes, iterations):
    """Return (community, fan count, PageRank) tuples, updating every node in each iteration."""
    adjacency = defaultdict(list)
    for user, name in likes:
        adjacency["user", user].append(("community", name))
        adjacency["community", name].append(("user", user))
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        ranks = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(ranks[src] / len(adjacency[src]) for src in neighbors)
            for node, neighbors in adjacency.items()
        }
    return [
        (
            name,
            len(adjacency[node_type, name]),
            pytest.approx(ranks[node_type, name], rel=1e-12),
        )
        for node_type, name in sorted(adjacency)
        if node_type == "community"
    ]


def test_splitting_high_degree_nodes_preserves_pagerank(spark, likes):
    result = compute_pagerank(
        create_local_dataframe(spark, likes, LIKES_SCHEMA), steps=3, links_per_row=2
    )
    assert values(result) == compute_reference_ranks(likes, 3)


def test_community_influence_matches_full_pagerank(spark, awkward_tables):
    rows = run_sql(
        f"{load_definition('community_verdicts')} WHERE rating = 1", awkward_tables
    )
    likes = [(row["user_id"], row["community_name"]) for row in rows.to_pylist()]
    assert values(
        community_influence(spark, awkward_tables)
    ) == compute_reference_ranks(likes, 20)
