"""Tests for derived post and community columns."""

from datetime import UTC, datetime
from math import inf

import pytest

from feedlake.operators.enrich import with_community_features, with_post_features
from tests.rows import table

NOW = datetime(2026, 1, 2, tzinfo=UTC)

# Pairs of (input values, expected derived values).
POST_CASES = [
    (
        {},
        {
            "content_type": "text",
            "body_length": 0,
            "engagement_ratio": 0.5,
            "age_hours": None,
        },
    ),
    ({"url": ""}, {"content_type": "text"}),
    *[
        ({"url": f"a.{ext}"}, {"content_type": "image"})
        for ext in "jpg jpeg png gif webp".split()
    ],
    *[
        ({"url": url}, {"content_type": "link"})
        for url in ("a", "a.JPG", "a.png?x", "a.gif\n")
    ],
    ({"body": "a😀é"}, {"body_length": 3}),
    ({"num_comments": 20, "score": 10}, {"comment_density": 2.0}),
    ({"num_comments": 5, "score": 0}, {"comment_density": 5.0}),
    ({"num_comments": 10, "score": -5}, {"comment_density": 10.0}),
    ({"upvotes": 80, "downvotes": 20}, {"engagement_ratio": 0.8}),
    ({"upvotes": 0, "downvotes": 0}, {"engagement_ratio": 0.5}),
    ({"upvotes": -2, "downvotes": 2}, {"engagement_ratio": -inf}),
    ({"published_date": "2026-01-01T00:00:00Z"}, {"age_hours": 24.0}),
    ({"published_date": "2026-01-01T00:00:00.000001"}, {"age_hours": 23.0}),
    ({"published_date": "2026-01-02T01:59:00Z"}, {"age_hours": -1.0}),
    ({"published_date": "2026-01-01T01:00+02:00"}, {"created_date": "2025-12-31"}),
    ({"published_date": "20260101T101500Z"}, {"age_hours": 13.0}),
    ({"published_date": "20260101T0100+0200"}, {"age_hours": 25.0}),
    ({"published_date": "2026-01-01T10:00:00,5Z"}, {"age_hours": 13.0}),
    ({"published_date": "2026-01-01T10:00:00,0"}, {"age_hours": 14.0}),
    (
        {"published_date": "2026-13-01T00:00:00Z"},
        {"created_date": None, "age_hours": None},
    ),
]


@pytest.fixture(scope="module")
def enriched_posts(spark):
    posts = table(spark, "post_snapshots", [input_row for input_row, _ in POST_CASES])
    return with_post_features(posts, NOW).collect()


@pytest.mark.parametrize(
    "case", range(len(POST_CASES)), ids=[str(c[0]) for c in POST_CASES]
)
def test_post_features(enriched_posts, case):
    expected = POST_CASES[case][1]
    assert {name: enriched_posts[case][name] for name in expected} == expected


@pytest.mark.parametrize(
    ("threshold", "active"), [(10, [False, False, True]), (9, [False, True, True])]
)
def test_community_is_active_strictly_above_threshold(spark, threshold, active):
    input_rows = [
        {},
        {"users_active_week": 10, "description": " é "},
        {"users_active_week": 11},
    ]
    communities = table(spark, "community_snapshots", input_rows)
    rows = with_community_features(communities, NOW, threshold).collect()
    assert [row.is_active_community for row in rows] == active
    assert [row.description_length for row in rows] == [0, 3, 0]
