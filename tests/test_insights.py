"""Tests for sketch accuracy, post summarization and sentiment analysis."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import log
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from feedlake.definitions import load_definition
from feedlake.insights.sketches import (
    approx_distinct_reach,
    approx_score_quantiles,
    daily_sketches,
    estimate_reach,
    score_quantiles,
)
from feedlake.insights.text import (
    post_summaries,
    summarize_posts,
    compute_weekly_sentiment,
)
from feedlake.schemas import POSTS
from feedlake.sources.tables import read_snapshots
from tests.compare import run_sql
from tests.rows import make_snapshot, table, values


@pytest.fixture(scope="module")
def many_posts(spark):
    """Generate two snapshots each for 60,000 posts, a third of them in one community."""
    return spark.range(120_000).selectExpr(
        "id % 60000 + 1 AS post_id",
        "id % 5000 AS creator_id",
        "if(id % 3 = 0, 'large', string(id % 10)) AS community_name",
        "bigint(pow(id % 60000, 2)) % 9973 AS score",
        "'hot' AS tag",
        "TIMESTAMP_NTZ '2026-01-12' + make_dt_interval(int(id % 14)) AS fetched_at",
        "string(id) AS source_file",
        "0 AS pos",
    )


@pytest.fixture(scope="module")
def latest_posts(awkward_tables):
    return run_sql(load_definition("latest_posts"), awkward_tables).to_pylist()


def test_merged_sketches_estimate_distinct_counts(many_posts):
    reach = estimate_reach(daily_sketches(many_posts)).where(
        "tag IS NULL AND week_start IS NULL"
    )
    assert values(reach, "sightings", "posts", "creators", "communities") == [
        (120_000, pytest.approx(60_000, rel=0.03), pytest.approx(5000, rel=0.03), 11)
    ]


def test_reach_is_within_tolerance_for_every_tag_and_week(spark, awkward_tables):
    query = """SELECT tag, week, count(*), count(DISTINCT post_id), count(DISTINCT creator_id),
        count(DISTINCT community_name)
        FROM (SELECT *, date_trunc('week', fetched_at)::DATE AS week FROM post_snapshots)
        GROUP BY CUBE (tag, week) ORDER BY ALL NULLS FIRST"""
    exact_counts = [
        tuple(row.values()) for row in run_sql(query, awkward_tables).to_pylist()
    ]
    estimates = values(approx_distinct_reach(spark, awkward_tables))
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.03)


def assert_close_in_rank(quantiles, scores):
    """Assert that quantiles have at most 1% rank error against (community, score) pairs."""
    scores_by_community = defaultdict(list)
    for name, score in sorted(scores, key=lambda pair: pair[1]):
        scores_by_community[name].append(score)
        scores_by_community[None].append(score)
    for row in quantiles.collect():
        sorted_scores = scores_by_community.pop(row.community_name)
        assert (row.posts, row.min_score, row.max_score) == (
            len(sorted_scores),
            sorted_scores[0],
            sorted_scores[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = bisect_left(sorted_scores, estimate)
            high = bisect_right(sorted_scores, estimate)
            assert (
                low < high
                and low / row.posts - 0.01 <= quantile <= high / row.posts + 0.01
            )
    assert not scores_by_community


def test_quantile_rank_error_is_within_one_percent_for_large_groups(many_posts):
    posts = many_posts.dropDuplicates(["post_id"])
    assert_close_in_rank(
        score_quantiles(many_posts), values(posts, "community_name", "score")
    )


def test_quantiles_use_deduplicated_posts_with_community_and_score(
    spark, awkward_tables, latest_posts
):
    scores = [
        (post["community_name"], post["score"])
        for post in latest_posts
        if (post["community_name"] or "").strip() and post["score"] is not None
    ]
    assert_close_in_rank(approx_score_quantiles(spark, awkward_tables), scores)


def test_empty_input_returns_grand_total_row(spark):
    empty_df = table(spark, "post_snapshots", [])
    assert values(estimate_reach(daily_sketches(empty_df))) == [
        (None, None, 0, 0, 0, 0)
    ]
    assert values(score_quantiles(empty_df), "community_name", "posts", "p50") == [
        (None, 0, None)
    ]


def tokenize_texts(*texts):
    return re.findall(r"[^\W_]{3,}", " ".join(text or "" for text in texts).lower())


def test_summaries_are_extractive_and_match_or_beat_lead_baseline(spark, tables):
    posts = run_sql(
        f"{load_definition('latest_posts')} WHERE length(body) >= 500", tables
    ).to_pylist()
    summaries = dict(values(post_summaries(spark, tables), "post_id", "summary"))
    assert summaries.keys() == {post["post_id"] for post in posts}

    term_freqs = [
        Counter(tokenize_texts(post["title"], post["body"])) for post in posts
    ]
    doc_freq = Counter(word for term_freq in term_freqs for word in term_freq)
    num_meeting_baseline = 0
    for post, term_freq in zip(posts, term_freqs, strict=True):
        summary, body_words = summaries[post["post_id"]], iter(post["body"].split())
        assert len(summary) <= 240 and all(
            word in body_words for word in summary.split()
        )
        tf_idf = {
            word: log(1 + term_freq[word]) * log(len(posts) / doc_freq[word])
            for word in term_freq
        }
        summary_coverage, lead_coverage = (
            sum(tf_idf.get(word, 0) for word in sorted(set(tokenize_texts(text))))
            for text in (summary, post["body"][: len(summary)])
        )
        num_meeting_baseline += summary_coverage >= lead_coverage
    assert num_meeting_baseline >= 0.8 * len(posts)


def test_weekly_sentiment_matches_reference(spark, awkward_tables, latest_posts):
    sentiments = defaultdict(list)
    for post in latest_posts:
        upvotes, downvotes = (
            max(post[name] or 0, 0) for name in ("upvotes", "downvotes")
        )
        counts = Counter(tokenize_texts(post["title"], post["body"]))
        signals = [(upvotes - downvotes) / (upvotes + downvotes + 4)]
        if counts["kite"] + counts["red"]:
            signals.append(
                (counts["kite"] - counts["red"]) / (counts["kite"] + counts["red"] + 4)
            )
        week_start = post["first_seen"].date() - timedelta(post["first_seen"].weekday())
        if (post["community_name"] or "").strip():
            sentiments[post["community_name"], week_start].append(fmean(signals))

    result = compute_weekly_sentiment(
        read_snapshots(spark, awkward_tables, POSTS), ["kite"], ["red"]
    )
    assert values(result, "community_name", "week_start", "negative_posts", "mood") == [
        (
            *key,
            sum(score < 0 for score in sentiments[key]),
            pytest.approx(fmean(sentiments[key])),
        )
        for key in sorted(sentiments)
    ]


def test_summary_extracts_key_sentence_from_end_of_long_post(spark):
    # These posts are synthetic.
    parts = (f"{'i' * (n % 2 + 1)} {n % 97}" for n in range(600))
    filler_text = " ".join(f"Some small talk, part {part}." for part in parts)
    key_sentence = "The tandem needs a new tandem chain."
    bodies = {
        1: f"{filler_text} {key_sentence}",
        2: filler_text,
        3: "x" * 5000,
        4: "ab " * 900,
    }
    ineligible_bodies = {5: "Short.", 6: " " * 900, 7: None}
    rows = [
        make_snapshot(post_id=n, body=body)
        for n, body in (bodies | ineligible_bodies).items()
    ]

    posts = table(spark, "post_snapshots", rows)
    summaries = dict(values(summarize_posts(posts), "post_id", "summary"))
    assert summaries.keys() == bodies.keys()
    assert all(0 < len(summary) <= 240 for summary in summaries.values())
    assert summaries[1].endswith(key_sentence)


def test_hostile_flag_requires_multiple_negative_posts(spark):
    # These posts are synthetic, including the abusive ones.
    cases = {
        "warm": (10, {"title": "Thanks, what a great idea"}),
        "rude": (10, {"body": "So. " * 3000 + "You IDIOTS post trash", "upvotes": 1}),
        "voted down": (10, {"title": "qwrt zxcv", "upvotes": 1, "downvotes": 9}),
        "one slip": (1, {"title": "stupid", "downvotes": 50}),
        "silent": (10, {"upvotes": -4}),
    }
    rows = [
        make_snapshot(
            post_id=100 * case_index + post_index, community_name=name, **post
        )
        for case_index, (name, (count, post)) in enumerate(cases.items(), 1)
        for post_index in range(count)
    ]
    sentiment_df = compute_weekly_sentiment(table(spark, "post_snapshots", 2 * rows))
    polarity_df = sentiment_df.withColumn("mood", F.signum("mood"))
    assert values(polarity_df, "community_name", "mood", "is_hostile") == [
        ("one slip", -1, False),
        ("rude", -1, True),
        ("silent", 0, False),
        ("voted down", -1, True),
        ("warm", 1, False),
    ]
