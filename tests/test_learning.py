"""Evaluate models on held-out data and check that it does not leak into training."""

from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlake.definitions import load_definition
from feedlake.evaluation.offline import compute_roc_auc
from feedlake.functions.vectors import dot
from feedlake.learning import collaborative
from feedlake.learning.categories import category_classifier
from feedlake.learning.clusters import assign_clusters, post_topics, taste_segments
from feedlake.learning.collaborative import FactorModel, collaborative_model
from feedlake.learning.embeddings import (
    embed_content,
    embedding_backlog,
    encode_with_terms,
    fit_term_vectors,
    read_embeddings,
    read_item_texts,
)
from feedlake.learning.likes import TRAINING_CUTOFF, like_classifier
from feedlake.learning.moods import post_moods, aggregate_weekly_sentiment
from feedlake.learning.policy import feedback_policy, learn_policy
from feedlake.operators.vectors import unit_vectors
from feedlake.ratings.current import read_community_ratings
from feedlake.sources.tables import SCHEMAS, read_table, table_path
from feedlake.sources.workspace import create_local_dataframe
from tests.compare import assert_matches_sql, assert_same_rows, collect_records, run_sql
from tests.costs import count_shuffled_rows
from tests.rows import (
    at,
    make_clustered_vectors,
    day,
    make_snapshot,
    table,
    values,
    make_vector_dataframe,
    write_tables,
)


def copy_and_transform_tables(tables_dir: str, folder: Path, **changes) -> str:
    """Copy all tables to `folder`, applying the per-table row transforms in `changes`."""
    for table_name in SCHEMAS:
        arrow_table = pq.read_table(table_path(tables_dir, table_name))
        if table_name in changes:
            updated_rows = [
                row | changes[table_name](row) for row in arrow_table.to_pylist()
            ]
            arrow_table = pa.Table.from_pylist(updated_rows, arrow_table.schema)
        pq.write_table(arrow_table, table_path(str(folder), table_name))
    return str(folder)


def assert_only_ratings_differ(left_df, right_df):
    assert_same_rows(
        collect_records(left_df.drop("rating")),
        collect_records(right_df.drop("rating")),
    )
    assert values(left_df.drop("score")) != values(right_df.drop("score"))


def check_clusters_and_get_variance_ratio(clusters_df, label_col, vectors):
    """Check distances and assignments; return the ratio of within-cluster to total variance."""
    rows = values(clusters_df, clusters_df.columns[0], label_col, "distance")
    keys, labels, distances = zip(*rows, strict=True)
    assert set(keys) == vectors.keys()
    points, labels = np.array([vectors[key] for key in keys]), np.array(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[np.arange(len(keys)), labels])
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    return np.square(distances).sum() / np.square(points - points.mean(axis=0)).sum()


def test_segments_explain_preference_variance(spark, tables, tmp_path):
    users = run_sql(
        f"{load_definition('preference_vectors')} WHERE likes >= 5", tables
    ).to_pylist()
    preferences = {
        user["user_id"]: np.array(user["liked_mean"]) / user["consistency"]
        for user in users
    }
    assert (
        check_clusters_and_get_variance_ratio(
            taste_segments(spark, tables, str(tmp_path)), "segment", preferences
        )
        <= 0.7
    )
    assert spark.read.parquet(str(tmp_path / "segment_centres")).count() == 8


def test_topics_explain_most_post_embedding_variance(spark, tables, tmp_path):
    posts = run_sql(
        f"{load_definition('unit_vectors')} WHERE post_id IS NOT NULL", tables
    ).to_pylist()
    vectors = {post["post_id"]: post["vector"] for post in posts}
    assert (
        check_clusters_and_get_variance_ratio(
            post_topics(spark, tables, str(tmp_path)), "topic", vectors
        )
        <= 0.5
    )
    assert spark.read.parquet(str(tmp_path / "topic_centres")).count() == 20
    weekly_df = (
        spark.read.parquet(str(tmp_path / "weekly_topics"))
        .groupBy("week_start")
        .sum("share")
    )
    assert [share for _, share in weekly_df.collect()] == pytest.approx([1, 1, 1, 1])


def test_clustering_is_independent_of_partitioning(spark, tmp_path):
    points_df = make_vector_dataframe(
        spark, make_clustered_vectors(200, 5, seed=1, noise=2), "id"
    )
    baseline_df = assign_clusters(points_df, "id", "group", 4, str(tmp_path / "one"))
    repartitioned_df = assign_clusters(
        points_df.repartition(7), "id", "group", 4, str(tmp_path / "other")
    )
    assert values(baseline_df, "id", "group") == values(repartitioned_df, "id", "group")


def test_factor_model_predicts_held_out_ratings_without_leakage(
    spark, tables, tmp_path
):
    scored_df = collaborative_model(spark, tables, str(tmp_path / "out"))
    assert compute_roc_auc(scored_df) > 0.55

    recommendations_df = spark.read.parquet(
        str(tmp_path / "out" / "collaborative_recommendations")
    )
    assert values(
        recommendations_df.groupBy("user_id").count().select("count").distinct()
    ) == [(10,)]
    ratings_df = read_community_ratings(spark, tables)
    assert recommendations_df.join(ratings_df, ["user_id", "community_name"]).isEmpty()

    held_out_keys = set(values(scored_df, "user_id", "community_name"))

    def flip_held_out_rating(row):
        is_held_out = (
            row["rating"] and (row["user_id"], row["community_name"]) in held_out_keys
        )
        return {"rating": -row["rating"]} if is_held_out else {}

    rescored_df = collaborative_model(
        spark,
        copy_and_transform_tables(
            tables, tmp_path, community_ratings=flip_held_out_rating
        ),
    )
    assert_only_ratings_differ(rescored_df, scored_df)


def test_fitting_user_factors_shuffles_one_aggregated_row_per_user(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ratings_df = session.range(2_000).selectExpr(
        "string(id div 40) AS user_id",
        "string(id % 97) AS community_name",
        "if(hash(id) > 0, 1, -1) AS rating",
    )
    shuffle_counts = []
    original_checkpoint = collaborative.checkpoint

    def checkpoint_spy(df):
        if df.columns == ["user_id", "factors", "bias"]:
            shuffle_counts.append(count_shuffled_rows(df))
        return original_checkpoint(df)

    def fit_user_factors():
        users = values(FactorModel.fit(ratings_df, rank=2, sweeps=1).users)
        return np.array([[*factors, bias] for _, factors, bias in users])

    monkeypatch.setattr(collaborative, "checkpoint", checkpoint_spy)
    factors_with_broadcast = fit_user_factors()
    assert shuffle_counts == [50]
    monkeypatch.setattr(collaborative, "BROADCAST_BYTES", 0)
    assert fit_user_factors() == pytest.approx(factors_with_broadcast)
    assert shuffle_counts[1] <= 2 * 2_000 + 97 + 50


def test_like_classifier_predicts_future_ratings_without_leakage(
    spark, tables, tmp_path
):
    scored_df = like_classifier(spark, tables)
    assert compute_roc_auc(scored_df) >= 0.62
    assert all(0 < row["score"] < 1 for row in collect_records(scored_df))

    def flip_held_out_rating(row):
        is_held_out = row["rating"] and row["rated_at"] >= TRAINING_CUTOFF
        return {"rating": -row["rating"]} if is_held_out else {}

    def inflate_future_score(row):
        return {"score": 10**6} if row["fetched_at"] >= TRAINING_CUTOFF else {}

    transforms = {
        "post_ratings": flip_held_out_rating,
        "community_ratings": flip_held_out_rating,
        "post_snapshots": inflate_future_score,
    }
    rescored_df = like_classifier(
        spark, copy_and_transform_tables(tables, tmp_path, **transforms)
    )
    assert_only_ratings_differ(rescored_df, scored_df)


def test_category_classifier_uses_only_training_labels(spark, tables, tmp_path):
    predictions_df = category_classifier(spark, tables)
    is_correct = [
        row["predicted"] == row["label"]
        for row in collect_records(predictions_df.where("split = 'test'"))
    ]
    assert len(is_correct) >= 50 and np.mean(is_correct) >= 0.7
    assert predictions_df.where("predicted IS NULL").isEmpty()

    def corrupt_test_label(row):
        is_test = sha256(row["community_name"].encode()).hexdigest() < "4"
        return {"category": "nonsense"} if is_test else {}

    rerun_df = category_classifier(
        spark,
        copy_and_transform_tables(
            tables, tmp_path, community_categories=corrupt_test_label
        ),
    )
    columns = ("community_name", "predicted")
    assert values(rerun_df, *columns) == values(predictions_df, *columns)


def test_embedding_backlog_is_complete_and_fills_batches(spark, awkward_tables):
    backlog_df = embedding_backlog(spark, awkward_tables)
    expected_sql = load_definition("items_without_vectors")
    assert_matches_sql(backlog_df.drop("batch_no"), expected_sql, awkward_tables)
    batch_sizes = Counter(values(backlog_df, "batch_no", "item_kind"))
    assert (
        len({batch_no for batch_no, _ in batch_sizes}) == len(batch_sizes)
        and max(batch_sizes.values()) == 100
    )
    assert (
        max(
            Counter(
                kind for (_, kind), size in batch_sizes.items() if size < 100
            ).values()
        )
        == 1
    )


def test_learned_embeddings_are_similar_to_held_out_embeddings(spark, tables):
    texts_df = read_item_texts(spark, tables)
    stored_df = read_embeddings(spark, tables)
    is_held_out = F.crc32("item_key") < 2**32 // 5
    learned_df = encode_with_terms(
        texts_df.where(is_held_out),
        fit_term_vectors(texts_df.where(~is_held_out), stored_df),
    )
    join_keys = ["item_kind", "item_key"]
    joined_df = learned_df.join(unit_vectors(stored_df, *join_keys), join_keys)
    assert joined_df.agg(F.avg(dot("embedding", "vector"))).first()[0] > 0.65


def test_embed_content_adds_only_missing_embeddings_and_is_idempotent(
    spark, tiny_tables, tmp_path
):
    def fake_encoder(texts):
        assert len(texts) <= 100
        return [[float(len(text))] * 32 for text in texts]

    missing_sql = f"SELECT * EXCLUDE (input_text) FROM ({load_definition('items_without_vectors')})"
    for folder, encoder in (("terms", None), ("model", fake_encoder)):
        added_df = embed_content(spark, tiny_tables, str(tmp_path / folder), encoder)
        valid_df = unit_vectors(added_df, "item_kind", "item_key", "reason").drop(
            "vector"
        )
        assert_matches_sql(valid_df, missing_sql, tiny_tables)
    assert embed_content(
        spark, tiny_tables, str(tmp_path / "model"), fake_encoder
    ).isEmpty()


def test_explore_share_increases_as_recommender_accuracy_decreases(spark):
    def make_trials(user_id, num_correct, num_incorrect):
        return [
            {
                "user_id": user_id,
                "predicted": predicted,
                "answer": predicted * agreement,
            }
            for predicted in (1, -1)
            for agreement in num_correct * [1] + num_incorrect * [-1] + [0]
        ]

    trials = (
        make_trials("understood", 28, 2)
        + make_trials("usual", 20, 10)
        + make_trials("misjudged", 5, 25)
    )
    ratings_df = table(spark, "community_ratings", [("untested", "kites", 1, at())])
    policy_df = learn_policy(table(spark, "validation_trials", trials), ratings_df)
    shares = dict(values(policy_df, "user_id", "explore_share"))
    assert (
        shares["understood"]
        < shares["usual"]
        < shares["untested"]
        < 0.5
        < shares["misjudged"]
        < 1
    )

    reward_gap = (28 - 2 + 8 * (54 - 38) / 92) / (30 + 8)
    assert shares["understood"] == pytest.approx(1 / (2 + np.sqrt(2 * 60) * reward_gap))


def test_feedback_policy_predicts_held_out_answers(spark, tables, tmp_path):
    def mask_held_out_answer(row):
        return {"answer": None} if row["asked_at"] >= TRAINING_CUTOFF else {}

    policy_df = feedback_policy(
        spark,
        copy_and_transform_tables(
            tables, tmp_path, validation_trials=mask_held_out_answer
        ),
    )
    policy_by_user = {row["user_id"]: row for row in collect_records(policy_df)}
    held_out_sql = f"FROM validation_trials WHERE answer IN (1, -1) AND asked_at >= '{TRAINING_CUTOFF}'"
    liked, predicted_rates, action_probs = [], [], []
    for trial in run_sql(held_out_sql, tables).to_pylist():
        policy = policy_by_user[trial["user_id"]]
        is_exploit = trial["predicted"] == 1
        liked.append(trial["answer"] == 1)
        predicted_rates.append(policy["exploit_rate" if is_exploit else "explore_rate"])
        action_probs.append(
            1 - policy["explore_share"] if is_exploit else policy["explore_share"]
        )

    assert np.mean(np.square(np.subtract(predicted_rates, liked))) < 0.9 * np.var(liked)
    assert np.average(liked, weights=action_probs) > np.mean(liked) + 0.1


def test_like_probability_is_one_half_without_training_ratings(job):
    scored_df = job("like_classifier", post_ratings=[("ash", 1, -1, TRAINING_CUTOFF)])
    assert values(scored_df) == [("ash", 1, -1, 0.5)]


def test_embed_content_skips_items_whose_vectors_arrive_between_runs(spark, tmp_path):
    def run_embedding(run_name, post_ids, ids_with_vectors):
        tables_dir = write_tables(
            tmp_path / run_name,
            post_snapshots=[
                make_snapshot(post_id=post_id, title="red kite") for post_id in post_ids
            ],
            post_vectors=[(post_id, [1.0] * 32, at()) for post_id in ids_with_vectors],
        )
        return values(
            embed_content(spark, tables_dir, str(tmp_path / "out")), "item_key"
        )

    assert run_embedding("first", post_ids=[1, 2], ids_with_vectors=[1]) == [("2",)]
    assert run_embedding("second", post_ids=[1, 2, 3, 4], ids_with_vectors=[1, 3]) == [
        ("4",)
    ]


def test_classifies_sentiment_and_abuse_in_held_out_posts(spark, tables):
    labels_df = read_table(spark, tables, "post_labels").withColumnRenamed(
        "mood", "true_mood"
    )
    predictions_df = (
        post_moods(spark, tables).where("held_out").join(labels_df, "post_id")
    )
    assert predictions_df.agg(F.avg(F.expr("int(mood = true_mood)"))).first()[0] > 0.6
    abuse_labelled_df = predictions_df.where("abusive IS NOT NULL")
    scored_df = abuse_labelled_df.selectExpr(
        "if(abusive, 1, -1) AS rating", "abuse_chance AS score"
    )
    assert compute_roc_auc(scored_df) > 0.8


def test_posts_default_to_neutral_and_non_abusive_without_labels(job):
    predictions_df = job("post_moods", post_texts=[(1, None, at(), None, None)])
    assert values(predictions_df, "mood", "mood_score", "abuse_chance") == [(0, 0, 0)]


def test_community_is_hostile_only_when_abuse_far_exceeds_site_baseline(spark):
    post_counts = {"rough": (12, 8), "usual": (10, 90), "tiny": (1, 0), None: (2, 127)}
    rows = [
        (name, at(days=1), -abuse_prob, abuse_prob)
        for name, (num_abusive, num_non_abusive) in post_counts.items()
        for abuse_prob in [1.0] * num_abusive + [0.0] * num_non_abusive
    ]
    schema = "community_name string, published_at timestamp_ntz"
    schema += ", mood_score double, abuse_chance double"
    sentiment_df = aggregate_weekly_sentiment(
        create_local_dataframe(spark, rows, schema)
    )
    assert values(
        sentiment_df, "community_name", "week_start", "site_abusive_share", "is_hostile"
    ) == [
        ("rough", day(), 0.1, True),
        ("tiny", day(), 0.1, False),
        ("usual", day(), 0.1, False),
    ]
