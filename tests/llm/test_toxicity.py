"""Tests for weakly supervised toxicity classification. All toxic examples are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm.label_model import fit_label_model
from feedlake.llm.queries import toxicity_scores
from feedlake.llm.toxicity import (
    _Examples,
    _select_discriminative_terms,
    drop_toxic,
    train_toxicity_model,
)
from feedlake.llm.voters import words_to_terms
from feedlake.sources.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_doc_texts,
    sort_rows,
    prose,
    read_table_rows,
)


def score_texts(spark, model, texts):
    scores_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scores_df.collect())]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = [(0.7, 0.02), (0.6, 0.05), (0.5, 0.01), (0.5, 0.2)]
    votes = [
        rng.random(len(true_labels)) < np.where(true_labels, *rates)
        for rates in vote_rates
    ]
    votes.append(votes[3] & (rng.random(len(true_labels)) < 0.9))
    patterns, counts = np.unique(np.stack(votes, axis=1), axis=0, return_counts=True)
    initial_probs = 1 - 0.5 ** patterns.sum(axis=1)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), initial_probs
    )

    assert model.prior == pytest.approx(0.2, abs=0.04)
    assert model.accuracies == pytest.approx(
        [true_labels[vote].mean() for vote in votes], abs=0.07
    )
    assert model.correlations[3, 4] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    single_vote_prob, correlated_votes_prob = model.posterior(
        np.array([[0, 0, 0, 1, 0], [0, 0, 0, 1, 1]], bool)
    )
    assert correlated_votes_prob == pytest.approx(
        single_vote_prob, abs=0.03
    ), "an echo is no further evidence"


def test_classifier_learns_terms_not_covered_by_labelling_functions(spark):
    rng = random.Random(1)
    insults = ["idiot", "stupid", "loser", "pathetic", "scum", "vile", "zorxwick"]
    suffixes = [" " + " ".join(rng.sample(insults, 4)) for _ in range(800)]
    texts = [prose(n, 60) + suffix * (n % 8 == 0) for n, suffix in enumerate(suffixes)]
    model = train_toxicity_model(documents(spark, enumerate(texts)))
    long_text = prose(-1, 30_000)
    unseen_texts = [
        "You STUPID, vile loser!",
        "zorxwick " * 4,
        long_text,
        long_text + " idiot scum" * 2,
    ]
    known_score, learned_score, long_clean_score, long_toxic_score = score_texts(
        spark, model, unseen_texts
    )
    assert (
        min(known_score, learned_score, long_toxic_score) > 0.5
        and long_clean_score < 0.1
    )


def test_learns_foreign_language_stems_from_labels(spark):
    suffixes = [f" wözch{prose(n, 1)} Wözch{prose(-n, 1)}" for n in range(400)]
    texts = [prose(n, 60) + suffix * (n % 10 == 0) for n, suffix in enumerate(suffixes)]
    label_rows = [(n, int(n % 10 == 0)) for n in range(150)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 500), (None, "calm"), (None, "calm")]
    df = documents(
        spark, [*enumerate(texts), *edge_case_rows, (600, "WÖZCHYQ and wözchxx")]
    )
    retained_rows = collect_doc_texts(
        drop_toxic(df, train_toxicity_model(df, labels_df, sample_rows=300))
    )
    assert retained_rows == sort_rows(
        [(n, text) for n, text in enumerate(texts) if n % 10] + edge_case_rows
    )


def test_benign_words_in_duplicated_toxic_text_cause_no_false_positives(spark):
    duplicated_text = f"{prose(-1, 40)} wözcha {'kite ' * 5}"
    toxic_texts = [f"{duplicated_text} {prose(n, n % 3)}" for n in range(400)]
    toxic_texts += [
        f"{prose(n, 60)} wözch{prose(n, 1)} wözch{prose(-n, 1)}"
        for n in range(400, 430)
    ]
    clean_texts = [
        prose(n, 60) + " kite" * 4 * (n % 20 == 0) for n in range(430, 1_200)
    ]
    label_rows = [(n, int(n < len(toxic_texts))) for n in range(0, 1_200, 3)]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    df = documents(spark, enumerate(toxic_texts + clean_texts))
    retained_rows = collect_doc_texts(
        drop_toxic(df, train_toxicity_model(df, labels_df))
    )
    assert retained_rows == sort_rows(enumerate(clean_texts, len(toxic_texts)))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_keeps_all_rows_of_non_toxic_corpus(spark, texts):
    df = documents(spark, enumerate(texts))
    model = train_toxicity_model(
        df, create_local_dataframe(spark, [], "doc_id bigint, toxic int")
    )
    assert collect_doc_texts(drop_toxic(df, model)) == sort_rows(enumerate(texts))
    assert all(
        0 <= score < 0.3 for score in score_texts(spark, model, [None, "anything"])
    )


def test_held_out_f1_score_meets_threshold(spark, tables):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(tables, "labels")
    }
    rows = toxicity_scores(spark, tables).collect()
    assert len(rows) == len(read_table_rows(tables, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    outcomes = [(row.predicted, labels_by_id[row.doc_id]) for row in held_out_rows]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.85


def get_retained_ids_with_long_duplicates(
    spark, num_suffix_words, others_with_its_insult
):
    """Filter 600 texts (200 long toxic duplicates, 60 other toxic, 340 clean) and return retained IDs."""
    duplicated_text = f"{prose(-1, 3_000)} wözcha"
    toxic_texts = [
        f"{duplicated_text} {prose(n, num_suffix_words)}" for n in range(200)
    ]
    toxic_texts += [
        f"{prose(n, 60)} quexh{prose(n, 1)} quexh{prose(-n, 1)}"
        for n in range(200, 230)
    ]
    toxic_texts += [f"{prose(n, 60)} stupid vile loser" for n in range(230, 260)]
    if others_with_its_insult:
        num_with_insult = 200 + others_with_its_insult
        toxic_texts = [
            text + " wözcha" * 4 * (n < num_with_insult)
            for n, text in enumerate(toxic_texts)
        ]
    clean_texts = [prose(n, 60) for n in range(260, 600)]
    label_rows = [(n, int(n < len(toxic_texts))) for n in range(0, 600, 2)]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    df = documents(spark, enumerate(toxic_texts + clean_texts))
    return sorted(
        n
        for n, _ in collect_doc_texts(
            drop_toxic(df, train_toxicity_model(df, labels_df))
        )
    )


@pytest.mark.parametrize("own_words", [0, 2])
def test_long_duplicated_text_does_not_displace_other_toxic_terms(spark, own_words):
    retained_ids = get_retained_ids_with_long_duplicates(
        spark, own_words, others_with_its_insult=6
    )
    assert retained_ids == list(range(260, 600))


def test_drops_duplicates_whose_toxic_term_appears_in_no_other_document(spark):
    assert (
        min(get_retained_ids_with_long_duplicates(spark, 0, others_with_its_insult=0))
        == 260
    )


def test_selects_all_discriminative_terms_without_overweighting_duplicates(spark):
    vocabulary = [f"q{n}" for n in range(9_000)]
    rows = [(" ".join([*vocabulary, "kite"]), 1.0)] * 20 + [("a kite", 0.0)]
    rows += [(f"zorxwick {n}", 1.0) for n in range(5)] + [
        ("the word zorxwick", 0.0)
    ] * 20
    examples_df = create_local_dataframe(spark, rows, "text string, target double")
    terms = _select_discriminative_terms(examples_df, min_positives=2)
    assert np.isin(words_to_terms([*vocabulary, "zorxwick"]), terms).all()
    assert not np.isin(words_to_terms(["kite"]), terms).any()
    assert np.diff(
        _Examples(examples_df, terms).bounds
    ).all(), "every term has its column"
