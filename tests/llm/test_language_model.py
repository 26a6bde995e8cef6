"""Tests for the maximum-entropy language model: counts, normalisation and held-out scores."""

import math
import pickle
import random
from collections import Counter

import numpy as np
import pytest

from feedlake.llm.language_model import train_language_model
from feedlake.llm.maxent import MaxEnt, MaxEntShape
from feedlake.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    read_table_rows,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def compute_unigram_stats(training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def compute_text_stats(text):
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        return len(token_counts), sum(map(bool, token_counts)), pytest.approx(score)

    return counts.total(), compute_text_stats


def test_next_output_probabilities_sum_to_one():
    shape = MaxEntShape(classes=6, hash_bits=8)
    rng = np.random.default_rng(0)
    model = MaxEnt(shape, rng.integers(1, 50, shape.outputs))
    model.learn(np.tile([3, 20, 7, 35], 2_000), np.array([8_000]))
    sequences = np.array([[3, 20, output] for output in range(shape.outputs)])
    probs = (
        10 ** model.log10_chances(sequences.ravel(), np.full(len(sequences), 3))[2::3]
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5)
    assert probs[7] > 0.9


@pytest.mark.parametrize("max_broadcast_words", [1 << 22, 300])
def test_counts_are_exact_regardless_of_broadcast_limit(spark, max_broadcast_words):
    train_rows = [
        *enumerate([prose(1, 30_000), "A a É é", *EDGE_CASE_TEXTS]),
        (None, "a"),
        (None, "a"),
    ]
    model = train_language_model(
        documents(spark, train_rows), rounds=1, max_broadcast_words=max_broadcast_words
    )
    total_tokens, compute_text_stats = compute_unigram_stats(
        text for _, text in train_rows
    )
    rows = [*train_rows, (99, prose(2, 500))]
    scored_rows = sort_rows(model.score(documents(spark, rows)).collect())
    assert model.tokens == total_tokens
    assert [row[:4] for row in scored_rows] == [
        (i, *compute_text_stats(text)) for i, text in sort_rows(rows)
    ]
    assert all(-math.inf < row[4] < 0 for row in scored_rows)


def test_skip_gram_features_learn_dependencies_across_a_random_word(spark):
    rng = random.Random(1)

    def make_text(shift):
        pair_ids = [rng.randrange(20) for _ in range(50)]
        return " ".join(
            f"open{n} {prose(rng.random(), 1)} close{(n + shift) % 20}"
            for n in pair_ids
        )

    model = train_language_model(
        documents(spark, [(n, make_text(0)) for n in range(600)])
    )
    held_out_df = documents(spark, [(1, make_text(0)), (2, make_text(1))])
    matched, mismatched = sort_rows(model.score(held_out_df).collect())
    assert matched[4] - matched[3] > 50
    assert matched[4] - matched[3] > mismatched[4] - mismatched[3] + 50


@pytest.mark.parametrize("classes", [2, 6])
def test_probabilities_sum_to_one_when_vocabulary_exceeds_output_size(classes):
    shape = MaxEntShape(classes=classes, hash_bits=12)
    rng = np.random.default_rng(0)
    model = MaxEnt(shape, rng.integers(1, 50, 1_000))
    model.learn(np.tile([3, 200, 777, 35], 20_000), np.array([80_000]))
    sequences = np.array([[3, 200, word_id] for word_id in range(1_000)])
    probs = (
        10 ** model.log10_chances(sequences.ravel(), np.full(len(sequences), 3))[2::3]
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5)
    assert probs[777] > 0.9


@pytest.mark.parametrize("max_broadcast_words", [1 << 22, 1_000])
def test_learns_bigrams_of_less_frequent_words_with_shared_prefix(
    spark, max_broadcast_words
):
    frequent_words = " ".join(f"w{n}" for n in range(1_000))
    bigrams = [f"zzleft{n} zzright{n}" for n in range(10)]
    train_df = documents(
        spark, enumerate([frequent_words] * 60 + bigrams * 50 + [prose(1, 2_000)])
    )
    model = train_language_model(train_df, max_broadcast_words=max_broadcast_words)
    mismatched_bigrams = [f"zzleft{n} zzright{(n + 1) % 10}" for n in range(10)]
    rows = sorted(
        model.score(documents(spark, enumerate(bigrams + mismatched_bigrams))).collect()
    )
    assert sum(row.score for row in rows[:10]) > sum(row.score for row in rows[10:]) + 3


def test_unpickled_model_keeps_dtype_and_alignment_for_fast_updates():
    model = MaxEnt(MaxEntShape(classes=6, hash_bits=8), np.ones(100))
    model.learn(np.arange(100), np.array([100]))
    restored = pickle.loads(pickle.dumps(model, pickle.HIGHEST_PROTOCOL))
    assert restored.uses.dtype is np.dtype(np.float64)
    assert restored.weights.ctypes.data % 128 == 0
    assert np.array_equal(restored.weights, model.weights)
    assert np.array_equal(restored.uses, model.uses)


def test_row_wise_weight_updates_match_numpy_add_at():
    class ReferenceMaxEnt(MaxEnt):
        def _add(self, errors, rows, weights, steps, is_repeated):
            np.add.at(self.weights, rows, errors * steps[:, None])

    word_ids = np.random.default_rng(0).zipf(1.1, 10_000) % 5_000
    models = [
        cls(MaxEntShape(), np.bincount(word_ids) + 1)
        for cls in (MaxEnt, ReferenceMaxEnt)
    ]
    for model in models:
        model.learn(word_ids, np.full(100, 100))
    assert models[0].weights.any()
    assert np.array_equal(models[0].weights, models[1].weights)


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_language_model(documents(spark, []), rounds=1)
    [row] = model.score(documents(spark, [(1, "some words")])).collect()
    assert row[:4] == (1, 3, 0, 0) and -math.inf < row.score < 0
    assert model.score(documents(spark, [])).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}
    rows = language_model_scores(spark, tables).collect()
    total_tokens, compute_text_stats = compute_unigram_stats(
        texts[row.doc_id] for row in rows if not row.held_out
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == compute_text_stats(
            texts[row.doc_id]
        )
        assert row.train_tokens == total_tokens
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows)
    assert gain / sum(row.n_tokens for row in held_out_rows) > 0.1
