"""Tests for BagMinHash signatures and near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from feedlake.llm.bag_minhash import build_shingle_bags, compute_signatures
from feedlake.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from feedlake.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_doc_texts,
    sort_rows,
    prose,
    read_table_rows,
)


def bag(text, shingle_size=5):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )


def weighted_jaccard(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection / (left.total() + right.total() - intersection)


def brute_force_duplicate_clusters(rows):
    bags = {doc_id: bag(text) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in bags}
    for a, b in combinations(bags, 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and weighted_jaccard(bags[a], bags[b]) >= 0.8
        ):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                doc_id: min_id if c == max_id else c
                for doc_id, c in cluster_ids.items()
            }
    return sort_rows(cluster_ids.items())


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a " * 3, "a " * 4),
        ("a " * 700 + "b " * 5, "a " * 300 + "b " * 90 + "c"),
        (prose(1, 300), prose(1, 200) + " " + prose(2, 100)),
        ("a", "b"),
    ],
    ids=["one word", "heavy weights", "prose", "disjoint"],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    left_signature, right_signature = compute_signatures(
        build_shingle_bags(pa.array([one, other]), 1), 8_192
    )
    expected = weighted_jaccard(bag(one, 1), bag(other, 1))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "a b", "a " * 99, prose(1, 40), prose(2, 3_000)]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 240)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (
            compute_signatures(build_shingle_bags(pa.array([text]), 5), 240)[0]
            == signature
        ).all()


@pytest.mark.parametrize("block_shingles", [400_000, 8_000])
def test_clusters_match_brute_force(spark, block_shingles):
    rng = random.Random(3)
    variants = [
        apply_random_edits(prose(0, 100), rng.randint(1, 4), seed)
        for seed in range(120)
    ]
    sliding_windows = [
        " ".join(prose(1, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    repetitive_texts = ["la di da " * repeats for repeats in (20, 22, 60)]
    threshold_texts = [prose(2, 84), prose(2, 104), prose(3, 83), prose(3, 104)]
    long_texts = [prose(4, 30_000), apply_random_edits(prose(4, 30_000), 50, 1).upper()]
    texts = [
        *variants,
        *sliding_windows,
        *repetitive_texts,
        *threshold_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts, strict=True))
    similarity = Similarity(block_shingles=block_shingles)
    clusters_df = near_duplicate_classes(documents(spark, rows), similarity)
    assert sort_rows(clusters_df.collect()) == brute_force_duplicate_clusters(rows)


def test_keeps_one_row_per_cluster(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (9, text),
        (4, other_text),
        (4, other_text),
        (None, text),
    ]
    rows += [(7, None), (8, "")]
    deduplicated_rows = collect_doc_texts(drop_near_duplicates(documents(spark, rows)))
    assert deduplicated_rows == sort_rows(
        [rows[1], (4, other_text), (None, text), (7, None)]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_doc_texts(drop_near_duplicates(documents(spark, []))) == []


def test_report_matches_brute_force(spark, tiny_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(tiny_tables, "documents")
    ]
    assert sort_rows(
        near_duplicates(spark, tiny_tables).collect()
    ) == brute_force_duplicate_clusters(rows)
