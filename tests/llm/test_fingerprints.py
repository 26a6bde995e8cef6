"""Tests comparing one-permutation MinHash fingerprints with exact Jaccard similarity."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from feedlake.llm.fingerprints import Fingerprinter, as_hex
from feedlake.sources.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, is_jvm_only


def jaccard(*texts):
    left, right = (
        {*zip(*(t.split()[i:] for i in range(5)), strict=False)} for t in texts
    )
    return len(left & right) / len(left | right)


def compute_similarities(spark, fingerprinter, pairs):
    df = create_local_dataframe(spark, pairs, "one string, other string")
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint(F.col("one")),
        fingerprinter.fingerprint(F.col("other")),
    )
    return [row[0] for row in df.select(similarity).collect()]


@pytest.mark.parametrize(
    ("bits", "words"), [(4, 16), (4, 90), (4, 900), (1, 90), (16, 90)]
)
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, bits, words):
    pairs = [
        (prose(n, words), f"{prose(n, words * 3 // 4)} {prose(n + 999, words // 4)}")
        for n in range(120)
    ]
    estimates = compute_similarities(spark, Fingerprinter(bits=bits), pairs)
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimates, pairs, strict=True)
    ]
    assert abs(mean(errors)) < 0.02
    assert mean(map(abs, errors)) < (0.08 if bits == 1 else 0.05)


def test_unrelated_texts_score_near_zero_and_long_texts_are_not_truncated(spark):
    prefix = prose(1, 20_000)
    pairs = [(f"{prefix} {prose(2, 20_000)}", f"{prefix} {prose(3, 20_000)}")]
    pairs += [(prose(n, 9), prose(n + 99, 9)) for n in range(50)]
    long_text_score, *unrelated_scores = compute_similarities(
        spark, Fingerprinter(), pairs
    )
    assert long_text_score == pytest.approx(1 / 3, abs=0.13)
    assert min(unrelated_scores) == 0 and mean(unrelated_scores) < 0.04


def test_equal_texts_have_equal_fingerprints(spark):
    fingerprinter = Fingerprinter()
    assert compute_similarities(
        spark, fingerprinter, [(text, text) for text in EDGE_CASE_TEXTS]
    ) == [1] * len(EDGE_CASE_TEXTS)
    df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)) * 2)
    result_df = df.select("text", as_hex(fingerprinter.fingerprint(F.col("text"))))
    hex_by_text = dict(result_df.distinct().collect())
    assert hex_by_text[None] == hex_by_text[""] == hex_by_text[" \t\n"]
    assert len(set(hex_by_text.values())) == len(EDGE_CASE_TEXTS) - 2
    assert {len(fingerprint) for fingerprint in hex_by_text.values()} == {128}
    assert is_jvm_only(result_df)


def test_rejects_settings_that_cannot_be_bit_packed():
    for settings in ({"bins": 100}, {"bits": 3}, {"bins": 8, "bits": 1}):
        with pytest.raises(ValueError):
            Fingerprinter(**settings)
