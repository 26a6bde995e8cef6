"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm.queries import repeated_passages
from feedlake.llm.repeats import deduplicate_substrings
from feedlake.llm.suffix_sort import suffix_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    read_table_rows,
)


def brute_force_repeats(rows, length):
    docs = [
        (float("inf") if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    first_seen_rank, results = {}, []
    for rank, doc_id, data in sorted(docs, key=lambda doc: doc[0]):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_rank.setdefault(data[start : start + length], rank) < rank:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append((doc_id, len(data), spans, retained_bytes))
    return sort_rows(results)


def found(result_df):
    rows = result_df.collect()
    return sort_rows(
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


@settings(database=None, deadline=None, max_examples=150)
@given(
    parts=st.lists(
        st.sampled_from([b"\0", b"\xff", b"a" * 9, b"ab" * 11, b"\x80c"]), max_size=40
    ),
    limit=st.integers(1, 60),
    shallow=st.sampled_from([0, 8, 16]),
    trie_suffixes=st.sampled_from([2, 24, 500]),
)
def test_suffix_ranks_follow_lexicographic_byte_order(
    parts, limit, shallow, trie_suffixes
):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - limit + 1, 0))
    data = np.frombuffer(text + bytes(8), np.uint8)
    ranks = suffix_ranks(data, starts, limit, shallow, trie_suffixes)
    prefixes = [text[start : start + limit] for start in starts]
    prefix_ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [
        prefix_ranks[p] for p in prefixes
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes", "hot_anchor"),
    [(50, 1 << 20, 20_000), (50, 2_000, 3), (7, 5_000, 50)],
)
def test_deduplication_matches_brute_force(spark, length, block_bytes, hot_anchor):
    rng = random.Random(1)
    passages = [prose(n, rng.randint(3, 40)) for n in range(12)] + [
        "é😀" * 20,
        "ab" * 90,
    ]
    texts = [" ".join([*rng.sample(passages, 3), prose(100 + n, 9)]) for n in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(7, 30_000),
        "q" * 49,
        "q" * 49,
        "z" * 50,
        "z" * 50,
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (None, "y" * 99),
        (None, "y" * 99),
    ]
    result_df = deduplicate_substrings(
        documents(spark, rows), length, block_bytes, hot_anchor
    )
    assert found(result_df) == brute_force_repeats(rows, length)


def test_windows_do_not_cross_document_boundaries(spark):
    text = prose(1, 30)[:80]
    rows = [(1, text[:40]), (2, text[40:]), (3, text), (4, text + text)]
    result_df = deduplicate_substrings(
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert [spans for _, _, spans, _ in found(result_df)] == [[], [], [], [(0, 160)]]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_corpus_without_text(spark, rows):
    assert found(deduplicate_substrings(documents(spark, rows))) == brute_force_repeats(
        rows, 50
    )


def test_report_matches_brute_force(spark, tiny_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(tiny_tables, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows, 50)
    ]
    assert sort_rows(repeated_passages(spark, tiny_tables).collect()) == sort_rows(
        expected
    )
