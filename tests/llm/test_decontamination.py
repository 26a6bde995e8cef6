"""Tests for detecting and removing benchmark contamination by n-gram overlap."""

import pytest

from feedlake.llm.decontamination import decontaminate, find_contamination
from feedlake.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from feedlake.llm.queries import benchmark_contamination
from feedlake.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_doc_texts,
    sort_rows,
    get_physical_plan,
    prose,
    is_jvm_only,
    query_rows,
)

BENCHMARK_TEXT = "a b c d e f g h i j k l"
BENCHMARK_ITEMS = [
    (10, BENCHMARK_TEXT),
    (9, "x " + BENCHMARK_TEXT[:19]),
    (3, "Short É"),
    (3, "Short É"),
    (4, None),
    (5, "?!"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_matches_contamination_on_normalised_words(spark, broadcast_bytes):
    rows = [
        (1, "so: A,b_c\nd  E f g h i j k! then"),
        (2, "a b c d e f g h i"),
        (3, "SHORT É, short é, short-É short"),
        (4, f"{prose(1, 20_000)} c d e f g h i j k l"),
        (5, None),
        (None, "nameless item"),
        (2, "a b c d e f g h i"),
    ]
    benchmark_df = benchmark(spark, [*BENCHMARK_ITEMS, (None, "nameless item")])
    result_df = find_contamination(
        documents(spark, rows), benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert sort_rows(
        (*row[:4], list(map(tuple, row.spans))) for row in result_df.collect()
    ) == [
        (1, 13, 11, [9, 10], [(1, 12)]),
        (2, 9, 0, [], []),
        (3, 7, 4, [3], [(0, 2), (4, 6)]),
        (4, 20_010, 10, [10], [(20_000, 20_010)]),
        (5, 0, 0, [], []),
        (None, 2, 2, [], [(0, 2)]),
    ]
    assert ("BroadcastHashJoin" in get_physical_plan(result_df)) == bool(
        broadcast_bytes
    )


def test_removes_contaminated_documents_or_spans(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (None, "fine"),
        (20, "same id, other text"),
    ]
    contaminated_rows = [
        (20, f"(Before) {BENCHMARK_TEXT}. Between; short É, after."),
        (None, f"  {BENCHMARK_TEXT}"),
    ]
    df = documents(spark, clean_rows + contaminated_rows)
    assert collect_doc_texts(decontaminate(df, benchmark(spark))) == sort_rows(
        clean_rows
    )
    assert collect_doc_texts(
        decontaminate(df, benchmark(spark), remove="spans")
    ) == sort_rows([*clean_rows, (20, "(Before) Between; after."), (None, "  ")])


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_doc_texts(decontaminate(documents(spark, []), benchmark(spark))) == []
    )
    result_df = decontaminate(
        documents(spark, [(1, BENCHMARK_TEXT)]), benchmark(spark, [])
    )
    assert collect_doc_texts(result_df) == [(1, BENCHMARK_TEXT)]


def test_report_matches_reference_sql(spark, tiny_tables):
    result_df = benchmark_contamination(spark, tiny_tables)
    rows = collect_records(result_df)
    assert_same_rows(rows, query_rows(BENCHMARK_CONTAMINATION_SQL, tiny_tables))
    assert any(row["contaminated"] for row in rows) and is_jvm_only(result_df)
