"""Tests for boilerplate line removal and the LSM-style index of line counts."""

import pytest

from feedlake.llm.definitions import COMMON_LINES_SQL
from feedlake.llm.lines import (
    LineIndex,
    drop_common_lines,
    find_common_lines,
    explode_line_hashes,
)
from feedlake.llm.queries import common_lines
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import documents, collect_doc_texts, sort_rows, query_rows


def test_removes_lines_that_reach_document_frequency_threshold(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        (1, "Menu\n\nown\n MENU\t\r"),
        (2, "\x0bmenu\n\nÉ\ntwice\ntwice"),
        (None, "menu"),
        (4, "\né\ntwice\n\xa0menu"),
        (4, "\né\ntwice\n\xa0menu"),
        (5, None),
        (6, f"é\n{long_text}\nmenu"),
    ]
    assert sort_rows(
        find_common_lines(documents(spark, rows), min_documents=3).collect()
    ) == [
        (1, 4, [0, 3], "\nown"),
        (2, 5, [0], "\nÉ\ntwice\ntwice"),
        (4, 4, [], rows[3][1]),
        (4, 4, [], rows[3][1]),
        (5, 1, [], ""),
        (6, 20_002, [20_001], f"é\n{long_text}"),
        (None, 1, [0], ""),
    ]


def test_drop_common_lines_preserves_rows_and_columns(spark):
    df = documents(spark, [(1, "ad\ntext"), (2, "ad"), (3, None)])
    assert collect_doc_texts(drop_common_lines(df, 2, batches=1)) == [
        (1, "text"),
        (2, ""),
        (3, None),
    ]
    assert collect_doc_texts(drop_common_lines(documents(spark, []), batches=1)) == []


def test_index_counts_persist_across_batches_compactions_and_restarts(spark, tmp_path):
    def open_index():
        return LineIndex(
            spark, str(tmp_path / "it's an index"), min_documents=3, fan_in=2
        )

    texts = ["a\nb", "a\nc", "a\nb", "a\nc", "b\na"]
    levels = []
    for batch_id, text in enumerate(texts):
        index, lines_df = open_index(), explode_line_hashes(
            documents(spark, [(batch_id, text)])
        )
        index.add(lines_df, batch_id)
        index.add(lines_df, batch_id)
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    latest_run_df = spark.read.parquet(f"{index.folder}/{index.runs[-1].name}")
    assert (
        latest_run_df.count() == 1
    ), "a line that the runs have settled is not stored again"
    assert collect_doc_texts(
        open_index().strip(documents(spark, [(9, "a\nb\nc\nd")]))
    ) == [(9, "c\nd")]
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(ValueError, match="batch 5 must come before"):
        index.add(lines_df, 7)
    with pytest.raises(ValueError, match="counts up to 3"):
        LineIndex(spark, index.folder, min_documents=4)


def test_report_matches_reference_sql(spark, tables):
    rows = collect_records(common_lines(spark, tables))
    assert_same_rows(rows, query_rows(COMMON_LINES_SQL, tables))
    assert any(row["n_dropped"] for row in rows)
