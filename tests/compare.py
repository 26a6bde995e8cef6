"""Helpers for comparing a job's output with its reference SQL query."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that columns and rows match in any order, with a float tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        mismatched_cols = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the output of a reference SQL query.

    If only the DataFrame has a `run_id` column, that column is excluded from the comparison and
    must hold the same non-empty value in every row.
    """
    expected = run_sql(sql, data_dir)
    actual = collect_records(result_df)
    if "run_id" in result_df.columns and "run_id" not in expected.column_names:
        run_ids = {row.pop("run_id") for row in actual}
        assert len(run_ids) <= 1 and all(run_ids)
    assert_same_rows(actual, expected.to_pylist())


def _sort_key(row: dict) -> tuple[str, str]:
    fields = sorted(row.items())
    return repr([field for field in fields if not _contains_float(field[1])]), repr(
        fields
    )


def _contains_float(value) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_contains_float, value))
    )


def _is_close(one, other) -> bool:
    if type(one) is not type(other):
        return False
    if isinstance(one, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
