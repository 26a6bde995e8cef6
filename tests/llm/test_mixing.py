"""Tests for source mixing: target sizes, sampling rates and copy counts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlake.llm.mixing import (
    count_copies,
    cyclic_weights,
    mix,
    named_weights,
    plan_mix,
)
from feedlake.llm.queries import source_mix
from tests.llm.corpus import documents, is_jvm_only


def make_corpus(spark, doc_counts):
    """Create a corpus with the given number of two-word documents for each source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, f"{source or 'none'}\x0bword ") for n, source in enumerate(sources)]
    first_word = F.expr("nullif(split(text, chr(11))[0], 'none')")
    return documents(spark, rows).withColumn("source", first_word)


def collect_approx_targets(plan_df):
    return {row.source: pytest.approx(row.target) for row in plan_df.collect()}


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights cycle in code point order: B 5, a 2, é 1, then 5 for the null source. Source "a"
    # only reaches its cap after the excess from "B" is redistributed.
    df = make_corpus(spark, {"a": 30, "B": 5, "é": 265, None: 200})
    assert collect_approx_targets(plan_mix(df, cyclic_weights([5, 2, 1]))) == {
        "B": 30,
        "a": 180,
        "é": 790 / 6,
        None: 790 * 5 / 6,
    }


def test_caps_targets_when_budget_exceeds_capacity(spark):
    df = make_corpus(spark, {"a": 2, "b": 3, None: 1})
    plan_df = plan_mix(df, named_weights({"a": 1, None: 2}), budget=10, max_repeats=2)
    assert collect_approx_targets(plan_df) == {"a": 8, "b": 0, None: 4}


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark):
    df = make_corpus(spark, {"a": 2_000, "b": 6_000})
    plan_df = plan_mix(df, named_weights({"a": 0.6, "b": 0.4}), seeds=[0])
    mixed_df = mix(df, plan_df)
    assert mixed_df.columns == [*df.columns, "_copy"]
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert {copy_counts[n] for n in range(2_000)} == {2, 3}
    assert {copy_counts[n] for n in range(2_000, 8_000)} == {0, 1}
    assert sum(copy_counts[n] for n in range(2_000)) == pytest.approx(4_800, rel=0.02)
    assert copy_counts.total() == pytest.approx(8_000, rel=0.02)

    def collect_copy_counts(docs_df, plan_df):
        return Counter(
            dict(count_copies(docs_df, plan_df).select("doc_id", "copies").collect())
        )

    assert collect_copy_counts(df.repartition(7), plan_df) == copy_counts
    assert collect_copy_counts(df, plan_df.withColumn("seed", F.lit(1))) != copy_counts


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    df = documents(spark, rows).withColumn("source", F.lit("a"))
    plan_df = plan_mix(df, cyclic_weights([1]))
    assert [row[1:] for row in count_copies(df, plan_df).collect()] == [
        (0, 0, 0, 0)
    ] * len(rows)
    assert mix(df, plan_df).isEmpty()


def test_report_sampled_sizes_are_close_to_source_targets(spark, tables):
    result_df = source_mix(spark, tables)
    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        assert row.taken <= 3 * row.size
        rows_by_source[row.source_size, row.target].append(row)
    assert sum(size for size, _ in rows_by_source) == pytest.approx(
        sum(target for _, target in rows_by_source)
    )
    for (size, target), rows in rows_by_source.items():
        assert size == sum(row.size for row in rows)
        max_stddev = sum(row.size**2 for row in rows) ** 0.5 / 2
        assert abs(sum(row.taken for row in rows) - target) < max_stddev / 2
    assert is_jvm_only(result_df)
