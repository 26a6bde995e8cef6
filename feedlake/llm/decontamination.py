"""Detect and remove benchmark contamination in training documents using only built-in functions.

The benchmark's word n-grams are hashed and broadcast if they fit the size threshold; a larger
benchmark falls back to a shuffle join. Every sliding window of every document is looked up by hash,
and each match is verified against the actual words to rule out hash collisions.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. An
item shorter than the window yields one n-gram of all its words. Null texts and texts without words
match nothing.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.expressions import (
    ascii_lower,
    left_join_lookup,
    document_key,
    let,
    text_or_empty,
    with_text,
)
from feedlake.sources.workspace import BROADCAST_BYTES, broadcast_if_small

WINDOW_WORDS = 10

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by an n-gram of a `benchmark` item.

    Returns `doc_id`, `n_words`, `n_hit`, `items` (the distinct matched `item_id`s, sorted)
    and `spans` (the runs of matched words, as zero-based `start` and exclusive `end`).

    Rows are deduplicated by id and text; a null id is treated like any other id. An item with a
    null id still matches but is not listed. Other columns are ignored. Either table may be empty.
    """
    matches = _match_benchmark_ngrams(documents, benchmark, ngram_size, broadcast_bytes)
    return matches.select("document.doc_id", "n_words", "n_hit", "items", "spans")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    ngram_size: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop contaminated documents, or remove their matched words and trailing separators.

    All columns and all clean rows are preserved, including duplicates and nulls.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}; choose 'documents' or 'spans'")
    contaminated = _match_benchmark_ngrams(
        documents, benchmark, ngram_size, BROADCAST_BYTES
    ).where("n_hit > 0")
    span_lookup = broadcast_if_small(contaminated.select("document", "spans"))
    joined, spans_col = left_join_lookup(documents, document_key(), span_lookup)
    is_clean = F.col(spans_col).isNull()
    if remove == "documents":
        return joined.where(is_clean).drop(spans_col)
    text = F.when(is_clean, F.col("text")).otherwise(
        _remove_spans(F.col("text"), F.col(spans_col))
    )
    return with_text(joined, text).drop(spans_col)


def _tokenize() -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(f"[^{_SEPARATORS}]+"), 0
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct `ngram` with its `hash` and the `items` that contain it."""
    items = benchmark.select("item_id", _tokenize().alias("words")).where(
        "size(words) > 0"
    )
    start_expr = (
        f"explode(sequence(1, greatest(size(words) - {ngram_size} + 1, 1))) AS start"
    )
    return (
        items.selectExpr("*", start_expr)
        .groupBy(F.slice("words", "start", ngram_size).alias("ngram"))
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("hash", F.xxhash64("ngram"))
    )


def _match_benchmark_ngrams(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int, broadcast_bytes: int
) -> DataFrame:
    ngrams = broadcast_if_small(
        _build_benchmark_ngrams(benchmark, ngram_size), broadcast_bytes
    )
    lengths = ngrams.agg(F.collect_set(F.size("ngram"))).first()[0] or [ngram_size]
    windows = (
        documents.select(document_key().alias("document"), _tokenize().alias("words"))
        .selectExpr("*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS start")
        .withColumn("length", F.explode(F.lit(sorted(lengths))))
        .selectExpr(
            "document",
            "start",
            "CAST(size(words) AS bigint) AS n_words",
            "slice(words, start + 1, length) AS seen",
        )
    )
    # Avoid an equality predicate, which would make the word arrays part of the join key.
    is_exact_match = F.array_contains(F.array("ngram"), F.col("seen"))
    joined = windows.join(
        ngrams, (F.xxhash64("seen") == F.col("hash")) & is_exact_match, "left"
    )

    # Keep each document's first window even if unmatched, so the same pass yields word counts.
    hit_expr = "IF(ngram IS NULL, NULL, struct(start, start + size(ngram) - 1 AS last))"
    per_document = (
        joined.where("ngram IS NOT NULL OR start = 0")
        .groupBy("document", "n_words")
        .agg(
            F.collect_set(F.expr(hit_expr)).alias("hits"),
            F.collect_set("items").alias("items"),
        )
    )
    hit_positions = F.flatten(
        F.transform("hits", lambda hit: F.sequence(hit["start"], hit["last"]))
    )
    return per_document.withColumn(
        "covered", F.sort_array(F.array_distinct(hit_positions))
    ).select(
        "document",
        "n_words",
        F.size("covered").cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
        _consecutive_runs(F.col("covered")).alias("spans"),
    )


def _consecutive_runs(positions: Column) -> Column:
    """Collapse consecutive integers in a sorted array into [`start`, `end`) spans."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def drop_span_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    words = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    leading_separators = F.regexp_extract(text, rf"\A[{_SEPARATORS}]*", 0)
    return F.concat(leading_separators, F.array_join(let(words, drop_span_words), ""))
