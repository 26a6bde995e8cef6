"""A toxicity classifier trained by weak supervision (Ratner et al., 2017).

1. Lexicons of words and stems in the corpus's own languages are learned from hand labels, if any.
2. These, the seed lexicons and the patterns are the labelling functions that vote on every document
   (see `voters`).
3. A label model estimates their accuracies and dependencies from vote counts (see `label_model`).
4. A sparse logistic regression over words and stems is fitted to its posterior labels. It also
   learns co-occurring terms that no labelling function covers.

Scores depend only on the text. Texts are read in full and never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import (
    Batches,
    flatten_list_array,
    segment_ids,
    runs,
    iter_text_blocks,
    to_list_array,
)
from feedlake.llm.expressions import text_or_empty
from feedlake.llm.label_model import LabelModel, fit_label_model, logistic
from feedlake.llm.voters import (
    PATTERNS,
    SEED_LEXICONS,
    LabellingFunctions,
    count_terms,
    words_to_terms,
)
from feedlake.session import use_small_batches
from feedlake.sources.workspace import broadcast_if_small, materialize

THRESHOLD = 0.3

# Votes are counted per combination, and there can be up to 2**MAX_VOTERS combinations.
MAX_VOTERS = 18

_LEARNED_LEXICONS = 4
_MIN_EMPHASIS = 5
_L1, _L2 = 0.3, 0.5
_SWEEPS = 40
_TERM_BUFFER_SIZE = 1 << 19
_TERM_SUMS = ("positives", "distinct_texts", "distinct_positives")


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, with the labelling functions and label model used to train it.

    Attributes:
        terms: The sorted terms that have a positive weight.
        weights: The increase in log odds for each term, per doubling of its count.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    voters: LabellingFunctions
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text gets the lowest score."""
        terms = self.terms
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            log_odds = [np.zeros(0)]
            for block in iter_text_blocks([pa.record_batch({"text": texts})]):
                hits = count_terms(block["text"], terms)
                scores = weights[np.searchsorted(terms, hits.term)] * _bucketize_counts(
                    hits.count
                )
                log_odds.append(bias + np.bincount(hits.text, scores, len(block)))
            return pa.array(logistic(np.concatenate(log_odds)))

        return toxicity(_sanitize_utf8(F.coalesce(text, F.lit(""))))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = SEED_LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_rows: int = 25_000,
) -> ToxicityModel:
    """Train on a corpus and, optionally, `labels` with `doc_id` and a 0 or 1 in `toxic`.

    Labels with a null are skipped, and conflicting labels for an id resolve to toxic. Duplicate
    documents count once per occurrence, but only once in a term's positive rate. A model trained on
    an empty corpus classifies nothing as toxic.

    Args:
        lexicons: Labelling functions by name, each a string of whitespace-separated words.
        patterns: Labelling functions by name, each an RE2 pattern.
        sample_rows: Maximum number of labelled ids, and separately of all ids, sampled by hash to
            fit the lexicons and classifier. The label model uses the votes on all documents.
    """
    if len(lexicons) + len(patterns) + _LEARNED_LEXICONS + 1 > MAX_VOTERS:
        raise ValueError(
            f"give at most {MAX_VOTERS - _LEARNED_LEXICONS - 1} lexicons and patterns"
        )
    use_small_batches(documents.sparkSession)
    texts = documents.select("doc_id", _sanitize_utf8(text_or_empty()).alias("text"))
    joined = texts.join(_sample_ids(documents, labels, sample_rows), "doc_id", "left")
    sample = materialize(joined.where("is_drawn").select("text", "target"))

    seeds = {name: words_to_terms(words.split()) for name, words in lexicons.items()}
    learned = _learn_lexicon(sample.where("target IS NOT NULL"))
    shards = {
        f"learned_{n}": learned[n::_LEARNED_LEXICONS] for n in range(_LEARNED_LEXICONS)
    }
    voters = LabellingFunctions({**shards, **seeds}, patterns)
    label_model = _train_label_model(joined.select("text", "target"), voters)

    relabel = partial(_posterior_labels, voters, label_model)
    train_df = materialize(sample.mapInArrow(relabel, "text string, target double"))
    lexicon_terms = np.concatenate(list(voters.lexicons.values()))
    terms = np.union1d(
        _select_discriminative_terms(train_df, min_positives=4), lexicon_terms
    )
    weights, bias = _Examples(train_df, terms).fit_logistic()
    return ToxicityModel(
        terms[weights > 0], weights[weights > 0], bias, voters, label_model
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below `threshold`, preserving all columns."""
    return documents.where(model.score(F.col("text")) < threshold)


def _sanitize_utf8(text: Column) -> Column:
    return F.make_valid_utf8(text)


def _bucketize_counts(counts: np.ndarray) -> np.ndarray:
    """Return 1 for one occurrence, 2 for two or three, and 3 for more."""
    return np.minimum(np.frexp(counts)[1], 3)


def _sample_ids(
    documents: DataFrame, labels: DataFrame | None, max_rows: int
) -> DataFrame:
    def sample_by_hash(ids: DataFrame) -> DataFrame:
        # Prefilter to about twice the sample size to keep the sort task small.
        non_null = ids.where("doc_id IS NOT NULL")
        row_hash = F.xxhash64("doc_id", "target")
        subset = non_null.where(
            F.pmod(row_hash, F.lit(max(non_null.count(), 1))) < 2 * max_rows
        )
        return subset.distinct().orderBy(row_hash).limit(max_rows)

    ids = sample_by_hash(
        documents.selectExpr("doc_id", "CAST(NULL AS double) AS target")
    )
    if labels is not None:
        by_id = labels.where("toxic IS NOT NULL").groupBy("doc_id")
        ids = ids.union(
            sample_by_hash(
                by_id.agg(F.max(F.col("toxic").cast("double")).alias("target"))
            )
        )
    unique_ids = ids.groupBy("doc_id").agg(F.max("target").alias("target"))
    return broadcast_if_small(unique_ids.withColumn("is_drawn", F.lit(True)))


def _learn_lexicon(labelled: DataFrame) -> np.ndarray:
    terms = _select_discriminative_terms(labelled, min_positives=2)
    return terms[_Examples(labelled, terms).cover_positives()]


def _select_discriminative_terms(examples: DataFrame, min_positives: int) -> np.ndarray:
    """Return the sorted terms that occur mostly in texts with a high `target`.

    Duplicates of a text have a total weight of one in a term's positive rate. Each counts towards
    `min_positives`, so an insult seen only in a heavily duplicated text is still learned.
    """
    hashed = examples.withColumn("digest", F.xxhash64("text"))
    weights = hashed.groupBy("digest").agg((1 / F.count("*")).alias("vote"))
    discriminative = (
        hashed.join(broadcast_if_small(weights), "digest")
        .mapInArrow(
            _sum_by_term, "term bigint, " + ", ".join(f"{x} double" for x in _TERM_SUMS)
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _TERM_SUMS))
        .where(f"positives >= {min_positives}")
        .where("round(distinct_positives - 0.8 * distinct_texts, 6) >= 0")
    )
    return np.sort(np.asarray(discriminative.select("term").toArrow()["term"]))


def _sum_by_term(batches: Batches) -> Batches:
    def merge_partial_sums(parts: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(parts).group_by("term", use_threads=False)
        sums = grouped.aggregate([(name, "sum") for name in _TERM_SUMS])
        names = {f"{name}_sum": name for name in _TERM_SUMS}
        return sums.rename_columns(names).to_batches()

    buffer = []
    for block in iter_text_blocks(batches):
        hits = count_terms(block["text"])
        run_starts, _ = runs(hits.term)
        target = np.asarray(block["target"])
        weight = np.asarray(block["vote"])
        per_text = zip(_TERM_SUMS, (target, weight, target * weight), strict=True)
        sums = {
            name: np.add.reduceat(values[hits.text], run_starts)
            for name, values in per_text
        }
        buffer.append(pa.table({"term": hits.term[run_starts], **sums}))
        if sum(map(len, buffer)) >= _TERM_BUFFER_SIZE:
            yield from merge_partial_sums(buffer)
            buffer = []
    if buffer:
        yield from merge_partial_sums(buffer)
    pa.default_memory_pool().release_unused()


def _train_label_model(documents: DataFrame, voters: LabellingFunctions) -> LabelModel:
    bits = 1 << np.arange(len(voters.names))

    def encode_votes(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            bitmasks = voters.vote(block["text"]) @ bits
            yield pa.record_batch({"votes": bitmasks, "label": block["target"]})

    votes_df = documents.mapInArrow(encode_votes, "votes bigint, label double")
    vote_counts = votes_df.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = np.asarray(vote_counts["votes"])[:, None] & bits > 0
    initial_probs = 1 - 0.5 ** votes[:, : len(voters.lexicons)].sum(axis=1)
    counts = np.asarray(vote_counts["count"])
    labels = np.asarray(vote_counts["label"])
    return fit_label_model(votes, counts, labels, initial_probs)


def _posterior_labels(
    voters: LabellingFunctions, label_model: LabelModel, batches: Batches
) -> Batches:
    for block in iter_text_blocks(batches):
        texts = block["text"]
        labels = np.asarray(block["target"])
        targets = np.where(
            np.isnan(labels), label_model.posterior(voters.vote(texts)), labels
        )
        yield pa.record_batch({"text": texts, "target": targets})


class _Examples:
    """A bounded sample as a sparse document-term matrix, with identical rows aggregated."""

    def __init__(self, examples: DataFrame, terms: np.ndarray):
        def encode(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches):
                hits = count_terms(block["text"], terms)
                cells = 4 * np.searchsorted(terms, hits.term) + _bucketize_counts(
                    hits.count
                )
                by_text = cells[np.argsort(hits.text, kind="stable")].astype(np.int32)
                sizes = np.bincount(hits.text, minlength=len(block))
                rows = to_list_array(by_text, sizes)
                yield pa.record_batch({"cells": rows, "target": block["target"]})

        distinct = (
            examples.mapInArrow(encode, "cells array<int>, target double")
            .groupBy("cells")
            .agg(F.count("*").alias("texts"), F.sum("target").alias("positives"))
            .toArrow()
        )
        self.texts = np.asarray(distinct["texts"])
        self.positives = np.asarray(distinct["positives"])
        cells, sizes = flatten_list_array(distinct["cells"])
        order = np.argsort(cells, kind="stable")
        self.row = segment_ids(sizes).astype(np.int32)[order]
        self.column, self.value = np.divmod(cells[order], 4)
        self.bounds = np.searchsorted(self.column, np.arange(len(terms) + 1))

    def cover_positives(self) -> list[int]:
        """Select terms by greedy set cover over the positive examples.

        This avoids selecting the harmless words of a heavily duplicated toxic text.
        """
        uncovered, selected = self.positives.copy(), []
        negatives = self._column_sums((self.texts - self.positives)[self.row])
        row = self.row
        column = self.column
        value = self.value
        while len(negatives):
            is_uncovered = uncovered[row] > 0
            row = row[is_uncovered]
            column = column[is_uncovered]
            value = value[is_uncovered]
            gains = np.bincount(column, uncovered[row], len(negatives)) - 2 * negatives
            term_freqs = np.bincount(column, uncovered[row] * value, len(negatives))
            scores = np.where(
                (gains >= 2) & (term_freqs >= _MIN_EMPHASIS), gains + term_freqs, 0
            )
            if not scores[best := scores.argmax()]:
                break
            selected.append(best)
            uncovered[self.row[self.bounds[best] : self.bounds[best + 1]]] = 0
        return selected

    def fit_logistic(self) -> tuple[np.ndarray, float]:
        """Fit non-negative weights and a bias by coordinate descent with an elastic-net penalty.

        The L2 component spreads weight across correlated terms that would otherwise be redundant.
        """
        weights = np.zeros(len(self.bounds) - 1)
        bias = np.log(
            (self.positives.sum() + 0.1) / ((self.texts - self.positives).sum() + 0.9)
        )
        scores = np.zeros(len(self.texts))
        frequency_order = np.argsort(
            -self._column_sums(self.positives[self.row] * self.value)
        )
        for _ in range(_SWEEPS):
            # A zero weight only changes if its gradient exceeds the L1 penalty; recheck each sweep.
            residuals = self.positives - self.texts * logistic(bias + scores)
            is_active = (weights > 0) | (
                self._column_sums(residuals[self.row] * self.value) > _L1
            )
            for column in frequency_order[is_active[frequency_order]]:
                cells = slice(self.bounds[column], self.bounds[column + 1])
                rows, values = self.row[cells], self.value[cells]
                gradient, hessian = self._derivatives(rows, values, bias + scores[rows])
                step = (gradient - _L1 - _L2 * weights[column]) / (hessian + _L2)
                step = min(max(step, -weights[column], -1.0), 1.0)
                weights[column] += step
                scores[rows] += step * values
            constant = np.ones(len(scores))
            gradient, hessian = self._derivatives(slice(None), constant, bias + scores)
            bias += min(max(gradient / (hessian + 1e-6), -1.0), 1.0)
        return weights, float(bias)

    def _derivatives(
        self, rows: np.ndarray | slice, values: np.ndarray, log_odds: np.ndarray
    ) -> tuple[float, float]:
        probs = logistic(log_odds)
        expected = self.texts[rows] * probs
        return (self.positives[rows] - expected) @ values, (
            expected * (1 - probs)
        ) @ values**2

    def _column_sums(self, cell_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, cell_values, len(self.bounds) - 1)
