"""Train a maximum-entropy language model on a full corpus and score documents with it.

Texts are tokenized on whitespace and ASCII-lowercased, with one end-of-sequence (EOS) token
appended. Tokens are represented by 64-bit hashes, from which the n-gram and skip-gram features are
built. The most frequent tokens each have a dedicated model output (see `maxent`). The rest share
outputs by prefix, and the model predicts the word within a shared output from the history as well.

The vocabulary stays distributed. Only words above a fixed relative frequency are broadcast, which
bounds the broadcast size. Counts for rare words are looked up with a join, and the model predicts
them by hash bucket, with roughly one bucket per word. Words that collide in a bucket split its
probability in proportion to their add-one smoothed counts.
"""

import pickle
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import (
    Batches,
    mix,
    lengths_to_offsets,
    segment_ids,
    runs,
    split_words,
    count_values,
    iter_text_blocks,
    texts_to_buffer,
    to_binary,
    to_list_array,
)
from feedlake.llm.expressions import select_ids_and_bytes
from feedlake.llm.maxent import MaxEnt, MaxEntShape
from feedlake.sources.workspace import materialize

MAX_BROADCAST_WORDS = 1 << 22

# A token's lowest bits are a hash of its first two bytes and identify its prefix group.
_GROUPS = 256
_EOS_TOKEN = 0
_COUNT_BUFFER_TOKENS = 1 << 22
_TOKENS_PER_TASK = 3_000_000
_SLICE_ROWS = 128
_TASKS_PER_MERGE = 512
_UPDATE_SCHEMA = (
    "slice int, origin int, rows binary, uses binary, units binary, changes binary"
)


class _PortableBroadcast:
    """A broadcast that includes its value's class, so executors don't need the package installed."""

    def __init__(self, sc: SparkContext, value: Any):
        pickled = cloudpickle.dumps(value)
        self.size = len(pickled)
        self.broadcast = sc.broadcast(pa.compress(pickled, "zstd", asbytes=True))

    def copy(self) -> Any:
        return pickle.loads(
            pa.decompress(self.broadcast.value, self.size, "zstd", asbytes=True)
        )


class _Vocabulary(NamedTuple):
    """Frequent words and their counts, in descending order of frequency.

    `masses` holds the add-one smoothed counts of these words, then those of the rare-word buckets.
    """

    words: pd.Index
    counts: np.ndarray
    masses: np.ndarray

    def encode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in `words` (-1 if absent) and its id; bucket ids come last."""
        indices = self.words.get_indexer(tokens)
        n_buckets = len(self.masses) - len(self.words)
        return indices, np.where(
            indices >= 0, indices, len(self.words) + tokens % n_buckets
        )

    def outputs(self, shape: MaxEntShape) -> np.ndarray:
        """Map each word and hash bucket to a model output; prefix group outputs come last."""
        n_dedicated = shape.outputs - _GROUPS
        buckets = np.arange(len(self.masses) - len(self.words))
        outputs = n_dedicated + np.concatenate([self.words, buckets]) % _GROUPS
        top_word_ids = np.arange(min(n_dedicated, len(self.words)))
        outputs[top_word_ids] = top_word_ids
        return outputs.astype(np.min_scalar_type(shape.outputs))


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        tokens: Total number of training tokens.
        distinct_tokens: Number of distinct training tokens.
        rare_words: `word` and `count` of the tokens that are not broadcast.
    """

    tokens: int
    distinct_tokens: int
    rare_words: DataFrame
    lexicon: _PortableBroadcast
    network: _PortableBroadcast

    def score(self, documents: DataFrame) -> DataFrame:
        """Score every row, including those with null or duplicate ids. Extra columns are ignored.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10
        probability under an add-one smoothed unigram model) and `score` (log10 probability under
        this model). A null or empty text is scored as a single EOS token.
        """
        partial_scores = materialize(
            select_ids_and_bytes(documents).mapInArrow(
                partial(_score_texts, self.lexicon, self.network),
                "row bigint, doc_id bigint, n_tokens bigint, log_counts double, "
                "log_shares double, rare array<bigint>, n_rare bigint",
            )
        )
        rare_tokens = partial_scores.select("row", F.explode("rare").alias("word"))
        rare_stats = (
            rare_tokens.join(self.rare_words, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("count") + 1)).alias("more"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("more", F.lit(0.0))
        log_total = float(np.log10(self.tokens + self.distinct_tokens + 1))
        return partial_scores.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_tokens - n_rare + coalesce(n_found, 0) AS n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_shares")).alias("score"),
        )


def train_language_model(
    documents: DataFrame,
    shape: MaxEntShape = MaxEntShape(),
    rounds: int = 3,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Count all tokens, then train the model for one epoch.

    Documents are split into `rounds` shards by id hash. In each round, every task runs gradient
    descent on its partition starting from the broadcast weights, and Spark averages the deltas,
    weighted by each task's update count for each weight row. Duplicate input rows are counted
    every time they occur. Empty input produces a model with an empty vocabulary.
    """
    if shape.outputs <= _GROUPS:
        raise ValueError(f"a model needs more than {_GROUPS} outputs")
    sc = documents.sparkSession.sparkContext
    texts = select_ids_and_bytes(documents)
    counts = materialize(
        texts.mapInArrow(_count_tokens, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    is_frequent = F.col("count") > max(n_tokens // max_broadcast_words, 1)
    frequent = counts.where(is_frequent).toArrow()
    rare = counts.where(~is_frequent)
    vocab = _build_vocabulary(
        frequent, rare, min(n_distinct - len(frequent), max_broadcast_words)
    )

    model = MaxEnt(shape, vocab.masses, vocab.outputs(shape))
    vocab_bc = _PortableBroadcast(sc, vocab)
    n_tasks = max(sc.defaultParallelism, n_tokens // rounds // _TOKENS_PER_TASK)
    for round_index in range(rounds):
        model_bc = _PortableBroadcast(sc, model)
        shard = texts.where(
            F.pmod(F.xxhash64("doc_id"), rounds) == round_index
        ).coalesce(n_tasks)
        updates = shard.mapInArrow(
            partial(_train_partition, vocab_bc, model_bc), _UPDATE_SCHEMA
        )
        average = partial(_average_updates, shape)
        if n_tasks > _TASKS_PER_MERGE:
            updates = updates.repartition("slice", "origin").mapInArrow(
                average, _UPDATE_SCHEMA
            )
        merged = updates.repartition("slice").mapInArrow(average, _UPDATE_SCHEMA)
        rows, update_counts, deltas = _unpack_updates(merged.toArrow(), shape)
        model.weights[rows] += deltas
        model.uses[rows] += update_counts / n_tasks
        model_bc.broadcast.unpersist()
    return LanguageModel(
        n_tokens, n_distinct, rare, vocab_bc, _PortableBroadcast(sc, model)
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    prefix_groups = mix(words.heads & 0xFFFF) & (_GROUPS - 1)
    tokens = (words.hashes * np.uint64(_GROUPS) + prefix_groups).view(np.int64)
    return (
        np.insert(tokens, lengths_to_offsets(words.counts)[1:], _EOS_TOKEN),
        words.counts + 1,
    )


def _build_vocabulary(
    frequent: pa.Table, rare: DataFrame, min_buckets: int
) -> _Vocabulary:
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    words = np.asarray(frequent["word"])
    counts = np.asarray(frequent["count"])
    # Each hash bucket belongs to a single prefix group and reserves mass for one unseen word.
    bucket_masses = np.ones((min_buckets // _GROUPS + 1) * _GROUPS)
    by_bucket = rare.groupBy(
        F.pmod("word", len(bucket_masses)).cast("int").alias("slot")
    )
    bucket_totals = by_bucket.agg(
        F.sum(F.col("count") + 1).cast("float").alias("mass")
    ).toArrow()
    bucket_masses[np.asarray(bucket_totals["slot"])] += np.asarray(
        bucket_totals["mass"]
    )
    return _Vocabulary(
        pd.Index(words), counts, np.append(counts + 1, bucket_masses).astype(np.float32)
    )


def _count_tokens(batches: Batches) -> Batches:
    buffer = []
    for block in iter_text_blocks(batches):
        buffer.append(_tokenize(block["text"])[0])
        if sum(map(len, buffer)) >= _COUNT_BUFFER_TOKENS:
            yield pa.record_batch(
                [*count_values(np.concatenate(buffer))], ["word", "count"]
            )
            buffer = []
    if buffer:
        yield pa.record_batch(
            [*count_values(np.concatenate(buffer))], ["word", "count"]
        )


def _train_partition(
    shared_lexicon: _PortableBroadcast,
    shared_network: _PortableBroadcast,
    batches: Batches,
) -> Batches:
    vocab = shared_lexicon.copy()
    model = shared_network.copy()
    old_counts = model.uses.copy()
    old_weights = model.weights.copy()
    for block in iter_text_blocks(batches):
        tokens, lengths = _tokenize(block["text"])
        model.learn(vocab.encode(tokens)[1], lengths, tokens)
    merge_group = TaskContext.get().partitionId() // _TASKS_PER_MERGE
    yield _pack_updates(
        model.uses - old_counts,
        np.subtract(model.weights, old_weights, out=old_weights),
        merge_group,
    )


def _average_updates(shape: MaxEntShape, batches: Batches) -> Batches:
    """Compute a streaming average of each row's deltas, weighted by update count."""
    total_counts = np.zeros(shape.rows)
    means = np.zeros((shape.rows, shape.classes), np.float32)
    for batch in batches:
        for i in range(len(batch)):
            rows, update_counts, deltas = _unpack_updates(batch.slice(i, 1), shape)
            total_counts[rows] += update_counts
            means[rows] += (deltas - means[rows]) * (
                update_counts / total_counts[rows]
            )[:, None]
    yield _pack_updates(total_counts, means, 0)


def _pack_updates(
    update_counts: np.ndarray, deltas: np.ndarray, merge_group: int
) -> pa.RecordBatch:
    """Serialize the updated weight rows into slices that separate tasks can merge.

    Deltas are quantized to int8 with a per-row scale of max(abs(delta)) / 127.
    """
    rows = np.flatnonzero(update_counts).astype(np.int32)
    slice_starts, slice_sizes = runs(rows // _SLICE_ROWS)
    row_deltas = deltas[rows]
    scales = np.maximum(np.abs(row_deltas).max(axis=1), 1e-20) / 127
    row_deltas /= scales[:, None]

    def encode_slices(values: np.ndarray) -> pa.Array:
        row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
        return to_binary(values.ravel().view(np.uint8), slice_sizes * row_bytes)

    return pa.record_batch(
        {
            "slice": rows[slice_starts] // _SLICE_ROWS,
            "origin": np.full(len(slice_starts), merge_group, np.int32),
            "rows": encode_slices(rows),
            "uses": encode_slices(update_counts[rows].astype(np.float32)),
            "units": encode_slices(scales),
            "changes": encode_slices(
                np.rint(row_deltas, out=row_deltas).astype(np.int8)
            ),
        }
    )


def _unpack_updates(
    updates: pa.Table | pa.RecordBatch, shape: MaxEntShape
) -> tuple[np.ndarray, ...]:
    def decode_column(name: str, dtype: type) -> np.ndarray:
        return texts_to_buffer(updates[name])[0][:-8].view(dtype)

    scales = decode_column("units", np.float32)[:, None]
    deltas = decode_column("changes", np.int8).reshape(-1, shape.classes) * scales
    return decode_column("rows", np.int32), decode_column("uses", np.float32), deltas


def _score_texts(
    shared_lexicon: _PortableBroadcast,
    shared_network: _PortableBroadcast,
    batches: Batches,
) -> Batches:
    """Compute partial scores from the broadcasts and emit `rare` tokens for a later count join."""
    vocab = shared_lexicon.copy()
    model = shared_network.copy()
    next_row_id = TaskContext.get().partitionId() << 36
    log_counts = np.append(np.log10(vocab.counts + 1), 0.0)
    for block in iter_text_blocks(batches):
        tokens, lengths = _tokenize(block["text"])
        vocab_indices, word_ids = vocab.encode(tokens)
        log_ratios = model.log10_chances(word_ids, lengths, tokens) - np.log10(
            vocab.masses[word_ids]
        )
        starts = lengths_to_offsets(lengths)[:-1]
        n_rare = np.bincount(
            segment_ids(lengths)[vocab_indices < 0], minlength=len(lengths)
        )
        yield pa.record_batch(
            {
                "row": next_row_id + np.arange(len(block)),
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "log_counts": np.add.reduceat(log_counts[vocab_indices], starts),
                "log_shares": np.add.reduceat(log_ratios, starts),
                "rare": to_list_array(tokens[vocab_indices < 0], n_rare),
                "n_rare": n_rare,
            }
        )
        next_row_id += len(block)
