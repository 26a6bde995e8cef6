"""Find communities and posts with missing embeddings and backfill them.

New vectors must share the embedding space of the stored ones. If the original model is available,
pass it to `encode_in_batches`. Otherwise `encode_with_terms` approximates it from stored vectors.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import Run
from feedlake.functions.text import has_text, terms
from feedlake.functions.vectors import squared_norm, vector_sum
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import get_last_rows, latest_posts
from feedlake.operators.running import with_shuffled_index
from feedlake.operators.vectors import unit_vectors, with_unit_vector
from feedlake.schemas import COMMUNITIES, POSTS
from feedlake.sources.batches import KeyedTable
from feedlake.sources.tables import read_snapshots, read_table
from feedlake.sources.workspace import checkpoint, resolve_output_folder, save_table

BATCH_SIZE = 100

_ITEM_KEYS = ["item_kind", "item_key"]

# Additive smoothing: each term's mean vector includes this many extra zero vectors.
_SMOOTHING = 2


def get_latest_item_texts(posts: DataFrame, communities: DataFrame) -> DataFrame:
    """Return each item's latest non-blank `input_text`: its description, or its title and body."""
    descriptions = get_last_rows(
        communities.where(has_text("community_name")),
        ["community_name"],
        ["description"],
    ).selectExpr(
        "'community' AS item_kind",
        "community_name AS item_key",
        "description input_text",
    )
    post_texts = latest_posts(posts, "title", "body").selectExpr(
        "'post'",
        "string(post_id)",
        r"coalesce(title, '') || '\n' || coalesce(body, '')",
    )
    return descriptions.union(post_texts).where(has_text("input_text"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored `embedding` of each community and post, including invalid ones."""
    communities = read_table(spark, data_dir, "community_vectors")
    posts = read_table(spark, data_dir, "post_vectors")
    return communities.selectExpr(
        "'community' AS item_kind", "community_name AS item_key", "embedding"
    ).union(posts.selectExpr("'post'", "string(post_id)", "embedding"))


def read_item_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest item texts from the post and community snapshot tables."""
    return get_latest_item_texts(
        *[read_snapshots(spark, data_dir, entity) for entity in (POSTS, COMMUNITIES)]
    )


def find_backlog(
    texts: DataFrame, embeddings: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the texts without a valid embedding, each with a `reason` and a `batch_no`.

    Only the last batch of each item kind can be partial. Community batches get even numbers and
    post batches get odd numbers.
    """
    missing = checkpoint(
        texts.join(unit_vectors(embeddings, *_ITEM_KEYS), _ITEM_KEYS, "left_anti")
        .join(
            embeddings.selectExpr(*_ITEM_KEYS, "'unusable' AS reason"),
            _ITEM_KEYS,
            "left",
        )
        .fillna({"reason": "new"})
    )
    return with_shuffled_index(missing, ["item_kind"], "item_key").selectExpr(
        *missing.columns,
        f"index div {batch_size} * 2 + int(item_kind = 'post') AS batch_no",
    )


def embedding_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the texts that need an embedding, partitioned by kind, in batches of at most 100."""
    backlog = find_backlog(
        read_item_texts(spark, data_dir), read_embeddings(spark, data_dir)
    )
    path = f"{resolve_output_folder(spark, out_dir)}/embedding_backlog"
    return save_table(
        backlog, path, partition_by=["item_kind"], cluster_by=["batch_no"]
    )


def encode_in_batches(
    backlog: DataFrame, encoder: Callable[[list[str]], Sequence[Sequence[float]]]
) -> DataFrame:
    """Compute each item's `embedding` by calling `encoder` once per batch on the executors."""

    def encode_batch(batch: pa.Table) -> pa.Table:
        vectors = pa.array(
            list(encoder(batch["input_text"].to_pylist())), pa.list_(pa.float64())
        )
        return batch.select(_ITEM_KEYS).append_column(
            "embedding", vectors.cast(pa.list_(pa.float32()))
        )

    schema = "item_kind string, item_key string, embedding array<float>"
    return backlog.groupBy("batch_no").applyInArrow(encode_batch, schema)


def fit_term_vectors(texts: DataFrame, embeddings: DataFrame) -> DataFrame:
    """For each `term`, sum the vectors of the texts containing it and compute a `weight`.

    Terms whose texts have similar embeddings get a high weight, and ubiquitous terms a weight near
    zero. The empty term is added to every text, so out-of-vocabulary texts fall back to the mean.
    """
    term_sums = (
        _explode_terms(texts.join(unit_vectors(embeddings, *_ITEM_KEYS), _ITEM_KEYS))
        .groupBy("term")
        .agg(
            (F.count("*") + _SMOOTHING).alias("texts"),
            vector_sum("vector").alias("total"),
        )
    )
    return term_sums.withColumn(
        "weight", squared_norm("total") / F.pow("texts", 3)
    ).drop("texts")


def encode_with_terms(texts: DataFrame, term_vectors: DataFrame) -> DataFrame:
    """Compute each item's `embedding` as the normalized weighted sum of its term vectors."""
    weighted_sums = (
        lookup_join(_explode_terms(texts), term_vectors, ["term"])
        .groupBy(*_ITEM_KEYS)
        .agg(vector_sum("total", "weight").alias("total"))
    )
    normalized = with_unit_vector(weighted_sums, "total")
    return normalized.selectExpr(
        *_ITEM_KEYS, "cast(vector AS array<float>) AS embedding"
    )


def embed_content(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Callable[[list[str]], Sequence[Sequence[float]]] | None = None,
) -> DataFrame:
    """Idempotently upsert missing embeddings into the vector store and return them.

    The store holds only backfilled embeddings. An item is embedded if neither the store nor the
    current vector tables have a valid vector for it. With no `encoder` and no vectors to train on,
    items stay in the backlog and are returned with a null embedding.
    """
    store = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/vector_store",
        "item_kind string, item_key string, embedding array<float>",
        keys=_ITEM_KEYS,
    )
    source_embeddings = read_embeddings(spark, data_dir)
    texts = checkpoint(read_item_texts(spark, data_dir))
    not_in_store = texts.join(
        unit_vectors(store.read(), *_ITEM_KEYS), _ITEM_KEYS, "left_anti"
    )
    backlog = checkpoint(find_backlog(not_in_store, source_embeddings))
    if encoder:
        encoded = encode_in_batches(backlog, encoder)
    else:
        encoded = encode_with_terms(backlog, fit_term_vectors(texts, source_embeddings))
    return backlog.drop("input_text").join(
        store.upsert(encoded, Run().run_id), _ITEM_KEYS, "left"
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    distinct_terms = F.array_append(F.array_distinct(terms("input_text")), "")
    return texts.withColumn("term", F.explode(distinct_terms)).drop("input_text")
