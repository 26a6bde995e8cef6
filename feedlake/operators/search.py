"""Exact top-k vector similarity search.

Each task scores by matrix multiplication and emits only the top matches per query, so the full
cross join is never materialized. A small item catalogue is broadcast. Otherwise items are split
into blocks and queries into shards, and each task gets one block and one shard of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.numbers import score_desc
from feedlake.operators.joins import lookup_join
from feedlake.operators.matrices import as_matrix, top_k_per_row
from feedlake.operators.picks import top_k
from feedlake.schemas import to_ddl
from feedlake.sources.workspace import counted, repartition_small_scan

_TILE_KEYS = ("_block", "_shard")

_INTERNAL_COLUMNS = ("vector", "avoid", "_excluded", "_cell", *_TILE_KEYS)

# Number of vectors multiplied with a block at once, sized so the scores fit in the CPU cache.
_STRIDE = 128


@dataclass(frozen=True)
class VectorSearch:
    """A configured top-k vector search.

    The methods take `queries` and `items`, each with its key and a `vector`, and optionally
    `excluded`: query and item key pairs to leave out. A query's `vector` may also be a list of
    vectors, in which case the closest is used. A query may also have a list of vectors to `avoid`.

    Each result row has the remaining columns of its query and item, plus:

    - `attraction`: the dot product of query and item;
    - `repulsion`: the maximum dot product with a vector to avoid, floored at 0;
    - `score`: attraction minus `avoid_weight` times repulsion;
    - `place`: the 1-based rank by score, with ties broken by item key.

    Attributes:
        per: An item column to group by; the top `k` are returned for each of its values.
        tile_rows: The approximate number of items, and of queries, a task holds at a time.
    """

    query_key: str
    item_key: str
    k: int
    per: str | None = None
    avoid_weight: float = 0.0
    tile_rows: int = 8192

    def in_catalogue(
        self, queries: DataFrame, items: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Search the items, broadcasting them to avoid shuffling queries if they fit one block."""
        catalogue = items.limit(self.tile_rows + 1).toArrow()
        if len(catalogue) > self.tile_rows:
            return self.in_blocks(*counted(queries), *counted(items), excluded)
        broadcast_items = queries.sparkSession.sparkContext.broadcast(catalogue)

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._match(
                    pa.table(batch), broadcast_items.value
                ).to_batches()

        prepared_queries = self._with_exclusions(queries, items, excluded, [])
        return prepared_queries.mapInArrow(match_batches, self._schema(queries, items))

    def in_blocks(
        self,
        queries: DataFrame,
        query_count: int,
        items: DataFrame,
        item_count: int,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Search any number of items by pairing every item block with every query shard."""
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(ceil(item_count / self.tile_rows), 1)
        num_shards = max(ceil(query_count / self.tile_rows), num_cores // num_blocks, 1)
        # Repartition a small, heavily replicated input so one task does not do all the replication.
        tiled_queries = (
            repartition_small_scan(queries) if num_blocks > num_cores else queries
        ).selectExpr(
            "*",
            f"pmod(hash({self.query_key}), {num_shards}) AS _shard",
            f"explode(sequence(0, {num_blocks - 1})) AS _block",
        )
        tiled_items = (
            repartition_small_scan(items) if num_shards > num_cores else items
        ).selectExpr(
            "*",
            f"pmod(hash({self.item_key}), {num_blocks}) AS _block",
            f"{num_shards} AS _shards",
        )
        return self.in_tiles(tiled_queries, tiled_items, excluded)

    def in_tiles(
        self, queries: DataFrame, items: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Search using precomputed block and shard assignments.

        Each item has its `_block` and, in `_shards`, the number of query shards for that block.
        Each query has one row per `_block` it searches, with its `_shard` for that block.
        """
        prepared_queries = self._with_exclusions(queries, items, excluded, ["_block"])
        replicated_items = items.selectExpr(
            *[f"{name} AS {name}" for name in items.columns if name != "_shards"],
            "explode(sequence(0, _shards - 1)) AS _shard",
        )
        tiles = prepared_queries.groupBy(*_TILE_KEYS).cogroup(
            replicated_items.groupBy(*_TILE_KEYS)
        )
        matches = tiles.applyInArrow(
            lambda shard, block: self._match(shard, block),
            self._schema(prepared_queries, replicated_items),
        )
        group_keys = [name for name in queries.columns if name not in _INTERNAL_COLUMNS]
        group_keys += [self.per] if self.per else []
        return top_k(matches, group_keys, [score_desc("score"), self.item_key], self.k)

    def _with_exclusions(
        self,
        queries: DataFrame,
        items: DataFrame,
        excluded: DataFrame | None,
        block_keys: list[str],
    ) -> DataFrame:
        """Add each query's excluded item keys, collected per block to bound the array size."""
        if excluded is None:
            return queries
        pairs = excluded.select(self.query_key, self.item_key)
        exclusion_lists = (
            lookup_join(
                pairs, items.select(self.item_key, *block_keys), [self.item_key]
            )
            .groupBy(self.query_key, *block_keys)
            .agg(F.collect_set(self.item_key).alias("_excluded"))
        )
        return queries.join(exclusion_lists, [self.query_key, *block_keys], "left")

    def _schema(self, queries: DataFrame, items: DataFrame) -> str:
        passthrough = {
            n: type_
            for n, type_ in queries.dtypes + items.dtypes
            if n not in _INTERNAL_COLUMNS
        }
        return f"{to_ddl(passthrough)}, attraction double, repulsion double, score double, place int"

    def _match(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by(self.item_key)
        empty = np.empty(0, np.int32)
        results = [(empty, empty, empty, np.empty(0), np.empty(0))]
        if len(items):
            results += self._best(queries, items)
        query_indices, item_indices, ranks, attraction, repulsion = map(
            np.concatenate, zip(*results, strict=True)
        )
        passthrough = {
            name: table[name].take(indices)
            for table, indices in ((queries, query_indices), (items, item_indices))
            for name in table.column_names
            if name not in _INTERNAL_COLUMNS
        }
        score = attraction - self.avoid_weight * repulsion
        score_columns = {
            "attraction": attraction,
            "repulsion": repulsion,
            "score": score,
        }
        return pa.table({**passthrough, **score_columns, "place": ranks})

    def _best(
        self, queries: pa.Table, items: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        item_matrix = as_matrix(items["vector"])
        item_keys = items[self.item_key].combine_chunks()
        groups = [slice(None)]
        item_indices = np.arange(len(items))
        if self.per:
            codes = np.asarray(pc.index_in(items[self.per], items[self.per].unique()))
            groups = [codes == code for code in range(codes.max() + 1)]

        for start in range(0, len(queries), _STRIDE):
            batch = queries.slice(start, _STRIDE)
            scores = attraction = _compute_similarity(batch["vector"], item_matrix)
            repulsion = np.broadcast_to(0.0, scores.shape)
            if "avoid" in batch.column_names:
                repulsion = _compute_similarity(batch["avoid"], item_matrix).clip(min=0)
                scores = attraction - self.avoid_weight * repulsion
            if "_excluded" in batch.column_names:
                excluded_rows = pc.list_parent_indices(batch["_excluded"])
                excluded_cols = pc.index_in(
                    pc.list_flatten(batch["_excluded"]), item_keys
                )
                scores[
                    excluded_rows.filter(excluded_cols.is_valid()),
                    excluded_cols.drop_null(),
                ] = -np.inf
            for group in groups:
                rows, group_cols, ranks = top_k_per_row(scores[:, group], self.k)
                top_indices = rows, item_indices[group][group_cols]
                yield start + rows, top_indices[1], ranks, attraction[
                    top_indices
                ], repulsion[top_indices]


def _compute_similarity(
    vectors: pa.ChunkedArray, item_matrix: np.ndarray
) -> np.ndarray:
    """Return each row's dot product with each item, taking the maximum for multi-vector rows."""
    if not pa.types.is_list(vectors.type.value_type):
        return as_matrix(vectors) @ item_matrix.T
    max_similarity = np.full((len(vectors), len(item_matrix)), -np.inf)
    for row, row_vectors in enumerate(vectors):
        for start in range(0, len(row_vectors.values or ()), _STRIDE):
            products = (
                as_matrix(row_vectors.values.slice(start, _STRIDE)) @ item_matrix.T
            )
            max_similarity[row] = np.maximum(max_similarity[row], products.max(axis=0))
    return max_similarity
