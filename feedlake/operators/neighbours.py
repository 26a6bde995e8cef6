"""Approximate nearest neighbour search for item sets too large for brute force.

An inverted file (IVF) index assigns each distinct vector to the cell of its nearest centroid. Each
query probes its nearest cells, and probes more if they contain too few matches. Matched vectors
are then expanded back to the items that share them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.numbers import SCORE_DECIMALS, score_desc
from feedlake.functions.vectors import vector_sum
from feedlake.operators.joins import lookup_join
from feedlake.operators.matrices import as_matrix, top_k_per_row
from feedlake.operators.picks import top_k, union_all
from feedlake.operators.running import (
    RunningAggregate,
    with_skew_aware_running_aggregates,
    explode_steps,
)
from feedlake.operators.search import VectorSearch
from feedlake.sources.workspace import checkpoint, counted

# Centroids and per-cell tables are broadcast, so an index whose centroids exceed this is rejected.
MAX_CENTRE_BYTES = 256 << 20

_TRAINING_PASSES = 3
_PROBE_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class NeighbourSearch:
    """An approximate `VectorSearch` over single vectors that trades some recall for lower cost.

    Attributes:
        cells: Number of centroids. Defaults to the square root of the distinct vector count, which
            balances cell assignment against search cost, subject to `cell_items`.
        cell_items: Minimum average cell size. Smaller cells would underutilise tasks.
        visits: Number of cells probed per query (nprobe). By default, calibrated to reach `recall`
            against an exact search of `calibration_queries` queries sampled by hash.
        block_rows: Maximum number of items, and of queries, per task when probing many cells. If
            this gives fewer blocks than probes, each query is replicated once per block instead of
            once per cell. The results are identical.
    """

    search: VectorSearch
    cells: int | None = None
    cell_items: int = 250
    visits: int | None = None
    recall: float = 0.97
    calibration_queries: int = 400
    block_rows: int | None = None

    def run(
        self, queries: DataFrame, items: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Find the nearest items for each query. Both inputs need their key column and `vector`.

        Returns the query key, item key, `score` and rank (`place`).
        """
        query_key = self.search.query_key
        item_key = self.search.item_key
        k = self.search.k
        queries = checkpoint(queries)
        items = checkpoint(items)
        # Identify each vector by its smallest item key so vectors and items break ties the same way.
        vector_aggs = [F.min(item_key).alias("_name"), F.count("*").alias("_copies")]
        vectors, num_vectors = counted(items.groupBy("vector").agg(*vector_aggs))
        step_agg = {"step": RunningAggregate("sum", F.lit(1), inclusive=False)}
        item_to_vector = checkpoint(
            lookup_join(items, vectors, ["vector"]).drop("vector")
        )
        numbered_items = with_skew_aware_running_aggregates(
            item_to_vector, ["_name"], [item_key], step_agg
        ).drop("_copies")

        if excluded is None:
            neighbours = self._nearest(queries, vectors, num_vectors, None).withColumn(
                "count", F.lit(0)
            )
        else:
            excluded = excluded.select(query_key, item_key).distinct()
            excluded_counts = lookup_join(excluded, item_to_vector, [item_key]).groupBy(
                query_key, "_name", "_copies"
            )
            excluded_counts = checkpoint(excluded_counts.count())
            neighbours = self._nearest(
                queries, vectors, num_vectors, excluded_counts.where("count = _copies")
            )
            neighbours = lookup_join(
                neighbours,
                excluded_counts.drop("_copies"),
                [query_key, "_name"],
                "left",
            )
        with_depth = neighbours.withColumn(
            "_depth", F.expr(f"least(_copies, {k} + zeroifnull(count))")
        )
        matches = lookup_join(
            explode_steps(with_depth, "_depth"), numbered_items, ["_name", "step"]
        )
        if excluded is not None:
            matches = matches.join(excluded, [query_key, item_key], "left_anti")
        order = [score_desc("score"), item_key]
        return top_k(
            matches.select(query_key, item_key, "score"), [query_key], order, k
        )

    def _nearest(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        num_vectors: int,
        excluded: DataFrame | None,
    ) -> DataFrame:
        """Return the top `k` distinct vectors for each query."""
        search = replace(self.search, item_key="_name")
        key = self.search.query_key
        if not num_vectors:
            return search.in_catalogue(queries, vectors)
        centres = self._train(vectors, num_vectors)
        index = checkpoint(
            vectors.withColumn("cell", _nearest_cells(vectors, centres, 1)[0])
        )
        visits = self.visits or self._calibrate(
            search, queries, index, num_vectors, centres, excluded
        )
        results, pending = [], True
        while pending:
            visits = min(visits, len(centres))
            matches = checkpoint(
                self._visit(
                    search, queries, index, num_vectors, centres, visits, excluded
                )
            )
            if visits == len(centres):
                return union_all([*results, matches])
            completed = matches.where(F.col("place") == search.k).select(key)
            queries, pending = counted(queries.join(completed, key, "left_anti"))
            results.append(
                matches.join(queries, key, "left_anti") if pending else matches
            )
            visits *= _PROBE_GROWTH_FACTOR
        return union_all(results)

    def _visit(
        self,
        search: VectorSearch,
        queries: DataFrame,
        index: DataFrame,
        num_vectors: int,
        centres: np.ndarray,
        visits: int,
        excluded: DataFrame | None,
    ) -> DataFrame:
        if not self.block_rows or ceil(num_vectors / self.block_rows) >= visits:
            return _search_cells(search, queries, index, centres, visits, excluded)
        block_search = _BlockSearch(
            **(vars(search) | {"tile_rows": self.block_rows}),
            in_cell=search,
            centres=queries.sparkSession.sparkContext.broadcast(centres),
            visits=visits,
        )
        items = index.withColumnRenamed("cell", "_cell")
        return block_search.in_blocks(
            queries, queries.count(), items, num_vectors, excluded
        )

    def _train(self, vectors: DataFrame, num_vectors: int) -> np.ndarray:
        """Train unit-length centroids with a few iterations of randomly seeded spherical k-means."""
        num_cells = self.cells or min(
            ceil(num_vectors / self.cell_items), isqrt(num_vectors)
        )
        if 8 * num_cells * len(vectors.first().vector) > MAX_CENTRE_BYTES:
            raise ValueError(
                f"{num_cells} centres are too many to broadcast; ask for fewer cells"
            )
        centres = _to_unit_vectors(
            vectors.orderBy(F.xxhash64("vector")).limit(num_cells)
        )
        for _ in range(_TRAINING_PASSES):
            assignments = vectors.withColumn(
                "cell", _nearest_cells(vectors, centres, 1)[0]
            )
            cell_sum = vector_sum("vector", dimensions=centres.shape[1]).alias("vector")
            centres = _to_unit_vectors(
                assignments.groupBy("cell")
                .agg(cell_sum)
                .orderBy("cell")
                .limit(num_cells)
            )
        return centres

    def _calibrate(
        self,
        search: VectorSearch,
        queries: DataFrame,
        index: DataFrame,
        num_vectors: int,
        centres: np.ndarray,
        excluded: DataFrame | None,
    ) -> int:
        key = search.query_key
        sample_size = self.calibration_queries
        sample = checkpoint(queries.orderBy(F.xxhash64(key)).limit(sample_size))
        ground_truth = search.in_blocks(
            sample, sample_size, index, num_vectors, excluded
        )
        match_cells = (
            ground_truth.groupBy(key)
            .agg(F.collect_list("cell").alias("cells"))
            .join(sample, key)
        )
        required_probes = [1]
        for query in match_cells.take(sample_size):
            similarities = centres @ query.vector
            required_probes += [
                (similarities >= similarities[cell]).sum() for cell in query.cells
            ]
        return int(np.quantile(required_probes, self.recall, method="higher"))


@dataclass(frozen=True, kw_only=True)
class _BlockSearch(VectorSearch):
    """A search over blocks that mix `_cell` values, where each query probes its nearest cells."""

    in_cell: VectorSearch
    centres: Broadcast
    visits: int

    def _best(
        self, queries: pa.Table, items: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for start in range(0, len(queries), self.in_cell.tile_rows):
            candidates = list(
                self._contenders(queries.slice(start, self.in_cell.tile_rows), items)
            )
            if candidates:
                rows, columns, scores = map(
                    np.concatenate, zip(*candidates, strict=True)
                )
                order = np.lexsort((columns, -scores.round(SCORE_DECIMALS), rows))
                ranks = np.arange(1, len(rows) + 1) - np.searchsorted(
                    rows[order], rows[order]
                )
                top = order[ranks <= self.k]
                ranks = ranks[ranks <= self.k].astype(np.int32)
                yield start + rows[top], columns[top], ranks, scores[top], np.zeros(
                    len(top)
                )

    def _contenders(
        self, queries: pa.Table, items: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the query indices, item indices and scores of each cell's top matches.

        A match is pruned if an earlier cell already produced `k` better ones for the same query.
        """
        probed_cells = _assign_cells(queries["vector"], self.centres.value, self.visits)
        item_cells = np.asarray(items["_cell"])
        thresholds = np.full(len(queries), -np.inf)
        for cell in np.intersect1d(probed_cells, item_cells):
            query_indices = np.flatnonzero(probed_cells == cell) // self.visits
            cell_queries = queries.take(query_indices)
            item_indices = np.flatnonzero(item_cells == cell)
            for chunk in np.array_split(
                item_indices, ceil(len(item_indices) / self.in_cell.tile_rows)
            ):
                results = zip(
                    *self.in_cell._best(cell_queries, items.take(chunk)), strict=True
                )
                rows, columns, ranks, scores, _ = map(np.concatenate, results)
                rows = query_indices[rows]
                rounded = scores.round(SCORE_DECIMALS)
                np.maximum.at(
                    thresholds, rows[ranks == self.k], rounded[ranks == self.k]
                )
                is_candidate = rounded >= thresholds[rows]
                yield rows[is_candidate], chunk[columns[is_candidate]], scores[
                    is_candidate
                ]


def _search_cells(
    search: VectorSearch,
    queries: DataFrame,
    index: DataFrame,
    centres: np.ndarray,
    visits: int,
    excluded: DataFrame | None,
) -> DataFrame:
    """Search the probed cells, splitting large cells into item blocks and query shards."""

    def count_splits(rows: DataFrame, alias: str) -> DataFrame:
        num_splits = F.ceil(F.count("*") / search.tile_rows).cast("int")
        return rows.groupBy("cell").agg(num_splits.alias(alias))

    routed_queries = checkpoint(
        queries.withColumn("cell", _nearest_cells(queries, centres, visits))
    )
    probes = routed_queries.withColumn("cell", F.explode("cell"))
    num_cells = len(centres)
    split_counts = F.broadcast(
        count_splits(index, "_blocks").join(count_splits(probes, "_shards"), "cell")
    )
    return search.in_tiles(
        probes.join(split_counts, "cell").selectExpr(
            search.query_key,
            "vector",
            f"pmod(hash({search.query_key}), _shards) AS _shard",
            f"explode(sequence(bigint(cell), _blocks * {num_cells}L - 1, {num_cells})) AS _block",
        ),
        index.join(split_counts, "cell").selectExpr(
            "_name",
            "_copies",
            "vector",
            "_shards",
            f"cell + pmod(hash(_name), _blocks) * {num_cells}L AS _block",
        ),
        excluded,
    )


def _to_unit_vectors(rows: DataFrame) -> np.ndarray:
    vectors = as_matrix(rows.select("vector").toArrow()["vector"])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-300)


def _nearest_cells(rows: DataFrame, centres: np.ndarray, k: int) -> Column:
    """Return the `k` cells whose centroids are nearest to each row's `vector`."""
    broadcast_centres = rows.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * k
        return pa.ListArray.from_arrays(
            offsets, _assign_cells(vectors, broadcast_centres.value, k)
        )

    return nearest("vector")


def _assign_cells(
    vectors: pa.Array | pa.ChunkedArray, centres: np.ndarray, k: int
) -> np.ndarray:
    """Return each vector's `k` nearest cells as one flat array, in input order."""
    batch_size = max((1 << 20) // len(centres), 1)
    cells = [
        top_k_per_row(as_matrix(vectors.slice(start, batch_size)) @ centres.T, k)[1]
        for start in range(0, len(vectors), batch_size)
    ]
    return np.concatenate(cells).astype(np.int32)
