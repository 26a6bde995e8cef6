"""Item-item community similarity based on the co-occurrence of likes.

The shared-fan counts of all pairs form the co-occurrence matrix A^T A, where A is the
user-by-community matrix. One triangle of it is computed exactly, without sampling users:

- A *light* user has few enough likes that their pairs are enumerated and counted directly.
- The likes of *heavy* users are never exploded into pairs. Communities are grouped into blocks by
  popularity, and each pair of blocks in which a heavy user has likes forms a *tile*. A task
  computes the tile's matrix product, adds the light users' counts, and emits only the top pairs.
- A skewed tile is first sharded by user, and each shard is pre-aggregated to one row of counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.numbers import score_desc
from feedlake.operators.components import connected_components
from feedlake.operators.joins import lookup_join
from feedlake.operators.matrices import top_k_per_row
from feedlake.operators.picks import top_k
from feedlake.operators.running import row_count, with_running_aggregates
from feedlake.ratings.current import read_community_ratings
from feedlake.recommend.communities import LIST_LENGTH
from feedlake.sources.workspace import broadcast_if_small, checkpoint

MIN_SHARED_FANS = 2

Batches = Iterator[pa.RecordBatch]

_TILE_KEYS = ["row_block", "column_block"]
_USERS_PER_PRODUCT = 2048

# A community within a block. `number` is a global index, ordered by block and then by name.
_MEMBER_TYPE = "struct<number: bigint, fans: bigint>"
_PAIR_SCHEMA = f"one {_MEMBER_TYPE}, other {_MEMBER_TYPE}, shared_fans bigint"

# Partial shared-fan `counts` for `rows` x `columns` in row-major order. Null means one per pair.
_PART_SCHEMA = (
    f"row_block bigint, column_block bigint, rows array<{_MEMBER_TYPE}>, columns array<{_MEMBER_TYPE}>, "
    "counts array<bigint>"
)


@dataclass(frozen=True)
class SharedFanSimilarity:
    """Finds each community's `k` nearest neighbours by cosine similarity of their fans.

    The score is the shared-fan count divided by the geometric mean of the two fan counts.
    Attributes other than `k` only control partitioning and do not change the result.

    Attributes:
        light_likes: A user with more likes than this is heavy.
        block_size: Communities per block.
        task_likes: Target likes per task when sharding a tile, based on its block with more likes.
    """

    k: int = LIST_LENGTH
    light_likes: int = 32
    block_size: int = 1024
    task_likes: int = 500_000

    def closest(self, likes: DataFrame) -> DataFrame:
        """Rank the pairs with two or more shared fans, given the distinct likes of all users."""
        members = broadcast_if_small(self._members(likes))
        user_window = Window.partitionBy("user_id")
        block_likes = checkpoint(
            lookup_join(likes, members, ["community_name"])
            .groupBy("user_id", "block", "shards")
            .agg(F.collect_list(F.struct("number", "fans")).alias("liked"))
            .withColumn(
                "is_heavy", F.sum(F.size("liked")).over(user_window) > self.light_likes
            )
            .withColumn("blocks", F.collect_list("block").over(user_window))
        )
        light_pairs = self._light_pairs(block_likes.where("NOT is_heavy"))
        heavy_likes = block_likes.where("is_heavy")
        tile_rows = heavy_likes.repartition("user_id", "block").selectExpr(
            "user_id",
            "block AS row_block",
            "explode(filter(blocks, other -> other >= block)) AS column_block",
            "liked AS rows",
            "shards AS row_shards",
        )
        tiles = tile_rows.select(*_TILE_KEYS).distinct()
        light_partials = lookup_join(
            light_pairs, tiles, _TILE_KEYS, "left_semi"
        ).selectExpr(*_TILE_KEYS, "array(one)", "array(other)", "array(shared_fans)")

        def select_top_pairs(batches: Batches) -> Batches:
            yield _TileAccumulator(self.block_size, batches).best_pairs(self.k)

        partials_by_tile = (
            self._heavy_parts(tile_rows, heavy_likes)
            .union(light_partials)
            .groupBy(*_TILE_KEYS)
        )
        tiled_pairs = partials_by_tile.applyInArrow(select_top_pairs, _PAIR_SCHEMA)
        untiled_pairs = lookup_join(
            light_pairs.where(F.col("shared_fans") >= MIN_SHARED_FANS),
            tiles,
            _TILE_KEYS,
            "left_anti",
        )
        symmetric_pairs = untiled_pairs.selectExpr(
            "stack(2, one, other, other, one)", "shared_fans"
        )
        pairs = tiled_pairs.union(symmetric_pairs)
        scored = pairs.selectExpr(
            "one.number AS own",
            "other.number",
            "shared_fans",
            "shared_fans / sqrt(double(one.fans) * other.fans) AS score",
        )
        names = members.select("number", "community_name")
        named_pairs = lookup_join(
            scored, names.toDF("number", "other_name"), ["number"]
        )
        ranked = top_k(
            named_pairs, ["own"], [score_desc("score"), "other_name"], self.k
        )
        return lookup_join(ranked, names.toDF("own", "community_name"), ["own"]).select(
            "community_name", "place", "other_name", "shared_fans", "score"
        )

    def _members(self, likes: DataFrame) -> DataFrame:
        """Return the communities eligible for pairing, with `fans`, `number`, `block` and `shards`."""
        fan_counts = likes.groupBy("community_name").agg(F.count("*").alias("fans"))
        eligible = fan_counts.where(F.col("fans") >= MIN_SHARED_FANS)
        tier = -F.floor(F.log2("fans"))
        name_hash = F.xxhash64("community_name")
        bucket_key = F.struct(tier, F.shiftright(name_hash, 54))
        order = [tier, name_hash, "community_name"]
        block_window = Window.partitionBy("block")
        index_in_block = F.row_number().over(block_window.orderBy("community_name")) - 1
        return (
            with_running_aggregates(
                eligible, [], order, {"number": row_count()}, bucket_key
            )
            .withColumn("block", F.expr(f"(number - 1) div {self.block_size}"))
            .withColumn(
                "shards", F.ceil(F.sum("fans").over(block_window) / self.task_likes)
            )
            .withColumn("number", F.col("block") * self.block_size + index_in_block)
        )

    def _light_pairs(self, block_likes: DataFrame) -> DataFrame:
        return (
            block_likes.groupBy("user_id")
            .agg(F.sort_array(F.flatten(F.collect_list("liked"))).alias("liked"))
            .selectExpr("liked", "posexplode(liked) AS (turn, one)")
            .selectExpr("one", "explode(slice(liked, turn + 2, size(liked))) AS other")
            .groupBy("one", "other")
            .agg(F.count("*").alias("shared_fans"))
            .withColumn("row_block", F.expr(f"one.number div {self.block_size}"))
            .withColumn("column_block", F.expr(f"other.number div {self.block_size}"))
        )

    def _heavy_parts(self, tile_rows: DataFrame, block_likes: DataFrame) -> DataFrame:
        def aggregate_shard(batches: Batches) -> Batches:
            yield _TileAccumulator(self.block_size, batches).as_part()

        tile_columns = block_likes.selectExpr(
            "user_id", "block AS column_block", "liked AS columns", "shards"
        )
        partials = tile_rows.join(tile_columns, ["user_id", "column_block"]).selectExpr(
            *_TILE_KEYS,
            "rows",
            "columns",
            "CAST(NULL AS array<bigint>) AS counts",
            "pmod(xxhash64(user_id), nullif(greatest(row_shards, shards), 1)) AS shard",
        )
        partials_by_shard = partials.where("shard IS NOT NULL").groupBy(
            *_TILE_KEYS, "shard"
        )
        return (
            partials.where("shard IS NULL")
            .drop("shard")
            .union(partials_by_shard.applyInArrow(aggregate_shard, _PART_SCHEMA))
        )


class _BlockIndexLists:
    """The row or column lists of a batch of partial counts, flattened to block-local indices."""

    def __init__(
        self, member_lists: pa.ListArray, block_size: int, fan_counts: np.ndarray
    ):
        self.places = np.asarray(member_lists.flatten().field("number")) % block_size
        self.lengths = np.asarray(member_lists.value_lengths(), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        fan_counts[self.places] = member_lists.flatten().field("fans")

    def matrix(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct indices and a binary indicator matrix over them, one row per list."""
        unique_indices, column_indices = np.unique(self.places, return_inverse=True)
        matrix = np.zeros((len(self.lengths), len(unique_indices)), np.float32)
        matrix[np.repeat(np.arange(len(matrix)), self.lengths), column_indices] = 1
        return unique_indices, matrix


class _TileAccumulator:
    """Sums a tile's partial counts batch by batch, processing only the communities present."""

    def __init__(self, block_size: int, batches: Batches):
        self.size = block_size
        self.shared = np.zeros((block_size, block_size), np.int64)
        self.fans = np.zeros((2, block_size), np.int64)
        for batch in batches:
            self.blocks = [batch[name][0].as_py() for name in _TILE_KEYS]
            user_partials = batch.filter(batch["counts"].is_null())
            for start in range(0, len(user_partials), _USERS_PER_PRODUCT):
                left, right = self._sides(
                    user_partials.slice(start, _USERS_PER_PRODUCT)
                )
                (rows, left_matrix), (columns, right_matrix) = (
                    left.matrix(),
                    right.matrix(),
                )
                self.shared[np.ix_(rows, columns)] += (
                    left_matrix.T @ right_matrix
                ).astype(np.int64)
            self._add_counts(batch.filter(batch["counts"].is_valid()))

    def as_part(self) -> pa.RecordBatch:
        rows, columns = (np.flatnonzero(fan_counts) for fan_counts in self.fans)
        counts = pa.array(self.shared[np.ix_(rows, columns)].ravel())
        list_arrays = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in (self._members(0, rows), self._members(1, columns), counts)
        ]
        blocks = [[block] for block in self.blocks]
        return pa.record_batch(
            [*blocks, *list_arrays], [*_TILE_KEYS, "rows", "columns", "counts"]
        )

    def best_pairs(self, k: int) -> pa.RecordBatch:
        directions = [(0, 1, self.shared), (1, 0, self.shared.T)]
        if self.blocks[0] == self.blocks[1]:
            upper = np.triu(self.shared, 1)
            self.fans[:] = self.fans.max(axis=0)
            directions = [(0, 1, upper + upper.T)]
        pair_batches = []
        for axis, other_axis, counts in directions:
            rows = np.flatnonzero(self.fans[axis])
            columns = np.flatnonzero(self.fans[other_axis])
            shared_fans = counts[np.ix_(rows, columns)]
            scores = shared_fans / np.sqrt(self.fans[axis, rows])[:, None]
            scores /= np.sqrt(self.fans[other_axis, columns])
            scores[shared_fans < MIN_SHARED_FANS] = -np.inf
            top_rows, top_columns, _ = top_k_per_row(scores, k)
            members = [
                self._members(axis, rows[top_rows]),
                self._members(other_axis, columns[top_columns]),
            ]
            pairs = [*members, shared_fans[top_rows, top_columns]]
            pair_batches.append(pa.record_batch(pairs, ["one", "other", "shared_fans"]))
        return pa.concat_batches(pair_batches)

    def _sides(
        self, partials: pa.RecordBatch
    ) -> tuple[_BlockIndexLists, _BlockIndexLists]:
        rows = _BlockIndexLists(partials["rows"], self.size, self.fans[0])
        return rows, _BlockIndexLists(partials["columns"], self.size, self.fans[1])

    def _add_counts(self, partials: pa.RecordBatch) -> None:
        left, right = self._sides(partials)
        num_cells = left.lengths * right.lengths
        partial_indices = np.repeat(np.arange(len(partials)), num_cells)
        cell_offsets = (
            np.arange(len(partial_indices))
            - (np.cumsum(num_cells) - num_cells)[partial_indices]
        )
        row, column = np.divmod(cell_offsets, right.lengths[partial_indices])
        indices = (
            left.places[left.starts[partial_indices] + row],
            right.places[right.starts[partial_indices] + column],
        )
        np.add.at(self.shared, indices, np.asarray(partials["counts"].flatten()))

    def _members(self, axis: int, local_indices: np.ndarray) -> pa.StructArray:
        global_indices = self.blocks[axis] * self.size + local_indices
        return pa.StructArray.from_arrays(
            [global_indices, self.fans[axis, local_indices]], ["number", "fans"]
        )


def read_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and checkpoint the `user_id` and `community_name` of every current like."""
    likes = read_community_ratings(spark, data_dir).where("rating = 1")
    return checkpoint(likes.select("user_id", "community_name"))


def co_liked_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each community's ten nearest neighbours by shared fans."""
    return SharedFanSimilarity().closest(read_likes(spark, data_dir))


def cluster_by_shared_fans(likes: DataFrame, k: int = 3) -> DataFrame:
    """Cluster communities into connected components of their mutual k-nearest-neighbour graph.

    Requiring mutual neighbours prevents a few large communities from merging all clusters.
    """
    edges = checkpoint(
        SharedFanSimilarity(k)
        .closest(likes)
        .groupBy(
            F.least("community_name", "other_name").alias("a"),
            F.greatest("community_name", "other_name").alias("b"),
        )
        .count()
        .where("count = 2")
        .drop("count")
    )
    degrees = edges.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    members = connected_components(edges).join(degrees, "node")
    clusters = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    assignments = lookup_join(members, clusters, ["component"]).withColumnRenamed(
        "node", "community_name"
    )
    return (
        likes.select("community_name")
        .distinct()
        .join(assignments, "community_name", "left")
        .selectExpr(
            "community_name",
            "coalesce(group_name, community_name) AS group_name",
            "coalesce(group_size, 1) AS group_size",
            "int(zeroifnull(count)) AS links",
        )
    )


def interest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communities into interest groups, linked transitively by shared fans."""
    return cluster_by_shared_fans(read_likes(spark, data_dir))
