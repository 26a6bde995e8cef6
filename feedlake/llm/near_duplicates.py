"""Detect near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Documents with identical bags of shingles collapse into one *node*. BagMinHash signatures are split
into LSH bands, and nodes that match in a band share a *bucket*. Every edge is verified against the
exact multiset overlap, and the duplicate classes are the connected components of the graph. Bucket
sizes are not capped, and no bucket is expanded into one row per pair:

1. Each node is compared with the leader (smallest node) of each of its buckets. This resolves
   buckets of two, and groups of near-identical documents of any size, in linear time.
2. A bucket whose remaining nodes still span several classes is split into blocks of bounded size.
   Tasks compare one pair of blocks (a *tile*) at a time, skip pairs within the largest class, and
   return only edges that merge classes. The cost is (nodes outside that class) * (bucket size).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    flatten_list_array,
    mix,
    segment_ids,
    iter_text_blocks,
    to_list_array,
)
from feedlake.llm.bag_minhash import build_shingle_bags, compute_signatures
from feedlake.llm.expressions import (
    left_join_lookup,
    select_ids_and_bytes,
    text_or_empty,
)
from feedlake.operators.components import connected_components
from feedlake.operators.joins import lookup_join
from feedlake.sources.workspace import broadcast_if_small, materialize

# Minimum shingles counted per text when sizing blocks, which also bounds the texts per block.
_MIN_SHINGLES = 1_000
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair at similarity s shares no band with probability (1 - s ** band_slots) ** bands. With the
    defaults, this false negative rate is 5 in a million at the threshold and 6 in a billion at 0.85.

    Attributes:
        threshold: Minimum Jaccard similarity (intersection over union) of two bags.
        shingle_words: Words per shingle. Text is split on whitespace, with A to Z lowercased.
        block_shingles: Block size in shingles. Bounds memory use without affecting the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_slots: int = 6
    block_shingles: int = 200_000

    def sketch(self, batches: Batches) -> Batches:
        """Map `doc_id` and `text` to the bag's digest and one LSH bucket per band."""
        for block in iter_text_blocks(batches):
            bags = build_shingle_bags(block["text"], self.shingle_words)
            n_slots = self.bands * self.band_slots
            # Cast to float32 to mask last-digit differences in logarithms across machines.
            signatures = (
                compute_signatures(bags, n_slots).astype(np.float32).view(np.uint32)
            )
            slot_hashes = mix(
                signatures + np.arange(n_slots, dtype=np.uint64) * GOLDEN_RATIO_64
            ).view(np.int64)
            buckets = slot_hashes.reshape(-1, self.band_slots).sum(axis=1)
            digest = [half.view(np.int64) for half in bags.digests()]
            yield pa.record_batch(
                [
                    block["doc_id"],
                    *digest,
                    to_list_array(buckets, np.full(len(block), self.bands)),
                ],
                ["doc_id", "digest_1", "digest_2", "buckets"],
            )

    def shingle(self, batches: Batches) -> Batches:
        """Map `doc_id` and `text` to a `node` and its `bag`, numbering repeated shingles."""
        for block in iter_text_blocks(batches):
            bags = build_shingle_bags(block["text"], self.shingle_words)
            bag = to_list_array(bags.numbered().view(np.int64), bags.sizes)
            yield pa.record_batch(
                {"node": block["doc_id"], "size": bags.sizes, "bag": bag}
            )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return the edges of a spanning forest over the `component`s of a tile's similar bags."""
        shingles, sizes = flatten_list_array(tile["bag"])
        overlap = _pairwise_intersection_sizes(shingles, sizes)
        is_similar = np.triu(
            overlap / (sizes[:, None] + sizes - overlap) >= self.threshold, 1
        )
        components = np.asarray(tile["component"]).copy()
        edges = []
        for row in np.flatnonzero(is_similar.any(axis=1)):
            connected = np.union1d(components[is_similar[row]], components[row])
            edges += [(connected[0], other) for other in connected[1:]]
            if len(connected) > 1:
                components[np.isin(components, connected)] = connected[0]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})


def near_duplicate_classes(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its connected component.

    Null, empty and blank texts are duplicates of each other. Rows with a null id are not compared
    and get a null class. Rows with the same id may share edges. Other columns are ignored.
    """
    texts = select_ids_and_bytes(documents)
    digest_cols = ["digest_1", "digest_2"]
    sketches = materialize(
        texts.mapInArrow(
            similarity.sketch,
            "doc_id bigint, digest_1 bigint, digest_2 bigint, buckets array<bigint>",
        )
    )
    nodes = materialize(
        sketches.where("doc_id IS NOT NULL")
        .groupBy(*digest_cols)
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    )
    classes = _assign_class_ids(nodes, texts, similarity)
    with_nodes = lookup_join(
        sketches.drop("buckets"), nodes.drop("buckets"), digest_cols, "left"
    )
    return lookup_join(with_nodes, classes, ["node"], "left").selectExpr(
        "doc_id", "IF(doc_id IS NULL, NULL, coalesce(class_id, node)) AS class_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each duplicate class, preserving all columns.

    Ties on id are broken by the smallest text. Rows with a null id are always kept.
    """
    keep_flags = (
        near_duplicate_classes(documents, similarity)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("any(doc_id = class_id) AS stays"), F.count("*").alias("n"))
        .where("NOT stays OR n > 1")
    )
    flagged, keep_col = left_join_lookup(
        documents, F.col("doc_id"), broadcast_if_small(keep_flags.drop("n"))
    )
    tied_rows = flagged.where(F.col(keep_col)).drop(keep_col)
    deduped = tied_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), text_or_empty()).alias("row")
    )
    return (
        flagged.where(F.col(keep_col).isNull())
        .drop(keep_col)
        .union(deduped.select("row.*"))
    )


def _assign_class_ids(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `class_id` of each `node` that has at least one edge."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    members = materialize(lookup_join(entries, bucket_stats.where("n > 1"), ["bucket"]))
    candidates = broadcast_if_small(members.selectExpr("node AS doc_id").distinct())
    bags = materialize(
        texts.join(candidates, "doc_id", "left_semi").mapInArrow(
            similarity.shingle, "node bigint, size bigint, bag array<bigint>"
        )
    )
    non_leaders = members.where("node != leader")
    first_pass = connected_components(
        _find_leader_edges(non_leaders, bags, similarity.threshold)
    )
    unresolved = lookup_join(
        non_leaders.where("n > 2"), first_pass, ["node"], "left"
    ).selectExpr("bucket", "node", "coalesce(component, node) AS component")
    second_pass = connected_components(_find_tile_edges(unresolved, bags, similarity))

    # A node connected only by tile edges appears in the second pass under its own id.
    joined = lookup_join(
        first_pass, second_pass.toDF("component", "later"), ["component"], "left"
    )
    components = joined.selectExpr(
        "node", "coalesce(later, component) AS component"
    ).union(second_pass.join(first_pass, "node", "left_anti"))
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return broadcast_if_small(
        lookup_join(components, class_ids, ["component"]).select("node", "class_id")
    )


def _find_leader_edges(
    non_leaders: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    pairs = lookup_join(non_leaders.select("leader", "node").distinct(), bags, ["node"])
    bag_pairs = lookup_join(
        pairs, bags.toDF("leader", "leader_size", "leader_bag"), ["leader"]
    )
    union_size = F.size(F.array_union("bag", "leader_bag"))
    is_similar = (
        F.col("size") + F.col("leader_size") - union_size
    ) / union_size >= threshold
    return bag_pairs.where(is_similar).selectExpr("leader AS a", "node AS b")


def _find_tile_edges(
    members: DataFrame, bags: DataFrame, similarity: Similarity
) -> DataFrame:
    node_loads = bags.select(
        "node", F.greatest("size", F.lit(_MIN_SHINGLES)).alias("load")
    )
    member_loads = materialize(members.join(node_loads, "node"))
    class_loads = member_loads.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    layouts = (
        class_loads.groupBy("bucket")
        .agg(
            F.max(F.struct("load", "component")).alias("main"),
            F.sum("load").alias("total"),
        )
        .where("total > main.load")
        .selectExpr(
            "bucket",
            "main.component AS main",
            f"ceil((total - main.load) / {similarity.block_shingles}) AS side_blocks",
            f"ceil(main.load / {similarity.block_shingles}) AS main_blocks",
        )
    )
    # Blocks outside the largest class are numbered first and are paired with every other block.
    block = "IF(is_main, side_blocks, 0) + pmod(hash(node), IF(is_main, main_blocks, side_blocks))"
    paired_block = "explode(sequence(0, side_blocks + IF(is_main, 0, main_blocks) - 1))"
    tile_assignments = (
        lookup_join(member_loads, layouts, ["bucket"])
        .withColumn("is_main", F.col("component") == F.col("main"))
        .selectExpr(
            "bucket",
            "node",
            "component",
            f"{block} AS own",
            f"{paired_block} AS partner",
        )
        .where("own != partner")
        .withColumn(
            "tile",
            F.expr("xxhash64(bucket, least(own, partner), greatest(own, partner))"),
        )
        .select("node", "component", "tile")
    )
    tiles = (
        tile_assignments.join(bags.drop("size"), "node").drop("node").groupBy("tile")
    )
    return tiles.applyInArrow(
        lambda tile: similarity.link_tile(tile), "a bigint, b bigint"
    )


def _pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets, using incidence matrix products."""
    codes = np.asarray(pa.array(shingles).dictionary_encode().indices)
    is_shared = np.bincount(codes) > 1
    shared_idx = np.flatnonzero(is_shared[codes])
    rows = segment_ids(sizes)[shared_idx]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_idx]]
    overlap = np.zeros((len(sizes), len(sizes)))
    n_shared = is_shared.sum()
    width = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_shared, width):
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sizes), min(width, n_shared - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    return overlap
