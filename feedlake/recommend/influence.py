"""PageRank over the bipartite graph of users and the communities they like."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.joins import lookup_join
from feedlake.recommend.shared_fans import read_likes
from feedlake.session import run_concurrently
from feedlake.sources.workspace import checkpoint

# Approximate maximum number of edges per adjacency list row.
EDGES_PER_ROW = 10_000

_STEPS_PER_CHECKPOINT = 4


def compute_pagerank(
    likes: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    links_per_row: int = EDGES_PER_ROW,
) -> DataFrame:
    """Return each community's degree (`fans`) and PageRank (`influence`) after `steps` iterations.

    Ranks are initialized uniformly. The graph is bipartite, so community ranks depend only on the
    previous iteration's user ranks and vice versa. Only one side is computed per iteration.
    """
    directions = [("community_name", "user_id"), ("user_id", "community_name")]
    builders = [
        partial(_AdjacencyLists, likes.select(*columns), links_per_row)
        for columns in directions
    ]
    sides = run_concurrently(likes.sparkSession, *builders)
    node_count = max(sum(side.nodes for side in sides), 1)

    ranks = (
        sides[steps % 2]
        .lists.where("piece = 0")
        .withColumn("value", F.lit(1 / node_count))
    )
    for remaining_steps in range(steps, 0, -1):
        ranks = (
            sides[remaining_steps % 2]
            .hand_out(ranks)
            .groupBy("node")
            .agg(
                F.count("*").alias("degree"),
                ((1 - damping) / node_count + damping * F.sum("share")).alias("value"),
            )
        )
        if remaining_steps % _STEPS_PER_CHECKPOINT == 1 and remaining_steps > 1:
            ranks = checkpoint(ranks)
    return ranks.selectExpr(
        "node AS community_name", "degree AS fans", "value AS influence"
    )


def community_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by PageRank over likes, which downweights users who like everything."""
    return compute_pagerank(read_likes(spark, data_dir))


class _AdjacencyLists:
    """Adjacency lists for all users or all communities. Long lists are split into buckets (`piece`)."""

    def __init__(self, pairs: DataFrame, links_per_row: int):
        self.last_piece = f"(degree - 1) div {links_per_row}"
        edges = pairs.toDF("node", "neighbour")
        degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
        # Bucket 0 represents the node, so it must exist even if no neighbour hashes to it.
        self.lists = checkpoint(
            lookup_join(edges, degrees, ["node"])
            .withColumn(
                "piece", F.expr(f"pmod(xxhash64(neighbour), {self.last_piece} + 1)")
            )
            .unionByName(
                degrees.selectExpr("*", "0L AS piece"), allowMissingColumns=True
            )
            .groupBy("node", "degree", "piece")
            .agg(F.collect_list("neighbour").alias("neighbours"))
        )
        stats = self.lists.selectExpr("count_if(piece = 0)", "bool_or(piece > 0)")
        self.nodes, self.is_split = stats.first()

    def hand_out(self, ranks: DataFrame) -> DataFrame:
        """Return one row per edge with the destination `node` and its rank contribution (`share`)."""
        contributions = ranks.selectExpr("node", "degree", "value / degree AS share")
        join_keys = ["node"]
        if self.is_split:
            buckets = F.expr(f"explode(sequence(0, {self.last_piece}))")
            contributions = contributions.withColumn("piece", buckets)
            join_keys = ["node", "piece"]
        return self.lists.join(contributions, join_keys).select(
            F.explode("neighbours").alias("node"), "share"
        )
