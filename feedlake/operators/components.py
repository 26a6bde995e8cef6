"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its minimum neighbour, itself included, until no edges remain.
Iterations alternate between two orderings. Ordering by value collapses stars and cliques at once.
Ordering by a reseeded hash removes a constant fraction of the nodes regardless of topology, so even
a chain of a billion nodes takes few iterations, each cheaper than the last.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import lookup_join
from feedlake.sources.workspace import broadcast_if_small, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a representative node of its `component`."""
    # Materialize edges as tables. A checkpoint would retain Spark's size estimate, which is cubed
    # on every iteration until planning takes longer than execution.
    mappings, edges = [], materialize(edges)
    for iteration in count():
        mappings.append(broadcast_if_small(_merge_targets(edges, iteration)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("target", "later"), ["target"], "left"
        )
        resolved = joined.selectExpr("node", "coalesce(later, target) AS target")
        labels = broadcast_if_small(resolved)
    return labels.toDF("node", "component")


def _merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    target_sql = (
        f"min_by(other, struct(xxhash64({iteration}, other), other))"
        if iteration % 2
        else "min(other)"
    )
    return neighbours.groupBy("node").agg(F.expr(target_sql).alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    endpoints = ["least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"]
    return edges.where("new_a != new_b").selectExpr(*endpoints).distinct()
