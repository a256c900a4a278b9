"""Connected components for duplicate graphs, which are shallow but may contain one very large component."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetwake.operators.lookup import Lookup
from jetwake.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> Lookup:
    """Given (``node``, ``neighbour``) edges, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Each iteration attaches every node to its smallest neighbour and contracts the
    resulting trees, leaving only edges between trees. The node count at least halves every two iterations. To avoid
    skew, a high-degree node's edges are only processed in partial aggregates and in joins salted by ``Lookup``.
    """
    edges = materialize(edges.select("node", "neighbour").filter("node != neighbour"))
    forests = []
    while True:
        directed_edges = edges.selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
        forest = _compress_paths(
            directed_edges.groupBy("node").agg(F.min("neighbour").alias("root"))
        )
        forests.append(forest.table)
        for _ in ("node", "neighbour"):
            edges = forest.join(edges, ["neighbour"], "left").selectExpr(
                "neighbour AS node", "nvl(root, node) AS neighbour"
            )
        edges = materialize(edges.filter("node != neighbour"))
        if edges.isEmpty():
            return (
                _compress_paths(reduce(DataFrame.union, forests))
                if len(forests) > 1
                else forest
            )


def _compress_paths(parents: DataFrame) -> Lookup:
    """Map every node in a forest directly to its root by pointer jumping, which halves the depth each iteration."""
    while True:
        forest = Lookup(parents, ["node"])
        grandparents = forest.join(
            forest.table.toDF("child", "node"), ["child"], "left"
        )
        if not grandparents.selectExpr("count(root)").first()[0]:
            return forest
        parents = grandparents.selectExpr("child AS node", "nvl(root, node) AS root")
