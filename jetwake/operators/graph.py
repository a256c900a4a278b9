"""Graph operators on edge DataFrames with ``node`` and ``neighbour`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.sources.scratch import materialize, materialize_with_metrics


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving all other columns."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)",
        "* EXCEPT (node, neighbour)",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, treating edges as undirected.

    In each pass, a node takes the smallest label among its neighbours, propagates it to its parent (hooking) and
    takes its parent's label (pointer jumping). Together these make the number of passes logarithmic in the
    component's diameter (Zhang, Azad and Hu, "FastSV", 2020).
    """
    undirected_edges = materialize(
        add_reverse_edges(edges.selectExpr("node", "neighbour"))
    )
    labels = materialize(
        undirected_edges.groupBy("node").agg(
            expr("least(node, min(neighbour)) AS component")
        )
    )
    while True:
        neighbour_labels = undirected_edges.join(
            labels.toDF("neighbour", "offered"), "neighbour"
        ).join(labels, "node")
        parent_labels = labels.join(labels.toDF("component", "offered"), "component")
        candidates = (
            neighbour_labels.filter("offered < component")
            .selectExpr(
                "explode(array(node, component)) AS node", "offered", "NULL AS held"
            )
            .unionByName(
                parent_labels.selectExpr("node", "offered", "component AS held")
            )
        )
        new_labels = candidates.groupBy("node").agg(
            *exprs("min(offered) AS component", "min(offered) < min(held) AS changed")
        )
        new_labels, changed_count = materialize_with_metrics(
            new_labels, "count_if(changed)"
        )
        labels = new_labels.drop("changed")
        if not changed_count:
            return labels
