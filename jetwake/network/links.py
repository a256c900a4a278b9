"""Weighted edge lists for the airport network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.operators.cleaning import filter_known_routes
from jetwake.operators.graph import add_reverse_edges


def build_directed_edges(flights: DataFrame) -> DataFrame:
    """Build edges from ``node`` to ``neighbour``, with the flight count as ``weight``."""
    return _aggregate_edge_weights(_flights_to_edges(flights))


def build_undirected_edges(flights: DataFrame) -> DataFrame:
    """Build a symmetric edge list, weighted by the combined flight count in both directions."""
    return _aggregate_edge_weights(add_reverse_edges(_flights_to_edges(flights)))


def _flights_to_edges(flights: DataFrame) -> DataFrame:
    return filter_known_routes(flights).selectExpr(
        "origin AS node", "destination AS neighbour"
    )


def _aggregate_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(expr("count(*) AS weight"))
