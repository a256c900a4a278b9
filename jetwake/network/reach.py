"""Airport reachability over regular routes and over observed connecting flights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from jetwake.functions import exprs
from jetwake.functions.clock import utc_timestamp
from jetwake.network.links import build_undirected_edges
from jetwake.operators.cleaning import filter_known_routes
from jetwake.operators.lookup import broadcast_if_small
from jetwake.sources.scratch import materialize, materialize_with_metrics

_STEPS_PER_PASS = 4
_MIN_TIME_SENTINEL = -(2**62)


def route_components(flights: DataFrame, min_flights: int = 3) -> DataFrame:
    """Find the connected components of regularly flown routes, with each airport's hub and hop count to it.

    Each airport starts as its own hub and repeatedly takes the best hub label among its neighbours, preferring fewer
    hops. A single label propagation therefore computes components, hubs and distances together.
    """
    edges = build_undirected_edges(flights).filter(f"weight >= {min_flights}")
    # Zero-length self-loops preserve each airport's current label without a second join.
    edges_with_loops = materialize(
        edges.selectExpr(
            "node", "stack(2, neighbour, 1, node, 0) AS (neighbour, length)"
        )
        .groupBy("node", "neighbour", "length")
        .agg(expr("count(*) AS links"))
    )
    airports = edges_with_loops.filter("length = 0").selectExpr("node", "links")
    candidate_label = "struct(best.standing, best.hub, best.hops + length AS hops)"

    labels = airports.selectExpr(
        "node", "struct(-links AS standing, node AS hub, 0 AS hops) AS best"
    )
    changes = True
    while changes:
        for _ in range(_STEPS_PER_PASS):
            labels = (
                labels.join(edges_with_loops, "node")
                .groupBy(expr("neighbour AS node"))
                .agg(
                    *exprs(
                        f"min({candidate_label}) AS best",
                        "min(if(length = 0, best, NULL)) AS before",
                    )
                )
            )
        labels, changes = materialize_with_metrics(labels, "count_if(best <> before)")

    hub_assignments = labels.selectExpr("node", "best.hub", "best.hops")
    component_sizes = hub_assignments.groupBy("hub").agg(
        expr("count(*) AS component_size")
    )
    return (
        hub_assignments.join(airports, "node")
        .join(component_sizes, "hub")
        .selectExpr("node AS airport", "links", "hub", "component_size", "hops")
    )


def earliest_arrivals(flights: DataFrame, min_connection_s: int = 2700) -> DataFrame:
    """Compute the earliest arrival and fewest flights from the busiest origin to each airport, using observed flights.

    After n steps the state holds each airport's earliest arrival within n flights, so the step that first reaches an
    airport gives its minimum flight count. The state has one row per airport and is broadcast when small enough, which
    avoids shuffling the flights. Flights that can no longer improve an arrival are pruned after each pass.
    """
    legs = filter_known_routes(flights).selectExpr(
        "origin AS airport", "destination", "firstseen", "lastseen"
    )
    legs = materialize(legs)
    airports, airport_count, source = materialize_with_metrics(
        legs.selectExpr("stack(2, airport, 1, destination, 0) AS (airport, leaves)")
        .groupBy("airport")
        .agg(expr("sum(leaves) AS departures")),
        "count(*)",
        "min(struct(-departures, airport)).airport",
    )
    self_loops = airports.selectExpr(
        "airport", "airport AS destination", "NULL AS firstseen", "NULL AS lastseen"
    )
    reached = airports.filter(col("airport") == source).selectExpr(
        "airport",
        f"{_MIN_TIME_SENTINEL}L AS arrival",
        "0 AS fewest_flights",
        "true AS improved",
    )
    step = 0
    while True:
        edges = legs.unionByName(self_loops)
        for _ in range(_STEPS_PER_PASS):
            step += 1
            feasible_edges = edges.join(
                broadcast_if_small(reached, airport_count), "airport"
            ).filter(
                f"firstseen IS NULL OR (improved AND firstseen >= arrival + {min_connection_s})"
            )
            reached = _update_best_arrivals(feasible_edges, step)
        reached, improved_count = materialize_with_metrics(
            reached, "count_if(improved)"
        )
        if not improved_count:
            break
        best_arrivals = broadcast_if_small(
            reached.selectExpr("airport AS destination", "arrival"), airport_count
        )
        remaining_legs = legs.join(best_arrivals, "destination", "left").filter(
            "arrival IS NULL OR lastseen < arrival"
        )
        legs = materialize(remaining_legs.drop("arrival"))

    return reached.filter("fewest_flights > 0").select(
        "airport",
        lit(source).cast("string").alias("source_airport"),
        expr(f"{utc_timestamp('arrival')} AS earliest_arrival"),
        "fewest_flights",
    )


def _update_best_arrivals(edges: DataFrame, step: int) -> DataFrame:
    """Advance each airport's state by one step. Edges with null times are self-loops that carry the current state."""
    return edges.groupBy(expr("destination AS airport")).agg(
        *exprs(
            "min(coalesce(lastseen, arrival)) AS arrival",
            f"min(if(firstseen IS NULL, fewest_flights, {step})) AS fewest_flights",
            "NOT min(coalesce(lastseen, arrival)) <=> min(if(firstseen IS NULL, arrival, NULL)) AS improved",
        )
    )
