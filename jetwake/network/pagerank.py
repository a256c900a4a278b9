"""Weighted PageRank for airports in the flight network.

The job solves ``rank = 1 + damping * inflow`` and normalizes by the total. This is equivalent to distributing the
teleport probability and the rank of dangling nodes uniformly, but avoids a global sum between iterations.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.numbers import double
from jetwake.network.links import build_directed_edges
from jetwake.sources.scratch import materialize, materialize_with_metrics

_STEPS_PER_PASS = 8


def pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each airport's PageRank ``score`` to a relative ``tolerance``, weighting routes by flight count.

    Each pass runs a few power iterations and extrapolates from them, cutting the iteration count to about a third. If
    the largest residual is at most e, the relative error is at most e for each rank and twice that for each score, so
    the tolerance is a guaranteed bound.
    """
    transitions = materialize(
        _build_transitions(build_directed_edges(flights), damping)
    )
    airports = transitions.filter("own").selectExpr("node", "destinations")
    ranks = airports.selectExpr("node", "1D AS rank")
    steps = range(_STEPS_PER_PASS)
    residuals = [f"(rank_{step + 1} - rank_{step})" for step in steps]
    max_residual, total_rank = math.inf, 1.0
    while max_residual > tolerance / (2 + tolerance):
        dot_products = (
            f"coalesce(sum({left} * {right}), 0)"
            for left in residuals
            for right in residuals
        )
        iterates, *gram = materialize_with_metrics(
            _run_power_iterations(ranks, transitions), *dot_products
        )
        weights = _extrapolation_weights(np.reshape(gram, (len(steps), len(steps))))
        extrapolated_rank = " + ".join(
            f"{double(weights[step])} * rank_{step + 1}" for step in steps
        )
        extrapolated_residual = " + ".join(
            f"{double(weights[step])} * {residuals[step]}" for step in steps
        )

        # Keep the last iterate as a candidate so that convergence is never slower than plain power iteration.
        candidates = {
            extrapolated_rank: extrapolated_residual,
            f"rank_{_STEPS_PER_PASS}": residuals[-1],
        }
        metric_exprs = (
            f"array(nvl(sum(abs({residual})), 0), nvl(max(abs({residual})), 0), nvl(sum({rank}), 1))"
            for rank, residual in candidates.items()
        )
        (_, max_residual, total_rank), best_candidate = min(
            zip(iterates.selectExpr(*metric_exprs).first(), candidates)
        )
        ranks = iterates.selectExpr("node", f"{best_candidate} AS rank")
    scored = ranks.join(airports, "node")
    return scored.selectExpr(
        "node AS airport", f"rank / {double(total_rank)} AS score", "destinations"
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability (``share``) and add a self-loop (``own``) to every node."""
    out_edges = edges.selectExpr(
        "*",
        f"{double(damping)} * weight / sum(weight) OVER (PARTITION BY node) AS share",
    )
    return (
        out_edges.selectExpr(
            """stack(3, node, neighbour, share, 0,
                        node, node, 0D, 1,
                        neighbour, neighbour, 0D, 0) AS (node, neighbour, share, routes)"""
        )
        .groupBy("node", "neighbour")
        .agg(
            *exprs(
                "sum(share) AS share",
                "sum(routes) AS destinations",
                "node = neighbour AS own",
            )
        )
    )


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute each node's iterates ``rank_0``, ``rank_1`` and so on. Self-loops carry earlier iterates forward."""
    iterates = ranks.withColumnRenamed("rank", "rank_0")
    for step in range(_STEPS_PER_PASS):
        previous_ranks = (
            f"sum(if(own, rank_{i}, 0)) AS rank_{i}" for i in range(step + 1)
        )
        iterates = (
            iterates.join(transitions, "node")
            .groupBy(expr("neighbour AS node"))
            .agg(
                *exprs(
                    *previous_ranks, f"1 + sum(share * rank_{step}) AS rank_{step + 1}"
                )
            )
        )
    return iterates


def _extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for the reduced rank extrapolation weights, which sum to 1 and minimize the combined residual."""
    ridge = (1e-14 * np.trace(gram) or 1.0) * np.eye(len(gram))
    weights = np.linalg.solve(gram + ridge, np.ones(len(gram)))
    return weights / weights.sum()
