"""Community detection: find groups of airports with far more flights within the group than to other airports.

Window functions here run over one community's airports or the moves that affect it, never over flights.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.numbers import double
from jetwake.network.links import build_undirected_edges
from jetwake.operators.graph import connected_components
from jetwake.operators.ordered import PRECEDING_ROWS_FRAME
from jetwake.sources.scratch import materialize, materialize_with_metrics

_MOVE_KEY = ("whole_group", "mover")


def airport_communities(
    flights: DataFrame, tolerance: float = 0.001, pass_tolerance: float = 0.004
) -> DataFrame:
    """Return each airport's ``community`` (labelled by its smallest airport code) and ``strength`` (weighted degree).

    Communities are seeded by grouping each airport with its highest-weight neighbour. Each pass then applies a batch
    of airport moves and community merges that increases weighted modularity. Iteration stops when no single move gains
    more than ``tolerance`` and the whole pass gains no more than ``pass_tolerance``. The result is deterministic.
    """
    edges, total_weight = materialize_with_metrics(
        build_undirected_edges(flights), "coalesce(sum(weight), 1)"
    )
    airports = edges.groupBy("node").agg(
        *exprs(
            "sum(weight) AS strength",
            "min(struct(-weight, neighbour)).neighbour AS neighbour",
        )
    )
    seeded = airports.join(connected_components(airports), "node")
    members = materialize(
        _with_volume(seeded.selectExpr("node", "strength", "component AS community"))
    )
    while True:
        moves = _select_compatible_moves(
            _find_best_moves(edges, members, total_weight), total_weight
        )
        updated_members = (
            _build_move_candidates(members)
            .join(moves, list(_MOVE_KEY), "left")
            .groupBy("node", "strength")
            .agg(
                *exprs(
                    "coalesce(max(target), max(community)) AS community",
                    "max(gain) AS gain",
                    "max(gain * strength / mass) AS own_gain",
                )
            )
        )
        updated_members, best_gain, pass_gain = materialize_with_metrics(
            _with_volume(updated_members), "nvl(max(gain), 0)", "nvl(sum(own_gain), 0)"
        )
        if best_gain <= tolerance and pass_gain <= pass_tolerance:
            break
        members = updated_members.drop("gain", "own_gain")
    return members.selectExpr(
        "node AS airport",
        "strength",
        "min(node) OVER (PARTITION BY community) AS community",
    )


def _with_volume(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "*", "sum(strength) OVER (PARTITION BY community) AS volume"
    )


def _build_move_candidates(members: DataFrame) -> DataFrame:
    """Emit two rows per airport: a single-node move and a community merge. ``mass`` is the total strength moved."""
    return members.selectExpr(
        "*",
        "stack(2, false, node, strength, true, community, volume) AS (whole_group, mover, mass)",
    )


def _find_best_moves(
    edges: DataFrame, members: DataFrame, total_weight: int
) -> DataFrame:
    """For each airport and community, find the adjacent community with the largest positive modularity gain, if any."""
    target_weights = (
        edges.join(_build_move_candidates(members), "node")
        .join(
            members.selectExpr(
                "node AS neighbour", "community AS target", "volume AS target_volume"
            ),
            "neighbour",
        )
        .filter("NOT (whole_group AND target = community)")
        .groupBy(*_MOVE_KEY, "mass", "community", "volume", "target", "target_volume")
        .agg(expr("sum(weight) AS weight"))
    )
    target_score = f"weight - double(mass) * target_volume / {total_weight}"
    return (
        target_weights.groupBy(*_MOVE_KEY, "mass", "community", "volume")
        .agg(
            *exprs(
                f"max(struct({target_score} AS worth, target)) FILTER (WHERE target <> community) AS best",
                f"sum(if(target = community, weight, 0)) - double(mass) * (volume - mass) / {total_weight} AS worth_at_home",
            )
        )
        .selectExpr(
            *_MOVE_KEY,
            "mass",
            "community",
            "best.target",
            f"2 * (best.worth - worth_at_home) / {total_weight} AS gain",
        )
        .filter("gain > 0")
    )


def _select_compatible_moves(moves: DataFrame, total_weight: int) -> DataFrame:
    """Select moves that still increase modularity when applied together. The best move is always included.

    Each community is limited to the role it has in its best move: losing members, gaining members or merging into
    another. Moves that share a community then reduce each other's gain by at most the normalized product of their
    masses, and a move is kept only if its gain stays positive after accounting for the higher-ranked moves.
    """
    gain_window = "PARTITION BY affected ORDER BY gain DESC, whole_group, mass, mover"
    move_roles = moves.selectExpr(
        "*",
        "stack(2, community, if(whole_group, 'dissolves', 'gives'), target, 'takes') AS (affected, role)",
    )
    return (
        move_roles.selectExpr(
            "*", f"role = first(role) OVER ({gain_window}) AS allowed"
        )
        .selectExpr(
            "*",
            f"coalesce(sum(if(allowed, mass, 0)) OVER ({gain_window} {PRECEDING_ROWS_FRAME}), 0) AS mass_ahead",
        )
        .groupBy(*_MOVE_KEY, "target", "gain", "mass")
        .agg(*exprs("bool_and(allowed) AS allowed", "sum(mass_ahead) AS mass_ahead"))
        .filter(
            f"allowed AND gain > 2D * mass * mass_ahead / {double(total_weight**2)}"
        )
        .selectExpr(*_MOVE_KEY, "target", "gain")
    )
