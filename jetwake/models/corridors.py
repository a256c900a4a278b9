"""Identify each route's common flight corridors by clustering full trajectories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.numbers import array_mean, clamp, double
from jetwake.models.trajectory_profiles import (
    NUM_TIME_BINS,
    UNUSABLE_TRACK,
    trajectory_profiles,
)
from jetwake.operators.cleaning import (
    HAS_KNOWN_ROUTE,
    filter_known_routes,
    clean_flights,
)
from jetwake.operators.delay import ROUTE_KEY
from jetwake.operators.lookup import Lookup
from jetwake.sources.scratch import materialize, materialize_with_metrics

_MEAN_OFFSETS = (
    f"array({', '.join(f'avg(offsets[{i}])' for i in range(NUM_TIME_BINS))})"
)
_MAX_CELL_INDEX = 100


def cluster_route_flows(
    raw_flights: DataFrame, cell_percent: float = 1, min_share: float = 0.05
) -> DataFrame:
    """Return each flight's ``corridor``, numbered left to right within its route, and its RMS distance from it.

    All routes are clustered at once, with the number of corridors determined per route. Flights are binned on a grid
    of mean lateral offset and offset asymmetry. Each local density peak whose neighbourhood holds at least
    ``min_share`` of the route's flights seeds a corridor, and k-means on the full profiles then runs to convergence.
    Flights are only compared with the few centroids of their own route.

    All flights are returned. For those without a corridor, ``reason`` is ``no_route`` or ``unusable_track``.
    """
    profiles = filter_known_routes(trajectory_profiles(raw_flights))
    profiles = materialize(
        profiles.selectExpr("row_id", *ROUTE_KEY, "length_km", "offsets")
    )
    centroids = _find_density_peaks(profiles, cell_percent, min_share)
    seen_hashes = set()
    agg_exprs = (
        f"{_MEAN_OFFSETS} AS centre",
        "count(*) AS corridor_flights",
        "bit_xor(xxhash64(row_id)) AS members",
    )
    while True:
        assignments = _assign_corridors(profiles, centroids)
        centroids, assignment_hash = materialize_with_metrics(
            assignments.groupBy(*ROUTE_KEY, "corridor").agg(*exprs(*agg_exprs)),
            "bit_xor(xxhash64(members))",
        )
        if assignment_hash in seen_hashes:
            break
        seen_hashes.add(assignment_hash)

    share = "corridor_flights / sum(corridor_flights) OVER (PARTITION BY origin, destination)"
    corridor_sizes = centroids.selectExpr(
        *ROUTE_KEY, "corridor", "corridor_flights", f"{share} AS share"
    )
    clustered = (
        Lookup(corridor_sizes, [*ROUTE_KEY, "corridor"])
        .join(assignments, ["row_id"])
        .selectExpr(
            "row_id",
            "corridor",
            "corridor_flights",
            "share",
            "corridor_offset_km",
            "distance_km",
        )
    )
    reason = f"CASE WHEN NOT {HAS_KNOWN_ROUTE} THEN 'no_route' WHEN corridor IS NULL THEN '{UNUSABLE_TRACK}' END"
    return (
        clean_flights(raw_flights)
        .select("row_id", *ROUTE_KEY)
        .join(clustered, "row_id", "left")
        .selectExpr("*", f"{reason} AS reason")
    )


def _find_density_peaks(
    profiles: DataFrame, cell_percent: float, min_share: float
) -> DataFrame:
    """Return the centroid (``centre``) of each grid cell with the highest flight count within a two-cell radius."""
    half = NUM_TIME_BINS // 2
    mean_offset = array_mean("offsets")
    asymmetry = f"({array_mean(f'slice(offsets, 1, {half})')} - {array_mean(f'slice(offsets, -{half}, {half})')}) / 2"
    cells = profiles.groupBy(
        *ROUTE_KEY,
        expr(
            f"{clamp(f'rint({mean_offset} / {double(cell_percent)})', -_MAX_CELL_INDEX, _MAX_CELL_INDEX)} AS bow"
        ),
        expr(
            f"{clamp(f'rint({asymmetry} / {double(cell_percent)})', -_MAX_CELL_INDEX, _MAX_CELL_INDEX)} AS tilt"
        ),
    ).agg(*exprs("count(*) AS flights", f"{_MEAN_OFFSETS} AS centre"))

    # Emulate a 2D window: explode each cell to its neighbouring tilt values, then use a range frame over bow.
    neighbour_window = "(PARTITION BY origin, destination, line ORDER BY bow RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)"
    route_window = "(PARTITION BY origin, destination)"
    rank_key = "struct(flights, bow, tilt)"
    return (
        cells.selectExpr(
            "*",
            f"sum(flights) OVER {route_window} AS route_flights",
            f"{rank_key} = max({rank_key}) OVER {route_window} AS busiest",
        )
        .selectExpr("*", "explode(sequence(int(tilt) - 2, int(tilt) + 2)) AS line")
        .selectExpr(
            "*",
            f"{rank_key} = max({rank_key}) OVER {neighbour_window} AS peak",
            f"sum(flights) OVER {neighbour_window} AS around",
        )
        .filter(
            f"line = tilt AND (busiest OR (peak AND around >= greatest(2, {min_share} * route_flights)))"
        )
    )


def _assign_corridors(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each flight to its nearest ``corridor``. ``min_share`` bounds the centroids collected per route."""
    route_centroids = centroids.groupBy(*ROUTE_KEY).agg(
        expr(
            f"sort_array(collect_list(struct({array_mean('centre')} AS offset, centre))) AS corridors"
        )
    )
    squared_distance = " + ".join(
        f"pow(offsets[{i}] - it.centre[{i}], 2)" for i in range(NUM_TIME_BINS)
    )
    nearest = f"array_min(transform(corridors, (it, place) -> struct({squared_distance} AS squares, place, it.offset)))"
    return (
        Lookup(route_centroids, ROUTE_KEY)
        .join(profiles, ["row_id"])
        .selectExpr("* EXCEPT (corridors)", f"{nearest} AS nearest")
        .selectExpr(
            "* EXCEPT (nearest)",
            "nearest.place AS corridor",
            "nearest.offset * length_km / 100 AS corridor_offset_km",
            f"sqrt(nearest.squares / {NUM_TIME_BINS}) * length_km / 100 AS distance_km",
        )
    )
