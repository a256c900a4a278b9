"""Validate and repair the export's airport estimates, which are inferred only from track endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs, track
from jetwake.functions.geo import haversine_km, is_valid_position
from jetwake.functions.labels import all_airports_known
from jetwake.functions.numbers import is_finite
from jetwake.operators.cleaning import (
    clean_with_track_summaries,
    explode_flight_endpoints,
)
from jetwake.operators.distribution import exact_quantiles
from jetwake.operators.graph import connected_components
from jetwake.operators.lookup import Lookup
from jetwake.operators.register import filter_airports_with_position
from jetwake.operators.spatial import with_nearby_airports
from jetwake.settings import MEDIUM_CONFIDENCE_METRES
from jetwake.sources.scratch import materialize

_POSITION = ("latitude", "longitude", "altitude")
_ENDPOINT_AIRPORT_COLUMNS = ("estdepartureairport", "estarrivalairport")
_ENDPOINT_DISTANCE_COLUMNS = (
    "estdepartureairporthorizdistance",
    "estarrivalairporthorizdistance",
)
_MEDIAN_BUCKET_DEGREES = 1e-4


def recover_unknown_airports(
    raw: DataFrame, airports: DataFrame, radius_km: float = 10, max_height_m: int = 1000
) -> DataFrame:
    """Match each unknown origin or destination to the nearest eligible registered airport.

    The track endpoint must be within ``radius_km`` of the airport and at most ``max_height_m`` above its elevation.
    """
    is_valid_entry = f"{is_valid_position('entry.latitude', 'entry.longitude')} AND {is_finite('entry.altitude')}"
    airports_known = all_airports_known(*_ENDPOINT_AIRPORT_COLUMNS)
    flights = clean_with_track_summaries(
        raw.selectExpr(
            "*",
            f"if({airports_known}, NULL, filter({track.track_entries(*_POSITION)}, entry -> {is_valid_entry})) AS usable",
        ),
        "try_element_at(usable, 1) AS opening",
        "try_element_at(usable, -1) AS closing",
    )
    endpoints = (
        explode_flight_endpoints(flights, entry=("opening", "closing"))
        .filter(f"NOT {all_airports_known('airport')}")
        .selectExpr(
            "row_id", "if(departs, 'origin', 'destination') AS flight_end", "entry.*"
        )
    )
    best_match_expr = f"try_element_at(filter(nearby, it -> altitude <= coalesce(it.elevation_m, 0L) + {max_height_m}), 1)"
    return (
        with_nearby_airports(endpoints, airports, radius_km)
        .selectExpr("row_id", "flight_end", f"{best_match_expr} AS best")
        .selectExpr("row_id", "flight_end", "best.airport_code", "best.distance_km")
    )


def compute_position_error(
    raw: DataFrame, airports: DataFrame, outlier_km: float = 15
) -> DataFrame:
    """Compute the distance from each airport's registered position to the mean and median of its track endpoints."""
    airport_positions = filter_airports_with_position(airports).selectExpr(
        "airport_code AS airport", "latitude AS true_lat", "longitude AS true_lon"
    )
    endpoints = (
        _extract_track_endpoints(raw).filter(is_valid_position()).drop("altitude")
    )
    endpoints = materialize(
        Lookup(airport_positions, ["airport"]).join(
            endpoints, ["latitude", "longitude"]
        )
    )

    def error_km_expr(latitude: str, longitude: str) -> str:
        return haversine_km("true_lat", "true_lon", latitude, longitude)

    means = endpoints.groupBy(*airport_positions.columns).agg(
        *exprs(
            "count(*) AS ends",
            f"{error_km_expr('avg(latitude)', 'avg(longitude)')} AS mean_error_km",
            f"count_if({error_km_expr('latitude', 'longitude')} > {outlier_km}) AS far_ends",
        )
    )
    coordinates = endpoints.selectExpr(
        "airport", "stack(2, 'lat', latitude, 'lon', longitude) AS (axis, degrees)"
    )
    medians = (
        exact_quantiles(
            coordinates,
            ["airport", "axis"],
            "degrees",
            {"median": 0.5},
            _MEDIAN_BUCKET_DEGREES,
        )
        .groupBy("airport")
        .agg(
            *exprs(
                *(
                    f"max(if(axis = '{axis}', median, NULL)) AS median_{axis}"
                    for axis in ("lat", "lon")
                )
            )
        )
    )
    return means.join(medians, "airport").selectExpr(
        "airport AS airport_code",
        "ends",
        "mean_error_km",
        f"{error_km_expr('median_lat', 'median_lon')} AS median_error_km",
        "far_ends",
    )


def compute_trusted_ranking(
    flights: DataFrame, trusted_metres: int = MEDIUM_CONFIDENCE_METRES
) -> DataFrame:
    """Rank known airports by total operations and by operations with a track endpoint within ``trusted_metres``."""
    totals = materialize(
        explode_flight_endpoints(flights, metres=_ENDPOINT_DISTANCE_COLUMNS)
        .filter(all_airports_known("airport"))
        .groupBy("airport")
        .agg(
            *exprs(
                "count(*) AS operations",
                f"count_if(metres <= {trusted_metres}) AS trusted_operations",
            )
        )
    )
    return (
        totals.join(
            _rank_distinct_counts(totals, "operations", "rank_all"), "operations"
        )
        .join(
            _rank_distinct_counts(totals, "trusted_operations", "rank_trusted"),
            "trusted_operations",
        )
        .selectExpr(
            "airport",
            "operations",
            "trusted_operations",
            "trusted_operations / operations AS trusted_share",
            "rank_all",
            "rank_trusted",
        )
    )


def compute_candidate_confusion(flights: DataFrame) -> DataFrame:
    """Count, per estimated airport, how often each other candidate was listed and was at most twice as far away."""
    candidate_columns = (
        "otherdepartureairportcandidates",
        "otherarrivalairportcandidates",
    )
    candidates = (
        explode_flight_endpoints(
            flights, metres=_ENDPOINT_DISTANCE_COLUMNS, candidates=candidate_columns
        )
        .filter(all_airports_known("airport"))
        .selectExpr(
            "*",
            "filter(candidates, it -> it.horizdistance <= 2L * metres).icao AS close_rivals",
        )
        # Include the airport in its own candidate list to get its total endpoint count in the same pass.
        .selectExpr(
            "*",
            "explode(array_union(array(airport), coalesce(candidates.icao, array()))) AS rival",
        )
        .filter("rival IS NOT NULL")
    )
    pair_counts = candidates.groupBy("airport", "rival").agg(
        *exprs(
            "count(*) AS ends",
            "count_if(array_contains(close_rivals, rival)) AS close_calls",
        )
    )
    return pair_counts.selectExpr(
        "*", "ends / max(ends) OVER (PARTITION BY airport) AS share"
    ).filter("rival <> airport")


def find_unlisted_airfields(
    raw: DataFrame,
    airports: DataFrame,
    radius_km: float = 10,
    max_altitude_m: int = 1000,
    cells_per_degree: int = 16,
) -> DataFrame:
    """Cluster low-altitude track endpoints that have no estimated airport and no registered airport nearby.

    Endpoints are first aggregated into grid cells. Cells that share an edge or corner form a cluster.
    """
    low_endpoints = _extract_track_endpoints(raw).filter(
        f"{all_airports_known('airport')} IS NOT TRUE AND {is_valid_position()} AND altitude < {max_altitude_m}"
    )
    row_stride = 2 * 360 * cells_per_degree
    cells = materialize(
        with_nearby_airports(low_endpoints, airports, radius_km)
        .filter("array_size(nearby) = 0")
        .groupBy(
            *exprs(
                f"CAST(floor(latitude * {cells_per_degree}) AS INT) AS lat_cell",
                f"CAST(floor(longitude * {cells_per_degree}) AS INT) AS lon_cell",
            )
        )
        .agg(
            *exprs(
                "count(*) AS ends",
                "sum(latitude) AS latitudes",
                "sum(longitude) AS longitudes",
            )
        )
        .selectExpr("*", f"lat_cell * {row_stride}L + lon_cell AS node")
    )
    # Link each cell to itself, its eastern neighbour and its three northern ones. Symmetry covers the other four.
    neighbour_offsets = (0, 1, row_stride - 1, row_stride, row_stride + 1)
    candidate_edges = cells.selectExpr(
        "node",
        f"explode(array({', '.join(f'node + {offset}' for offset in neighbour_offsets)})) AS neighbour",
    )
    edges = candidate_edges.join(
        cells.selectExpr("node AS neighbour"), "neighbour", "left_semi"
    )
    return (
        cells.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            *exprs(
                "min_by(lat_cell, node) AS lat_cell",
                "min_by(lon_cell, node) AS lon_cell",
                "count(*) AS cells",
                "sum(ends) AS ends",
                "sum(latitudes) / sum(ends) AS latitude",
                "sum(longitudes) / sum(ends) AS longitude",
            )
        )
        .drop("component")
    )


def _extract_track_endpoints(raw: DataFrame) -> DataFrame:
    """Return each flight's estimated origin with its first track entry, and its destination with the last."""
    first_entry_fields = ", ".join(
        f"{track.first_track_value(field)} AS {field}" for field in _POSITION
    )
    last_entry_fields = ", ".join(
        f"{track.last_track_value(field)} AS {field}" for field in _POSITION
    )
    flights = clean_with_track_summaries(
        raw,
        f"struct({first_entry_fields}) AS opening",
        f"struct({last_entry_fields}) AS closing",
    )
    return explode_flight_endpoints(
        flights, airport=_ENDPOINT_AIRPORT_COLUMNS, entry=("opening", "closing")
    ).selectExpr("airport", "entry.*")


def _rank_distinct_counts(
    totals: DataFrame, count_column: str, rank_column: str
) -> DataFrame:
    """Rank the distinct counts in descending order, with ties sharing a rank.

    The unpartitioned window stays small: counts that sum to n have at most sqrt(2n) + 1 distinct values.
    """
    tie_counts = totals.groupBy(count_column).agg(expr("count(*) AS tied"))
    return tie_counts.selectExpr(
        count_column,
        f"CAST(1 + sum(tied) OVER (ORDER BY {count_column} DESC) - tied AS INT) AS {rank_column}",
    )
