"""Fixed-length feature vectors for comparing flight trajectories."""

from pyspark.sql import DataFrame

from jetwake.functions import exprs, track
from jetwake.functions.geo import bearing, haversine_km, km_between, longitude_delta
from jetwake.functions.numbers import array_mean, double, is_finite
from jetwake.operators.cleaning import join_clean_flights, filter_valid_rows
from jetwake.settings import EARTH_RADIUS_KM, JUMP_KMH

NUM_TIME_BINS = 7
UNUSABLE_TRACK = "unusable_track"

# Lower bound on the normalization length, so that small deviations on short flights and circuits are not inflated.
_MIN_LENGTH_KM = 50
_MAX_CLIMB_M_PER_S = 60
_LONGEST_OBSERVED_LEG_S = 900
_ENDPOINT_COLUMNS = ("from_lat", "from_lon", "to_lat", "to_lon")


def trajectory_profiles(raw_df: DataFrame) -> DataFrame:
    """Build a profile for each flight with at least one plausible leg between points that have an altitude.

    Each flight is split into equal time bins. ``offsets`` holds the cross-track distance of each bin's mean position
    from the direct path, positive to the right, as a percentage of ``length_km``. ``altitudes`` holds the mean
    altitudes. Legs are weighted by their overlap with a bin, and ``observed`` is false for bins that fall mostly in
    coverage gaps. ``detour`` is the extra distance flown as a fraction of the length. Legs with implausible jumps in
    position or altitude are skipped.
    """
    radius = double(EARTH_RADIUS_KM)
    start_to_bin = ("from_lat", "from_lon", "it.latitude", "it.longitude")
    bearing_delta = f"radians({bearing(*start_to_bin)} - direct_course)"
    cross_track_km = f"{radius} * asin(sin({haversine_km(*start_to_bin)} / {radius}) * sin({bearing_delta}))"
    profiles = (
        _average_by_time_bin(_split_legs_by_time_bin(raw_df))
        .selectExpr(
            "*",
            f"{haversine_km(*_ENDPOINT_COLUMNS)} AS direct_km",
            f"{bearing(*_ENDPOINT_COLUMNS)} AS direct_course",
        )
        .selectExpr("*", f"greatest(direct_km, {_MIN_LENGTH_KM}) AS length_km")
        .selectExpr(
            "*",
            f"transform(stations, it -> 100 * {cross_track_km} / length_km) AS offsets",
        )
        .selectExpr(
            "row_id",
            "length_km",
            "greatest(km - direct_km, 0) / length_km AS detour",
            f"{_impute_with_mean('offsets')} AS offsets",
            f"{_impute_with_mean('stations.altitude')} AS altitudes",
            "stations.observed AS observed",
        )
    )
    return join_clean_flights(profiles, raw_df, "origin", "destination", "callsign")


def _split_legs_by_time_bin(raw_df: DataFrame) -> DataFrame:
    """Split plausible legs by time bin (``station``), adding each segment's ``weight`` and midpoint (``along``)."""

    def to_bin_position(time_col: str) -> str:
        return f"{NUM_TIME_BINS} * ({time_col} - bigint(opening.time)) / (closing.time - bigint(opening.time))"

    altitude_change = "abs(next.altitude - point.altitude)"
    is_plausible = f"km * 3600 <= {JUMP_KMH} * seconds AND {altitude_change} <= {_MAX_CLIMB_M_PER_S} * seconds"
    return (
        filter_valid_rows(raw_df)
        .selectExpr(
            "row_id",
            f"filter({track.valid_track_points('altitude')}, point -> {is_finite('point.altitude')}) AS points",
        )
        .selectExpr(
            "*",
            "try_element_at(points, 1) AS opening",
            "try_element_at(points, -1) AS closing",
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(points, {track.array_tail('points')})) AS (point, next)",
        )
        .filter("next IS NOT NULL")
        .selectExpr(
            "*",
            f"{km_between('point', 'next')} AS km",
            "next.time - bigint(point.time) AS seconds",
            f"{to_bin_position('point.time')} AS begins",
            f"{to_bin_position('next.time')} AS ends",
        )
        .selectExpr(
            "*",
            f"explode(if({is_plausible}, sequence(floor(begins), ceil(ends) - 1), NULL)) AS station",
        )
        .selectExpr(
            "*",
            "greatest(begins, station) AS enters",
            "least(ends, station + 1) AS leaves",
        )
        .selectExpr(
            "*",
            "leaves - enters AS weight",
            "((enters + leaves) / 2 - begins) / (ends - begins) AS along",
        )
    )


def _average_by_time_bin(segments: DataFrame) -> DataFrame:
    """Average position and altitude per bin, using longitudes relative to the start to handle the antimeridian."""
    longitude_offset = longitude_delta("opening.longitude", "point.longitude")
    midpoint_exprs = {
        "latitude": "point.latitude + along * (next.latitude - point.latitude)",
        "longitude": f"opening.longitude + {longitude_offset} + along * {longitude_delta('point.longitude', 'next.longitude')}",
        "altitude": "point.altitude + along * (next.altitude - point.altitude)",
    }
    endpoint_exprs = (
        "opening.latitude",
        "opening.longitude",
        "closing.latitude",
        "closing.longitude",
    )

    def build_bin_struct(bin_index: int) -> str:
        bin_filter = f"FILTER (WHERE station = {bin_index})"
        means = (
            f"sum(weighted_{name}) {bin_filter} / sum(weight) {bin_filter} AS {name}"
            for name in midpoint_exprs
        )
        return f"struct({', '.join(means)}, coalesce(sum(heard) {bin_filter} >= 0.5, false) AS observed)"

    return (
        segments.selectExpr(
            "*",
            *(
                f"weight * ({value}) AS weighted_{name}"
                for name, value in midpoint_exprs.items()
            ),
            f"if(seconds <= {_LONGEST_OBSERVED_LEG_S}, weight, 0) AS heard",
        )
        .groupBy("row_id")
        .agg(
            *exprs(
                *(
                    f"max({value}) AS {name}"
                    for name, value in zip(_ENDPOINT_COLUMNS, endpoint_exprs)
                ),
                "sum(km * weight / (ends - begins)) AS km",
                f"array({', '.join(map(build_bin_struct, range(NUM_TIME_BINS)))}) AS stations",
            )
        )
    )


def _impute_with_mean(array_expr: str) -> str:
    """Fill null bins, which contain only implausible legs, with the mean of the flight's other bins."""
    return f"transform({array_expr}, own -> coalesce(own, {array_mean(f'array_compact({array_expr})')}))"
