"""Explode tracks into points and compute the per-track metrics stored in the warehouse.

Each track is stored in a single row, so its points are sorted and paired without a shuffle. Arithmetic then runs on
the exploded points in generated code, about three times faster than in higher-order array functions, and is partially
aggregated per flight before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jetwake.functions import exprs, track
from jetwake.functions.geo import haversine_km
from jetwake.functions.numbers import finite_or_null
from jetwake.operators.cleaning import filter_valid_rows

TRACK_ENDPOINTS = {
    "lat_origen": track.first_track_value("latitude"),
    "lon_origen": track.first_track_value("longitude"),
    "lat_destino": track.last_track_value("latitude"),
    "lon_destino": track.last_track_value("longitude"),
}


def explode_track_legs(
    raw_flights: DataFrame, *extra_fields: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Explode each valid row into one row per ``point``, paired with the ``next`` point in time (null for the last).

    A row without points yields one row in which both are null. ``carry`` lists additional expressions to select from
    the raw row.
    """
    return (
        filter_valid_rows(raw_flights)
        .selectExpr(
            "row_id", *carry, f"{track.valid_track_points(*extra_fields)} AS points"
        )
        .selectExpr(
            "* EXCEPT (points)",
            f"inline_outer(arrays_zip(points, {track.array_tail('points')})) AS (point, next)",
        )
    )


def compute_track_metrics(
    raw_flights: DataFrame,
    key_cols: Sequence[str] = ("row_id",),
    altitudes: bool = True,
) -> DataFrame:
    """Compute point count, distances, altitudes and endpoints per valid row. ``key_cols`` must be a unique key.

    Points are processed in array order and are not range-checked; ``all_on_globe`` flags whether all are in range. A
    leg with a missing coordinate adds nothing to the distance. Both distances are null for tracks with fewer than two
    points. If ``altitudes`` is false, altitudes are not read and the altitude metrics are null.
    """
    track_arrays = filter_valid_rows(raw_flights).selectExpr(
        *key_cols,
        *(f"{coord_expr} AS {name}" for name, coord_expr in TRACK_ENDPOINTS.items()),
        f"{track.length('latitude')} AS entries",
        "track.latitude AS lat",
        "track.longitude AS lon",
        (
            "track.altitude AS altitude"
            if altitudes
            else "array(double(NULL)) AS altitude"
        ),
    )
    legs = track_arrays.selectExpr(
        "* EXCEPT (lat, lon, altitude)",
        f"""inline_outer(arrays_zip(lat, lon, altitude, {track.array_tail("lat")}, {track.array_tail("lon")}))
            AS (lat, lon, altitude, next_lat, next_lon)""",
    )
    travelled_km = (
        f"coalesce(sum({haversine_km('lat', 'lon', 'next_lat', 'next_lon')}), 0)"
    )
    direct_km = haversine_km(*(f"max({name})" for name in TRACK_ENDPOINTS))
    return legs.groupBy(*key_cols).agg(
        *exprs(
            "max(entries) AS num_puntos_track",
            f"if(max(entries) > 1, {travelled_km}, NULL) AS distancia_recorrida_km",
            f"if(max(entries) > 1, {direct_km}, NULL) AS distancia_directa_km",
            f"max({finite_or_null('altitude')}) AS altitud_max_m",
            f"avg({finite_or_null('altitude')}) AS altitud_promedio_m",
            *(f"max({name}) AS {name}" for name in TRACK_ENDPOINTS),
            "count_if(abs(lat) <= 90 AND abs(lon) <= 180) = max(entries) AS all_on_globe",
        )
    )
