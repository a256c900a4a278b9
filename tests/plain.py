"""Plain Python flight and geometry helpers for computing brute-force reference results."""

from functools import cache

import numpy as np
import pyarrow.parquet as pq


@cache
def flights(data_dir: str, table: str = "raw_flights") -> list[dict]:
    """Return valid, deduplicated flights, with ``origin`` and ``destination`` set to None where unknown."""
    flights_by_key = {}
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    for row in sorted(rows, key=lambda row: (row["source_file"], row["row_id"])):
        key = (row["icao24"], row["firstseen"], row["lastseen"])
        if None not in key and key[2] > key[1]:
            for target_column, source_column in (
                ("origin", "estdepartureairport"),
                ("destination", "estarrivalairport"),
            ):
                row[target_column] = (
                    None if row[source_column] == "DESCONOCIDO" else row[source_column]
                )
            flights_by_key.setdefault(key, {**row, "minutes": (key[2] - key[1]) / 60})
    return list(flights_by_key.values())


def flights_with_route(data_dir: str) -> list[dict]:
    return [
        row
        for row in flights(data_dir)
        if None not in (row["origin"], row["destination"])
    ]


def flights_between_distinct_airports(data_dir: str) -> list[dict]:
    return [
        row
        for row in flights_with_route(data_dir)
        if row["origin"] != row["destination"]
    ]


def filter_valid_positions(track: list | None) -> list[dict]:
    non_null_points = (
        point
        for point in track or []
        if point and None not in (point["latitude"], point["longitude"])
    )
    return [
        point
        for point in non_null_points
        if abs(point["latitude"]) <= 90 and abs(point["longitude"]) <= 180
    ]


def great_circle_km(from_lat, from_lon, to_lat, to_lon):
    from_lat, from_lon, to_lat, to_lon = map(
        np.radians, (from_lat, from_lon, to_lat, to_lon)
    )
    east = np.cos(to_lat) * np.sin(to_lon - from_lon)
    north = np.cos(from_lat) * np.sin(to_lat) - np.sin(from_lat) * np.cos(
        to_lat
    ) * np.cos(to_lon - from_lon)
    cos_central_angle = np.sin(from_lat) * np.sin(to_lat) + np.cos(from_lat) * np.cos(
        to_lat
    ) * np.cos(to_lon - from_lon)
    return 6371 * np.arctan2(np.hypot(east, north), cos_central_angle)
