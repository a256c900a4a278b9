"""Predict a flight's destination from the first minutes of its track."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs, track
from jetwake.functions.geo import bearing, km_between, is_valid_position
from jetwake.functions.labels import (
    ascii_upper,
    all_airports_known,
    operator_code,
    trimmed_callsign,
)
from jetwake.functions.numbers import double, finite_or_null
from jetwake.models.features import date_to_epoch_seconds
from jetwake.operators.cleaning import clean_with_track_summaries
from jetwake.operators.lookup import Lookup
from jetwake.operators.register import filter_airports_with_position
from jetwake.sources.scratch import materialize

# Predictor -> (key columns, vote weight). The last entry is a fallback that matches every flight.
_PREDICTORS = {
    "service_leg": (("flown_as", "origin"), 3),
    "service": (("flown_as",), 3),
    "operator_course": (("operator", "origin", "floor(course / 20)"), 1.5),
    "origin_course": (("origin", "floor(course / 20)"), 1),
    "origin_course_shifted": (("origin", "floor(pmod(course + 10, 360) / 20)"), 1),
    "area_course": (
        ("floor(latitude / 2)", "floor(longitude / 2)", "floor(course / 30)"),
        1,
    ),
    "region_course": (
        ("floor(latitude / 8)", "floor(longitude / 8)", "floor(course / 30)"),
        1,
    ),
    "aircraft_leg": (("icao24", "origin"), 1),
    "aircraft": (("icao24",), 1),
    "operator": (("operator",), 1),
    "origin": (("origin",), 1),
    "anything": (("0",), 0.1),
}

# How quickly a vote decays as the destination's bearing diverges from the course, and the minimum share it retains.
_COURSE_CONCENTRATION = 12
_OFF_COURSE_SHARE = 0.01


def predict_destinations(
    raw_flights: DataFrame,
    airports: DataFrame,
    cutoff: date,
    initial_window_s: int = 600,
) -> DataFrame:
    """Return actual and predicted destinations for all flights on or after ``cutoff``, including unlabelled ones.

    Training finds the most frequent destination for each predictor value, along with that rule's confidence. A flight's
    predictors then cast weighted votes, which decay with the angle between its course and the bearing to the candidate.
    """
    flights = materialize(_extract_initial_course(raw_flights, initial_window_s))
    is_training = f"firstseen < {date_to_epoch_seconds(cutoff)}"
    rules = (
        _explode_predictors(
            flights.filter(f"{is_training} AND actual_destination IS NOT NULL")
        )
        .groupBy("clue", "actual_destination")
        .agg(expr("count(*) AS flights"))
        .groupBy("clue")
        .agg(
            *exprs(
                "min(struct(-flights, actual_destination)).actual_destination AS candidate",
                "max(flights) / (sum(flights) + 1) AS reliability",
            )
        )
    )

    airport_positions = filter_airports_with_position(airports).selectExpr(
        "airport_code AS candidate", "latitude AS to_lat", "longitude AS to_lon"
    )
    course_error = (
        f"radians(course - {bearing('latitude', 'longitude', 'to_lat', 'to_lon')})"
    )
    course_weight = f"coalesce(exp({_COURSE_CONCENTRATION} * (cos({course_error}) - 1)), if(candidate = origin, 0, 0.3))"
    candidates = Lookup(rules, ["clue"]).join(
        _explode_predictors(flights.filter(f"NOT {is_training}")), ["row_id"], "left"
    )
    return (
        Lookup(airport_positions, ["candidate"])
        .join(candidates, ["row_id"], "left")
        .groupBy("row_id", "actual_destination", "candidate")
        .agg(
            expr(
                f"sum(bigint(1e12 * weight * reliability * ({course_weight} + {_OFF_COURSE_SHARE}))) AS votes"
            )
        )
        .groupBy("row_id", "actual_destination")
        .agg(expr("max(struct(votes, candidate)).candidate AS predicted_destination"))
    )


def _extract_initial_course(raw_flights: DataFrame, initial_window_s: int) -> DataFrame:
    """Return each flight's last position and ``course`` within its first ``initial_window_s`` seconds."""
    entry_filter = f"entry.time <= firstseen + {initial_window_s}L AND {is_valid_position('entry.latitude', 'entry.longitude')}"
    initial_track = f"filter({track.track_entries('time', 'latitude', 'longitude', 'heading')}, entry -> {entry_filter})"
    flights = clean_with_track_summaries(
        raw_flights.selectExpr("*", f"{initial_track} AS opening"),
        "array_min(opening) AS earliest",
        "array_max(opening) AS latest",
    )
    track_bearing = bearing(
        "earliest.latitude", "earliest.longitude", "latest.latitude", "latest.longitude"
    )
    course = f"if({km_between('earliest', 'latest')} > 5, {track_bearing}, {finite_or_null('latest.heading')})"
    return flights.selectExpr(
        "row_id",
        "icao24",
        "firstseen",
        "origin",
        "latest.latitude",
        "latest.longitude",
        f"{ascii_upper(trimmed_callsign())} AS flown_as",
        f"{operator_code()} AS operator",
        f"pmod({course}, 360) AS course",
        f"if({all_airports_known('destination')}, destination, NULL) AS actual_destination",
    )


def _explode_predictors(flights: DataFrame) -> DataFrame:
    """Return one row per flight and hashed predictor key (``clue``), skipping predictors with a null key column."""
    stack_rows = []
    for name, (columns, weight) in _PREDICTORS.items():
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        stack_rows.append(
            f"if({all_not_null}, xxhash64('{name}', {', '.join(columns)}), NULL), {double(weight)}"
        )
    return flights.selectExpr(
        "*", f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (clue, weight)"
    ).filter("clue IS NOT NULL")
