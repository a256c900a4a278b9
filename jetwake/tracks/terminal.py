"""Arrival metrics for the terminal area, the 40 nautical miles around an airport where flights queue at busy times."""

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.functions.geo import bearing, km_between, longitude_delta
from jetwake.operators.cleaning import join_clean_flights
from jetwake.operators.distribution import exact_quantiles
from jetwake.operators.lookup import Lookup
from jetwake.operators.register import filter_airports_with_position
from jetwake.operators.trajectory import explode_track_legs
from jetwake.settings import COVERAGE_GAP_S, JUMP_KMH
from jetwake.sources.scratch import materialize

TERMINAL_AREA_KM = 74.08
LANDED_WITHIN_KM = 15
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def find_terminal_passages(
    raw: DataFrame, airports: DataFrame, max_gap_s: int = COVERAGE_GAP_S
) -> DataFrame:
    """Return the flights that enter the terminal area of a destination listed in ``airports`` and end near it.

    ``minutes`` runs from the first inbound boundary crossing, interpolated between adjacent points, to the last point.
    ``direction`` is the compass direction from the airport to that crossing. Position jumps do not count as crossings.
    Flights that enter during a coverage gap or reach the airport implausibly fast are excluded.
    """
    airport_positions = filter_airports_with_position(airports).selectExpr(
        "airport_code AS airport", "struct(latitude, longitude) AS runway"
    )
    enters_area = f"here_km > {TERMINAL_AREA_KM} AND next_km <= {TERMINAL_AREA_KM}"
    has_plausible_speed = f"{km_between('point', 'next')} * 3600 <= {JUMP_KMH} * leg_s"
    latitude = "point.latitude + along * (next.latitude - point.latitude)"
    longitude = f"point.longitude + along * {longitude_delta('point.longitude', 'next.longitude')}"
    entry_bearing = bearing("runway.latitude", "runway.longitude", latitude, longitude)
    crossing = f"struct(bigint(point.time) AS time, along * leg_s AS later_s, leg_s, {entry_bearing} AS bearing)"
    passages = (
        Lookup(airport_positions, ["airport"])
        .join(
            explode_track_legs(raw, carry=["estarrivalairport AS airport"]), ["row_id"]
        )
        .selectExpr(
            "*",
            f"{km_between('point', 'runway')} AS here_km",
            f"{km_between('next', 'runway')} AS next_km",
            "bigint(next.time) - point.time AS leg_s",
        )
        .filter(f"next IS NULL OR ({enters_area} AND {has_plausible_speed})")
        .selectExpr(
            "*", f"(here_km - {TERMINAL_AREA_KM}) / (here_km - next_km) AS along"
        )
        .groupBy("row_id", "airport")
        .agg(
            *exprs(
                f"min({crossing}) FILTER (WHERE next IS NOT NULL) AS entry",
                "max(struct(point.time, here_km AS km)) AS landing",
            )
        )
        .selectExpr("*", "(landing.time - entry.time - entry.later_s) / 60 AS minutes")
        .filter(f"entry.leg_s <= {max_gap_s} AND landing.km <= {LANDED_WITHIN_KM}")
        .filter(f"({TERMINAL_AREA_KM} - landing.km) * 60 <= {JUMP_KMH} * minutes")
    )
    direction = f"array{COMPASS_POINTS}[int(pmod(floor(entry.bearing / 45 + 0.5), 8))]"
    return join_clean_flights(passages, raw).selectExpr(
        "row_id", "airport", "minutes", f"{direction} AS direction"
    )


def terminal_area_times(passages: DataFrame, min_arrivals: int = 5) -> DataFrame:
    """Compute each airport's terminal area transit times and the mean excess over unimpeded time (20th percentile)."""
    passages = materialize(passages)
    means = passages.groupBy("airport").agg(
        *exprs("count(*) AS arrivals", "avg(minutes) AS mean_minutes")
    )
    quantiles = {"unimpeded_minutes": 0.2, "p90_minutes": 0.9}
    return (
        means.filter(f"arrivals >= {min_arrivals}")
        .join(
            exact_quantiles(
                passages, ["airport"], "minutes", quantiles, bucket_width=10
            ),
            "airport",
        )
        .selectExpr("*", "mean_minutes - unimpeded_minutes AS additional_minutes")
    )


def summarize_arrival_directions(passages: DataFrame) -> DataFrame:
    """Aggregate arrival count, share of arrivals and mean transit time by airport and entry direction."""
    return (
        passages.groupBy("airport", "direction")
        .agg(*exprs("count(*) AS arrivals", "avg(minutes) AS mean_minutes"))
        .selectExpr(
            "*", "arrivals / sum(arrivals) OVER (PARTITION BY airport) AS share"
        )
    )
