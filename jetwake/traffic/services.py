"""Scheduled services. The export has no timetable, so one is inferred from recurring callsigns at each origin."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.clock import DAY, period_index, utc_timestamp
from jetwake.functions.geo import km_between
from jetwake.functions.labels import all_airports_known, trimmed_callsign
from jetwake.operators.lookup import Lookup
from jetwake.operators.register import with_airport_position
from jetwake.sources.scratch import materialize


def compute_schedule_punctuality(
    flights: DataFrame,
    min_days: int = 4,
    min_share: float = 0.5,
    tolerance_minutes: int = 15,
) -> DataFrame:
    """Infer each scheduled service's UTC ``departure_minute`` of the day and count its on-time and late flights.

    The scheduled time is the mode, estimated as the mean of the largest cluster of departures within the tolerance of
    one of its members, wrapping around midnight. Outliers do not affect it, however late they are. A service counts as
    scheduled if it operates on at least ``min_days`` days and at least ``min_share`` of its flights are on time.
    """
    service_key = ["callsign", "origin", "destination"]
    service_flights = _get_flights_with_callsign_and_route(flights)
    day_counts = service_flights.groupBy(*service_key).agg(
        expr(f"count(DISTINCT {period_index('firstseen', DAY)}) AS days")
    )
    window = f"""OVER (PARTITION BY {", ".join(service_key)} ORDER BY minute + turn
        RANGE BETWEEN {tolerance_minutes} PRECEDING AND {tolerance_minutes} FOLLOWING)"""
    timetable = (
        service_flights.groupBy(
            *service_key, expr(f"int(pmod(firstseen, {DAY}) DIV 60) AS minute")
        )
        .agg(expr("count(*) AS flights"))
        .join(day_counts.filter(f"days >= {min_days}"), service_key)
        .selectExpr("*", "explode(array(-1440, 0, 1440)) AS turn")
        .selectExpr(
            "*",
            f"sum(flights) {window} AS near",
            f"sum(flights * (minute + turn)) {window} AS minutes",
        )
        .filter("turn = 0")
        .groupBy(*service_key, "days")
        .agg(
            expr(
                "int(pmod(floor(max_by(minutes / near, struct(near, -minute)) + 0.5), 1440)) AS departure_minute"
            )
        )
    )
    delay_s = (
        f"(pmod(firstseen - 60L * departure_minute + {DAY // 2}, {DAY}) - {DAY // 2})"
    )
    return (
        Lookup(timetable, service_key)
        .join(service_flights, ["row_id"])
        .groupBy(*service_key, "days", "departure_minute")
        .agg(
            *exprs(
                "count(*) AS flights",
                f"count_if(abs({delay_s}) <= {60 * tolerance_minutes}) AS on_time_flights",
                f"count_if({delay_s} > {60 * tolerance_minutes}) AS late_flights",
                f"max({delay_s}) / 60 AS worst_delay_minutes",
            )
        )
        .filter(f"on_time_flights >= {min_share} * flights")
    )


def find_diverted_flights(
    flights: DataFrame,
    airports: DataFrame,
    min_flights: int = 3,
    min_share: float = 0.75,
    nearby_km: float = 30,
) -> DataFrame:
    """Find flights whose destination differs from the usual one for their callsign and origin.

    ``kind`` is ``returned`` if the flight landed back at its origin, ``nearby`` if the actual and usual destinations
    are close enough that the estimated arrival airport may be wrong, and ``diverted`` otherwise.
    """
    service_key = ["callsign", "origin"]
    service_flights = _get_flights_with_callsign_and_route(flights)
    usual_routes = (
        service_flights.groupBy(*service_key, "destination")
        .agg(expr("count(*) AS flights"))
        .groupBy(*service_key)
        .agg(
            *exprs(
                "max(struct(flights, destination)) AS usual",
                "sum(flights) AS all_flights",
            )
        )
        .filter(
            f"usual.flights >= {min_flights} AND usual.flights >= {min_share} * all_flights"
        )
        .selectExpr(*service_key, "usual.destination AS usual_destination")
    )
    diversions = (
        Lookup(usual_routes, service_key)
        .join(service_flights, ["row_id"])
        .filter("destination <> usual_destination")
    )
    for airport_column in ("destination", "usual_destination"):
        diversions = with_airport_position(diversions, airports, airport_column, "left")
    distance_km = km_between("destination_position", "usual_destination_position")
    return diversions.selectExpr(
        "row_id",
        *service_key,
        f"{utc_timestamp('firstseen')} AS departure",
        "usual_destination",
        "destination",
        f"{distance_km} AS apart_km",
        f"""CASE WHEN destination = origin THEN 'returned'
                 WHEN {distance_km} <= {nearby_km} THEN 'nearby'
                 ELSE 'diverted' END AS kind""",
    )


def _get_flights_with_callsign_and_route(flights: DataFrame) -> DataFrame:
    normalized = flights.selectExpr(
        "row_id",
        f"{trimmed_callsign()} AS callsign",
        "origin",
        "destination",
        "firstseen",
    )
    return materialize(
        normalized.filter(
            f"callsign IS NOT NULL AND {all_airports_known('origin', 'destination')}"
        )
    )
