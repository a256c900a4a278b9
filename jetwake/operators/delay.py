"""Relative delay. No schedules are available, so each flight is compared with the other flights on its route."""

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.functions.labels import all_airports_known
from jetwake.operators.lookup import Lookup
from jetwake.schemas import FLIGHT_KEY
from jetwake.settings import (
    AS_USUAL,
    FASTER_THAN_USUAL,
    MIN_ROUTE_FLIGHTS,
    SLOWER_THAN_USUAL,
)

ROUTE_KEY = ("origin", "destination")


def compute_route_baselines(
    flights: DataFrame, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Compute exact integer duration statistics for each known route with at least ``min_flights`` flights.

    ``route_spread`` is the population variance times the square of ``route_flights``.
    """
    duration = "CAST(seconds AS DECIMAL(10, 0))"
    return (
        flights.filter(all_airports_known(*ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(
            *exprs(
                "count(*) AS route_flights",
                "sum(seconds) AS route_seconds",
                f"count(*) * sum({duration} * {duration}) - sum({duration}) * sum({duration}) AS route_spread",
            )
        )
        .filter(f"route_flights >= {min_flights}")
    )


def score_against_baselines(
    flights: DataFrame, baselines: Lookup, how: str = "inner"
) -> DataFrame:
    """Add ``route_minutes``, ``delay_minutes`` and the ``regularity`` label, all null if there is no baseline.

    A flight is unusual if its duration is more than one standard deviation from the mean. The comparison uses integer
    arithmetic, so a flight exactly on the threshold gets the same label regardless of summation order.
    """
    scaled_deviation = (
        "(CAST(seconds AS DECIMAL(10, 0)) * route_flights - route_seconds)"
    )
    return baselines.join(flights, FLIGHT_KEY, how).selectExpr(
        "*",
        "route_seconds / (60 * route_flights) AS route_minutes",
        "(CAST(seconds AS DOUBLE) * route_flights - route_seconds) / (60 * route_flights) AS delay_minutes",
        f"""CASE WHEN {scaled_deviation} * {scaled_deviation} <= route_spread THEN '{AS_USUAL}'
                 WHEN {scaled_deviation} > 0 THEN '{SLOWER_THAN_USUAL}'
                 WHEN {scaled_deviation} < 0 THEN '{FASTER_THAN_USUAL}' END AS regularity""",
    )


def with_delay(
    flights: DataFrame, min_flights: int = MIN_ROUTE_FLIGHTS, how: str = "inner"
) -> DataFrame:
    """Score flights against baselines from the same data. Each flight is included in its own route's mean."""
    return score_against_baselines(
        flights, Lookup(compute_route_baselines(flights, min_flights), ROUTE_KEY), how
    )
