"""Hourly demand and the capacity estimated from it. ``hour`` is the number of whole hours since the epoch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.clock import HOUR, epoch_day_to_date, period_index, period_start
from jetwake.functions.labels import all_airports_known
from jetwake.operators.cleaning import explode_flight_endpoints
from jetwake.settings import CAPACITY_PERCENTILE, MIN_CAPACITY_HOURS


def hourly_departures(flights: DataFrame) -> DataFrame:
    """Count departures as ``demand`` per known ``airport`` and ``hour``, omitting hours with none."""
    return (
        flights.filter(all_airports_known("origin"))
        .groupBy(
            *exprs("origin AS airport", f"{period_index('firstseen', HOUR)} AS hour")
        )
        .agg(expr("count(*) AS demand"))
    )


def explode_movements(flights: DataFrame) -> DataFrame:
    """Return one row per departure or arrival at a known ``airport``, with its ``hour``."""
    return explode_flight_endpoints(
        flights, hour=(period_index("firstseen", HOUR), period_index("lastseen", HOUR))
    ).filter(all_airports_known("airport"))


def hourly_movements(flights: DataFrame) -> DataFrame:
    """Count ``departures`` and ``arrivals`` per known ``airport`` and ``hour``, omitting hours with neither."""
    return (
        explode_movements(flights)
        .groupBy("airport", "hour")
        .agg(
            *exprs(
                "count_if(departs) AS departures", "count_if(NOT departs) AS arrivals"
            )
        )
    )


def with_hour_start(hourly_df: DataFrame) -> DataFrame:
    """Derive the ``hour_start`` and ``day`` columns used in stored tables from the epoch ``hour``."""
    return hourly_df.selectExpr(
        "*",
        f"{period_start('hour', HOUR)} AS hour_start",
        f"{epoch_day_to_date(period_index('hour', 24))} AS day",
    )


def estimate_capacity(
    demand: DataFrame,
    key: str = "airport",
    percentile: int = CAPACITY_PERCENTILE,
    min_hours: int = MIN_CAPACITY_HOURS,
) -> DataFrame:
    """Estimate ``capacity`` as a high percentile of demand for each airport or sector with enough active hours.

    The aggregate keeps one counter per distinct demand value, at most sqrt(2n) for n flights. An integer percentile
    of integer values is always a multiple of 0.01, so rounding to two decimals removes floating-point error and an
    hour exactly at capacity is never counted as over capacity.
    """
    return (
        demand.groupBy(key)
        .agg(
            *exprs(
                f"round(percentile(demand, {percentile} / 100) * 100) / 100 AS capacity",
                "count(*) AS hours",
            )
        )
        .filter(f"hours >= {min_hours}")
        .drop("hours")
    )


def demand_and_capacity(
    flights: DataFrame,
    percentile: int = CAPACITY_PERCENTILE,
    min_hours: int = MIN_CAPACITY_HOURS,
) -> DataFrame:
    """Join hourly departures to airport capacity, dropping airports without an estimate."""
    demand = hourly_departures(flights)
    return demand.join(
        estimate_capacity(demand, "airport", percentile, min_hours), "airport"
    )
