"""Time series of airport movements.

Flights are pre-aggregated by hour or day before any window function is applied, so even the largest hub's window
partition has at most one row per calendar hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.clock import (
    HOUR,
    epoch_day_to_date,
    is_weekend,
    period_index,
    period_start,
    utc_date,
    utc_timestamp,
)
from jetwake.functions.labels import all_airports_known
from jetwake.operators.cleaning import filter_known_routes
from jetwake.operators.demand import hourly_movements, explode_movements
from jetwake.operators.lookup import Lookup
from jetwake.operators.ordered import window_totals
from jetwake.operators.register import get_valid_time_zones


def build_daily_scorecard(flights: DataFrame) -> DataFrame:
    """Compute daily movements, aircraft and peak hour per airport, with the week-over-week change and 7-day mean."""
    movements = explode_movements(flights).selectExpr(
        "airport", f"{period_index('hour', 24)} AS day", "hour", "icao24", "departs"
    )
    per_hour_or_aircraft = movements.groupingSets(
        [["airport", "day", "hour"], ["airport", "day", "icao24"]],
        "airport",
        "day",
        "hour",
        "icao24",
    ).agg(*exprs("count(*) AS movements", "count_if(departs) AS departures"))
    daily = per_hour_or_aircraft.groupBy("airport", "day").agg(
        *exprs(
            "sum(movements) FILTER (WHERE hour IS NOT NULL) AS movements",
            "sum(departures) FILTER (WHERE hour IS NOT NULL) AS departures",
            "max(struct(movements, -hour AS earliness)) FILTER (WHERE hour IS NOT NULL) AS peak",
            "count(icao24) AS aircraft",
        )
    )
    window_prefix = "PARTITION BY airport ORDER BY day RANGE BETWEEN"
    return daily.selectExpr(
        "airport",
        f"{epoch_day_to_date('day')} AS traffic_date",
        "departures",
        "movements - departures AS arrivals",
        "aircraft",
        "CAST(pmod(-peak.earliness, 24) AS INT) AS peak_hour",
        "peak.movements AS peak_movements",
        f"movements - coalesce(sum(movements) OVER ({window_prefix} 7 PRECEDING AND 7 PRECEDING), 0) AS week_change",
        f"sum(movements) OVER ({window_prefix} 6 PRECEDING AND CURRENT ROW) / 7 AS mean_7d",
    )


def compute_flow_balance(flights: DataFrame) -> DataFrame:
    """Compute hourly arrivals and departures per airport, with a running total of arrivals minus departures."""
    return hourly_movements(flights).selectExpr(
        "airport",
        f"{period_start('hour', HOUR)} AS hour_start",
        "departures",
        "arrivals",
        "sum(arrivals - departures) OVER (PARTITION BY airport ORDER BY hour) AS running_balance",
    )


def compute_local_hour_demand(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count departures by local hour of day and weekend flag, for airports with a known time zone."""
    return (
        Lookup(get_valid_time_zones(airports), ["airport"])
        .join(
            flights.selectExpr("estdepartureairport AS airport", "firstseen"),
            ["firstseen"],
        )
        .selectExpr(
            "airport",
            f"convert_timezone('UTC', time_zone, {utc_timestamp('firstseen')}) AS wall_clock",
        )
        .groupBy(
            *exprs(
                "airport",
                "hour(wall_clock) AS local_hour",
                f"{is_weekend('wall_clock')} AS weekend",
            )
        )
        .agg(expr("count(*) AS departures"))
        .selectExpr(
            "*", "departures / sum(departures) OVER (PARTITION BY airport) AS share"
        )
    )


def compute_rolling_peak_demand(flights: DataFrame, window_s: int = HOUR) -> DataFrame:
    """Compute each airport's peak departures over a rolling ``window_s``-second window and over clock hours."""
    departures = flights.filter(all_airports_known("origin")).selectExpr(
        "origin AS airport", "firstseen AS second", "1 AS weight"
    )
    return (
        window_totals(departures, departures, ["airport"], 0, window_s - 1)
        .groupBy(*exprs("airport", period_index("second", HOUR)))
        .agg(
            *exprs(
                "sum(probes) AS in_clock_hour",
                "max(struct(events, -second AS earliness)) AS peak",
            )
        )
        .groupBy("airport")
        .agg(
            *exprs(
                f"{utc_timestamp('-max(peak).earliness')} AS peak_start",
                "max(peak).events AS peak_departures",
                "max(in_clock_hour) AS clock_hour_peak",
            )
        )
    )


def hub_connections(
    flights: DataFrame, min_wait_s: int = 2700, max_wait_s: int = 10800
) -> DataFrame:
    """Count the connections available to arrivals per airport and day, excluding flights back to their origin.

    An arrival's connections are all departures in its time window minus those to its own origin. Both are windowed
    counts, so the cost scales with the number of flights rather than the number of connections.
    """
    legs = filter_known_routes(flights)
    departures = legs.selectExpr(
        "origin AS airport",
        "destination AS other",
        "firstseen AS second",
        "1 AS weight",
    )
    arrivals = legs.selectExpr(
        "destination AS airport", "origin AS other", "lastseen AS second"
    )
    onward_counts = window_totals(
        departures, arrivals, ["airport"], min_wait_s, max_wait_s
    )
    return_counts = window_totals(
        departures, arrivals, ["airport", "other"], min_wait_s, max_wait_s
    )
    return (
        return_counts.join(
            onward_counts.selectExpr("airport", "second", "events AS onward"),
            ["airport", "second"],
        )
        .selectExpr(
            "airport",
            f"{utc_date('second')} AS arrival_date",
            "probes",
            "onward - events AS choices",
        )
        .groupBy("airport", "arrival_date")
        .agg(
            *exprs(
                "sum(probes) AS arrivals",
                "sum(probes * choices) AS connections",
                "sum(if(choices > 0, probes, 0)) AS connected_arrivals",
                "max(choices) AS max_connections",
            )
        )
    )
