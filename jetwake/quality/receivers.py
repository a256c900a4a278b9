"""Measure receiver coverage and reconcile the live feed with the export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.clock import HOUR, period_index
from jetwake.operators.ordered import with_preceding_aggregates

# Sort order for events in the same second, so that flight intervals are inclusive at both ends.
_FLIGHT_STARTS, _REPORTED, _FLIGHT_ENDS = 0, 1, 2


def receiver_coverage(flights: DataFrame) -> DataFrame:
    """Count each receiver's flights, aircraft, flights no other receiver detected and flights missing an airport."""
    return (
        flights.selectExpr("*", "array_distinct(array_compact(serials)) AS receivers")
        .selectExpr(
            "icao24",
            "receivers",
            "array_size(receivers) = 1 AS sole",
            "estdepartureairport IS NULL OR estarrivalairport IS NULL AS unplaced",
        )
        .selectExpr(
            "icao24",
            "sole",
            "unplaced",
            "explode(CAST(receivers AS array<bigint>)) AS receiver_id",
        )
        .groupBy("receiver_id")
        .agg(
            *exprs(
                "count(*) AS flights",
                "count(DISTINCT icao24) AS aircraft",
                "count_if(sole) AS sole_flights",
                "count_if(unplaced) AS unplaced_flights",
            )
        )
    )


def reconcile_feed(reports: DataFrame, flights: DataFrame) -> DataFrame:
    """Count each aircraft's live feed reports: total, matched (within any exported flight) and ambiguous (several).

    Reports and flight start and end events are unioned into one timeline with a running count of active flights.
    This avoids joining reports to individual flights.
    """
    report_events = (
        reports.filter("icao24 IS NOT NULL AND seen IS NOT NULL")
        .groupBy(*exprs("icao24", "seen AS second"))
        .agg(expr("count(DISTINCT report_id) AS reports"))
        .selectExpr(
            "*", f"{_REPORTED} AS event", "0 AS opens", "CAST(NULL AS INT) AS firstseen"
        )
    )
    flight_events = flights.selectExpr(
        "icao24",
        "firstseen",
        f"stack(2, firstseen, {_FLIGHT_STARTS}, 1, lastseen, {_FLIGHT_ENDS}, -1) AS (second, event, opens)",
        "0L AS reports",
    )
    timeline = with_preceding_aggregates(
        report_events.unionByName(flight_events),
        keys=["icao24"],
        order="second, event, firstseen",
        stretch=period_index("second", HOUR),
        totals={
            "open_flights": ("sum", "opens"),
            "last_heard": ("max", "if(reports > 0, second, NULL)"),
        },
    )
    return (
        timeline.groupBy("icao24")
        .agg(
            *exprs(
                "sum(reports) AS reports",
                "sum(if(open_flights > 0, reports, 0)) AS matched_reports",
                "sum(if(open_flights > 1, reports, 0)) AS ambiguous_reports",
                f"count_if(event = {_FLIGHT_ENDS} AND last_heard >= firstseen) AS flights_heard",
                "min(if(reports > 0 AND open_flights = 0, second, NULL)) AS first_unmatched",
            )
        )
        .filter("reports > 0")
    )
