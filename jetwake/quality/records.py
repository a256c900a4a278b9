"""Detect data quality issues that key-based cleaning misses: overlapping, fragmented and missing flight records."""

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.functions.clock import DAY, HOUR, period_index
from jetwake.functions.geo import km_between
from jetwake.functions.labels import all_airports_known, trimmed_callsign
from jetwake.operators.lookup import Lookup
from jetwake.operators.ordered import with_adjacent_flights, with_preceding_aggregates
from jetwake.operators.register import with_airport_position
from jetwake.settings import JUMP_KMH
from jetwake.sources.scratch import materialize


def overlapping_flights(flights: DataFrame) -> DataFrame:
    """Find flights that overlap in time with others of the same ``icao24``, with overlap count and longest overlap.

    A single sweep over each address's start and end events avoids a self-join. A flight overlaps every flight that
    starts before it ends, except those that have ended by the time it starts. Its longest overlap is either with the
    earlier flight that ends last, or with a later flight for which it is that earlier flight.
    """
    events = flights.selectExpr(
        "icao24",
        "row_id",
        "lastseen",
        "stack(2, firstseen, 1, lastseen, 0) AS (second, starts)",
    )
    timeline = with_preceding_aggregates(
        events,
        keys=["icao24"],
        order="second, starts, lastseen DESC, row_id",
        stretch=period_index("second", HOUR),
        totals={
            "started": ("sum", "starts"),
            "ended": ("sum", "1 - starts"),
            "outlasting": ("max", "struct(lastseen, row_id)"),
        },
    )
    overlap_expr = "least(lastseen, outlasting.lastseen) - bigint(second)"
    return (
        timeline.selectExpr(
            "*",
            f"if(starts = 1 AND outlasting.lastseen > second, {overlap_expr}, NULL) AS shared_s",
        )
        .selectExpr(
            "icao24",
            "shared_s",
            """stack(2, row_id, if(starts = 1, -ended, started - 1),
                        if(shared_s > 0, outlasting.row_id, NULL), 0L) AS (row_id, others)""",
        )
        .filter("row_id IS NOT NULL")
        .groupBy("row_id", "icao24")
        .agg(
            *exprs("sum(others) AS overlap_count", "max(shared_s) AS longest_overlap_s")
        )
        .filter("overlap_count > 0")
    )


def stitch_broken_flights(flights: DataFrame, max_gap_s: int = 2400) -> DataFrame:
    """Merge flight fragments caused by receiver coverage gaps, returning one row per merged flight.

    A record continues the aircraft's previous record if it starts within ``max_gap_s`` of that record's end, has the
    same callsign, and both its origin and the previous destination are unknown.
    """

    def is_continuation(earlier_prefix: str, later_prefix: str) -> str:
        return f"""coalesce(NOT {all_airports_known(f"{earlier_prefix}destination")} AND NOT {all_airports_known(f"{later_prefix}origin")}
            AND {earlier_prefix}flown_as = {later_prefix}flown_as
            AND bigint({later_prefix}firstseen) - {earlier_prefix}lastseen BETWEEN 0 AND {max_gap_s}, false)"""

    flights_with_callsign = flights.selectExpr("*", f"{trimmed_callsign()} AS flown_as")
    fragments = (
        with_adjacent_flights(
            flights_with_callsign,
            "firstseen",
            "lastseen",
            "origin",
            "destination",
            "flown_as",
        )
        .selectExpr("*", f"{is_continuation('previous.', '')} AS continues")
        .filter(f"continues OR {is_continuation('', 'next.')}")
    )
    numbered_fragments = with_preceding_aggregates(
        fragments,
        keys=["icao24"],
        order="firstseen, lastseen",
        stretch=period_index("firstseen", HOUR),
        totals={"chains_begun": ("sum", "if(continues, 0, 1)")},
    )
    merged_flights = numbered_fragments.groupBy(
        *exprs("icao24", "chains_begun + if(continues, 0, 1)")
    ).agg(
        *exprs(
            "min(struct(firstseen, row_id, origin)) AS head",
            "max(struct(lastseen, destination)) AS tail",
            "count(*) AS pieces",
            "sum(seconds) AS heard_s",
        )
    )
    return merged_flights.selectExpr(
        "head.row_id AS first_row_id",
        "icao24",
        "head.firstseen",
        "tail.lastseen",
        "head.origin",
        "tail.destination",
        "pieces",
        "bigint(tail.lastseen) - head.firstseen - heard_s AS gap_s",
    )


def infer_missing_legs(
    flights: DataFrame, airports: DataFrame, max_gap_s: int = DAY, nearby_km: float = 30
) -> DataFrame:
    """Find registered airport pairs where an aircraft arrived at one and next left the other within ``max_gap_s``.

    ``trips`` counts only the moves where an unrecorded flight is both necessary and feasible. Other moves are counted
    under the first matching category: ``neighbour_mixups`` if the airports are so close that an estimate is probably
    wrong, ``shared_address_moves`` if the address ever had overlapping flights on different routes, and
    ``impossible_moves`` if the implied speed is too high for any aircraft.
    """
    gap_expr = "(bigint(firstseen) - previous.lastseen)"
    airport_columns = ("last_seen_at", "next_seen_at")
    discontinuities = materialize(
        with_adjacent_flights(flights, "lastseen", "origin", "destination")
        .filter(f"{gap_expr} <= {max_gap_s}")
        .selectExpr(
            "row_id",
            "icao24",
            "previous.destination AS last_seen_at",
            "origin AS next_seen_at",
            f"{gap_expr} AS gap_s",
            "previous.origin <> origin AND previous.destination <> destination AS other_route",
        )
        .filter(
            f"{all_airports_known(*airport_columns)} AND last_seen_at <> next_seen_at"
        )
    )
    shared_addresses = (
        discontinuities.filter("gap_s < 0 AND other_route")
        .selectExpr("icao24", "true AS shared")
        .distinct()
    )
    moves = Lookup(shared_addresses, ["icao24"]).join(
        discontinuities.filter("gap_s > 0"), ["row_id"], "left"
    )
    for column in airport_columns:
        moves = with_airport_position(moves, airports, column)
    category_expr = f"""CASE WHEN apart_km <= {nearby_km} THEN 'neighbour_mixups'
                    WHEN shared THEN 'shared_address_moves'
                    WHEN apart_km * 3600 > {JUMP_KMH} * gap_s THEN 'impossible_moves'
                    ELSE 'trips' END"""
    categories = (
        "trips",
        "neighbour_mixups",
        "shared_address_moves",
        "impossible_moves",
    )
    return (
        moves.selectExpr(
            "*",
            f"{km_between(*(f'{column}_position' for column in airport_columns))} AS apart_km",
        )
        .selectExpr("*", f"{category_expr} AS kind")
        .groupBy(*airport_columns, "apart_km")
        .agg(
            *exprs(
                *(
                    f"count_if(kind = '{category}') AS {category}"
                    for category in categories
                ),
                "count(DISTINCT icao24) FILTER (WHERE kind = 'trips') AS aircraft",
                "min(gap_s) FILTER (WHERE kind = 'trips') AS shortest_gap_s",
            )
        )
    )
