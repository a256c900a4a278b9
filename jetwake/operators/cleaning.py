"""Validate and deduplicate raw export rows into flights.

A *flight* is the single row kept for a natural key. It has the export's columns plus ``origin``, ``destination`` and
``seconds``; most jobs take flights as input. Strings are never trimmed or case-folded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jetwake.functions.labels import airport_or_unknown, all_airports_known
from jetwake.operators.lookup import Lookup
from jetwake.schemas import DELIVERY_ORDER, FLIGHT_KEY

HAS_COMPLETE_KEY = (
    "(" + " AND ".join(f"{column} IS NOT NULL" for column in FLIGHT_KEY) + ")"
)
HAS_KNOWN_ROUTE = (
    f"({all_airports_known('origin', 'destination')} AND origin <> destination)"
)


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a complete key and a positive duration, including duplicates."""
    return raw_df.filter(f"{HAS_COMPLETE_KEY} AND lastseen > firstseen")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key.

    Spark also applies the limit before the shuffle, so each task sends at most that many rows even for a hot key.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter(f"_place <= {limit}")
        .drop("_place")
    )


def clean_flights(raw_df: DataFrame, latest: bool = False) -> DataFrame:
    """Deduplicate valid rows into flights, keeping each key's earliest delivery, or the ``latest`` for corrections."""
    order = [f"{column} DESC" if latest else column for column in DELIVERY_ORDER]
    return first_per_key(filter_valid_rows(raw_df), FLIGHT_KEY, order).selectExpr(
        "*",
        f"{airport_or_unknown('estdepartureairport')} AS origin",
        f"{airport_or_unknown('estarrivalairport')} AS destination",
        "CAST(lastseen AS BIGINT) - firstseen AS seconds",
    )


def clean_with_track_summaries(raw_df: DataFrame, *track_summaries: str) -> DataFrame:
    """Return flights with track summary columns, computed before deduplication to avoid shuffling the tracks."""
    return clean_flights(raw_df.selectExpr("*", *track_summaries).drop("track"))


def join_clean_flights(
    df: DataFrame, raw_df: DataFrame, *flight_columns: str
) -> DataFrame:
    """Keep the derived rows whose ``row_id`` matches a clean flight, and add that flight's ``flight_columns``.

    Track jobs reduce every valid row map-side and then drop the few duplicates with this join, which is much cheaper
    than shuffling tracks to deduplicate first.
    """
    return df.join(
        clean_flights(raw_df).selectExpr("row_id", *flight_columns), "row_id"
    )


def clean_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Return valid, deduplicated raw rows, for track jobs whose output is about as large as the tracks themselves.

    The few duplicate IDs are removed with an anti join before tracks are exploded, so cleaning never shuffles
    individual track points.
    """
    valid_df = filter_valid_rows(raw_df)
    duplicate_ids = valid_df.select("row_id").join(
        clean_flights(raw_df).select("row_id"), "row_id", "left_anti"
    )
    return Lookup(duplicate_ids, ["row_id"]).join(valid_df, how="left_anti")


def filter_known_routes(flights: DataFrame) -> DataFrame:
    """Keep flights between two distinct known airports."""
    return flights.filter(HAS_KNOWN_ROUTE)


def explode_flight_endpoints(
    flights: DataFrame, **columns: tuple[str, str]
) -> DataFrame:
    """Explode each flight into a departure and an arrival row in one scan, adding ``departs`` and ``airport``.

    Each keyword argument adds a column, defined by a pair of departure and arrival expressions.
    """
    columns = {"airport": ("origin", "destination"), **columns}
    return flights.selectExpr("*", "explode(array(true, false)) AS departs").selectExpr(
        "*",
        *(
            f"if(departs, {departure}, {arrival}) AS {name}"
            for name, (departure, arrival) in columns.items()
        ),
    )
