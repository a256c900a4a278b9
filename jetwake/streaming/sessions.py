"""Rebuild flight records by sessionizing the position report stream.

A session is a sequence of one aircraft's reports without a long gap. A late report can fall inside a session or merge
two, and a parked aircraft's transponder can keep a session open indefinitely. Sessions are therefore stored as hourly
*segments*, each carrying the session's running totals. A micro-batch rebuilds the segments of the affected aircraft and
hours and resumes the totals from the preceding segment, regardless of when the session began. The final segment holds
the totals for the whole session. No task ever holds more than one hour of one aircraft's positions.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from jetwake.functions import exprs
from jetwake.functions.clock import HOUR, period_index
from jetwake.functions.geo import km_between, is_valid_position
from jetwake.functions.numbers import finite_or_null
from jetwake.operators.cleaning import first_per_key
from jetwake.sources.merges import cached, compact, get_affected_partitions
from jetwake.sources.store import Store, Table, read_table
from jetwake.streaming.positions import HAS_AIRCRAFT_AND_TIME
from jetwake.streaming.runner import start

_POSITION_TYPE = "struct<latitude:double,longitude:double>"
_AIRCRAFT_HOUR_KEY = ["icao24", "hour"]

POSITIONS = Table(
    "positions",
    {
        "icao24": "string",
        "seen": "int",
        "report_id": "bigint",
        "position": _POSITION_TYPE,
        "altitude": "double",
        "hour": "bigint",
    },
    partition_by="hour",
)
SESSION_SEGMENTS = Table(
    "pieces",
    {
        "icao24": "string",
        "firstseen": "int",
        "lastseen": "int",
        "points": "bigint",
        "km": "double",
        "top_m": "double",
        "begins": _POSITION_TYPE,
        "ends": _POSITION_TYPE,
        "so_far": "struct<firstseen:int,points:bigint,km:double,top_m:double>",
        "closes": "boolean",
        "hour": "bigint",
    },
    ("icao24", "firstseen"),
    "hour",
)


def rebuild_flights(
    reports: DataFrame, folder: str, every: str | None = None, max_gap_s: int = 900
) -> StreamingQuery:
    """Maintain a table of sessions with their distance and maximum altitude, updating it as late reports arrive."""
    positions_df = reports.filter(
        f"{HAS_AIRCRAFT_AND_TIME} AND {is_valid_position()}"
    ).selectExpr(
        "icao24",
        "seen",
        "report_id",
        "struct(latitude, longitude) AS position",
        f"{finite_or_null('altitude')} AS altitude",
        f"{period_index('seen', HOUR)} AS hour",
    )
    return start(
        positions_df, folder, partial(_merge_batch, max_gap_s=max_gap_s), every
    )


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sessions maintained by ``rebuild_flights``."""
    return (
        read_table(spark, folder, SESSION_SEGMENTS)
        .filter("closes")
        .selectExpr(
            "icao24",
            "so_far.firstseen",
            "lastseen",
            "so_far.points",
            "if(so_far.points > 1, so_far.km, NULL) AS travelled_km",
            "so_far.top_m AS max_altitude_m",
        )
    )


def _merge_batch(store: Store, batch: DataFrame, max_gap_s: int) -> None:
    compact(store, POSITIONS)
    # A replayed batch appends its positions again. This is safe: reads deduplicate by aircraft and second.
    appended_df = store.append(POSITIONS, _deduplicate_positions(batch))
    with cached(appended_df.select(*_AIRCRAFT_HOUR_KEY).distinct()) as batch_keys_df:
        hours = get_affected_partitions(POSITIONS, batch_keys_df)
        if not hours:
            return
        rebuilt_df = _build_session_segments(
            store.read(POSITIONS, hours).join(
                batch_keys_df, _AIRCRAFT_HOUR_KEY, "left_semi"
            ),
            max_gap_s,
        )

        lookback_hours = math.ceil(max_gap_s / HOUR)
        cutoffs_df = batch_keys_df.groupBy(expr("icao24 AS aircraft")).agg(
            expr(f"min(hour) - {lookback_hours} AS since")
        )
        is_affected = expr("icao24 = aircraft AND hour >= since")
        candidate_hours = [
            hour
            for hour in store.folders_per_partition(SESSION_SEGMENTS)
            if int(hour) >= min(hours) - lookback_hours
        ]
        existing_df = store.read(SESSION_SEGMENTS, candidate_hours).join(
            cutoffs_df, is_affected, "left_semi"
        )
        segments_df = rebuilt_df.unionByName(
            existing_df.join(batch_keys_df, _AIRCRAFT_HOUR_KEY, "left_anti"),
            allowMissingColumns=True,
        )

        with cached(_link_session_segments(segments_df, max_gap_s)) as linked_df:
            changed_hours = get_affected_partitions(
                SESSION_SEGMENTS, linked_df.filter("changed")
            )
            unaffected_df = store.read(SESSION_SEGMENTS, changed_hours).join(
                cutoffs_df, is_affected, "left_anti"
            )
            updated_df = SESSION_SEGMENTS.conform(
                linked_df.filter(f"hour IN ({', '.join(map(str, changed_hours))})")
            )
            store.replace(
                SESSION_SEGMENTS, unaffected_df.unionByName(updated_df), changed_hours
            )


def _deduplicate_positions(positions_df: DataFrame) -> DataFrame:
    return first_per_key(positions_df, ["icao24", "seen"], ["report_id"])


def _build_session_segments(positions_df: DataFrame, max_gap_s: int) -> DataFrame:
    window_spec = "OVER (PARTITION BY icao24, hour ORDER BY seen)"
    return (
        _deduplicate_positions(positions_df)
        .selectExpr(
            "*",
            f"seen - lag(seen) {window_spec} <= {max_gap_s} AS continues",
            f"lag(position) {window_spec} AS before",
        )
        .selectExpr("*", f"count_if(continues IS NOT TRUE) {window_spec} AS run")
        .groupBy(*_AIRCRAFT_HOUR_KEY, "run")
        .agg(
            *exprs(
                "min(seen) AS firstseen",
                "max(seen) AS lastseen",
                "count(*) AS points",
                f"sum(if(continues, {km_between('before', 'position')}, 0)) AS km",
                "max(altitude) AS top_m",
                "min_by(position, seen) AS begins",
                "max_by(position, seen) AS ends",
            )
        )
        .drop("run")
    )


def _link_session_segments(segments_df: DataFrame, max_gap_s: int) -> DataFrame:
    """Recompute running totals (``so_far``) and end-of-session flags (``closes``), and flag ``changed`` segments.

    Each aircraft's first input segment either was just rebuilt, in which case no earlier segment is close enough to
    merge with it, or precedes all changes, in which case its stored totals are still valid.
    """
    aircraft_window = "OVER (PARTITION BY icao24 ORDER BY firstseen)"
    session_window = "OVER (PARTITION BY icao24, run ORDER BY firstseen)"
    running_totals = f"""struct(min(part.firstseen) {session_window} AS firstseen, sum(part.points) {session_window} AS points,
        sum(part.km + step_km) {session_window} AS km, max(part.top_m) {session_window} AS top_m)"""
    return (
        segments_df.selectExpr(
            "*",
            f"bigint(firstseen) - lag(lastseen) {aircraft_window} <= {max_gap_s} AS continues",
            f"nvl(lead(firstseen) {aircraft_window} - bigint(lastseen) > {max_gap_s}, true) AS is_last",
            f"lag(ends) {aircraft_window} AS before",
        )
        .selectExpr(
            "*",
            f"count_if(continues IS NOT TRUE) {aircraft_window} AS run",
            f"if(continues, {km_between('before', 'begins')}, 0) AS step_km",
            "nvl(if(continues IS NULL, so_far, NULL), struct(firstseen, points, km, top_m)) AS part",
        )
        .selectExpr("*", f"{running_totals} AS totals")
        .selectExpr(
            "* EXCEPT (so_far, closes)",
            "NOT (totals <=> so_far AND is_last <=> closes) AS changed",
            "totals AS so_far",
            "is_last AS closes",
        )
    )
