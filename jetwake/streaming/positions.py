"""Live tables maintained from the position report stream. Results are unaffected by arrival order or duplicates.

State is partitioned by hour, so each micro-batch reads and rewrites only the affected hours.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from jetwake.functions import exprs
from jetwake.functions.clock import HOUR, epoch_seconds, period_index, period_start
from jetwake.functions.geo import is_valid_position
from jetwake.functions.labels import trimmed_callsign
from jetwake.operators.spatial import SectorIndex
from jetwake.sources.merges import merge_aggregates, insert_new, upsert
from jetwake.sources.store import Store, Table, read_table
from jetwake.streaming.runner import start

HAS_AIRCRAFT_AND_TIME = "icao24 IS NOT NULL AND seen IS NOT NULL"

_WINDOW_COLUMNS = {
    "sector_id": "bigint",
    "window_start": "timestamp_ntz",
    "hour": "bigint",
}
_RECEIVER_HOUR_COLUMNS = {
    "receiver_id": "bigint",
    "hour_start": "timestamp_ntz",
    "hour": "bigint",
}

AIRCRAFT_STATE = Table(
    "aircraft_state",
    {
        "icao24": "string",
        "report_id": "bigint",
        "seen": "int",
        "latitude": "double",
        "longitude": "double",
        "altitude": "double",
        "onground": "boolean",
        "callsign": "string",
    },
    ("icao24",),
)
PRESENCE = Table(
    "presence",
    {**_WINDOW_COLUMNS, "icao24": "string"},
    ("sector_id", "window_start", "icao24"),
    "hour",
)
OCCUPANCY = Table(
    "occupancy",
    {**_WINDOW_COLUMNS, "aircraft": "bigint"},
    ("sector_id", "window_start"),
    "hour",
)
RECEIVED_REPORTS = Table(
    "received_reports",
    {
        "report_id": "bigint",
        **_RECEIVER_HOUR_COLUMNS,
        "lag_s": "double",
        "incomplete": "boolean",
    },
    ("report_id",),
    "hour",
)
LATENCY = Table(
    "latency",
    {
        **_RECEIVER_HOUR_COLUMNS,
        "reports": "bigint",
        "late_reports": "bigint",
        "incomplete_reports": "bigint",
        "max_lag_s": "double",
    },
    ("receiver_id", "hour_start"),
    "hour",
)


def track_aircraft(
    reports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the last known position and last known callsign of each aircraft.

    State is bounded to one row per aircraft, so this job uses Spark's built-in state store.
    """
    has_callsign = f"{trimmed_callsign()} IS NOT NULL"
    latest_df = (
        reports.filter(f"{HAS_AIRCRAFT_AND_TIME} AND {is_valid_position()}")
        .groupBy("icao24")
        .agg(
            *exprs(
                "max(struct(seen, report_id, latitude, longitude, altitude, onground)) AS position",
                f"max(if({has_callsign}, struct(seen, report_id, {trimmed_callsign()} AS callsign), NULL)) AS named",
            )
        )
        .selectExpr("icao24", "position.*", "named.callsign")
    )
    return start(
        latest_df,
        folder,
        lambda store, updates_df: upsert(store, AIRCRAFT_STATE, updates_df),
        every,
    )


def read_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Read the aircraft state table maintained by ``track_aircraft``."""
    return read_table(spark, folder, AIRCRAFT_STATE)


def count_sector_occupancy(
    reports: DataFrame,
    folder: str,
    sectors: SectorIndex,
    every: str | None = None,
    slide_s: int = 300,
    slides_per_window: int = 4,
) -> StreamingQuery:
    """Maintain an exact distinct count of airborne aircraft per sector and sliding window."""
    slide_index = period_index("seen", slide_s)
    window_start = period_start("slide", slide_s)
    window_indices = f"sequence({slide_index} - {slides_per_window - 1}, {slide_index})"

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        presence_df = (
            sectors.locate(batch_df, ["icao24", "seen"])
            .selectExpr("sector_id", "icao24", f"explode({window_indices}) AS slide")
            .distinct()
            .selectExpr(
                "*",
                f"{window_start} AS window_start",
                f"{period_index(f'slide * {slide_s}', HOUR)} AS hour",
            )
        )
        updates_df = (
            insert_new(store, PRESENCE, presence_df)
            .groupBy(*_WINDOW_COLUMNS)
            .agg(expr("count(*) AS aircraft"))
        )
        merge_aggregates(store, OCCUPANCY, updates_df, {"aircraft": "sum"})

    airborne_df = reports.filter(f"{HAS_AIRCRAFT_AND_TIME} AND onground IS NOT TRUE")
    return start(
        airborne_df.selectExpr("icao24", "seen", "latitude", "longitude", "altitude"),
        folder,
        process_batch,
        every,
    )


def read_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Read the occupancy table maintained by ``count_sector_occupancy``."""
    return read_table(spark, folder, OCCUPANCY).drop("hour")


def monitor_latency(
    reports: DataFrame, folder: str, every: str | None = None, late_s: float = 60
) -> StreamingQuery:
    """Track hourly volume, latency and incomplete reports per receiver, to distinguish feed issues from low traffic."""

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        new_df = insert_new(store, RECEIVED_REPORTS, batch_df.distinct())
        hourly_df = new_df.groupBy(*_RECEIVER_HOUR_COLUMNS).agg(
            *exprs(
                "count(*) AS reports",
                f"count_if(lag_s > {late_s}) AS late_reports",
                "count_if(incomplete) AS incomplete_reports",
                "max(lag_s) AS max_lag_s",
            )
        )
        agg_functions = {
            "reports": "sum",
            "late_reports": "sum",
            "incomplete_reports": "sum",
            "max_lag_s": "max",
        }
        merge_aggregates(store, LATENCY, hourly_df, agg_functions)

    received_s = epoch_seconds("received_at", "DECIMAL(20, 6)")
    received_hour = period_index(f"bigint(floor({received_s}))", HOUR)
    report_metrics_df = reports.selectExpr(
        "report_id",
        "receiver_id",
        f"{period_start(received_hour, HOUR)} AS hour_start",
        f"{received_hour} AS hour",
        f"double({received_s} - seen) AS lag_s",
        f"NOT ({HAS_AIRCRAFT_AND_TIME} AND latitude IS NOT NULL AND longitude IS NOT NULL) AS incomplete",
    )
    return start(report_metrics_df, folder, process_batch, every)


def read_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latency table maintained by ``monitor_latency``."""
    return read_table(spark, folder, LATENCY).drop("hour")
