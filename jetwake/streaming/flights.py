"""Streaming jobs over raw export rows. Flights are deduplicated, keeping the first record to arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from jetwake.functions import track
from jetwake.functions.clock import utc_date
from jetwake.operators.cleaning import clean_flights
from jetwake.operators.delay import (
    ROUTE_KEY,
    compute_route_baselines,
    score_against_baselines,
)
from jetwake.operators.demand import (
    estimate_capacity,
    hourly_departures,
    hourly_movements,
    with_hour_start,
)
from jetwake.operators.lookup import Lookup
from jetwake.schemas import DELIVERY_ORDER, FLIGHT_KEY
from jetwake.sources.merges import merge_aggregates, insert_new
from jetwake.sources.store import Store, Table, read_table
from jetwake.streaming.runner import start
from jetwake.warehouse.staging import enrich
from jetwake.warehouse.tables import STAGING

_KEY_COLUMNS = {
    "icao24": "string",
    "firstseen": "int",
    "lastseen": "int",
    "day": "date",
}
_SLOT_COLUMNS = {"airport": "string", "hour_start": "timestamp_ntz", "day": "date"}
_SLOT_KEY = ("airport", "hour_start")

COUNTED_FLIGHTS = Table(
    "counted_flights",
    {**_KEY_COLUMNS, "origin": "string", "destination": "string"},
    FLIGHT_KEY,
    "day",
)
MOVEMENTS = Table(
    "hourly_movements",
    {**_SLOT_COLUMNS, "departures": "bigint", "arrivals": "bigint"},
    _SLOT_KEY,
    "day",
)
CAPACITIES = Table(
    "capacities", {"airport": "string", "capacity": "double"}, ("airport",)
)
SLOTS = Table(
    "slots",
    {**_SLOT_COLUMNS, "streamed": "bigint", "demand": "bigint"},
    _SLOT_KEY,
    "day",
)
ALERTS = Table(
    "alerts",
    {**_SLOT_COLUMNS, "demand": "bigint", "capacity": "double"},
    _SLOT_KEY,
    "day",
)
BASELINES = Table(
    "route_baselines",
    {
        "origin": "string",
        "destination": "string",
        "route_flights": "bigint",
        "route_seconds": "bigint",
        "route_spread": "decimal(38,0)",
    },
    ROUTE_KEY,
)
SCORES = Table(
    "scored_flights",
    {
        **_KEY_COLUMNS,
        "origen": "string",
        "destino": "string",
        "retraso_relativo_minutos": "double",
        "clasificacion": "string",
    },
    FLIGHT_KEY,
    "day",
)


def ingest(
    arriving: DataFrame, staging_dir: str, every: str | None = None
) -> StreamingQuery:
    """Clean and enrich incoming rows, and append each flight to staging exactly once."""
    pruned_df = arriving.withColumn(
        "track", expr(track.track_entries("latitude", "longitude", "altitude"))
    )
    return start(
        pruned_df,
        staging_dir,
        lambda store, batch_df: insert_new(store, STAGING, enrich(batch_df)),
        every,
    )


def count_movements(
    arriving: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain departure and arrival counts per airport and hour."""

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        new_df = insert_new(store, COUNTED_FLIGHTS, _clean_flights_with_day(batch_df))
        merge_aggregates(
            store,
            MOVEMENTS,
            with_hour_start(hourly_movements(new_df)),
            {"departures": "sum", "arrivals": "sum"},
        )

    return start(_drop_unused_columns(arriving), folder, process_batch, every)


def read_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly counts maintained by ``count_movements``."""
    return read_table(spark, folder, MOVEMENTS).drop("day")


def prepare_saturation_watch(history: DataFrame, folder: str) -> None:
    """Precompute airport capacities from raw history, and record its flights to prevent double counting."""
    store = Store(history.sparkSession, folder)
    flights_df = store.replace(COUNTED_FLIGHTS, _clean_flights_with_day(history))
    slots_df = store.replace(
        SLOTS,
        with_hour_start(hourly_departures(flights_df)).selectExpr("*", "0 AS streamed"),
    )
    store.replace(CAPACITIES, estimate_capacity(slots_df))
    store.commit()


def watch_saturation(
    arriving: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Write one alert per slot, in the micro-batch where incoming flights push demand above airport capacity."""
    capacities_df = _read_prepared_table(arriving.sparkSession, folder, CAPACITIES)

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        new_df = insert_new(store, COUNTED_FLIGHTS, _clean_flights_with_day(batch_df))
        updates_df = with_hour_start(hourly_departures(new_df)).selectExpr(
            "*", "demand AS streamed"
        )
        slots_df = merge_aggregates(
            store, SLOTS, updates_df, {"streamed": "sum", "demand": "sum"}
        ).join(capacities_df, "airport")
        insert_new(
            store,
            ALERTS,
            slots_df.filter("demand > capacity AND demand - streamed <= capacity"),
        )

    return start(_drop_unused_columns(arriving), folder, process_batch, every)


def read_watched_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the slots updated by ``watch_saturation``, with an ``alert`` flag for those that triggered an alert."""
    store = Store(spark, folder)
    return (
        store.read(SLOTS)
        .filter("streamed > 0")
        .join(store.read(CAPACITIES), "airport")
        .join(
            store.read(ALERTS).selectExpr(*_SLOT_KEY, "true AS alert"),
            list(_SLOT_KEY),
            "left",
        )
        .selectExpr(
            *_SLOT_KEY,
            "streamed",
            "demand",
            "capacity",
            "coalesce(alert, false) AS alert",
        )
    )


def prepare_delay_scoring(history: DataFrame, folder: str) -> None:
    """Precompute each route's baseline duration from raw history."""
    store = Store(history.sparkSession, folder)
    store.replace(BASELINES, compute_route_baselines(clean_flights(history)))
    store.commit()


def score_delays(
    arriving: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Classify each incoming flight against its precomputed route baseline, and append it exactly once."""
    baselines = Lookup(
        _read_prepared_table(arriving.sparkSession, folder, BASELINES), ROUTE_KEY
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        scored_df = score_against_baselines(
            _clean_flights_with_day(batch_df), baselines, "left"
        ).selectExpr(
            *_KEY_COLUMNS,
            "origin AS origen",
            "destination AS destino",
            "delay_minutes AS retraso_relativo_minutos",
            "regularity AS clasificacion",
        )
        insert_new(store, SCORES, scored_df)

    return start(_drop_unused_columns(arriving), folder, process_batch, every)


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the flights scored by ``score_delays``."""
    return read_table(spark, folder, SCORES).drop("day")


def _read_prepared_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    store = Store(spark, folder)
    if not store.has(table):
        raise FileNotFoundError(
            f"{folder} has no {table.name}; prepare the job from history first"
        )
    return store.read(table)


def _drop_unused_columns(arriving: DataFrame) -> DataFrame:
    """Prune unused columns up front, because each micro-batch is read with all of the stream's columns."""
    return arriving.selectExpr(
        *DELIVERY_ORDER, *FLIGHT_KEY, "estdepartureairport", "estarrivalairport"
    )


def _clean_flights_with_day(raw_df: DataFrame) -> DataFrame:
    return clean_flights(raw_df).selectExpr("*", f"{utc_date('firstseen')} AS day")
