"""Apply flight corrections to staging and stored hourly demand, with last-write-wins semantics.

A correction never changes a flight's key or, therefore, its date. Only affected date partitions are read and rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from jetwake.functions.clock import utc_date
from jetwake.operators.cleaning import clean_flights
from jetwake.operators.demand import hourly_departures, with_hour_start
from jetwake.schemas import FLIGHT_KEY
from jetwake.session import run_concurrently
from jetwake.sources.merges import merge_aggregates, upsert
from jetwake.sources.scratch import materialize, materialize_with_metrics
from jetwake.sources.store import Store, Table, read_table
from jetwake.warehouse.staging import enrich
from jetwake.warehouse.tables import STAGING

# A new version of a flight counts as an update if it differs in any of these columns.
COMPARED_COLUMNS = (
    "callsign",
    "aeropuerto_origen",
    "aeropuerto_destino",
    "num_puntos_track",
)

DEPARTURES = Table(
    "departures",
    {
        "icao24": "string",
        "firstseen": "int",
        "lastseen": "int",
        "origin": "string",
        "day": "date",
    },
    key=FLIGHT_KEY,
    partition_by="day",
)
DEMAND = Table(
    "hourly_demand",
    {
        "airport": "string",
        "hour_start": "timestamp_ntz",
        "demand": "bigint",
        "day": "date",
    },
    key=("airport", "hour_start"),
    partition_by="day",
)


def apply_corrections(raw_batch: DataFrame, staging_dir: str) -> DataFrame:
    """Upsert a raw batch into staging and return the merged flights, each labelled with its merge ``action``."""
    store = Store(raw_batch.sparkSession, staging_dir)
    compared_struct = f"struct({', '.join(COMPARED_COLUMNS)})"
    incoming, days = materialize_with_metrics(
        STAGING.conform(enrich(raw_batch, latest=True)), "collect_set(fecha_vuelo)"
    )
    existing = store.read(STAGING, days).selectExpr(
        *FLIGHT_KEY, f"{compared_struct} AS earlier"
    )
    upsert(store, STAGING, incoming)
    store.commit()

    actions = incoming.join(existing, list(FLIGHT_KEY), "left").selectExpr(
        *FLIGHT_KEY,
        f"""CASE WHEN earlier IS NULL THEN 'inserted'
                 WHEN earlier <=> {compared_struct} THEN 'confirmed'
                 ELSE 'updated' END AS action""",
    )
    return (
        store.read(STAGING)
        .join(actions, list(FLIGHT_KEY), "left")
        .fillna({"action": "kept"})
    )


def store_demand(raw: DataFrame, store_dir: str) -> None:
    """Write hourly departures per airport, plus each flight's origin so a correction can retract its contribution."""
    store = Store(raw.sparkSession, store_dir)
    departures = store.replace(DEPARTURES, _select_departures(clean_flights(raw)))
    store.replace(DEMAND, with_hour_start(hourly_departures(departures)))
    store.commit()


def restate_demand(raw_batch: DataFrame, store_dir: str) -> DataFrame:
    """Apply a raw batch of late-arriving and corrected flights to the stored demand, and return the changed slots."""
    store = Store(raw_batch.sparkSession, store_dir)
    incoming, days = materialize_with_metrics(
        _select_departures(clean_flights(raw_batch, latest=True)), "collect_set(day)"
    )
    superseded = store.read(DEPARTURES, days).join(
        incoming, list(FLIGHT_KEY), "left_semi"
    )
    deltas = (
        hourly_departures(incoming)
        .union(hourly_departures(superseded).selectExpr("airport", "hour", "-demand"))
        .groupBy("airport", "hour")
        .agg(expr("sum(demand) AS demand"))
    )
    changes = materialize(with_hour_start(deltas.filter("demand <> 0")))
    restated, _ = run_concurrently(
        store.spark,
        lambda: merge_aggregates(
            store, DEMAND, changes, {"demand": "sum"}, keep="demand > 0"
        ),
        lambda: upsert(store, DEPARTURES, incoming),
    )
    store.commit()
    return (
        changes.selectExpr(*DEMAND.key, "demand AS difference")
        .join(restated, list(DEMAND.key), "left")
        .selectExpr(
            *DEMAND.key,
            "coalesce(demand, 0) - difference AS demand_before",
            "coalesce(demand, 0) AS demand_after",
            "difference",
        )
    )


def read_demand(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the latest committed hourly demand."""
    return read_table(spark, store_dir, DEMAND).drop("day")


def _select_departures(flights: DataFrame) -> DataFrame:
    return flights.selectExpr(*FLIGHT_KEY, "origin", f"{utc_date('firstseen')} AS day")
