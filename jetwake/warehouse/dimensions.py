"""Load the date or airport dimension into its own directory, for users who do not need the fact table."""

from pyspark.sql import DataFrame

from jetwake.operators.cleaning import clean_with_track_summaries
from jetwake.operators.trajectory import TRACK_ENDPOINTS
from jetwake.sources.merges import insert_new
from jetwake.sources.store import Store, Table
from jetwake.warehouse.constraints import enforce_constraints
from jetwake.warehouse.staging import get_departure_dates, add_flight_attributes
from jetwake.warehouse.star import (
    build_airport_dimension,
    build_date_dimension,
    merge_airport_dimensions,
)
from jetwake.warehouse.tables import AIRPORTS, DATES, FACTS, POSITION_WEIGHTS, STAGING

_MERGED_COLUMNS = (
    *STAGING.key,
    "fecha_vuelo",
    "aeropuerto_origen",
    "aeropuerto_destino",
    *TRACK_ENDPOINTS,
)
MERGED_FLIGHTS = Table(
    "merged_flights",
    {name: STAGING.columns[name] for name in _MERGED_COLUMNS},
    STAGING.key,
    "fecha_vuelo",
)


def load_dates(raw: DataFrame, output_dir: str, language: str = "es") -> DataFrame:
    """Create or replace the date dimension from raw rows and return the stored table."""
    return _publish(
        _open(raw, output_dir),
        DATES,
        build_date_dimension(get_departure_dates(raw), language),
    )


def load_airports(raw: DataFrame, output_dir: str) -> DataFrame:
    """Create or replace the airport dimension from raw rows and return the stored table.

    The source flights are recorded in ``MERGED_FLIGHTS`` so that ``merge_airports`` does not double-count them.
    """
    store = _open(raw, output_dir)
    return _publish(
        store,
        AIRPORTS,
        build_airport_dimension(
            store.replace(MERGED_FLIGHTS, _clean_flights_with_endpoints(raw))
        ),
    )


def merge_airports(delivery: DataFrame, output_dir: str) -> DataFrame:
    """Upsert airport positions and counts from a delivery's new flights, preserving IDs, and return the dimension."""
    store = _open(delivery, output_dir)
    updates = build_airport_dimension(
        insert_new(store, MERGED_FLIGHTS, _clean_flights_with_endpoints(delivery))
    )
    return _publish(
        store, AIRPORTS, merge_airport_dimensions(store.read(AIRPORTS), updates)
    )


def _clean_flights_with_endpoints(raw: DataFrame) -> DataFrame:
    return add_flight_attributes(
        clean_with_track_summaries(
            raw, *(f"{expr} AS {name}" for name, expr in TRACK_ENDPOINTS.items())
        )
    )


def _open(raw: DataFrame, output_dir: str) -> Store:
    store = Store(raw.sparkSession, output_dir)
    if store.has(FACTS):
        raise ValueError(
            f"{output_dir} holds facts, which must be loaded together with their dimensions"
        )
    return store


def _publish(store: Store, dimension: Table, df: DataFrame) -> DataFrame:
    stored = store.replace(dimension, df)
    enforce_constraints({dimension.name: stored})
    store.commit()
    return stored.drop(*POSITION_WEIGHTS)
