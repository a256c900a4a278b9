"""Staging layer: cleaned flights with UTC times, airport confidence and track metrics, without the raw tracks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jetwake.functions.clock import utc_date, utc_timestamp
from jetwake.functions.labels import airport_confidence
from jetwake.operators.cleaning import clean_flights, filter_valid_rows
from jetwake.operators.trajectory import compute_track_metrics
from jetwake.schemas import DELIVERY_ORDER
from jetwake.session import run_concurrently
from jetwake.sources.store import Store, read_table
from jetwake.warehouse.tables import STAGING

log = logging.getLogger(__name__)

ORIGIN_CONFIDENCE = airport_confidence(
    "estdepartureairporthorizdistance", "departureairportcandidatescount"
)
DESTINATION_CONFIDENCE = airport_confidence(
    "estarrivalairporthorizdistance", "arrivalairportcandidatescount"
)


def add_flight_attributes(flights: DataFrame) -> DataFrame:
    """Add the staging columns that do not depend on track data."""
    return flights.selectExpr(
        "*",
        f"{utc_timestamp('firstseen')} AS hora_salida",
        f"{utc_timestamp('lastseen')} AS hora_llegada",
        f"{utc_date('firstseen')} AS fecha_vuelo",
        "seconds / 60 AS duracion_minutos",
        "origin AS aeropuerto_origen",
        "destination AS aeropuerto_destino",
        f"{ORIGIN_CONFIDENCE} AS calidad_origen",
        f"{DESTINATION_CONFIDENCE} AS calidad_destino",
        "source_file AS archivo_origen",
    )


def get_departure_dates(raw: DataFrame) -> DataFrame:
    """Return ``fecha_vuelo`` for each valid raw row. Duplicates share the same date, so deduplication is skipped."""
    return filter_valid_rows(raw).selectExpr(f"{utc_date('firstseen')} AS fecha_vuelo")


def enrich(raw: DataFrame, latest: bool = False) -> DataFrame:
    """Clean raw flights and add all staging columns.

    Every flight has track metrics. A left join is used only so that Spark can eliminate the join, along with all
    track processing, when a query references none of the metrics.
    """
    return add_flight_attributes(clean_flights(raw, latest)).join(
        compute_track_metrics(raw, DELIVERY_ORDER), list(DELIVERY_ORDER), "left"
    )


def write_staging(raw: DataFrame, staging_dir: str) -> DataFrame:
    """Overwrite the staging table with cleaned, enriched flights and return the stored table."""
    store = Store(raw.sparkSession, staging_dir)
    staged = store.replace(STAGING, enrich(raw))
    store.commit()
    if log.isEnabledFor(logging.INFO):
        raw_count, staged_count = run_concurrently(
            raw.sparkSession, raw.count, staged.count
        )
        log.info(
            "Cleaning: %d rows in, %d removed", raw_count, raw_count - staged_count
        )
        log.info("Staging: %d rows written to %s", staged_count, staging_dir)
    return staged


def read_staging(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read the latest committed version of the staging table."""
    return read_table(spark, staging_dir, STAGING)
