"""Plans for cleaning, staging, loading and maintaining the warehouse. Each returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession

from jetwake.operators.trajectory import TRACK_ENDPOINTS
from jetwake.plans.inputs import build_warehouse
from jetwake.quality.audit import clean_and_log
from jetwake.schemas import FLIGHT_KEY
from jetwake.sources.datasets import new_flights, raw_flights
from jetwake.sources.scratch import new_scratch_path
from jetwake.warehouse import corrections, dimensions
from jetwake.warehouse.constraints import build_integrity_report
from jetwake.warehouse.dashboard import refresh_dashboard
from jetwake.warehouse.load import add_delivery
from jetwake.warehouse.staging import add_flight_attributes, write_staging
from jetwake.warehouse.star import StoredStar

_TRACK_METRIC_COLUMNS = (
    "distancia_recorrida_km",
    "distancia_directa_km",
    "altitud_max_m",
    "altitud_promedio_m",
)
_RESOLVED_KEYS = ("fecha", "origin AS origen", "destination AS destino")


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with a complete key and positive duration, deduplicated to the earliest delivered record."""
    return add_flight_attributes(
        clean_and_log(raw_flights(spark, data_dir))
    ).selectExpr(
        *FLIGHT_KEY,
        "row_id",
        "callsign",
        "estdepartureairport",
        "estarrivalairport",
        "archivo_origen",
        "duracion_minutos",
    )


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the export, then write it to staging."""
    return write_staging(
        raw_flights(spark, data_dir), new_scratch_path(spark, "staging")
    ).selectExpr(
        "icao24",
        "hora_salida",
        "hora_llegada",
        "callsign",
        "archivo_origen",
        "fecha_vuelo",
        "duracion_minutos",
        "aeropuerto_origen",
        "aeropuerto_destino",
        "calidad_origen",
        "calidad_destino",
        "num_puntos_track",
        *_TRACK_METRIC_COLUMNS,
        *TRACK_ENDPOINTS,
    )


def date_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the date dimension from flight departure dates."""
    return dimensions.load_dates(
        raw_flights(spark, data_dir), new_scratch_path(spark, "dates")
    )


def airport_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the airport dimension, estimating positions from track endpoints."""
    return dimensions.load_airports(
        raw_flights(spark, data_dir), new_scratch_path(spark, "airports")
    )


def flight_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return the stored fact table joined to its stored dimensions."""
    return StoredStar(spark, build_warehouse(spark, data_dir)).flights.selectExpr(
        "vuelo_id",
        "fecha_id",
        "aeropuerto_origen_id",
        "aeropuerto_destino_id",
        "icao24",
        "callsign",
        "hora_salida",
        "hora_llegada",
        *_RESOLVED_KEYS,
        "duracion_minutos",
        *_TRACK_METRIC_COLUMNS,
        "num_puntos_track",
        "calidad_origen",
        "calidad_destino",
        "archivo_origen",
    )


def warehouse_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a stored warehouse against each of its not-null, uniqueness and foreign key constraints."""
    return build_integrity_report(
        StoredStar(spark, build_warehouse(spark, data_dir)).tables()
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every dashboard panel from the stored warehouse and return a control total for each."""
    return refresh_dashboard(
        spark, build_warehouse(spark, data_dir), new_scratch_path(spark, "dashboard")
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next delivery into an existing warehouse and return all fact rows with their load number."""
    warehouse_dir = build_warehouse(spark, data_dir)
    add_delivery(new_flights(spark, data_dir), warehouse_dir)
    return StoredStar(spark, warehouse_dir).flights.selectExpr(
        "vuelo_id",
        "icao24",
        "hora_salida",
        "hora_llegada",
        *_RESOLVED_KEYS,
        "archivo_origen",
        "num_puntos_track",
        "load_number",
    )


def airport_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next delivery into the airport dimension and compare each airport with its previous state."""
    airports_dir = new_scratch_path(spark, "airports")
    previous_airports = dimensions.load_airports(
        raw_flights(spark, data_dir), airports_dir
    ).selectExpr(
        "codigo_icao",
        "aeropuerto_id AS previous_id",
        "num_vuelos_observados AS previous_ends",
    )
    merged_airports = dimensions.merge_airports(
        new_flights(spark, data_dir), airports_dir
    ).join(previous_airports, "codigo_icao", "left")
    return merged_airports.selectExpr(
        "codigo_icao",
        "aeropuerto_id",
        "previous_id",
        "latitud_aprox",
        "longitud_aprox",
        "num_vuelos_observados",
        "num_vuelos_observados - coalesce(previous_ends, 0) AS added_ends",
    )


def fact_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next delivery into the stored flights, overwriting matches, and return each flight's merge action."""
    staging_dir = new_scratch_path(spark, "staging")
    write_staging(raw_flights(spark, data_dir), staging_dir)
    return corrections.apply_corrections(
        new_flights(spark, data_dir), staging_dir
    ).selectExpr(
        *FLIGHT_KEY,
        "callsign",
        "aeropuerto_origen AS origen",
        "aeropuerto_destino AS destino",
        "num_puntos_track",
        "archivo_origen",
        "action",
    )


def hourly_demand_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next delivery to stored hourly demand and return the changed slots."""
    demand_dir = new_scratch_path(spark, "demand")
    corrections.store_demand(raw_flights(spark, data_dir), demand_dir)
    return corrections.restate_demand(new_flights(spark, data_dir), demand_dir)
