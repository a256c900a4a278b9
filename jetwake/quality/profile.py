"""Data profiling for an export, before and after cleaning."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from jetwake.functions import exprs, track
from jetwake.functions.clock import utc_timestamp
from jetwake.operators.cleaning import clean_flights, explode_flight_endpoints
from jetwake.operators.distribution import histogram
from jetwake.schemas import DELIVERY_ORDER
from jetwake.warehouse.staging import add_flight_attributes, enrich

log = logging.getLogger(__name__)


def summarize_export(raw: DataFrame) -> DataFrame:
    """Log the export's schema and return one row with its time range, row count and distinct airport counts."""
    log.info(
        "The export has %d columns: %s",
        len(raw.columns),
        ", ".join(" ".join(column) for column in raw.dtypes),
    )
    return raw.selectExpr(
        f"{utc_timestamp('min(firstseen)')} AS desde",
        f"{utc_timestamp('max(firstseen)')} AS hasta",
        "count(*) AS vuelos",
        "count(DISTINCT estdepartureairport) AS origenes",
        "count(DISTINCT estarrivalairport) AS destinos",
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the null count of each top-level column that contains nulls, in descending order."""
    null_counts = df.selectExpr(
        *(f"count_if({is_null(field)}) AS `{field.name}`" for field in df.schema)
    )
    return (
        null_counts.unpivot([], None, "columna", "nulos")
        .filter("nulos > 0")
        .orderBy(desc("nulos"), "columna")
    )


def is_null(field: StructField) -> str:
    """Build a SQL null check for a column. Arrays of structs are checked via one nested field to read far less data."""
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        booleans_first = sorted(
            data_type.elementType,
            key=lambda nested_field: nested_field.dataType != BooleanType(),
        )
        return f"`{field.name}`.`{booleans_first[0].name}` IS NULL"
    return f"`{field.name}` IS NULL"


def track_length_stats(raw: DataFrame) -> DataFrame:
    """Compute exact summary statistics of entries per track. The quantiles use one counter per distinct length."""
    quantiles_expr = "percentile(length, array(0.25, 0.5, 0.75, 0.99))"
    return raw.selectExpr(f"{track.length()} AS length").selectExpr(
        "count(*) AS filas",
        "avg(length) AS media",
        "stddev_samp(length) AS desviacion",
        "min(length) AS minimo",
        *(
            f"{quantiles_expr}[{index}] AS {name}"
            for index, name in enumerate(("p25", "p50", "p75", "p99"))
        ),
        "max(length) AS maximo",
    )


def compute_track_length_histogram(
    raw: DataFrame, bins: int = 50, clip_quantile: float = 0.99
) -> DataFrame:
    """Compute a histogram of the number of entries per track."""
    return histogram(raw, track.length(), bins, clip_quantile)


def compute_duration_histogram(
    flights: DataFrame, bins: int = 50, clip_quantile: float = 0.99
) -> DataFrame:
    """Compute a histogram of flight durations in minutes."""
    return histogram(flights, "seconds / 60", bins, clip_quantile)


def get_example_trajectory(raw: DataFrame, length_threshold: int = 50) -> DataFrame:
    """Return the entries, in array order, of the first delivered track with more than ``length_threshold`` entries."""
    return (
        _get_first_eligible_rows(
            raw, raw.filter(f"{track.length()} > {length_threshold}"), 1
        )
        .selectExpr(
            "*",
            f"posexplode({track.track_entries('latitude', 'longitude')}) AS (punto, entry)",
        )
        .selectExpr(
            "row_id",
            "icao24",
            "callsign",
            "punto",
            "nanvl(entry.latitude, NULL) AS latitude",
            "nanvl(entry.longitude, NULL) AS longitude",
        )
    )


def preview_enriched_flights(raw: DataFrame, num_rows: int = 10) -> DataFrame:
    """Preview the first flights of a delivery as they would be staged. Only those flights' tracks are processed."""
    return (
        enrich(_get_first_eligible_rows(raw, clean_flights(raw), num_rows))
        .orderBy(*DELIVERY_ORDER)
        .limit(num_rows)
        .selectExpr(
            "row_id",
            "icao24",
            "callsign",
            "aeropuerto_origen",
            "aeropuerto_destino",
            "duracion_minutos",
            "distancia_recorrida_km",
            "distancia_directa_km",
            "calidad_origen",
            "calidad_destino",
        )
    )


def count_flights_by_confidence(flights: DataFrame) -> DataFrame:
    """Count flights by airport estimate confidence, separately for origins and destinations."""
    endpoints = explode_flight_endpoints(
        add_flight_attributes(flights), calidad=("calidad_origen", "calidad_destino")
    )
    grouped = endpoints.groupBy(
        *exprs("if(departs, 'origen', 'destino') AS extremo", "calidad")
    )
    return grouped.agg(expr("count(*) AS num_vuelos"))


def _get_first_eligible_rows(
    raw: DataFrame, eligible: DataFrame, num_rows: int
) -> DataFrame:
    """Return the first ``num_rows`` eligible raw rows in delivery order.

    Filtering on literal IDs enables predicate pushdown, so the scan skips nearly every row group.
    """
    predicate = lit(False)
    for row in (
        eligible.selectExpr(*DELIVERY_ORDER).orderBy(*DELIVERY_ORDER).take(num_rows)
    ):
        predicate |= (raw.source_file == row.source_file) & expr(
            f"row_id = {row.row_id}"
        )
    return raw.filter(predicate)
