"""Table definitions for staging and the star schema: one fact row per flight, with date and airport dimensions."""

from jetwake.schemas import FLIGHT_KEY, REQUIRED_EXPORT_COLUMNS
from jetwake.sources.store import Table

FLIGHT_MEASURES = {
    "hora_salida": "timestamp_ntz",
    "hora_llegada": "timestamp_ntz",
    "duracion_minutos": "double",
    "distancia_recorrida_km": "double",
    "distancia_directa_km": "double",
    "altitud_max_m": "double",
    "altitud_promedio_m": "double",
    "num_puntos_track": "int",
    "calidad_origen": "string",
    "calidad_destino": "string",
    "archivo_origen": "string",
}

STAGING = Table(
    "vuelos",
    {
        **{
            name: dtype
            for name, dtype in REQUIRED_EXPORT_COLUMNS.items()
            if name != "track"
        },
        **FLIGHT_MEASURES,
        "fecha_vuelo": "date",
        "aeropuerto_origen": "string",
        "aeropuerto_destino": "string",
        "lat_origen": "double",
        "lon_origen": "double",
        "lat_destino": "double",
        "lon_destino": "double",
    },
    key=FLIGHT_KEY,
    partition_by="fecha_vuelo",
)

DATES = Table(
    "dim_fecha",
    {
        "fecha_id": "bigint",
        "fecha": "date",
        "anio": "int",
        "mes": "int",
        "dia": "int",
        "dia_semana": "int",
        "nombre_dia": "string",
        "es_fin_de_semana": "boolean",
    },
    key=("fecha",),
)

# Observation counts for each mean coordinate. Incremental loads use them to update the means; hidden from readers.
POSITION_WEIGHTS = {"latitudes": "bigint", "longitudes": "bigint"}

AIRPORTS = Table(
    "dim_aeropuerto",
    {
        "aeropuerto_id": "bigint",
        "codigo_icao": "string",
        "latitud_aprox": "double",
        "longitud_aprox": "double",
        "num_vuelos_observados": "bigint",
        **POSITION_WEIGHTS,
    },
    key=("codigo_icao",),
)

FACTS = Table(
    "fact_vuelo",
    {
        "vuelo_id": "bigint",
        "icao24": "string",
        "callsign": "string",
        "fecha_id": "bigint",
        "aeropuerto_origen_id": "bigint",
        "aeropuerto_destino_id": "bigint",
        **FLIGHT_MEASURES,
    },
    key=("icao24", "hora_salida", "hora_llegada"),
    partition_by="fecha_id",
)
