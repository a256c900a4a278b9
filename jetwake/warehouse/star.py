"""Build star schema tables from staged flights, or open a stored star schema.

Dimension surrogate keys are derived from the natural keys, so they can be added to facts without a join and are
stable across loads.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jetwake.functions import exprs
from jetwake.functions.clock import day_name, epoch_seconds, is_weekend
from jetwake.operators.cleaning import explode_flight_endpoints, join_clean_flights
from jetwake.operators.lookup import Lookup, broadcast_if_small
from jetwake.operators.trajectory import compute_track_metrics
from jetwake.sources.store import Store
from jetwake.warehouse.staging import get_departure_dates, enrich
from jetwake.warehouse.tables import AIRPORTS, DATES, FACTS, POSITION_WEIGHTS

MAX_IDS_PER_DAY = 10**11
_ID_SHARDS = 4096


class WarehouseNotBuiltError(FileNotFoundError):
    """Raised when no load has been committed to the warehouse directory."""


class Star:
    """A star schema with a denormalized ``flights`` view: facts plus date attributes, ``origin`` and ``destination``."""

    dates: DataFrame
    airports: DataFrame
    facts: DataFrame
    flights: DataFrame

    def register_views(self) -> None:
        """Register the tables as the temporary views ``dim_fecha``, ``dim_aeropuerto`` and ``fact_vuelo``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def tables(self) -> dict[str, DataFrame]:
        """Return the dimension and fact tables, keyed by table name."""
        return {
            DATES.name: self.dates,
            AIRPORTS.name: self.airports,
            FACTS.name: self.facts,
        }

    def sizes(self) -> DataFrame:
        """Return one row with the fact, airport and date row counts: ``vuelos``, ``aeropuertos`` and ``dias``."""
        counts = (
            self.facts.selectExpr(
                "count(*) AS vuelos", "0L AS aeropuertos", "0L AS dias"
            )
            .union(self.airports.selectExpr("0L", "count(*)", "0L"))
            .union(self.dates.selectExpr("0L", "0L", "count(*)"))
        )
        return counts.selectExpr(
            "sum(vuelos) AS vuelos",
            "sum(aeropuertos) AS aeropuertos",
            "sum(dias) AS dias",
        )

    def travelled_on(self, routes: Lookup) -> DataFrame:
        """Return the flights on the given routes, with ``origin``, ``destination`` and ``distancia_recorrida_km``."""
        return routes.join(self.flights, ["vuelo_id"], "left_semi")


class StoredStar(Star):
    """The latest committed warehouse snapshot. ``flights`` also includes the ``load_number`` that inserted each row."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        store = open_store(spark, warehouse_dir)
        self._loaded = store.read_with_load_number(FACTS)
        self.dates = store.read(DATES)
        self.airports = store.read(AIRPORTS).drop(*POSITION_WEIGHTS)
        self.facts = self._loaded.drop("load_number")

    @cached_property
    def flights(self) -> DataFrame:
        dates, airports = (
            broadcast_if_small(table, table.count())
            for table in (self.dates, self.airports)
        )
        origins = airports.selectExpr(
            "aeropuerto_id AS aeropuerto_origen_id", "codigo_icao AS origin"
        )
        destinations = airports.selectExpr(
            "aeropuerto_id AS aeropuerto_destino_id", "codigo_icao AS destination"
        )
        return (
            self._loaded.join(dates, "fecha_id", "left")
            .join(origins, "aeropuerto_origen_id", "left")
            .join(destinations, "aeropuerto_destino_id", "left")
            .selectExpr(
                "*",
                f"{epoch_seconds('hora_salida')} AS firstseen",
                f"{epoch_seconds('hora_llegada')} AS lastseen",
                "CAST(hora_llegada - hora_salida AS BIGINT) AS seconds",
            )
        )


class DerivedStar(Star):
    """A star schema defined as views over raw rows, for querying an export without loading it."""

    def __init__(self, raw: DataFrame, language: str = "es"):
        self._raw = raw
        self._enriched = enrich(raw)
        self._language = language
        self.flights = self._enriched.selectExpr(
            "*", *_calendar_columns("fecha_vuelo", language)
        )

    @cached_property
    def dates(self) -> DataFrame:
        return build_date_dimension(get_departure_dates(self._raw), self._language)

    @cached_property
    def airports(self) -> DataFrame:
        return build_airport_dimension(self._enriched).drop(*POSITION_WEIGHTS)

    @cached_property
    def facts(self) -> DataFrame:
        return _assign_flight_ids(_with_dimension_ids(self._enriched), 0)

    def sizes(self) -> DataFrame:
        """Compute all three row counts in a single pass, since counting each view would repeat the cleaning step."""
        by_airport_and_date = explode_flight_endpoints(self._enriched).groupBy(
            "airport", "fecha_vuelo"
        )
        return by_airport_and_date.agg(
            *exprs("count_if(departs) AS flights")
        ).selectExpr(
            "nvl(sum(flights), 0) AS vuelos",
            "count(DISTINCT airport) AS aeropuertos",
            "count(DISTINCT fecha_vuelo) AS dias",
        )

    def travelled_on(self, routes: Lookup) -> DataFrame:
        """Compute track metrics only for flights on the given routes, skipping altitude metrics."""
        raw_with_route = self._raw.selectExpr(
            "*", "estdepartureairport AS origin", "estarrivalairport AS destination"
        )
        track_metrics = compute_track_metrics(
            routes.join(raw_with_route, ["row_id"], "left_semi"), altitudes=False
        )
        return join_clean_flights(track_metrics, self._raw, "origin", "destination")


def open_store(spark: SparkSession, warehouse_dir: str) -> Store:
    """Open a warehouse's table store, raising ``WarehouseNotBuiltError`` if it has never been loaded."""
    store = Store(spark, warehouse_dir)
    if not store.has(FACTS):
        raise WarehouseNotBuiltError(
            f"There is no warehouse in {warehouse_dir}; build it with `jetwake load`"
        )
    return store


def date_id(date: str) -> str:
    """Return a SQL expression for a date's surrogate key in yyyyMMdd form, e.g. 20250324."""
    return f"(year({date}) * 10000L + month({date}) * 100 + day({date}))"


def airport_id(code: str) -> str:
    """Return a SQL expression for an airport's surrogate key. Each load checks for hash collisions."""
    return f"shiftrightunsigned(xxhash64({code}), 1)"


def build_date_dimension(staged: DataFrame, language: str = "es") -> DataFrame:
    """Build the date dimension, with one row per distinct departure date."""
    return (
        staged.selectExpr("fecha_vuelo")
        .distinct()
        .selectExpr(*_calendar_columns("fecha_vuelo", language))
    )


def build_airport_dimension(staged: DataFrame) -> DataFrame:
    """Build one row per airport code, including the unknown member, located at the mean of its track endpoints."""
    endpoints = explode_flight_endpoints(
        staged,
        airport=("aeropuerto_origen", "aeropuerto_destino"),
        latitude=("lat_origen", "lat_destino"),
        longitude=("lon_origen", "lon_destino"),
    )
    return AIRPORTS.conform(
        endpoints.groupBy("airport").agg(
            *exprs(
                f"{airport_id('airport')} AS aeropuerto_id",
                "airport AS codigo_icao",
                "avg(latitude) AS latitud_aprox",
                "avg(longitude) AS longitud_aprox",
                "count(*) AS num_vuelos_observados",
                "count(latitude) AS latitudes",
                "count(longitude) AS longitudes",
            )
        )
    )


def merge_airport_dimensions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two airport dimensions built from disjoint sets of flights, using weighted means for the positions."""
    return (
        existing.unionByName(updates)
        .groupBy("aeropuerto_id", "codigo_icao")
        .agg(
            *exprs(
                "try_divide(sum(latitud_aprox * latitudes), sum(latitudes)) AS latitud_aprox",
                "try_divide(sum(longitud_aprox * longitudes), sum(longitudes)) AS longitud_aprox",
                "sum(num_vuelos_observados) AS num_vuelos_observados",
                "sum(latitudes) AS latitudes",
                "sum(longitudes) AS longitudes",
            )
        )
    )


def fact_rows(staged: DataFrame, first_serial: int = 0) -> DataFrame:
    """Build fact rows from staged flights, clustered by date. ID assignment and file layout share a single shuffle.

    ``vuelo_id`` is the date ID followed by a serial number of at least ``first_serial``. Each day's serial numbers are
    interleaved across thousands of shards, so IDs are unique and deterministic without a global sort. A 64-bit hash
    is not sufficient, because collisions become likely at a few billion flights.
    """
    return _assign_flight_ids(
        _with_dimension_ids(staged).repartitionByRange("fecha_id", "shard"),
        first_serial,
    )


def _calendar_columns(date: str, language: str) -> list[str]:
    return [
        f"{date_id(date)} AS fecha_id",
        f"{date} AS fecha",
        f"year({date}) AS anio",
        f"month({date}) AS mes",
        f"day({date}) AS dia",
        f"weekday({date}) AS dia_semana",
        f"{day_name(date, language)} AS nombre_dia",
        f"{is_weekend(date)} AS es_fin_de_semana",
    ]


def _with_dimension_ids(staged: DataFrame) -> DataFrame:
    return staged.selectExpr(
        "*",
        f"{date_id('fecha_vuelo')} AS fecha_id",
        f"{airport_id('aeropuerto_origen')} AS aeropuerto_origen_id",
        f"{airport_id('aeropuerto_destino')} AS aeropuerto_destino_id",
        f"pmod(xxhash64(icao24, firstseen, lastseen), {_ID_SHARDS}) AS shard",
    )


def _assign_flight_ids(facts: DataFrame, first_serial: int) -> DataFrame:
    row_index = "row_number() OVER (PARTITION BY fecha_id, shard ORDER BY icao24, firstseen, lastseen) - 1L"
    serial = f"{first_serial} + ({row_index}) * {_ID_SHARDS} + shard"
    return FACTS.conform(
        facts.selectExpr("*", f"fecha_id * {MAX_IDS_PER_DAY} + {serial} AS vuelo_id")
    )
