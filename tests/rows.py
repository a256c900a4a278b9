"""Factories for synthetic test rows and helpers for loading them into Spark."""

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

BASE_EPOCH_S = 1_742_774_400  # 2025-03-24 00:00 UTC
HOUR, DAY = 3600, 86400
NAN, INF = float("nan"), float("inf")

_POSITION_FIELDS = {"latitude": pa.float64(), "longitude": pa.float64()}
_MOTION_FIELDS = {
    "altitude": pa.float64(),
    "heading": pa.float32(),
    "onground": pa.bool_(),
}
_AIRPORT_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {"icao": pa.string(), "horizdistance": pa.int32(), "vertdistance": pa.int32()}
    )
)
_FLIGHT_SCHEMA = pa.schema(
    {
        "row_id": pa.int64(),
        "source_file": pa.string(),
        "icao24": pa.string(),
        "firstseen": pa.int32(),
        "lastseen": pa.int32(),
        "estdepartureairport": pa.string(),
        "estarrivalairport": pa.string(),
        "callsign": pa.string(),
        "track": pa.list_(
            pa.struct({"time": pa.int32(), **_POSITION_FIELDS, **_MOTION_FIELDS})
        ),
        "estdepartureairporthorizdistance": pa.int32(),
        "estdepartureairportvertdistance": pa.int32(),
        "estarrivalairporthorizdistance": pa.int32(),
        "estarrivalairportvertdistance": pa.int32(),
        "departureairportcandidatescount": pa.int32(),
        "arrivalairportcandidatescount": pa.int32(),
        "serials": pa.list_(pa.int32()),
        "otherdepartureairportcandidates": _AIRPORT_CANDIDATES_TYPE,
        "otherarrivalairportcandidates": _AIRPORT_CANDIDATES_TYPE,
    }
)
SCHEMAS = {
    "raw_flights": _FLIGHT_SCHEMA,
    "new_flights": _FLIGHT_SCHEMA,
    "position_reports": pa.schema(
        {
            "report_id": pa.int64(),
            "received_at": pa.timestamp("us"),
            "receiver_id": pa.int64(),
            "icao24": pa.string(),
            "callsign": pa.string(),
            "seen": pa.int32(),
            **_POSITION_FIELDS,
            **_MOTION_FIELDS,
        }
    ),
    "airports": pa.schema(
        {
            "airport_code": pa.string(),
            "airport_name": pa.string(),
            **_POSITION_FIELDS,
            "elevation_m": pa.int32(),
            "time_zone": pa.string(),
        }
    ),
    "sectors": pa.schema(
        {
            "sector_id": pa.int64(),
            "sector_code": pa.string(),
            "floor_m": pa.int32(),
            "ceiling_m": pa.int32(),
            "boundary": pa.list_(pa.struct(_POSITION_FIELDS)),
        }
    ),
}


def make_flight(
    icao24="abc123", leaves=0, lasts=HOUR, origin="AAAA", destination="BBBB", **columns
) -> dict:
    """Build a raw flight row that departs ``leaves`` seconds after ``BASE_EPOCH_S``."""
    return {
        "source_file": "day1.snappy.parquet",
        "icao24": icao24,
        "firstseen": BASE_EPOCH_S + leaves,
        "lastseen": BASE_EPOCH_S + leaves + lasts,
        "estdepartureairport": origin,
        "estarrivalairport": destination,
        **columns,
    }


def make_track_point(
    offset_s, latitude, longitude, altitude=5000.0, heading=90.0, onground=False
) -> dict:
    position = {"latitude": latitude, "longitude": longitude, "altitude": altitude}
    return {
        "time": None if offset_s is None else BASE_EPOCH_S + offset_s,
        **position,
        "heading": heading,
        "onground": onground,
    }


def make_position_report(
    report_id,
    offset_s,
    latitude=10.0,
    longitude=10.0,
    icao24="abc123",
    lag_s=1,
    **columns,
) -> dict:
    return {
        "report_id": report_id,
        "received_at": int((BASE_EPOCH_S + offset_s + lag_s) * 1e6),
        "receiver_id": 1,
        "icao24": icao24,
        "seen": BASE_EPOCH_S + offset_s,
        "latitude": latitude,
        "longitude": longitude,
        "altitude": 5000.0,
        **columns,
    }


def make_airport(code, latitude, longitude, **columns) -> dict:
    return {
        "airport_code": code,
        "latitude": latitude,
        "longitude": longitude,
        **columns,
    }


def make_sector(sector_id, vertices, floor_m=0, ceiling_m=20000) -> dict:
    boundary = [
        vertex and {"latitude": vertex[0], "longitude": vertex[1]}
        for vertex in vertices
    ]
    return dict(
        sector_id=sector_id,
        sector_code="S",
        floor_m=floor_m,
        ceiling_m=ceiling_m,
        boundary=boundary,
    )


def to_arrow_table(rows: Sequence[dict], table_name: str = "raw_flights") -> pa.Table:
    """Convert rows to an Arrow table. A flight's ``row_id`` defaults to its index in ``rows``."""
    return pa.Table.from_pylist(
        [{"row_id": index, **row} for index, row in enumerate(rows)],
        SCHEMAS[table_name],
    )


def to_dataframe(
    spark: SparkSession, rows: Sequence[dict], table_name: str = "raw_flights"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, table_name))


def write_input_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all five input tables as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(tables.get(table_name, []), table_name),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_export_file(
    path: Path, rows: Sequence[dict], without: Sequence[str] = ()
) -> None:
    """Write rows in the supplier's export format, which has no ``source_file`` or ``row_id`` column."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows).drop_columns(["row_id", "source_file", *without]), path
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted results: scalars for a single expression, otherwise tuples."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
