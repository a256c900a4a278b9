"""Schemas of the input tables."""

from collections.abc import Mapping

FLIGHT_KEY = ("icao24", "firstseen", "lastseen")
DELIVERY_ORDER = ("source_file", "row_id")

_TRACK_TYPE = "array<struct<time:int,latitude:double,longitude:double,altitude:double,heading:float,onground:boolean>>"
_CANDIDATES_TYPE = "array<struct<icao:string,horizdistance:int,vertdistance:int>>"

# Columns that every export file must contain to be loaded into the warehouse.
REQUIRED_EXPORT_COLUMNS = {
    "icao24": "string",
    "firstseen": "int",
    "lastseen": "int",
    "estdepartureairport": "string",
    "estarrivalairport": "string",
    "callsign": "string",
    "track": _TRACK_TYPE,
    "estdepartureairporthorizdistance": "int",
    "estdepartureairportvertdistance": "int",
    "estarrivalairporthorizdistance": "int",
    "estarrivalairportvertdistance": "int",
    "departureairportcandidatescount": "int",
    "arrivalairportcandidatescount": "int",
}

# Schema of the combined export files, including row-level lineage columns.
DELIVERY_COLUMNS = {
    "row_id": "bigint",
    "source_file": "string",
    **REQUIRED_EXPORT_COLUMNS,
    "serials": "array<int>",
    "otherdepartureairportcandidates": _CANDIDATES_TYPE,
    "otherarrivalairportcandidates": _CANDIDATES_TYPE,
}

POSITION_REPORT_COLUMNS = {
    "report_id": "bigint",
    "received_at": "timestamp_ntz",
    "receiver_id": "bigint",
    "icao24": "string",
    "callsign": "string",
    "seen": "int",
    "latitude": "double",
    "longitude": "double",
    "altitude": "double",
    "heading": "float",
    "onground": "boolean",
}

AIRPORT_COLUMNS = {
    "airport_code": "string",
    "airport_name": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation_m": "int",
    "time_zone": "string",
}

SECTOR_COLUMNS = {
    "sector_id": "bigint",
    "sector_code": "string",
    "floor_m": "int",
    "ceiling_m": "int",
    "boundary": "array<struct<latitude:double,longitude:double>>",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
