"""Audit the rows removed by cleaning and validate deliveries before loading."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.clock import utc_date
from jetwake.functions.labels import airport_or_unknown
from jetwake.operators.cleaning import (
    HAS_COMPLETE_KEY,
    clean_flights,
    explode_flight_endpoints,
)
from jetwake.operators.lookup import Lookup
from jetwake.schemas import FLIGHT_KEY
from jetwake.sources.store import Store, Table
from jetwake.warehouse.star import Star

log = logging.getLogger(__name__)

_CONFLICT_CHECK_STRUCT = "struct(callsign, estdepartureairport, estarrivalairport)"


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return one row with the input count, the rows removed by each cleaning rule in order, and the output count."""
    input_count_expr = "coalesce(sum(copies), 0)"
    output_count_expr = f"count_if({HAS_COMPLETE_KEY} AND lastseen > firstseen)"
    return _count_rows_per_key(raw).selectExpr(
        f"{input_count_expr} AS entrada",
        f"{_conditional_count_expr(f'NOT {HAS_COMPLETE_KEY}')} AS claves_nulas",
        f"{_conditional_count_expr(HAS_COMPLETE_KEY)} - count_if({HAS_COMPLETE_KEY}) AS duplicadas",
        f"count_if({HAS_COMPLETE_KEY} AND lastseen <= firstseen) AS duracion_invalida",
        f"{input_count_expr} - {output_count_expr} AS eliminadas",
        f"{output_count_expr} AS salida",
    )


def clean_and_log(raw: DataFrame) -> DataFrame:
    """Clean an export. If INFO logging is enabled, first log row counts using an extra pass over the key columns."""
    if log.isEnabledFor(logging.INFO):
        audit = cleaning_audit(raw).first()
        log.info("Cleaning: %d rows in, %d removed", audit.entrada, audit.eliminadas)
    return clean_flights(raw)


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the ``row_id`` and rejection ``reason`` of every row that cleaning removes.

    Duplicates also get the ``first_row_id`` of their key and a ``conflicting`` flag, which is true if their callsign
    or estimated airports differ from that row's.
    """
    keyed_rows = raw.selectExpr(
        *FLIGHT_KEY, "source_file", "row_id", f"{_CONFLICT_CHECK_STRUCT} AS claims"
    )
    duplicate_keys = (
        keyed_rows.filter(HAS_COMPLETE_KEY)
        .groupBy(*FLIGHT_KEY)
        .agg(
            *exprs(
                "min(struct(source_file, row_id, claims)) AS original",
                "count(*) AS copies",
            )
        )
        .filter("copies > 1")
    )
    is_duplicate = "row_id <> original.row_id"
    return (
        Lookup(duplicate_keys, FLIGHT_KEY)
        .join(keyed_rows, ["row_id"], "left")
        .selectExpr(
            "row_id",
            f"""CASE WHEN NOT {HAS_COMPLETE_KEY} THEN 'null_key'
                     WHEN {is_duplicate} THEN 'duplicate'
                     WHEN lastseen <= firstseen THEN 'bad_duration' END AS reason""",
            f"if({is_duplicate}, original.row_id, NULL) AS first_row_id",
            f"if({is_duplicate}, NOT claims <=> original.claims, NULL) AS conflicting",
        )
        .filter("reason IS NOT NULL")
    )


def quarantine_rejected_rows(raw: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine the full rejected rows with their reason for follow-up with the supplier, and return them."""
    rejected = Lookup(find_rejected_rows(raw), ["row_id"]).join(raw)
    store = Store(raw.sparkSession, quarantine_dir)
    quarantined = store.replace(Table("rejected_rows", dict(rejected.dtypes)), rejected)
    store.commit()
    return quarantined


def check_delivery(delivery: DataFrame, star: Star) -> DataFrame:
    """Count the rows of a raw delivery that would violate each warehouse constraint if loaded without cleaning."""
    match_flag = "true AS present"
    keys = _count_rows_per_key(delivery).join(
        star.flights.selectExpr(*FLIGHT_KEY, match_flag), list(FLIGHT_KEY), "left"
    )
    dates = (
        delivery.groupBy(expr(f"{utc_date('firstseen')} AS fecha"))
        .agg(expr("count(*) AS copies"))
        .join(star.dates.selectExpr("fecha", match_flag), "fecha", "left")
    )
    airport_code_exprs = (
        airport_or_unknown("estdepartureairport"),
        airport_or_unknown("estarrivalairport"),
    )
    airports = (
        explode_flight_endpoints(delivery, airport=airport_code_exprs)
        .groupBy("airport", "departs")
        .agg(expr("count(*) AS copies"))
        .join(
            star.airports.selectExpr("codigo_icao AS airport", match_flag),
            "airport",
            "left",
        )
    )
    checks = [
        keys.selectExpr(
            *(
                f"{_conditional_count_expr(f'{column} IS NULL')} AS null_{column}"
                for column in FLIGHT_KEY
            ),
            f"{_conditional_count_expr('lastseen <= firstseen')} AS bad_duration",
            f"{_conditional_count_expr(HAS_COMPLETE_KEY)} - count_if({HAS_COMPLETE_KEY}) AS repeated_key",
            f"{_conditional_count_expr('present')} AS already_loaded",
        ),
        dates.selectExpr(
            f"{_conditional_count_expr('fecha IS NOT NULL AND present IS NULL')} AS missing_date"
        ),
        airports.selectExpr(
            f"{_conditional_count_expr('departs AND present IS NULL')} AS missing_origin",
            f"{_conditional_count_expr('NOT departs AND present IS NULL')} AS missing_destination",
        ),
    ]
    report = reduce(
        DataFrame.union,
        (counts.unpivot([], None, "check_name", "violations") for counts in checks),
    )
    return report.selectExpr("*", "violations = 0 AS passed")


def _count_rows_per_key(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*FLIGHT_KEY).agg(expr("count(*) AS copies"))


def _conditional_count_expr(condition: str) -> str:
    return f"coalesce(sum(if({condition}, copies, 0)), 0)"
