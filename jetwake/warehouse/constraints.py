"""Not-null, unique and foreign key constraints. Parquet does not enforce them, so they are validated at load time."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.warehouse.tables import AIRPORTS, DATES, FACTS

log = logging.getLogger(__name__)

NOT_NULL = {
    DATES.name: tuple(DATES.columns),
    AIRPORTS.name: ("aeropuerto_id", "codigo_icao"),
    FACTS.name: (
        "vuelo_id",
        "icao24",
        "hora_salida",
        "hora_llegada",
        "duracion_minutos",
    ),
}
UNIQUE = {
    DATES.name: ("fecha_id", "fecha"),
    AIRPORTS.name: ("aeropuerto_id", "codigo_icao"),
    FACTS.name: ("vuelo_id",),
}
FOREIGN_KEYS = {
    "fecha_id": (DATES.name, "fecha_id"),
    "aeropuerto_origen_id": (AIRPORTS.name, "aeropuerto_id"),
    "aeropuerto_destino_id": (AIRPORTS.name, "aeropuerto_id"),
}


class IntegrityError(ValueError):
    """Raised when a load violates a constraint. The load is not committed."""


def build_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per constraint with its ``check_name`` and counts of rows ``checked`` and ``violations``.

    ``tables`` maps table names to DataFrames. If it includes the fact table, it must also include both dimensions.
    """
    checks = []
    for table_name, df in tables.items():
        checks.append(_check_not_null(table_name, df))
        checks.extend(
            _check_unique(table_name, df, column) for column in UNIQUE[table_name]
        )
    if FACTS.name in tables:
        for column, (dimension, key) in FOREIGN_KEYS.items():
            checks.append(
                _check_foreign_key(tables[FACTS.name], column, tables[dimension], key)
            )
    return reduce(DataFrame.union, checks).toDF("check_name", "checked", "violations")


def enforce_constraints(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` if any constraint is violated; otherwise log each table's row count."""
    report = build_integrity_report(tables).collect()
    failed_checks = [
        f"{check.check_name} ({check.violations} rows)"
        for check in report
        if check.violations
    ]
    if failed_checks:
        raise IntegrityError(
            f"The load was refused because it breaks {', '.join(failed_checks)}"
        )
    for table_name, row_count in {
        check.check_name.partition(".")[0]: check.checked for check in report
    }.items():
        log.info("Load: %d rows of %s keep all rules", row_count, table_name)


def _check_not_null(table_name: str, df: DataFrame) -> DataFrame:
    checks = [
        f"'{table_name}.{column}.not_null', count(*), count_if({column} IS NULL)"
        for column in NOT_NULL[table_name]
    ]
    return df.selectExpr(f"stack({len(checks)}, {', '.join(checks)})")


def _check_unique(table_name: str, df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(
        f"'{table_name}.{column}.unique'",
        "count(*)",
        f"count({column}) - count(DISTINCT {column})",
    )


def _check_foreign_key(
    facts: DataFrame, column: str, dimension: DataFrame, key: str
) -> DataFrame:
    all_ids = facts.selectExpr(f"{column} AS id", "true AS is_fact").union(
        dimension.selectExpr(key, "false")
    )
    per_id = all_ids.groupBy("id").agg(
        *exprs("count_if(is_fact) AS facts", "bool_and(is_fact) AS orphaned")
    )
    return per_id.selectExpr(
        f"'{FACTS.name}.{column}.foreign_key'",
        "coalesce(sum(facts), 0)",
        "coalesce(sum(if(orphaned, facts, 0)), 0)",
    )
