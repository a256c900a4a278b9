"""Valid positions and time zones from the airport reference table."""

import re
import zoneinfo

from pyspark.sql import DataFrame

from jetwake.functions.numbers import is_finite
from jetwake.operators.lookup import Lookup


def filter_airports_with_position(airports: DataFrame) -> DataFrame:
    """Keep airports with a finite latitude and longitude."""
    return airports.filter(is_finite("latitude + longitude"))


def with_airport_position(
    flights: DataFrame, airports: DataFrame, code_col: str, how: str = "inner"
) -> DataFrame:
    """Add ``<code_col>_position``, a struct with the ``latitude`` and ``longitude`` of the airport in ``code_col``."""
    position_expr = f"struct(latitude, longitude) AS {code_col}_position"
    positions = filter_airports_with_position(airports).selectExpr(
        f"airport_code AS {code_col}", position_expr
    )
    return Lookup(positions, [code_col]).join(flights, ["row_id"], how)


def get_valid_time_zones(airports: DataFrame) -> DataFrame:
    """Return each ``airport`` whose ``time_zone`` is an IANA name the JVM supports. Others would fail on conversion."""
    zone_id_class = getattr(airports.sparkSession._jvm, "java.time.ZoneId")
    jvm_zones = re.findall(
        r"[\w/+-]+",
        f"{zone_id_class.getAvailableZoneIds().toString()} {zone_id_class.SHORT_IDS.toString()}",
    )
    valid_zones_sql = ", ".join(
        f"'{zone}'"
        for zone in sorted(zoneinfo.available_timezones().intersection(jvm_zones))
    )
    return airports.filter(f"time_zone IN ({valid_zones_sql})").selectExpr(
        "airport_code AS airport", "time_zone"
    )
