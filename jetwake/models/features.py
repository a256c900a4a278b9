"""Feature engineering shared by the predictive models."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.functions.clock import DAY, is_weekend, utc_timestamp
from jetwake.functions.labels import ascii_upper, operator_code, trimmed_callsign
from jetwake.operators.lookup import Lookup
from jetwake.operators.register import get_valid_time_zones


def date_to_epoch_seconds(cutoff: date) -> int:
    """Return midnight UTC on the given date as epoch seconds."""
    return (cutoff - date(1970, 1, 1)).days * DAY


def with_departure_features(
    flights: DataFrame, airports: DataFrame, cutoff: date
) -> DataFrame:
    """Add the features available at departure and a ``training`` flag for flights before ``cutoff``."""
    local_time = f"convert_timezone('UTC', coalesce(time_zone, 'UTC'), {utc_timestamp('firstseen')})"
    return (
        Lookup(
            get_valid_time_zones(airports).withColumnRenamed("airport", "origin"),
            ["origin"],
        )
        .join(flights, ["row_id"], "left")
        .selectExpr(
            "*",
            f"{local_time} AS wall_clock",
            f"{ascii_upper(trimmed_callsign())} AS flown_as",
        )
        .selectExpr(
            "*",
            f"firstseen < {date_to_epoch_seconds(cutoff)} AS training",
            f"if(flown_as IS NULL, NULL, {operator_code()}) AS operator",
            "hour(wall_clock) AS local_hour",
            f"int({is_weekend('wall_clock')}) AS weekend",
        )
    )


def with_target_encoding(
    flights: DataFrame, target: str, groupings: Mapping[str, str], smoothing: float = 3
) -> DataFrame:
    """Add a leave-one-out target encoding per grouping: the mean ``target`` of the group's other training flights.

    This encodes high-cardinality columns, such as the aircraft ID, as single numeric features. Means are shrunk towards
    zero by a pseudocount of ``smoothing``. All groupings are aggregated in a single pass into one lookup table.
    """
    group_keys = {
        name: f"xxhash64('{name}', {columns})" for name, columns in groupings.items()
    }
    group_stats = (
        flights.filter("training")
        .selectExpr(
            f"explode(array({', '.join(group_keys.values())})) AS group_key",
            f"{target} AS target",
        )
        .groupBy("group_key")
        .agg(*exprs("sum(target) AS group_total", "count(*) AS group_size"))
    )
    lookup = Lookup(group_stats, ["group_key"])
    leave_one_out_mean = f"(group_total - if(training, {target}, 0)) / (group_size - int(training) + {smoothing})"
    for name, key in group_keys.items():
        flights = lookup.join(
            flights.selectExpr("*", f"{key} AS group_key"), ["row_id"], "left"
        ).selectExpr(
            "* EXCEPT (group_key, group_total, group_size)",
            f"coalesce({leave_one_out_mean}, 0) AS {name}",
        )
    return flights
