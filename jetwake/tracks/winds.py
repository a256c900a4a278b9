"""Track-based estimation of winds aloft, which make a route slower in one direction than the other."""

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.functions.geo import bearing, km_between
from jetwake.functions.numbers import is_finite
from jetwake.operators.cleaning import join_clean_flights
from jetwake.operators.trajectory import explode_track_legs
from jetwake.settings import JUMP_KMH

# The determinant of the course covariance matrix is 0.25 for uniformly distributed courses and 0 for only two courses.
_MIN_COURSE_DISPERSION = 0.02


def estimate_cruise_winds(
    raw: DataFrame, cell_degrees: int = 5, floor_m: float = 9000, min_flights: int = 10
) -> DataFrame:
    """Estimate the mean wind at cruise altitude in each grid cell with enough flights and course dispersion.

    Ground speed is approximately airspeed plus the tailwind component. A least-squares regression of speed on the
    course's east and north components, with one observation per flight, therefore gives the wind vector.
    """
    crossings = join_clean_flights(
        _aggregate_cell_crossings(raw, cell_degrees, floor_m), raw
    )
    covariance_pairs = [
        ("east", "east"),
        ("north", "north"),
        ("east", "north"),
        ("east", "speed"),
        ("north", "speed"),
    ]
    return (
        crossings.groupBy("south", "west")
        .agg(
            *exprs(
                "count(*) AS flights",
                *(f"avg({name}) AS mean_{name}" for name in ("east", "north", "speed")),
                *(
                    f"covar_pop({first}, {second}) AS {first}_{second}"
                    for first, second in covariance_pairs
                ),
            )
        )
        .selectExpr("*", "east_east * north_north - east_north * east_north AS variety")
        .filter(f"flights >= {min_flights} AND variety >= {_MIN_COURSE_DISPERSION}")
        .selectExpr(
            "south",
            "west",
            "flights",
            "(east_speed * north_north - north_speed * east_north) / variety AS eastward_kmh",
            "(north_speed * east_east - east_speed * east_north) / variety AS northward_kmh",
            "mean_speed - eastward_kmh * mean_east - northward_kmh * mean_north AS airspeed_kmh",
        )
    )


def _aggregate_cell_crossings(
    raw: DataFrame, cell_degrees: int, floor_m: float
) -> DataFrame:
    """Compute time-weighted mean ground speed and course over plausible cruise legs, by row and starting cell."""
    course = f"radians({bearing('point.latitude', 'point.longitude', 'next.latitude', 'next.longitude')})"
    cruise_conditions = (
        f"{endpoint}.altitude >= {floor_m} AND {is_finite(f'{endpoint}.altitude')}"
        for endpoint in ("point", "next")
    )
    return (
        explode_track_legs(raw, "altitude")
        .filter(" AND ".join(cruise_conditions))
        .selectExpr(
            "row_id",
            f"int(floor(point.latitude / {cell_degrees}) * {cell_degrees}) AS south",
            f"int(floor(point.longitude / {cell_degrees}) * {cell_degrees}) AS west",
            "(bigint(next.time) - point.time) / 3600 AS hours",
            f"{km_between('point', 'next')} AS km",
            f"{course} AS course",
        )
        .filter(f"km > 0 AND km <= {JUMP_KMH} * hours")
        .groupBy("row_id", "south", "west")
        .agg(
            *exprs(
                "sum(km) / sum(hours) AS speed",
                "sum(hours * sin(course)) / sum(hours) AS east",
                "sum(hours * cos(course)) / sum(hours) AS north",
            )
        )
    )
