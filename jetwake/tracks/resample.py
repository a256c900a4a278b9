"""Track resampling onto a common time grid, for traffic snapshots and replay."""

from pyspark.sql import DataFrame

from jetwake.functions.geo import longitude_delta, wrap_degrees
from jetwake.functions.numbers import finite_or_null
from jetwake.operators.cleaning import clean_raw_rows
from jetwake.operators.trajectory import explode_track_legs


def resample_tracks(
    raw: DataFrame, interval_s: int = 300, max_gap_s: int = 900
) -> DataFrame:
    """Linearly interpolate each flight's position at multiples of ``interval_s``, skipping gaps over ``max_gap_s``."""

    def interpolate(field: str, delta: str | None = None) -> str:
        delta = delta or f"(next.{field} - point.{field})"
        return f"if(epoch_s = point.time, point.{field}, point.{field} + {delta} * ((epoch_s - point.time) / gap))"

    samples = (
        explode_track_legs(clean_raw_rows(raw), "altitude")
        .selectExpr("*", "bigint(next.time) - point.time AS gap")
        .selectExpr(
            "*",
            f"ceil(point.time / {interval_s}) * {interval_s} AS first_instant",
            f"if(gap <= {max_gap_s}, next.time - 1L, point.time) AS last_second",
        )
        .filter("first_instant <= last_second")
        .selectExpr(
            "*",
            f"explode(sequence(first_instant, last_second, {interval_s})) AS epoch_s",
        )
        .selectExpr(
            "row_id",
            "epoch_s",
            f"{interpolate('latitude')} AS latitude",
            f"{interpolate('longitude', longitude_delta('point.longitude', 'next.longitude'))} AS longitude",
            f"{interpolate('altitude')} AS altitude",
        )
    )
    return samples.selectExpr(
        "row_id",
        "epoch_s",
        "latitude",
        f"{wrap_degrees('longitude')} AS longitude",
        f"{finite_or_null('altitude')} AS altitude",
    )
