"""Per-aircraft metrics. The data can be skewed, as much of the fleet may share one transponder address."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.clock import DAY, epoch_day_to_date, period_index, period_start
from jetwake.functions.labels import all_airports_known
from jetwake.operators.delay import with_delay
from jetwake.operators.distribution import exact_quantiles
from jetwake.operators.ordered import PRECEDING_ROWS_FRAME, with_adjacent_flights
from jetwake.sources.scratch import materialize

_GROUND_TIME_S = "bigint(firstseen) - previous.lastseen"
_GROUND_BUCKET_MINUTES = 60


def compute_turnaround_times(
    flights: DataFrame, quick_minutes: float = 45
) -> DataFrame:
    """Compute per-airport statistics on the ground time between an aircraft's arrival and its next departure."""
    turnarounds = materialize(
        with_adjacent_flights(flights, "lastseen", "destination")
        .filter(
            f"{all_airports_known('origin')} AND origin = previous.destination AND firstseen > previous.lastseen"
        )
        .selectExpr("origin AS airport", f"({_GROUND_TIME_S}) / 60 AS minutes")
    )
    counts = turnarounds.groupBy("airport").agg(
        *exprs(
            "count(*) AS turnarounds",
            f"count_if(minutes <= {quick_minutes}) AS quick_turnarounds",
        )
    )
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    return counts.join(
        exact_quantiles(
            turnarounds, ["airport"], "minutes", quantiles, _GROUND_BUCKET_MINUTES
        ),
        "airport",
    )


def compute_delay_propagation(
    flights: DataFrame,
    max_ground_s: int = 21600,
    late_minutes: float = 5,
    min_pairs: int = 5,
) -> DataFrame:
    """Correlate the relative delays of each aircraft's inbound and next outbound flight, per airport."""
    pairs = (
        with_adjacent_flights(
            with_delay(flights, how="left"), "lastseen", "destination", "delay_minutes"
        )
        .filter(
            f"origin = previous.destination AND {_GROUND_TIME_S} BETWEEN 1 AND {max_ground_s}"
        )
        .selectExpr(
            "origin AS airport",
            "previous.delay_minutes AS inbound",
            "delay_minutes AS outbound",
        )
        .filter("inbound IS NOT NULL AND outbound IS NOT NULL")
    )
    can_correlate = f"count(*) >= {min_pairs} AND min(inbound) < max(inbound) AND min(outbound) < max(outbound)"
    pearson = "try_divide(covar_pop(inbound, outbound), stddev_pop(inbound) * stddev_pop(outbound))"
    return pairs.groupBy("airport").agg(
        *exprs(
            "count(*) AS pairs",
            f"count_if(inbound > {late_minutes}) AS late_inbound",
            f"count_if(inbound > {late_minutes} AND outbound > {late_minutes}) AS late_both",
            f"if({can_correlate}, {pearson}, NULL) AS correlation",
        )
    )


def compute_daily_utilization(flights: DataFrame) -> DataFrame:
    """Compute each aircraft's flight time and longest continuous interval per UTC day, merging overlapping records."""
    intervals = (
        _split_at_midnight(flights)
        .groupBy("icao24", "day", "start")
        .agg(*exprs("max(stop) AS stop", "count(*) AS flights"))
    )
    merged_start = "max(if(start <= covered, NULL, start)) OVER (PARTITION BY icao24, day ORDER BY start, stop)"
    return (
        _with_previous_max_stop(intervals)
        .selectExpr("*", f"{merged_start} AS stretch_start")
        .groupBy("icao24", "day")
        .agg(
            *exprs(
                f"{epoch_day_to_date('day')} AS flight_date",
                "sum(flights) AS flights",
                "sum(greatest(stop, covered) - greatest(start, covered)) AS active_s",
                "max(stop - stretch_start) AS longest_stretch_s",
            )
        )
        .drop("day")
    )


def count_airborne(flights: DataFrame, step_s: int = 300) -> DataFrame:
    """Count airborne flights and distinct aircraft at each multiple of ``step_s``, which must divide a day evenly.

    Uses a sweep line to avoid exploding each flight into one row per sample time. A flight emits +1 at its start and
    -1 at its end. Aircraft deltas apply only to the part not covered by an earlier flight of the same aircraft.
    """
    if DAY % step_s:
        raise ValueError(f"{step_s} seconds do not divide a day")
    intervals = (
        _split_at_midnight(flights)
        .groupBy(
            *exprs(
                "icao24",
                "day",
                f"ceil(start / {step_s}) AS start",
                f"ceil(stop / {step_s}) AS stop",
            )
        )
        .agg(expr("count(*) AS flights"))
    )
    deltas = _with_previous_max_stop(intervals).selectExpr(
        "day",
        """stack(4, start, flights, 0,
                    stop, -flights, 0,
                    greatest(start, covered), 0L, 1,
                    greatest(stop, covered), 0L, -1) AS (tick, flights, aircraft)""",
    )
    tick_window = "(PARTITION BY day ORDER BY tick)"
    return (
        deltas.groupBy("day", "tick")
        .agg(*exprs("sum(flights) AS flights", "sum(aircraft) AS aircraft"))
        .selectExpr(
            "tick",
            f"lead(tick) OVER {tick_window} AS next_change",
            f"sum(flights) OVER {tick_window} AS flights",
            f"sum(aircraft) OVER {tick_window} AS aircraft",
        )
        .filter("flights > 0")
        .selectExpr(
            "explode(sequence(tick, next_change - 1)) AS tick", "flights", "aircraft"
        )
        .selectExpr(f"{period_start('tick', step_s)} AS instant", "flights", "aircraft")
    )


def _split_at_midnight(flights: DataFrame) -> DataFrame:
    """Split each flight into one ``[start, stop)`` interval per ``day``, so days can be processed independently."""
    days = f"sequence({period_index('firstseen', DAY)}, {period_index('lastseen - 1', DAY)})"
    return flights.selectExpr("*", f"explode({days}) AS day").selectExpr(
        "icao24",
        "day",
        f"greatest(firstseen, day * {DAY}) AS start",
        f"least(lastseen, (day + 1) * {DAY}) AS stop",
    )


def _with_previous_max_stop(intervals: DataFrame) -> DataFrame:
    """Add ``covered``, the maximum ``stop`` of the aircraft's preceding intervals that day (null for the first)."""
    preceding_window = (
        f"PARTITION BY icao24, day ORDER BY start, stop {PRECEDING_ROWS_FRAME}"
    )
    return intervals.selectExpr("*", f"max(stop) OVER ({preceding_window}) AS covered")
