"""Forecast hourly departures per airport to anticipate saturation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.clock import (
    HOUR,
    epoch_day_to_date,
    is_weekend,
    period_index,
    period_start,
)
from jetwake.functions.numbers import double
from jetwake.models.features import date_to_epoch_seconds
from jetwake.operators.demand import hourly_departures
from jetwake.settings import MIN_CAPACITY_HOURS
from jetwake.sources.scratch import materialize

# Weight of the time zone prior, in departures. Above this count, the airport's own pattern dominates.
_REGIONAL_PRIOR = 20
# Weight of the busiest day in an hour's baseline demand. With only one day of history, that day is the baseline.
_PEAK_WEIGHT = 0.25


def forecast_demand(
    flights: DataFrame,
    airports: DataFrame,
    cutoff: date,
    horizon_hours: int = 96,
    min_hours: int = MIN_CAPACITY_HOURS,
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` departures starting at ``cutoff`` for airports with enough history.

    The forecast is the network-wide departure count on a typical weekday or weekend day, multiplied by the airport's
    share of departures in that UTC hour.
    """
    cutoff_hour = date_to_epoch_seconds(cutoff) // HOUR
    demand = materialize(hourly_departures(flights))
    history = demand.filter(f"hour < {cutoff_hour}")
    date_expr = epoch_day_to_date(period_index("hour", 24))

    # Weight days by traffic so that an isolated early flight does not count as a full low-traffic day.
    weighted_mean = (
        "sum(pow(flights, 2)) FILTER (WHERE {0}) / sum(flights) FILTER (WHERE {0})"
    )
    total_departures, daily_mean, weekday_mean, weekend_mean = (
        history.groupBy(expr(f"{date_expr} AS day"))
        .agg(expr("sum(demand) AS flights"))
        .selectExpr(
            "sum(flights)",
            *map(
                weighted_mean.format,
                ("true", f"NOT {is_weekend('day')}", is_weekend("day")),
            ),
        )
        .first()
    )
    total_departures = total_departures or 1
    daily_mean = daily_mean or 1
    daily_total = f"if({is_weekend(date_expr)}, {double(weekend_mean or daily_mean)}, {double(weekday_mean or daily_mean)})"

    return (
        _compute_daily_patterns(history, airports, total_departures / daily_mean)
        .filter(f"busy_hours >= {min_hours}")
        .selectExpr(
            "airport",
            "pattern",
            f"explode(sequence({cutoff_hour}L, {cutoff_hour + horizon_hours - 1}L)) AS hour",
        )
        .join(demand.filter(f"hour >= {cutoff_hour}"), ["airport", "hour"], "left")
        .selectExpr(
            "airport",
            f"{period_start('hour', HOUR)} AS hour_start",
            "coalesce(demand, 0) AS actual",
            f"pattern[int(pmod(hour, 24))] / {total_departures} * {daily_total} AS forecast",
        )
    )


def _compute_daily_patterns(
    history: DataFrame, airports: DataFrame, effective_days: float
) -> DataFrame:
    """Compute airport departures by hour of day, capping one-off spikes and shrinking towards the time zone pattern."""
    baseline = f"(sum(demand) - {double(1 - _PEAK_WEIGHT)} * max(demand)) / {double(effective_days - 1 + _PEAK_WEIGHT)}"
    spike_excess = f"greatest(max(demand) - ({baseline} + 3 * sqrt({baseline}) + 2), 0)"
    by_hour_of_day = history.groupBy(
        *exprs("airport", "pmod(hour, 24) AS hour_of_day")
    ).agg(*exprs(f"sum(demand) - {spike_excess} AS regular", "count(*) AS busy_hours"))
    with_time_zone = by_hour_of_day.join(
        airports.selectExpr("airport_code AS airport", "time_zone"), "airport", "left"
    )
    with_time_zone = with_time_zone.fillna({"time_zone": ""})
    hourly_counts = f"array({', '.join(f'sum(if(hour_of_day = {hour}, regular, 0))' for hour in range(24))})"
    airport_patterns = with_time_zone.groupBy("airport", "time_zone").agg(
        *exprs(
            f"{hourly_counts} AS own",
            "sum(regular) AS own_total",
            "sum(busy_hours) AS busy_hours",
        )
    )
    regional_patterns = with_time_zone.groupBy("time_zone").agg(
        *exprs(f"{hourly_counts} AS regional", "sum(regular) AS regional_total")
    )
    smoothed_count = f"(mine + {_REGIONAL_PRIOR} * theirs / regional_total) * own_total / (own_total + {_REGIONAL_PRIOR})"
    return airport_patterns.join(regional_patterns, "time_zone").selectExpr(
        "airport",
        "busy_hours",
        f"zip_with(own, regional, (mine, theirs) -> {smoothed_count}) AS pattern",
    )
