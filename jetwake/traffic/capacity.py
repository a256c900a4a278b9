"""Airport capacity analysis: saturation, slot allocation, capacity envelopes and ground stops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.clock import HOUR, period_index, period_start
from jetwake.functions.labels import all_airports_known
from jetwake.operators.delay import ROUTE_KEY, with_delay
from jetwake.operators.demand import (
    demand_and_capacity,
    hourly_departures,
    hourly_movements,
)
from jetwake.operators.lookup import Lookup
from jetwake.operators.ordered import PRECEDING_ROWS_FRAME
from jetwake.schemas import FLIGHT_KEY
from jetwake.settings import MIN_CAPACITY_HOURS
from jetwake.sources.scratch import materialize, materialize_with_metrics

_AIRPORT_HOUR_WINDOW = "PARTITION BY airport ORDER BY hour"


def find_saturation_episodes(flights: DataFrame) -> DataFrame:
    """Find runs of consecutive clock hours in which an airport's demand exceeded its capacity."""
    return (
        demand_and_capacity(flights)
        .filter("demand > capacity")
        .selectExpr(
            "*", f"hour - row_number() OVER ({_AIRPORT_HOUR_WINDOW}) AS episode"
        )
        .groupBy("airport", "episode")
        .agg(
            *exprs(
                f"{period_start('min(hour)', HOUR)} AS episode_start",
                "CAST(count(*) AS INT) AS hours",
                "max(capacity) AS capacity",
                "max(demand) AS peak_demand",
                "sum(demand) - count(*) * max(capacity) AS excess",
            )
        )
        .drop("episode")
    )


def allocate_departure_slots(flights: DataFrame) -> DataFrame:
    """Assign departures in FIFO order to the earliest hour with spare capacity, and compute their ground delays.

    Each airport's queue positions are numbered consecutively, ``hourly_limit`` per hour. An hour's flights take
    consecutive positions from the hour's first position or the end of the backlog, whichever is later. That offset is
    the count of earlier flights plus a running maximum over hours, which avoids a per-flight loop.
    """
    departures = materialize(
        flights.filter(all_airports_known("origin")).selectExpr(
            "row_id", "origin", "firstseen"
        )
    )
    queue = departures.selectExpr(
        "row_id", "origin AS airport", "firstseen", "shiftright(row_id, 16) AS batch"
    )
    hour_offsets = (
        demand_and_capacity(departures)
        .selectExpr(
            "airport",
            "hour",
            "ceil(capacity) AS hourly_limit",
            f"sum(demand) OVER ({_AIRPORT_HOUR_WINDOW}) - demand AS earlier",
        )
        .selectExpr(
            "*",
            f"earlier + max(hour * hourly_limit - earlier) OVER ({_AIRPORT_HOUR_WINDOW}) AS hour_place",
        )
    )
    queue_position = "place + row_number() OVER (PARTITION BY airport, firstseen, batch ORDER BY row_id) - 1"
    return (
        queue.join(
            _compute_batch_offsets(queue, hour_offsets),
            ["airport", "firstseen", "batch"],
        )
        .selectExpr("*", f"floor(({queue_position}) / hourly_limit) AS slot")
        .selectExpr(
            "row_id",
            "airport",
            "hourly_limit",
            f"{period_start('slot', HOUR)} AS slot_start",
            f"greatest(slot * {HOUR} - firstseen, 0) AS delay_s",
        )
    )


def compute_delay_under_saturation(
    flights: DataFrame, late_minutes: float = 15
) -> DataFrame:
    """Compare the relative delay of each airport's departures in saturated and unsaturated hours."""
    flights = materialize(
        flights.filter(all_airports_known("origin")).selectExpr(
            *FLIGHT_KEY, *ROUTE_KEY, "seconds"
        )
    )
    hourly_delays = (
        with_delay(flights)
        .groupBy(
            *exprs("origin AS airport", f"{period_index('firstseen', HOUR)} AS hour")
        )
        .agg(
            *exprs(
                "count(*) AS flights",
                "sum(delay_minutes) AS delay_minutes",
                f"count_if(delay_minutes > {late_minutes}) AS late_flights",
            )
        )
    )
    return (
        hourly_delays.join(demand_and_capacity(flights), ["airport", "hour"])
        .groupBy("airport", expr("demand > capacity AS saturated"))
        .agg(
            *exprs(
                "sum(flights) AS flights",
                "sum(delay_minutes) / sum(flights) AS mean_delay_minutes",
                "sum(late_flights) AS late_flights",
            )
        )
    )


def compute_capacity_envelope(
    flights: DataFrame, min_hours: int = MIN_CAPACITY_HOURS
) -> DataFrame:
    """Compute the Pareto frontier of hourly arrival and departure counts for each airport.

    Arrivals and departures share the runways, so capacity is a trade-off curve rather than one number (Gilbo, 1993).
    """
    preceding_window = f"PARTITION BY airport ORDER BY arrivals DESC, departures DESC {PRECEDING_ROWS_FRAME}"
    return (
        hourly_movements(flights)
        .groupBy("airport", "arrivals", "departures")
        .agg(
            *exprs(
                "count(*) AS hours",
                f"{period_start('min(hour)', HOUR)} AS first_reached",
            )
        )
        .selectExpr(
            "*",
            f"departures > coalesce(max(departures) OVER ({preceding_window}), -1) AS unbeaten",
            "sum(hours) OVER (PARTITION BY airport) AS busy_hours",
        )
        .filter(f"unbeaten AND busy_hours >= {min_hours}")
        .drop("unbeaten", "busy_hours")
    )


def detect_ground_stops(
    flights: DataFrame, min_missed: float = 7, min_missed_per_hour: float = 1
) -> DataFrame:
    """Detect runs of hours with no departures at an airport that is normally busy at those times.

    The baseline is the demand the airport reaches at that hour of day on most days with traffic, which excludes quiet
    nights and one-off spikes. An episode spans its first to its last normally busy hour. It must miss at least
    ``min_missed`` departures in total and ``min_missed_per_hour`` on average over its duration. ``rebound`` is the
    demand in the hour departures resumed, or null if the episode is still ``ongoing`` at the end of the data.
    """
    day = period_index("hour", 24)
    demand, num_days, last_hour = materialize_with_metrics(
        hourly_departures(flights), f"count(DISTINCT {day})", "nvl(max(hour), 0)"
    )
    baseline = (
        demand.groupBy(*exprs("airport", "pmod(hour, 24) AS of_day"))
        .agg(
            expr(
                f"get(sort_array(collect_list(demand), false), {num_days // 2}) AS usual"
            )
        )
        .filter("usual IS NOT NULL")
    )
    calendar = (
        demand.selectExpr(f"{day} AS day")
        .distinct()
        .selectExpr("day", "explode(sequence(0L, 23L)) AS of_day")
    )
    expected = (
        Lookup(calendar, ["of_day"])
        .join(baseline, ["airport"])
        .selectExpr("*", "day * 24 + of_day AS hour")
    )
    return (
        demand.join(
            expected.filter(f"hour <= {last_hour}"), ["airport", "hour"], "full"
        )
        .selectExpr(
            "*",
            f"count(demand) OVER ({_AIRPORT_HOUR_WINDOW}) AS active_hours",
            f"last(demand, true) OVER ({_AIRPORT_HOUR_WINDOW} DESC) AS rebound",
        )
        .filter("demand IS NULL AND active_hours > 0")
        .groupBy("airport", "active_hours")
        .agg(
            *exprs(
                f"{period_start('min(hour)', HOUR)} AS stop_start",
                "int(max(hour) - min(hour) + 1) AS hours",
                "sum(usual) AS missed_departures",
                "max(rebound) AS rebound",
                "max(rebound) IS NULL AS ongoing",
            )
        )
        .filter(
            f"missed_departures >= greatest({min_missed}, {min_missed_per_hour} * hours)"
        )
        .drop("active_hours")
    )


def _compute_batch_offsets(queue: DataFrame, hour_offsets: DataFrame) -> DataFrame:
    """Compute each batch's offset, ``place``: its hour's offset plus the flights in earlier seconds and batches.

    A batch covers at most 65,536 consecutive row ids, which bounds window partitions even for a skewed hour or second.
    """
    offset_in_second = (
        "sum(flights) OVER (PARTITION BY airport, firstseen ORDER BY batch) - flights"
    )
    offset_in_hour = (
        "sum(together) OVER (PARTITION BY airport, hour ORDER BY firstseen) - together"
    )
    batch_counts = queue.groupBy("airport", "firstseen", "batch").agg(
        expr("count(*) AS flights")
    )
    second_offsets = (
        batch_counts.groupBy("airport", "firstseen")
        .agg(
            *exprs(
                "sum(flights) AS together", f"{period_index('firstseen', HOUR)} AS hour"
            )
        )
        .join(hour_offsets, ["airport", "hour"])
        .selectExpr(
            "airport",
            "firstseen",
            "hourly_limit",
            f"hour_place + {offset_in_hour} AS second_place",
        )
    )
    return batch_counts.join(second_offsets, ["airport", "firstseen"]).selectExpr(
        "airport",
        "firstseen",
        "batch",
        "hourly_limit",
        f"second_place + {offset_in_second} AS place",
    )
