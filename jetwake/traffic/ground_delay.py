"""Ground delay planning that keeps all airports and sectors in the network within capacity simultaneously.

A flight uses three kinds of *resource*: departure capacity at its origin, arrival capacity at its destination and each
sector it crosses. A ground delay shifts all of these uses by the same amount.

Scheduling is first come, first served: in departure order, each flight gets the smallest delay that fits the remaining
capacity. Departure days are planned in parallel, each given the usage carried over from earlier days, and a day is
replanned whenever its carryover changes. Each iteration finalizes at least one more day, and all remaining days once
the carryover converges. Queue length within a day does not affect the number of iterations.
"""

import sys
from collections import Counter, defaultdict
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from jetwake.functions import exprs
from jetwake.functions.clock import DAY, HOUR, period_index
from jetwake.functions.labels import all_airports_known
from jetwake.operators.cleaning import explode_flight_endpoints
from jetwake.operators.demand import estimate_capacity
from jetwake.operators.lookup import Lookup
from jetwake.sources.scratch import materialize

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_S = 900

_SLOT_KEY = ["resource", "hour"]
_STEPS_PER_HOUR = HOUR // STEP_S
# A daily plan has one row per delayed flight and one row per slot used by that day's flights.
_PLAN_COLUMNS = ("day", "row_id", "delay_s", *_SLOT_KEY, "taken")


def plan_ground_delays(flights: DataFrame, crossings: DataFrame) -> DataFrame:
    """Return each flight's ``delay_s``, its ``limited_uses`` count and its pre-delay ``overloaded_uses`` count.

    A resource's hourly limit is its estimated capacity, rounded up. Resources with insufficient history have no limit.
    """
    usage = materialize(_uses(flights, crossings))
    demand = materialize(usage.groupBy(*_SLOT_KEY).agg(expr("count(*) AS demand")))
    limits = materialize(
        estimate_capacity(demand, "resource").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    slots = demand.join(limits, "resource").selectExpr(
        *_SLOT_KEY,
        "number",
        "ceil(capacity) AS places",
        "demand > ceil(capacity) AS overloaded",
    )
    usage_struct = f"struct(number AS resource, {period_index('second', STEP_S)} AS step, places, overloaded)"
    queued_flights = materialize(
        Lookup(slots, _SLOT_KEY)
        .join(usage, ["row_id"])
        .repartition("row_id")
        .groupBy("row_id")
        .agg(
            *exprs(
                "min(firstseen) AS firstseen", f"collect_list({usage_struct}) AS uses"
            )
        )
        .selectExpr(
            "row_id",
            "firstseen",
            f"bigint({period_index('firstseen', DAY)}) AS day",
            *(f"uses.{field} AS {field}" for field in ("resource", "step", "places")),
            "size(uses) AS limited_uses",
            "size(array_remove(uses.overloaded, false)) AS overloaded_uses",
        )
    )
    usage_counts = queued_flights.select("row_id", "limited_uses", "overloaded_uses")
    delays = _compute_delays(queued_flights.drop("limited_uses", "overloaded_uses"))
    return (
        flights.select("row_id")
        .join(usage_counts, "row_id", "left")
        .join(delays, "row_id", "left")
        .fillna(0)
    )


def _uses(flights: DataFrame, crossings: DataFrame) -> DataFrame:
    endpoints = explode_flight_endpoints(
        flights, second=("firstseen", "lastseen"), kind=("'departures '", "'arrivals '")
    )
    airport_usage = endpoints.filter(all_airports_known("airport")).selectExpr(
        "row_id", "firstseen", "kind || airport AS resource", "second"
    )
    sector_usage = (
        crossings.groupBy("row_id", expr("'sector ' || sector_id AS resource"))
        .agg(F.min("entry_time").alias("second"))
        .join(flights.select("row_id", "firstseen"), "row_id")
    )
    return airport_usage.unionByName(sector_usage).selectExpr(
        "*", f"{period_index('second', HOUR)} AS hour"
    )


def _compute_delays(queued_flights: DataFrame) -> DataFrame:
    """Return the delayed flights, given each flight's usage as parallel ``resource``, ``step`` and ``places`` arrays."""
    later_days_window = "PARTITION BY resource ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    daily_resources = materialize(
        queued_flights.selectExpr("day", "inline(arrays_zip(resource, step, places))")
        .groupBy("day", "resource", "places")
        .agg(expr(f"{period_index('min(step)', _STEPS_PER_HOUR)} AS first_hour"))
        .selectExpr(
            "*", f"min(first_hour) OVER ({later_days_window}) AS contested_from"
        )
    )
    inherited = daily_resources.selectExpr(
        "day", "resource", "0L AS hour", "places", "0L AS taken"
    ).limit(0)
    plan = _build_daily_plans(queued_flights, inherited)
    while True:
        previous_inherited = inherited
        inherited = materialize(_get_carryover_usage(plan, daily_resources))
        changes = (
            previous_inherited.union(inherited)
            .groupBy(*inherited.columns)
            .count()
            .filter("count = 1")
        )
        stale_days = [row.day for row in changes.select("day").distinct().collect()]
        if not stale_days:
            return plan.filter("row_id IS NOT NULL").select("row_id", "delay_s")
        is_stale = col("day").isin(stale_days)
        plan = plan.filter(~is_stale).union(
            _build_daily_plans(
                queued_flights.filter(is_stale), inherited.filter(is_stale)
            )
        )


def _get_carryover_usage(plan: DataFrame, daily_resources: DataFrame) -> DataFrame:
    """Sum the capacity ``taken`` by earlier days in each slot that a ``day`` may need."""
    return (
        plan.join(daily_resources, ["day", "resource"])
        .filter("hour >= contested_from")
        .selectExpr("day AS earlier", *_SLOT_KEY, "taken")
        .join(daily_resources, "resource")
        .filter("day > earlier AND hour >= first_hour")
        .groupBy("day", *_SLOT_KEY, "places")
        .agg(F.sum("taken").alias("taken"))
    )


def _build_daily_plans(queued_flights: DataFrame, inherited: DataFrame) -> DataFrame:
    cogrouped = queued_flights.groupBy("day").cogroup(
        inherited.toDF(*inherited.columns).groupBy("day")
    )
    return materialize(
        cogrouped.applyInArrow(
            _plan_day, ", ".join(f"{column} long" for column in _PLAN_COLUMNS)
        )
    )


def _plan_day(flights: pa.Table, inherited: pa.Table) -> pa.Table:
    """Schedule one day's flights in departure order, given the usage ``inherited`` from earlier days."""
    carryover = Counter()
    full_slots = defaultdict(dict)
    for resource, hour, used, capacity in zip(
        *inherited.select([*_SLOT_KEY, "taken", "places"]).to_pydict().values()
    ):
        carryover[resource, hour] = used
        if used >= capacity:
            full_slots[resource][hour] = hour + 1

    day, load, rows = flights["day"][0].as_py(), defaultdict(int, carryover), []
    for batch in flights.sort_by(
        [("firstseen", "ascending"), ("row_id", "ascending")]
    ).to_batches(2**14):
        usage_iter = zip(
            *(
                batch[column].flatten().to_numpy().tolist()
                for column in ("resource", "step", "places")
            )
        )
        for row_id, size in zip(
            batch["row_id"].to_numpy().tolist(),
            pc.list_value_length(batch["step"]).to_numpy(),
        ):
            flight_usage = list(islice(usage_iter, size))
            delay = _find_min_delay(flight_usage, full_slots)
            if delay:
                rows.append((day, row_id, delay * STEP_S, None, None, None))
            for resource, step, capacity in flight_usage:
                hour = (step + delay) // _STEPS_PER_HOUR
                load[resource, hour] = used = load[resource, hour] + 1
                if used >= capacity:
                    full_slots[resource][hour] = hour + 1
    rows += [
        (day, None, None, *slot, used - carryover[slot])
        for slot, used in load.items()
        if used > carryover[slot]
    ]
    return pa.table(
        [pa.array(column, pa.int64()) for column in zip(*rows)], names=_PLAN_COLUMNS
    )


def _find_min_delay(
    flight_usage: list[tuple[int, int, int]], full_slots: dict[int, dict[int, int]]
) -> int:
    """Return the minimum delay, in steps, that avoids all full slots. Each full slot maps to the next hour to try."""
    delay = 0
    while True:
        for resource, step, _ in flight_usage:
            next_hour = full_slots[resource]
            hour = (step + delay) // _STEPS_PER_HOUR
            if hour in next_hour:
                # Path compression saves later flights from traversing a long run of full hours.
                next_hour[hour] = next_hour.get(next_hour[hour], next_hour[hour])
                delay = next_hour[hour] * _STEPS_PER_HOUR - step
                break
        else:
            return delay
