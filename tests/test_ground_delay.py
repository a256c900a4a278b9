"""Test the network ground delay plan against its constraints and a first-come, first-served (FCFS) baseline."""

import math
from collections import Counter, defaultdict
from itertools import count
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from jetwake.crosscheck import load_sql_statements
from jetwake.traffic.ground_delay import plan_ground_delays
from tests import plain
from tests.comparison import run_duckdb_query
from tests.rows import HOUR, make_flight, write_input_tables


@pytest.fixture(scope="module")
def data_dirs(data_dirs, tmp_path_factory):
    """Add a dataset with an airport at capacity for 30 hours, delaying two excess flights beyond one pass's lookahead."""
    rows = [
        make_flight("a", departure_s, destination=None)
        for departure_s in (5, 6, *range(0, 30 * HOUR, HOUR))
    ]
    return data_dirs | {
        "queue": write_input_tables(tmp_path_factory.mktemp("queue"), raw_flights=rows)
    }


def limited_uses(data_dir: str) -> tuple[dict[int, list], dict]:
    """Return (resource, epoch second) pairs per flight, in departure order, and each resource's hourly limit."""
    usage_by_flight = {}
    for row in sorted(
        plain.flights(data_dir), key=lambda row: (row["firstseen"], row["row_id"])
    ):
        airport_usage = {
            ("from", row["origin"]): row["firstseen"],
            ("to", row["destination"]): row["lastseen"],
        }
        usage_by_flight[row["row_id"]] = {
            resource: epoch_s
            for resource, epoch_s in airport_usage.items()
            if resource[1] is not None
        }
    for crossing in (
        run_duckdb_query(load_sql_statements()["sector_crossings"], data_dir)
        .sort_by("entry_time")
        .to_pylist()
    ):
        usage_by_flight[crossing["row_id"]].setdefault(
            ("in", crossing["sector_id"]), crossing["entry_time"]
        )

    hourly_counts = defaultdict(Counter)
    for resource, epoch_s in (
        usage
        for flight_usage in usage_by_flight.values()
        for usage in flight_usage.items()
    ):
        hourly_counts[resource][epoch_s // HOUR] += 1
    limits = {
        resource: math.ceil(round(np.quantile(list(counts.values()), 0.9), 6))
        for resource, counts in hourly_counts.items()
        if len(counts) >= 10
    }
    return {
        row_id: [usage for usage in flight_usage.items() if usage[0] in limits]
        for row_id, flight_usage in usage_by_flight.items()
    }, limits


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "queue"])
@pytest.mark.parametrize("plan", ["network_ground_delay_plan"])
def test_plan_is_feasible_locally_optimal_and_close_to_fcfs_baseline(
    result, data, data_dirs
):
    usage_by_flight, limits = limited_uses(data_dirs[data])
    plan = {row["row_id"]: row for row in result.to_pylist()}
    assert (
        result.num_rows == len(usage_by_flight)
        and plan.keys() == usage_by_flight.keys()
    )

    def get_slots(row_id: int, delay_s: int) -> list[tuple]:
        return [
            (resource, (epoch_s + delay_s) // HOUR)
            for resource, epoch_s in usage_by_flight[row_id]
        ]

    def find_min_delay(row_id: int, load: Counter) -> int:
        return next(
            delay_s
            for delay_s in count(0, 900)
            if all(load[slot] < limits[slot[0]] for slot in get_slots(row_id, delay_s))
        )

    undelayed_load = Counter(
        slot for row_id in usage_by_flight for slot in get_slots(row_id, 0)
    )
    planned_load = Counter(
        slot
        for row_id in usage_by_flight
        for slot in get_slots(row_id, plan[row_id]["delay_s"])
    )
    fcfs_load, fcfs_total_delay_s = Counter(), 0
    for row_id, flight_usage in usage_by_flight.items():
        overloaded_count = sum(
            undelayed_load[slot] > limits[slot[0]] for slot in get_slots(row_id, 0)
        )
        assert (plan[row_id]["limited_uses"], plan[row_id]["overloaded_uses"]) == (
            len(flight_usage),
            overloaded_count,
        )
        planned_load.subtract(get_slots(row_id, plan[row_id]["delay_s"]))
        assert plan[row_id]["delay_s"] == find_min_delay(row_id, planned_load)
        planned_load.update(get_slots(row_id, plan[row_id]["delay_s"]))

        fcfs_total_delay_s += find_min_delay(row_id, fcfs_load)
        fcfs_load.update(get_slots(row_id, find_min_delay(row_id, fcfs_load)))
    assert 0 < sum(result["delay_s"].to_pylist()) <= 1.3 * fcfs_total_delay_s


def compute_single_sector_delays(
    spark, flight_times: list[tuple[int, int]]
) -> list[int]:
    """Return planned delays for flights with no airports, given as (departure time, sector entry time) pairs."""
    rows = [(row_id, *times) for row_id, times in enumerate(flight_times)]
    input_df = spark.createDataFrame(rows, "row_id long, firstseen int, entry_time int")
    airport_exprs = (
        f"string(NULL) AS {column}" for column in ("origin", "destination")
    )
    flights_df = input_df.selectExpr(
        "row_id", "firstseen", "firstseen + 60 AS lastseen", *airport_exprs
    )
    plan_df = plan_ground_delays(
        flights_df, input_df.selectExpr("row_id", "1L AS sector_id", "entry_time")
    )
    return [row.delay_s for row in plan_df.orderBy("row_id").collect()]


def test_long_queue_does_not_require_extra_passes(spark):
    hourly_flights = [(epoch_s, epoch_s) for epoch_s in range(0, 12 * HOUR, HOUR)]
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        delays = compute_single_sector_delays(
            spark, hourly_flights + [(12 * HOUR, 12 * HOUR)] * 20
        )
    assert delays == [0] * 12 + list(range(0, 20 * HOUR, HOUR))
    assert write_spy.call_count <= 10


def test_handles_queues_and_early_entries_across_day_boundaries(spark):
    hourly_flights = [(epoch_s, epoch_s) for epoch_s in range(0, 20 * HOUR, HOUR)]
    # The queue lasts until hour 50. The last flight's track begins days before its departure, in an hour at capacity.
    later_flights = [
        (24 * HOUR, 24 * HOUR),
        (48 * HOUR, 48 * HOUR + 900),
        (120 * HOUR, 3 * HOUR),
    ]
    delays = compute_single_sector_delays(
        spark, hourly_flights + [(20 * HOUR, 20 * HOUR)] * 30 + later_flights
    )
    assert delays == [0] * 20 + list(range(0, 30 * HOUR, HOUR)) + [
        26 * HOUR,
        3 * HOUR - 900,
        49 * HOUR,
    ]
