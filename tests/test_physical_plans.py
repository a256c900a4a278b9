"""Check the physical plans Spark would produce for inputs too large to broadcast."""

import re
from collections.abc import Iterator
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from jetwake.session import run_concurrently

POSITION_FIELDS = {"latitude", "longitude"}
TRACK_FIELDS_READ = {
    "top_airports": set(),
    "relative_delay": set(),
    "traffic_cube": set(),
    "warehouse_totals": set(),
    "top_routes": POSITION_FIELDS,
    "approx_busy_air_corridors": POSITION_FIELDS | {"time"},
    "overlapping_flights": set(),
    "hub_connections": set(),
    "track_length_stats": {"onground"},
    "null_profile": {"onground"},
    "airport_dimension_load": POSITION_FIELDS,
    "staging_build": POSITION_FIELDS | {"altitude"},
    "unknown_airport_recovery": POSITION_FIELDS | {"altitude"},
    "track_quality_report": POSITION_FIELDS | {"time"},
    "terminal_area_times": POSITION_FIELDS | {"time"},
    "flight_phase_times": {"time", "altitude", "onground"},
    "holding_detection": {"time", "heading", "onground"},
    "track_resample": POSITION_FIELDS | {"time", "altitude"},
    "sector_crossings": POSITION_FIELDS | {"time", "altitude"},
    "close_encounters": POSITION_FIELDS | {"time", "altitude"},
    "destination_prediction": POSITION_FIELDS | {"time", "heading"},
}


def nodes(plan) -> Iterator:
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def text(plans: list) -> str:
    return "\n".join(plan.toString() for plan in plans)


@pytest.fixture(scope="module")
def physical_plans(spark, plans, data_dirs) -> dict[str, list]:
    """Capture the physical plans of each job's intermediate writes and final result."""
    sessions = {name: spark.newSession() for name in TRACK_FIELDS_READ}
    captured_plans = {session: [] for session in sessions.values()}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        captured_plans[writer._spark].append(
            writer._df._jdf.queryExecution().executedPlan()
        )
        original_write(writer, path)

    def run_job(name: str) -> None:
        session = sessions[name]
        session.conf.set("spark.sql.adaptive.enabled", False)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
        data_dir = data_dirs["sf0.1" if name == "staging_build" else "sf0.001"]
        captured_plans[session].append(
            plans[name](session, data_dir)._jdf.queryExecution().executedPlan()
        )

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        run_concurrently(spark, *(partial(run_job, name) for name in sessions))
    return {name: captured_plans[session] for name, session in sessions.items()}


@pytest.mark.parametrize("name", TRACK_FIELDS_READ)
def test_scans_prune_unused_track_fields(physical_plans, name):
    track_schemas = re.findall(
        r"ReadSchema: .*track:array<struct<(.*?)>>", text(physical_plans[name])
    )
    assert (
        set(re.findall(r"(\w+):", ",".join(track_schemas))) == TRACK_FIELDS_READ[name]
    )


@pytest.mark.parametrize("name", TRACK_FIELDS_READ)
def test_track_arrays_are_not_shuffled(physical_plans, name):
    shuffles = [
        node
        for plan in physical_plans[name]
        for node in nodes(plan)
        if node.nodeName() == "Exchange"
    ]
    assert shuffles and not any(
        "array<" in shuffle.schema().catalogString() for shuffle in shuffles
    )


@pytest.mark.parametrize("name", TRACK_FIELDS_READ)
def test_jobs_avoid_cross_joins_and_python_udfs(physical_plans, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Arrow", text(physical_plans[name])
    )


def test_deduplicates_before_shuffle_and_pushes_down_null_filters(physical_plans):
    plan = text(physical_plans["top_airports"])
    assert re.search(
        r"Exchange hashpartitioning\(icao24.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "PushedFilters: [IsNotNull(icao24), IsNotNull(firstseen)" in plan


def test_small_route_baseline_table_is_broadcast(physical_plans):
    assert re.search(
        r"BroadcastHashJoin \[origin", text(physical_plans["relative_delay"])
    )


def find_hash_shuffles(plans: list) -> list[tuple]:
    """Return (partition key names, child plan) for each hash shuffle."""
    shuffles = (
        node for plan in plans for node in nodes(plan) if node.nodeName() == "Exchange"
    )
    shuffle_specs = (
        (shuffle.outputPartitioning().toString(), shuffle.child())
        for shuffle in shuffles
    )
    return [
        (re.findall(r"(\w+)#", partitioning), child)
        for partitioning, child in shuffle_specs
        if partitioning.startswith("hash")
    ]


@pytest.mark.parametrize(
    "name", ["approx_busy_air_corridors", "track_resample", "close_encounters"]
)
def test_deduplication_does_not_shuffle_track_points(physical_plans, name):
    shuffle_inputs = [
        child.toString()
        for keys, child in find_hash_shuffles(physical_plans[name])
        if keys == ["row_id"]
    ]
    assert shuffle_inputs and not any("Generate" in child for child in shuffle_inputs)


def test_only_sector_crossing_endpoints_are_shuffled(physical_plans):
    shuffle_inputs = [
        child.toString()
        for _, child in find_hash_shuffles(physical_plans["sector_crossings"])
    ]
    exploded_inputs = [child for child in shuffle_inputs if "posexplode" in child]
    assert len(exploded_inputs) == 1 and re.search(
        "BroadcastHashJoin .* LeftAnti", exploded_inputs[0]
    )


def test_track_metrics_are_computed_only_for_top_routes(physical_plans):
    (generate_node,) = (
        node
        for node in nodes(physical_plans["top_routes"][-1])
        if node.nodeName() == "Generate"
    )
    assert re.search(r"BroadcastHashJoin .*origin.* LeftSemi", generate_node.toString())


@pytest.mark.parametrize("name", ["traffic_cube", "warehouse_totals"])
def test_summaries_scan_and_deduplicate_once_without_joins(physical_plans, name):
    plan = text(physical_plans[name])
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert [keys for keys, _ in find_hash_shuffles(physical_plans[name])].count(
        ["icao24", "firstseen", "lastseen"]
    ) == 1
