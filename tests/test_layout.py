"""Check that jobs with multiple valid outputs are deterministic regardless of input order and partitioning."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def data_dirs(data_dirs, tmp_path_factory):
    """Add a dataset with the same flights in reverse order, split across several files."""
    source_dir = Path(data_dirs["sf0.01"])
    repartitioned_dir = tmp_path_factory.mktemp("scattered")
    shutil.copy(source_dir / "airports.parquet", repartitioned_dir)
    for name in ("raw_flights.parquet", "new_flights.parquet"):
        table = pq.read_table(source_dir / name)
        (repartitioned_dir / name).mkdir()
        for partition in range(5):
            pq.write_table(
                table.take(list(range(partition, len(table), 5))[::-1]),
                repartitioned_dir / name / f"{partition}.parquet",
            )
    return {**data_dirs, "scattered": str(repartitioned_dir)}


@pytest.mark.parametrize("data", ["sf0.01", "scattered"])
@pytest.mark.parametrize(
    "plan",
    [
        "airport_communities",
        "flight_fact_load",
        "airport_profile_clusters",
        "similar_flight_search",
        "route_flow_clusters",
        "destination_prediction",
    ],
)
def test_result_is_independent_of_input_layout(result, plan, running_plans):
    assert result.num_rows
    assert_same_rows(result, running_plans[plan, "sf0.01"].result())
