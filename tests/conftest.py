import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from jetwake.plans.catalog import get_all_plans
from jetwake.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.rows import write_input_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Query planning dominates the runtime on tiny inputs, and it runs faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # This time zone has a DST transition within the test data's date range, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Madrid",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories: one per scale factor, plus an edge-case dataset and an empty one."""
    scale_factor_dirs = {
        scale: str(Path(os.environ["TEST_DATA_DIR"], scale))
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    return {
        **scale_factor_dirs,
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_input_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def plans() -> dict:
    return get_all_plans()


@pytest.fixture(scope="module")
def running_plans(request, spark, data_dirs, plans):
    """Submit the plans for this module's selected tests to a thread pool, since each spends most of its time blocked."""
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    cases = [
        (test.callspec.params["plan"], test.callspec.params["data"]) for test in tests
    ]
    sessions = {data: spark.newSession() for data in data_dirs}
    # Disable adaptive query execution for one dataset so that every plan is also tested without it.
    sessions["awkward"].conf.set("spark.sql.adaptive.enabled", False)

    def run_plan(plan: str, data: str) -> pa.Table:
        return plans[plan](sessions[data], data_dirs[data]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_plan, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_plans, plan, data) -> pa.Table:
    """Return the result of running the test's ``plan`` on the dataset named by ``data``."""
    return running_plans[plan, data].result()
