from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def written_plans():
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@pytest.fixture
def nothing_broadcast(monkeypatch):
    """Force size-checked lookups to use the strategy they use at scale: a shuffle join with salting for skewed keys."""
    monkeypatch.setattr("jetwake.operators.lookup.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr("jetwake.operators.lookup.ROWS_PER_SALT", 5)
