"""Materialize intermediate results in the cluster's checkpoint directory.

Materializing truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from jetwake.sources.files import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class DataSize(NamedTuple):
    """The row count and on-disk size of a Parquet dataset."""

    rows: int
    stored_bytes: int


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Data written there is deleted when the application exits."""
    return f"{_get_application_folder(spark.sparkContext, _get_shared_folder(spark))}/{prefix}-{_random_suffix()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once."""
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple:
    """Materialize a DataFrame and return it, followed by the value of each SQL aggregate over it."""
    materialized_df = materialize(df)
    return materialized_df, *materialized_df.selectExpr(*agg_exprs).first()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def get_materialized_size(materialized_df: DataFrame) -> DataSize:
    """Return the row count and size in bytes of a materialized DataFrame."""
    file_bytes_expr = (
        "nvl(sum(_metadata.file_size) FILTER (WHERE _metadata.row_index = 0), 0)"
    )
    return DataSize(*materialized_df.selectExpr("count(*)", file_bytes_expr).first())


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _get_application_folder(context: SparkContext, shared_folder: str) -> str:
    return Folder(context, shared_folder).temporary_child(
        f"jetwake-{context.applicationId}-{_random_suffix()}"
    )


def _random_suffix() -> str:
    return uuid.uuid4().hex[:12]
