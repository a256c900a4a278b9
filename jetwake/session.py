"""Helpers for Spark session setup, logging and running actions concurrently."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The jobs run best under these settings, but no result depends on any of them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark chooses broadcast joins by file size, which underestimates the highly compressible flight keys.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Use smaller batches because a single flight row can contain thousands of track points.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Loads, streams and iterative jobs run the same plans repeatedly, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("jetwake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def log_to_console(level: int = logging.INFO) -> None:
    """Log job row counts and timings to stderr, unless the application has already configured a handler."""
    logger = logging.getLogger("jetwake")
    logger.setLevel(level)
    if not logger.hasHandlers():
        handler = logging.StreamHandler()
        handler.setFormatter(
            logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
        )
        logger.addHandler(handler)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so small ones do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
