"""Prepared inputs shared by the plans."""

from pyspark.sql import DataFrame, SparkSession

from jetwake.operators.cleaning import clean_flights
from jetwake.sources.datasets import raw_flights
from jetwake.sources.scratch import new_scratch_path
from jetwake.warehouse.load import load_star
from jetwake.warehouse.staging import write_staging
from jetwake.warehouse.star import DerivedStar, Star


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export and return the cleaned flights."""
    return clean_flights(raw_flights(spark, data_dir))


def build_derived_star(spark: SparkSession, data_dir: str) -> Star:
    """Expose the export as a star schema of views, so that each query reads only the columns it needs."""
    return DerivedStar(raw_flights(spark, data_dir))


def build_warehouse(spark: SparkSession, data_dir: str) -> str:
    """Stage the export, load it into a new warehouse and return the warehouse directory."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    load_star(
        write_staging(raw_flights(spark, data_dir), new_scratch_path(spark, "staging")),
        warehouse_dir,
    )
    return warehouse_dir
