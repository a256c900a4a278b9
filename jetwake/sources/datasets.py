"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from jetwake import schemas


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical flight export, without cleaning."""
    return _read(spark, data_dir, "raw_flights", schemas.DELIVERY_COLUMNS)


def read_raw_flights_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight export with the merged schema of all its files, including columns that no job uses."""
    return spark.read.option("mergeSchema", True).parquet(
        f"{data_dir}/raw_flights.parquet"
    )


def new_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next export delivery: new flights, late-arriving flights and corrections."""
    return _read(spark, data_dir, "new_flights", schemas.DELIVERY_COLUMNS)


def position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed, with one row per position report per receiver."""
    return _read(spark, data_dir, "position_reports", schemas.POSITION_REPORT_COLUMNS)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport reference table."""
    return _read(spark, data_dir, "airports", schemas.AIRPORT_COLUMNS)


def read_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airspace sector definitions."""
    return _read(spark, data_dir, "sectors", schemas.SECTOR_COLUMNS)


def _read(
    spark: SparkSession, data_dir: str, table: str, columns: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(columns)).parquet(
        f"{data_dir}/{table}.parquet"
    )
