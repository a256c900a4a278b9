"""KPIs computed directly from the export. To query a persisted warehouse, pass the same names to ``run_kpi``."""

from pyspark.sql import DataFrame, SparkSession

from jetwake.plans.inputs import build_derived_star
from jetwake.warehouse import summaries
from jetwake.warehouse.kpis import run_kpi


def warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights, airports and days."""
    return run_kpi("warehouse_totals", build_derived_star(spark, data_dir))


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 airports by total departures and arrivals."""
    return run_kpi("top_airports", build_derived_star(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 routes by flight count, with mean duration and distance."""
    return run_kpi("top_routes", build_derived_star(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by UTC hour of day across the network."""
    return run_kpi("hourly_demand", build_derived_star(spark, data_dir))


def airport_hour_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 busiest combinations of airport and hour of day."""
    return run_kpi("airport_hour_peaks", build_derived_star(spark, data_dir))


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by day of the week."""
    return run_kpi("weekday_demand", build_derived_star(spark, data_dir))


def capacity_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 airport-hours by departures relative to the airport's own 90th percentile."""
    return run_kpi("capacity_saturation", build_derived_star(spark, data_dir))


def saturated_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the 50 most saturated airport-hours to those where demand exceeded capacity."""
    return run_kpi("saturated_slots", build_derived_star(spark, data_dir))


def relative_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flight with its route's mean duration and classify it as slower, faster or normal."""
    return run_kpi("relative_delay", build_derived_star(spark, data_dir))


def delay_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by delay class: slower, faster or normal for their route."""
    return run_kpi("delay_class_counts", build_derived_star(spark, data_dir))


def top_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 flights that deviate most from their route's mean duration."""
    return run_kpi("top_delays", build_derived_star(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of relative delay, clipped at plus or minus two hours."""
    return run_kpi("delay_histogram", build_derived_star(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic for every combination of day, origin and origin confidence."""
    return summaries.traffic_cube(build_derived_star(spark, data_dir))
