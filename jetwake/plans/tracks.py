"""Plans for point-level track analysis."""

from pyspark.sql import DataFrame, SparkSession

from jetwake.sources.datasets import airports, new_flights, raw_flights, read_sectors
from jetwake.tracks import (
    airspace,
    behaviour,
    encounters,
    resample,
    similarity,
    simplify,
    terminal,
    winds,
)


def trajectory_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's point count, distances, altitudes and endpoints."""
    return behaviour.trajectory_metrics(raw_flights(spark, data_dir))


def track_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each flight's track."""
    return behaviour.build_quality_report(raw_flights(spark, data_dir))


def flight_phase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's time in the ground, climb, level and descent phases."""
    return behaviour.compute_phase_times(raw_flights(spark, data_dir))


def holding_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flights with holding patterns."""
    return behaviour.detect_holding(raw_flights(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks at aligned five-minute intervals."""
    return resample.resample_tracks(raw_flights(spark, data_dir))


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a two-kilometre tolerance and return the retained points."""
    return simplify.simplify_tracks(raw_flights(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts and flight time by one-degree grid cell and altitude band."""
    return airspace.density_grid(raw_flights(spark, data_dir))


def approx_busy_air_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent transitions between one-degree grid cells."""
    return airspace.find_busy_corridors(raw_flights(spark, data_dir))


def sector_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's sector entry and exit times."""
    return airspace.sector_crossings(
        raw_flights(spark, data_dir), read_sectors(spark, data_dir)
    )


def sector_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's hourly flight count with its own 90th percentile."""
    return airspace.compute_sector_saturation(
        raw_flights(spark, data_dir), read_sectors(spark, data_dir)
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights observed within five nautical miles horizontally and 300 metres vertically of another aircraft."""
    return encounters.close_encounters(raw_flights(spark, data_dir))


def similar_flight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three historical flights with the most similar path to each newly delivered flight."""
    return similarity.find_similar_flights(
        new_flights(spark, data_dir), raw_flights(spark, data_dir)
    )


def sector_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct handovers for each ordered pair of sectors."""
    return airspace.count_sector_handovers(
        raw_flights(spark, data_dir), read_sectors(spark, data_dir)
    )


def coverage_gap_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations where airborne flights have coverage gaps longer than ten minutes."""
    return airspace.find_coverage_gaps(raw_flights(spark, data_dir))


def terminal_area_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess time that each airport's arrivals spend in their last 40 nautical miles."""
    passages = terminal.find_terminal_passages(
        raw_flights(spark, data_dir), airports(spark, data_dir)
    )
    return terminal.terminal_area_times(passages)


def arrival_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airport's arrivals by inbound direction."""
    passages = terminal.find_terminal_passages(
        raw_flights(spark, data_dir), airports(spark, data_dir)
    )
    return terminal.summarize_arrival_directions(passages)


def sector_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent flights per sector and day."""
    return airspace.compute_sector_peak_occupancy(sector_crossings(spark, data_dir))


def continuous_descent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's share of descents with no level-off, among those with sufficient coverage."""
    return behaviour.count_continuous_descents(raw_flights(spark, data_dir))


def cruise_wind_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean wind at cruise altitude on a five-degree grid from ground speeds and courses."""
    return winds.estimate_cruise_winds(raw_flights(spark, data_dir))
