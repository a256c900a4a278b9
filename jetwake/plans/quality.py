"""Data profiling and data quality reports for the export."""

from pyspark.sql import DataFrame, SparkSession

from jetwake.plans.inputs import build_derived_star, flights
from jetwake.quality import airport_estimates, audit, drift, profile, receivers, records
from jetwake.schemas import FLIGHT_KEY
from jetwake.sources.datasets import (
    airports,
    new_flights,
    position_reports,
    raw_flights,
    read_raw_flights_all_columns,
)
from jetwake.sources.scratch import new_scratch_path
from jetwake.warehouse.staging import add_flight_attributes


def raw_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw export's size, time range and airport count."""
    return profile.summarize_export(read_raw_flights_all_columns(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the export."""
    return profile.count_nulls(read_raw_flights_all_columns(spark, data_dir))


def track_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the number of points per raw track."""
    return profile.track_length_stats(raw_flights(spark, data_dir))


def track_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of points per raw track, clipped at the 99th percentile."""
    return profile.compute_track_length_histogram(raw_flights(spark, data_dir))


def example_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first track with more than 50 points, for plotting."""
    return profile.get_example_trajectory(raw_flights(spark, data_dir))


def enriched_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten flights as they would be staged."""
    return profile.preview_enriched_flights(raw_flights(spark, data_dir))


def airport_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by the confidence of their estimated origin and destination."""
    return profile.count_flights_by_confidence(flights(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of flight durations, clipped at the 99th percentile."""
    return profile.compute_duration_histogram(flights(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped by each cleaning rule."""
    return audit.cleaning_audit(raw_flights(spark, data_dir))


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rows dropped during cleaning and return them with their rejection reasons."""
    return audit.quarantine_rejected_rows(
        read_raw_flights_all_columns(spark, data_dir),
        new_scratch_path(spark, "quarantine"),
    ).selectExpr("row_id", "source_file", "reason", "first_row_id", "conflicting")


def delivery_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse constraint violations in the next delivery before it is loaded."""
    return audit.check_delivery(
        new_flights(spark, data_dir), build_derived_star(spark, data_dir)
    )


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the next delivery's durations, tracks, airports and confidence relative to historical data."""
    return drift.compute_delivery_drift(
        raw_flights(spark, data_dir), new_flights(spark, data_dir)
    )


def overlapping_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that share a transponder address and overlap in time."""
    return records.overlapping_flights(flights(spark, data_dir))


def broken_flight_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch together flights that were split into multiple records by coverage gaps."""
    return records.stitch_broken_flights(flights(spark, data_dir))


def unknown_airport_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an airport for each unknown origin or destination."""
    return airport_estimates.recover_unknown_airports(
        raw_flights(spark, data_dir), airports(spark, data_dir)
    )


def airport_position_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between track-derived airport positions and those in the airport register."""
    return airport_estimates.compute_position_error(
        raw_flights(spark, data_dir), airports(spark, data_dir)
    )


def trusted_airport_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports with and without unreliable estimates."""
    return airport_estimates.compute_trusted_ranking(flights(spark, data_dir))


def airport_candidate_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbouring airports that are candidates for the same flights."""
    return airport_estimates.compute_candidate_confusion(flights(spark, data_dir))


def unlisted_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find takeoff and landing locations with no match in the airport register."""
    return airport_estimates.find_unlisted_airfields(
        raw_flights(spark, data_dir), airports(spark, data_dir)
    )


def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's coverage and how much would be lost without it."""
    return receivers.receiver_coverage(flights(spark, data_dir))


def feed_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft and periods that appear in the live feed but are missing from the export."""
    return receivers.reconcile_feed(
        position_reports(spark, data_dir), flights(spark, data_dir)
    )


def missing_leg_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the airport pairs between which aircraft flew unrecorded legs."""
    return records.infer_missing_legs(
        flights(spark, data_dir), airports(spark, data_dir)
    )


def flight_confidence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confidence labels for each flight's estimated origin and destination."""
    return add_flight_attributes(flights(spark, data_dir)).selectExpr(
        *FLIGHT_KEY, "calidad_origen", "calidad_destino"
    )
