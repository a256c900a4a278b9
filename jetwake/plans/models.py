"""Prediction and clustering plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jetwake.models import (
    airport_profiles,
    anomalies,
    corridors,
    demand_forecast,
    destination,
    duration,
    slow_flights,
)
from jetwake.plans.inputs import flights
from jetwake.sources.datasets import airports, raw_flights

# Flights departing before this UTC date form the training set; the rest are held out for scoring.
DEFAULT_CUTOFF = date(2025, 4, 3)


def flight_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each holdout flight."""
    return duration.predict_durations(
        flights(spark, data_dir), airports(spark, data_dir), cutoff
    )


def slow_flight_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability, as of departure, that each holdout flight will be slow for its route."""
    return slow_flights.predict_slow_flights(
        flights(spark, data_dir), airports(spark, data_dir), cutoff
    )


def airport_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each airport's hourly departures four days ahead."""
    return demand_forecast.forecast_demand(
        flights(spark, data_dir), airports(spark, data_dir), cutoff
    )


def destination_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each holdout flight's destination from its first ten minutes."""
    return destination.predict_destinations(
        raw_flights(spark, data_dir), airports(spark, data_dir), cutoff
    )


def airport_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into six clusters by daily demand profile."""
    return airport_profiles.cluster_airports(flights(spark, data_dir))


def route_flow_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight to one of its route's corridors."""
    return corridors.cluster_route_flows(raw_flights(spark, data_dir))


def unusual_trajectory_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flights by the anomaly score of their path and altitude profile."""
    return anomalies.score_trajectories(raw_flights(spark, data_dir))
