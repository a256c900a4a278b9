"""Plans for traffic flow analysis at the airport, route, aircraft and network level."""

from pyspark.sql import DataFrame, SparkSession

from jetwake.network import communities, pagerank, reach
from jetwake.plans.inputs import flights
from jetwake.sources import datasets
from jetwake.sources.scratch import new_scratch_path
from jetwake.tracks.airspace import sector_crossings
from jetwake.traffic import (
    aircraft,
    airports,
    capacity,
    fleet_sketches,
    ground_delay,
    routes,
    services,
)


def airport_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airport's daily movements, aircraft, peak hour and weekly trend."""
    return airports.build_daily_scorecard(flights(spark, data_dir))


def airport_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly arrivals and departures."""
    return airports.compute_flow_balance(flights(spark, data_dir))


def local_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's departures by local hour of day."""
    return airports.compute_local_hour_demand(
        flights(spark, data_dir), datasets.airports(spark, data_dir)
    )


def rolling_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's busiest rolling 60-minute window."""
    return airports.compute_rolling_peak_demand(flights(spark, data_dir))


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the onward connections available to arrivals at each airport."""
    return airports.hub_connections(flights(spark, data_dir))


def saturation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which an airport exceeded capacity."""
    return capacity.find_saturation_episodes(flights(spark, data_dir))


def departure_slot_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each departure a slot and ground delay that keep demand within capacity."""
    return capacity.allocate_departure_slots(flights(spark, data_dir))


def network_ground_delay_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign per-flight ground delays that jointly satisfy all airport and sector capacity limits."""
    crossings = sector_crossings(
        datasets.raw_flights(spark, data_dir), datasets.read_sectors(spark, data_dir)
    )
    return ground_delay.plan_ground_delays(flights(spark, data_dir), crossings)


def delay_under_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare relative delay between saturated and unsaturated hours."""
    return capacity.compute_delay_under_saturation(flights(spark, data_dir))


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare travelled and direct distance for each route."""
    return routes.compute_route_efficiency(datasets.raw_flights(spark, data_dir))


def trailing_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's delay relative to its route's trailing seven-day baseline."""
    return routes.compute_trailing_route_delay(flights(spark, data_dir))


def approx_route_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case duration quantiles for each route."""
    return routes.estimate_duration_quantiles(flights(spark, data_dir))


def operator_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's flight durations with the route means."""
    return routes.compute_operator_regularity(flights(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround times between consecutive flights at each airport."""
    return aircraft.compute_turnaround_times(flights(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether an aircraft's delay propagates to its next flight."""
    return aircraft.compute_delay_propagation(flights(spark, data_dir))


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's flight time per day."""
    return aircraft.compute_daily_utilization(flights(spark, data_dir))


def airborne_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne flights and aircraft at five-minute intervals."""
    return aircraft.count_airborne(flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per airport by day and by trailing week from stored daily sketches."""
    sketches_dir = new_scratch_path(spark, "sketches")
    fleet_sketches.store_sketches(flights(spark, data_dir), sketches_dir)
    return fleet_sketches.estimate_distinct_aircraft(spark, sketches_dir)


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the flight network."""
    return pagerank.pagerank(flights(spark, data_dir))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the regular route network and each airport's hop count to its hub."""
    return reach.route_components(flights(spark, data_dir))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest time a disruption at the busiest airport could reach every other airport."""
    return reach.earliest_arrivals(flights(spark, data_dir))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into traffic regions using community detection."""
    return communities.airport_communities(flights(spark, data_dir))


def capacity_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's capacity envelope from its observed hourly arrivals and departures."""
    return capacity.compute_capacity_envelope(flights(spark, data_dir))


def ground_stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect normally busy hours in which an airport's traffic stopped."""
    return capacity.detect_ground_stops(flights(spark, data_dir))


def inferred_schedule_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each regular service's usual departure time and measure punctuality against it."""
    return services.compute_schedule_punctuality(flights(spark, data_dir))


def diverted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that did not arrive at their service's usual destination."""
    return services.find_diverted_flights(
        flights(spark, data_dir), datasets.airports(spark, data_dir)
    )
