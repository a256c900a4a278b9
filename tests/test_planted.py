"""Test analyses on synthetic flights with hand-computed results, each with a positive case and a near-miss negative."""

import math

import pytest

from jetwake.operators.cleaning import clean_flights
from jetwake.quality import audit, drift, records
from jetwake.tracks import airspace, behaviour, terminal, winds
from jetwake.traffic import capacity, services
from tests.rows import (
    DAY,
    HOUR,
    make_airport,
    to_arrow_table,
    make_flight,
    to_dataframe,
    make_track_point,
    make_sector,
    values,
)

DEGREES_PER_KM = 180 / (math.pi * 6371)
WEST = make_sector(1, [(-1, 0), (-1, 1), (1, 1), (1, 0)])
EAST = make_sector(2, [(-1, 1), (-1, 9), (1, 9), (1, 1)])


@pytest.fixture(scope="module")
def airports(spark):
    equator_offsets_km = {"AAAA": -900, "BBBB": 0, "NEAR": 20, "CCCC": 500}
    return to_dataframe(
        spark,
        [
            make_airport(code, 0, km * DEGREES_PER_KM)
            for code, km in equator_offsets_km.items()
        ],
        "airports",
    )


def test_missing_leg_requires_feasible_move_between_distant_airports(spark, airports):
    rows = [make_flight(icao24) for icao24 in ("moved", "neighbour", "hasty", "shared")]
    rows += [
        make_flight("moved", 4 * HOUR, origin="CCCC"),
        make_flight("neighbour", 4 * HOUR, origin="NEAR"),
    ]
    rows += [
        make_flight("hasty", HOUR + 60, origin="CCCC"),
        make_flight("shared", 4 * HOUR, origin="CCCC"),
    ]
    rows.append(make_flight("shared", 4 * HOUR + 60, origin="AAAA", destination="CCCC"))
    result_df = records.infer_missing_legs(
        clean_flights(to_dataframe(spark, rows)), airports
    )
    columns = (
        "trips",
        "neighbour_mixups",
        "shared_address_moves",
        "impossible_moves",
        "shortest_gap_s",
    )
    assert values(result_df, "next_seen_at", *columns) == [
        ("CCCC", 1, 0, 1, 1, 3 * HOUR),
        ("NEAR", 0, 1, 0, 0, None),
    ]


def test_ground_stop_requires_normally_busy_hours(spark):
    closed_hours = {(3, hour) for hour in range(10, 14)} | {
        (9, hour) for hour in range(9, 14)
    }
    hours = [(day, hour) for day in range(10) for hour in range(8, 14)]
    rows = [
        make_flight(icao24, day * DAY + hour * HOUR)
        for day, hour in set(hours) - closed_hours
        for icao24 in "ab"
    ]
    rows += [
        make_flight("sleepy", day * DAY + hour * HOUR, origin="SLOW")
        for day, hour in hours
        if day in (0, 1, 9)
    ]
    rows += [make_flight(f"surge{i}", 2 * HOUR, origin="ONCE") for i in range(100)]
    result_df = capacity.detect_ground_stops(clean_flights(to_dataframe(spark, rows)))
    columns = (
        "airport",
        "day(stop_start)",
        "hour(stop_start)",
        "hours",
        "missed_departures",
        "rebound",
        "ongoing",
    )
    assert values(result_df, *columns) == [
        ("AAAA", 2, 9, 5, 10, None, True),
        ("AAAA", 27, 10, 4, 8, 2, False),
    ]


def test_schedule_near_midnight_is_robust_to_delay_outlier(spark):
    delays_minutes = [-4, -2, 0, 2, -1, 300]
    rows = [
        make_flight("a", day * DAY + 60 * delay, callsign="REG1 ")
        for day, delay in enumerate(delays_minutes, 1)
    ]
    rows += [
        make_flight("b", day * (DAY + 40 * 60), callsign="DRIFTS") for day in range(6)
    ]
    result_df = services.compute_schedule_punctuality(
        clean_flights(to_dataframe(spark, rows))
    )
    columns = (
        "callsign",
        "departure_minute",
        "flights",
        "on_time_flights",
        "late_flights",
        "worst_delay_minutes",
    )
    assert values(result_df, *columns) == [("REG1", 1439, 6, 5, 1, 301)]


def test_distinguishes_diversions_from_returns_and_nearby_airports(spark, airports):
    destinations = ["BBBB"] * 9 + ["AAAA", "NEAR", "CCCC"]
    rows = [
        make_flight(leaves=day * DAY, destination=code, callsign="REG1")
        for day, code in enumerate(destinations)
    ]
    rows += [
        make_flight("taxi", day * DAY, destination=code, callsign="ANY")
        for day, code in enumerate(destinations[7:])
    ]
    result_df = services.find_diverted_flights(
        clean_flights(to_dataframe(spark, rows)), airports
    )
    assert values(result_df, "destination", "kind", "round(apart_km)") == [
        ("AAAA", "returned", 900),
        ("CCCC", "diverted", 500),
        ("NEAR", "nearby", 20),
    ]


def test_capacity_envelope_excludes_pareto_dominated_hours(spark):
    hourly_counts = [(3, 1), (1, 3), (2, 2), (2, 2), (2, 1), (1, 1)]
    rows = []
    for hour, (arrivals, departures) in enumerate(hourly_counts):
        rows += [
            make_flight(f"in{i}", hour * HOUR, 60, None, "AAAA")
            for i in range(arrivals)
        ]
        rows += [
            make_flight(f"out{i}", hour * HOUR, 60, "AAAA", None)
            for i in range(departures)
        ]
    result_df = capacity.compute_capacity_envelope(
        clean_flights(to_dataframe(spark, rows)), min_hours=6
    )
    assert values(result_df, "arrivals", "departures", "hours") == [
        (1, 3, 1),
        (2, 2, 2),
        (3, 1, 1),
    ]


def test_handovers_exclude_time_gaps_and_position_jumps(spark):
    next_points = {"direct": (120, 1.1), "gap": (HOUR, 1.1), "jump": (120, 8)}
    rows = [
        make_flight(
            icao24,
            track=[
                make_track_point(0, 0, 0.9),
                make_track_point(offset_s, 0, longitude),
            ],
        )
        for icao24, (offset_s, longitude) in next_points.items()
    ]
    result_df = airspace.count_sector_handovers(
        to_dataframe(spark, rows), to_dataframe(spark, [WEST, EAST], "sectors")
    )
    assert values(result_df) == [(1, 2, 1, 1)]


def test_peak_occupancy_counts_only_concurrent_flights(spark):
    intervals = [(0, 99), (50, 149), (150, 199)]
    rows = [
        make_flight(
            f"a{entry_s}",
            track=[make_track_point(entry_s, 0, 0.5), make_track_point(exit_s, 0, 0.6)],
        )
        for entry_s, exit_s in intervals
    ]
    crossings_df = airspace.sector_crossings(
        to_dataframe(spark, rows), to_dataframe(spark, [WEST], "sectors")
    )
    result_df = airspace.compute_sector_peak_occupancy(crossings_df)
    assert values(result_df, "peak_flights", "second(peak_time)", "flight_s") == [
        (2, 50, 250)
    ]


def test_coverage_gaps_exclude_time_on_ground(spark):
    airborne_track = [
        make_track_point(0, 5.5, 5.5),
        make_track_point(60, 5.6, 5.6),
        make_track_point(1060, 7, 7),
    ]
    parked_track = [
        make_track_point(0, 1.5, 1.5, onground=True),
        make_track_point(5000, 1.5, 1.5),
    ]
    result_df = airspace.find_coverage_gaps(
        to_dataframe(
            spark,
            [
                make_flight("a", track=airborne_track),
                make_flight("b", track=parked_track),
            ],
        )
    )
    assert values(result_df) == [(5, 5, 1, 1, 0.5, 1000)]


def test_terminal_area_time_is_independent_of_sampling_interval(spark, airports):
    def make_approach(icao24: str, interval_s: int) -> dict:
        """Build a flight approaching from 120 km north at 6 km per minute."""
        return make_flight(
            icao24,
            track=[
                make_track_point(offset_s, (120 - offset_s / 10) * DEGREES_PER_KM, 0)
                for offset_s in range(0, 1201, interval_s)
            ],
        )

    position_jump_flight = make_flight(
        "jump",
        track=[
            make_track_point(0, 0, 300 * DEGREES_PER_KM),
            make_track_point(10, 0, 0),
            make_track_point(60, 0, 0),
        ],
    )
    rows = [
        make_approach("dense", 20),
        make_approach("sparse", 600),
        make_approach("unheard", 1200),
        position_jump_flight,
    ]
    passages_df = terminal.find_terminal_passages(to_dataframe(spark, rows), airports)
    expected_minutes = pytest.approx(74.08 / 6)
    assert values(terminal.summarize_arrival_directions(passages_df)) == [
        ("BBBB", "N", 2, expected_minutes, 1)
    ]
    times_df = terminal.terminal_area_times(passages_df, min_arrivals=2)
    assert values(times_df, "unimpeded_minutes", "p90_minutes") == [
        (expected_minutes, expected_minutes)
    ]


def test_continuous_descents_exclude_sparsely_sampled_tracks(spark):
    def make_descent(icao24: str, interval_s: int, altitudes_km: list[int]) -> dict:
        return make_flight(
            icao24,
            track=[
                make_track_point(interval_s * step, 0, 0, 1000.0 * km)
                for step, km in enumerate(altitudes_km)
            ],
        )

    steady_profile = [6, 5, 4, 3, 2, 1]
    rows = [
        make_descent("steady", 60, steady_profile),
        make_descent("stepped", 60, [6, 5, 4, 4, 3, 2]),
        make_descent("sparse", 400, steady_profile),
    ]
    assert values(behaviour.count_continuous_descents(to_dataframe(spark, rows))) == [
        ("BBBB", 2, 0.5, 0.5)
    ]


def test_estimates_west_wind_from_ground_speeds_of_crossing_flights(spark):
    def make_cruise_flight(heading_deg: int, altitude: float, wind_kmh: float) -> dict:
        east = math.sin(math.radians(heading_deg))
        north = math.cos(math.radians(heading_deg))
        step_deg = (800 + wind_kmh * east) / 60 * DEGREES_PER_KM
        track = [
            make_track_point(0, 0.5, 2, altitude),
            make_track_point(60, 0.5 + step_deg * north, 2 + step_deg * east, altitude),
        ]
        return make_flight(f"a{heading_deg}-{altitude}", track=track)

    rows = [
        make_cruise_flight(heading_deg, *wind_layer)
        for heading_deg in range(0, 360, 30)
        for wind_layer in ((11000, 90), (3000, -200))
    ]
    result_df = winds.estimate_cruise_winds(to_dataframe(spark, rows))
    assert values(
        result_df,
        "flights",
        "round(eastward_kmh)",
        "round(northward_kmh)",
        "round(airspeed_kmh)",
    ) == [(12, 90, 0, 800)]


def test_quarantine_preserves_all_columns_of_rejected_rows(spark, tmp_path):
    extra_fields = {
        "track": [make_track_point(0, 1.0, 2.0), make_track_point(5, 3.0, 4.0)],
        "serials": [7, 8],
        "callsign": "ABC1    ",
    }
    rows = [
        make_flight(),
        make_flight(**extra_fields),
        make_flight(None, **extra_fields),
        make_flight("b", lasts=0, **extra_fields),
    ]
    input_table = to_arrow_table(rows)
    quarantined_df = audit.quarantine_rejected_rows(
        to_dataframe(spark, rows), str(tmp_path)
    )
    assert all(str(tmp_path) in file for file in quarantined_df.inputFiles())
    assert (
        quarantined_df.select(input_table.column_names)
        .orderBy("row_id")
        .toArrow()
        .to_pylist()
        == input_table.to_pylist()[1:]
    )


def test_measures_drift_in_numeric_and_categorical_columns(spark):
    history_df = to_dataframe(
        spark, [make_flight(lasts=60 * minutes) for minutes in (10, 20, 30, 40)]
    )
    delivery_df = to_dataframe(
        spark, [make_flight(lasts=60 * 30), make_flight(lasts=60 * 50, origin=None)]
    )
    actual = dict(
        values(
            drift.compute_delivery_drift(history_df, delivery_df), "measure", "drift"
        )
    )
    assert (
        actual["duracion_minutos"],
        actual["aeropuerto_origen"],
        actual["aeropuerto_destino"],
    ) == (0.5, 0.5, 0)
    assert actual["altitud_max_m"] is None
    assert set(
        values(drift.compute_delivery_drift(history_df, history_df), "drift")
    ) == {0, None}
