"""Test approximate and recursive jobs against brute-force references."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from jetwake.operators import lookup
from jetwake.plans.tracks import similar_flight_search
from jetwake.tracks import similarity
from tests import plain
from tests.rows import DAY, make_flight, make_track_point, write_input_tables


def simplify_track(points: list[tuple]) -> list[tuple]:
    if len(points) < 3:
        return points
    time, latitude, longitude = np.array(points).T
    time_fraction = (time - time[0]) / (time[-1] - time[0])
    lon_delta = longitude[-1] - longitude[0]
    lon_delta -= math.copysign(360, lon_delta) if abs(lon_delta) > 180 else 0
    interpolated = (
        latitude[0] + time_fraction * (latitude[-1] - latitude[0]),
        longitude[0] + time_fraction * lon_delta,
    )
    error_km = plain.great_circle_km(latitude, longitude, *interpolated)
    if error_km.max() <= 2:
        return [points[0], points[-1]]
    return simplify_track(points[: error_km.argmax() + 1])[:-1] + simplify_track(
        points[error_km.argmax() :]
    )


def load_track_shapes(
    data_dir: str, table_name: str
) -> dict[int, tuple[str, np.ndarray]]:
    shapes = {}
    for row in plain.flights(data_dir, table_name):
        valid_points = plain.filter_valid_positions(row["track"])
        if len(valid_points) >= 5:
            sampled_points = (
                valid_points[index * (len(valid_points) - 1) // 4] for index in range(5)
            )
            shapes[row["row_id"]] = row["icao24"], np.array(
                [(point["latitude"], point["longitude"]) for point in sampled_points]
            )
    return shapes


def assert_matches_near_optimal(rows: list[dict], data_dir: str) -> None:
    history = load_track_shapes(data_dir, "raw_flights")
    queries = load_track_shapes(data_dir, "new_flights")
    matches = defaultdict(list)
    for row in rows:
        matches[row["query_row_id"]].append(
            (row["distance_km"], row["match_row_id"], row["match_rank"])
        )
    index_by_row_id = {row_id: index for index, row_id in enumerate(history)}
    aircraft, history_shapes = (np.array(column) for column in zip(*history.values()))
    assert set(matches) <= set(queries)
    for row_id, (icao24, shape) in queries.items():
        exact_km = plain.great_circle_km(
            *shape.T, history_shapes[..., 0], history_shapes[..., 1]
        ).mean(axis=1)
        optimal_distances, actual = np.sort(exact_km[aircraft != icao24])[:3], sorted(
            matches[row_id]
        )
        assert [rank for _, _, rank in actual] == list(
            range(1, len(optimal_distances) + 1)
        )
        assert len({match_id for _, match_id, _ in actual}) == len(optimal_distances)
        for (distance_km, match_id, _), optimal_km in zip(actual, optimal_distances):
            assert aircraft[index_by_row_id[match_id]] != icao24
            assert distance_km == pytest.approx(
                exact_km[index_by_row_id[match_id]], abs=1e-7
            )
            assert distance_km <= 1 + 1.25 * optimal_km + 1e-7


@pytest.mark.parametrize("data", ["sf0.1", "awkward"])
@pytest.mark.parametrize("plan", ["similar_flight_search"])
def test_similarity_search_is_within_approximation_bound(result, data, data_dirs):
    assert_matches_near_optimal(result.to_pylist(), data_dirs[data])


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
@pytest.mark.parametrize("plan", ["track_simplification"])
def test_simplification_matches_recursive_reference(result, data, data_dirs):
    expected = []
    for row in plain.flights(data_dirs[data]):
        timestamped_points = [
            point
            for point in plain.filter_valid_positions(row["track"])
            if point["time"] is not None
        ]
        points_by_time = {
            point["time"]: point for point in reversed(timestamped_points)
        }
        points = sorted(
            (time, point["latitude"], point["longitude"])
            for time, point in points_by_time.items()
        )
        expected += [(row["row_id"], *point) for point in simplify_track(points)]
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == sorted(expected)


@pytest.mark.parametrize("data", ["sf0.1", "awkward"])
@pytest.mark.parametrize("plan", ["approx_distinct_aircraft"])
def test_sketches_estimate_daily_and_weekly_distinct_aircraft(result, data, data_dirs):
    aircraft_by_airport_day = defaultdict(list)
    for row in plain.flights(data_dirs[data]):
        if row["origin"] is not None:
            aircraft_by_airport_day[row["origin"], row["firstseen"] // DAY].append(
                row["icao24"]
            )
    assert result.num_rows == len(aircraft_by_airport_day)
    for row in result.to_pylist():
        day = (row["traffic_date"] - date(1970, 1, 1)).days
        weekly_aircraft = {
            aircraft
            for days_ago in range(7)
            for aircraft in aircraft_by_airport_day[row["airport"], day - days_ago]
        }
        assert row["departures"] == len(aircraft_by_airport_day[row["airport"], day])
        assert row["aircraft_day"] == pytest.approx(
            len(set(aircraft_by_airport_day[row["airport"], day])), rel=0.03
        )
        assert row["aircraft_week"] == pytest.approx(len(weekly_aircraft), rel=0.03)


@pytest.mark.parametrize("data", ["sf0.1", "awkward"])
@pytest.mark.parametrize("plan", ["approx_route_duration_quantiles"])
def test_duration_quantile_rank_error_is_within_one_percent(result, data, data_dirs):
    durations = defaultdict(list)
    for row in plain.flights_with_route(data_dirs[data]):
        durations[row["origin"], row["destination"]].append(row["minutes"])
    assert result.num_rows == sum(len(minutes) >= 5 for minutes in durations.values())
    for row in result.to_pylist():
        minutes = sorted(durations[row["origin"], row["destination"]])
        assert row["flights"] == len(minutes)
        for percentile in (50, 90, 99):
            min_rank = (percentile - 1) * len(minutes) // 100
            max_rank = math.ceil((percentile + 1) * len(minutes) / 100)
            assert (
                minutes[max(min_rank, 1) - 1]
                <= row[f"p{percentile}_minutes"]
                <= minutes[max_rank - 1]
            )


def test_similarity_search_handles_many_blocks_and_identical_shapes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "FLIGHTS_PER_BLOCK", 6)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 25)
    rng = random.Random(3)

    def make_flight_with_track(index: int) -> dict:
        """Build a flight. A third share one aircraft and track; another third share a second track across many aircraft."""
        noise_stddev = 0.4 if index % 3 == 2 else 0
        base_latitude = index % 3 == 0
        track = [
            make_track_point(
                step,
                base_latitude + rng.gauss(0, noise_stddev),
                step + rng.gauss(0, noise_stddev),
            )
            for step in range(5)
        ]
        return make_flight(
            "000001" if index % 3 == 0 else f"a{index % 50}", index, track=track
        )

    data_dir = write_input_tables(
        tmp_path,
        raw_flights=[make_flight_with_track(i) for i in range(900)],
        new_flights=[make_flight_with_track(i) for i in range(150)],
    )
    assert_matches_near_optimal(
        similar_flight_search(spark, data_dir).toArrow().to_pylist(), data_dir
    )


def test_similarity_search_returns_fewer_matches_only_when_candidates_are_exhausted(
    spark, tmp_path
):
    def make_flight_with_track(icao24: str, departure_s: int, longitude: float) -> dict:
        return make_flight(
            icao24,
            departure_s,
            track=[make_track_point(step, step, longitude) for step in range(5)],
        )

    history = [
        make_flight_with_track("mine", departure_s, 0) for departure_s in range(40)
    ] + [make_flight_with_track("other", 0, 179)]
    data_dir = write_input_tables(
        tmp_path,
        raw_flights=history,
        new_flights=[make_flight_with_track("mine", 99, 0)],
    )
    assert [
        row.match_row_id for row in similar_flight_search(spark, data_dir).collect()
    ] == [40]
