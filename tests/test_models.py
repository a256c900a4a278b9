"""Evaluate the models on held-out flights, against simple baselines and known synthetic patterns."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import plain
from tests.rows import (
    DAY,
    HOUR,
    BASE_EPOCH_S,
    make_flight,
    make_track_point,
    write_input_tables,
)

TRAIN_CUTOFF = BASE_EPOCH_S + 10 * DAY
SYNTHETIC_CURVATURES = (-0.7, 0.0, 0.9)
DIVERTED, TOO_LOW, CIRCLING = 900, 901, 902
UNSCORED_STATUSES = ("no_route", "unusable_track")


@pytest.fixture(scope="module")
def data_dirs(data_dirs, tmp_path_factory):
    """Add a route with three corridors and three anomalies, plus export variants that differ only after the cutoff."""
    rng = random.Random(5)

    def make_synthetic_flight(
        row_id: int, curvature: float, max_altitude_m: float = 10000, zigzag: float = 0
    ) -> dict:
        arcs = [math.sin(math.pi * step / 40) for step in range(41)]
        curvature += rng.gauss(0, 0.04)
        track = [
            make_track_point(
                150 * step,
                curvature * arc + zigzag * (-1) ** step,
                (355 + step / 4) % 360 - 180,
                max_altitude_m * min(3 * arc, 1),
            )
            for step, arc in enumerate(arcs)
        ]
        return make_flight(f"a{row_id}", row_id=row_id, track=track)

    synthetic_rows = [
        make_synthetic_flight(row_id, SYNTHETIC_CURVATURES[row_id % 3])
        for row_id in range(90)
    ]
    synthetic_rows += [
        make_synthetic_flight(DIVERTED, 4),
        make_synthetic_flight(TOO_LOW, 0, max_altitude_m=2500),
        make_synthetic_flight(CIRCLING, 0, zigzag=0.17),
    ]
    synthetic_rows.append(
        make_flight(
            "barely heard",
            row_id=903,
            track=make_synthetic_flight(903, 0)["track"][::40],
        )
    )

    flights = plain.flights(data_dirs["sf0.01"])
    airports = pq.read_table(f"{data_dirs['sf0.01']}/airports.parquet").to_pylist()
    train_rows = [row for row in flights if row["firstseen"] < TRAIN_CUTOFF]
    holdout_rows = [row for row in flights if row["firstseen"] >= TRAIN_CUTOFF]
    # Models may use an aircraft's earlier flights, so only one held-out flight per aircraft keeps its icao24.
    retained_by_aircraft = {row["icao24"]: row for row in holdout_rows}
    holdout_rows = [
        (
            row
            if row is retained_by_aircraft[row["icao24"]]
            else {**row, "icao24": f"x{row['row_id']}"}
        )
        for row in holdout_rows
    ]
    delayed_rows = [
        {**row, "lastseen": row["lastseen"] + 777, "track": get_first_ten_minutes(row)}
        for row in holdout_rows
    ]
    datasets = {
        "planted": synthetic_rows,
        "future": train_rows + holdout_rows,
        "slower_future": train_rows + delayed_rows,
    }
    datasets["rerouted_future"] = train_rows + [
        {**row, "estarrivalairport": "QHUB"} for row in delayed_rows[::2]
    ]
    return data_dirs | {
        name: write_input_tables(
            tmp_path_factory.mktemp(name), raw_flights=rows, airports=airports
        )
        for name, rows in datasets.items()
    }


def get_first_ten_minutes(row: dict) -> list[dict]:
    return [
        point
        for point in row["track"] or []
        if (point["time"] or math.inf) <= row["firstseen"] + 600
    ]


def load_flights_pdf(data_dir: str) -> pd.DataFrame:
    flights = pd.DataFrame(plain.flights(data_dir)).set_index("row_id")
    return flights.assign(
        training=flights.firstseen < TRAIN_CUTOFF, hour=flights.firstseen // HOUR
    )


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("plan", ["flight_duration_model"])
def test_duration_model_outperforms_linear_distance_baseline(result, data, data_dirs):
    airports = pd.read_parquet(f"{data_dirs[data]}/airports.parquet").set_index(
        "airport_code"
    )
    flights = load_flights_pdf(data_dirs[data]).query("origin != destination")
    coordinates = (
        flights[endpoint].map(airports[axis])
        for endpoint in ("origin", "destination")
        for axis in ("latitude", "longitude")
    )
    flights = flights.assign(km=plain.great_circle_km(*coordinates)).dropna(subset="km")
    coefficients = np.polyfit(
        flights.km[flights.training], flights.minutes[flights.training], 1
    )
    scored = flights[~flights.training].join(
        result.to_pandas().set_index("row_id"), how="outer"
    )
    assert (scored.actual_minutes == scored.minutes).all()
    baseline_mae = (np.polyval(coefficients, scored.km) - scored.minutes).abs().mean()
    assert (
        scored.predicted_minutes - scored.minutes
    ).abs().mean() <= 0.95 * baseline_mae


@pytest.mark.parametrize(("plan", "data"), [("slow_flight_classifier", "sf0.1")])
def test_slow_flight_classifier_auc_is_well_above_chance(result, data, data_dirs):
    flights = load_flights_pdf(data_dirs[data])
    route_durations = (
        flights[flights.training].groupby(["origin", "destination"]).minutes
    )
    thresholds = (route_durations.mean() + route_durations.std(ddof=0))[
        route_durations.size() >= 5
    ].rename("limit")
    scored = flights[~flights.training].join(
        thresholds, on=["origin", "destination"], how="inner"
    )
    scored = scored.join(result.to_pandas().set_index("row_id"), how="outer")
    assert len(scored) == result.num_rows == scored.limit.count()
    assert (scored.slow == (scored.minutes > scored.limit)).all()
    positive_scores = scored.probability[scored.slow].to_numpy()
    negative_scores = scored.probability[~scored.slow].to_numpy()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.62


@pytest.mark.parametrize(("plan", "data"), [("airport_demand_forecast", "sf0.1")])
def test_demand_forecast_outperforms_seasonal_naive_and_mean_baselines(
    result, data, data_dirs
):
    flights = load_flights_pdf(data_dirs[data])
    cutoff_hour = TRAIN_CUTOFF // HOUR
    active_hours = flights[flights.training].groupby("origin").hour.nunique()
    demand = pd.crosstab(flights.origin, flights.hour).loc[
        active_hours.index[active_hours >= 10]
    ]
    history, actual = np.hsplit(
        demand.reindex(
            columns=range(cutoff_hour - 240, cutoff_hour + 96), fill_value=0
        ).to_numpy(),
        [240],
    )
    rows = result.to_pandas().sort_values(["airport", "hour_start"])
    assert rows.actual.tolist() == actual.ravel().tolist()
    forecasts = (
        rows.forecast.to_numpy().reshape(actual.shape),
        history[:, 72:168],
        history.mean(axis=1, keepdims=True),
    )
    model_rmse, *baseline_rmses = (
        np.sqrt(((forecast - actual) ** 2).mean()) for forecast in forecasts
    )
    assert model_rmse <= 0.95 * min(baseline_rmses)


@pytest.mark.parametrize(("plan", "data"), [("destination_prediction", "sf0.1")])
def test_destination_model_outperforms_most_frequent_baseline(result, data, data_dirs):
    flights = load_flights_pdf(data_dirs[data])
    destination_counts = defaultdict(Counter)
    for row in flights[flights.training].dropna(subset="destination").itertuples():
        destination_counts[row.origin][row.destination] += 1
    top_destinations = {
        origin: min(counts, key=lambda code: (-counts[code], code))
        for origin, counts in destination_counts.items()
    }
    scored = flights[~flights.training].join(
        result.to_pandas().set_index("row_id"), how="outer"
    )
    assert scored.actual_destination.tolist() == scored.destination.tolist()
    assert set(scored.predicted_destination) <= set().union(
        *destination_counts.values()
    )
    labelled = scored.dropna(subset="destination")
    baseline_accuracy = (
        labelled.origin.map(top_destinations.get) == labelled.destination
    ).mean()
    assert (
        labelled.predicted_destination == labelled.destination
    ).mean() >= baseline_accuracy + 0.1


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("plan", ["airport_profile_clusters"])
def test_airports_are_assigned_to_nearest_centroid(result, data, data_dirs):
    flights = load_flights_pdf(data_dirs[data])
    counts = pd.crosstab(flights.origin, flights.hour % 24)
    counts = counts[counts.sum(axis=1) >= 10]
    rows = result.to_pandas().set_index("airport").sort_index()
    assert rows.departures.to_dict() == counts.sum(axis=1).to_dict()
    assert set(rows.cluster) == set(range(6))
    profiles = counts.div(counts.sum(axis=1), axis=0)
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - profiles.groupby(rows.cluster).mean().to_numpy(),
        axis=2,
    )
    np.testing.assert_allclose(
        rows.distance, distances[range(len(rows)), rows.cluster], atol=1e-12
    )
    assert (distances.argmin(axis=1) == rows.cluster).all()
    assert (rows.distance**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("plan", "data", "key", "prediction"),
    [
        (plan, data, key, prediction)
        for plan, perturbed_data, key, prediction in [
            ("flight_duration_model", "slower_future", ["row_id"], "predicted_minutes"),
            ("slow_flight_classifier", "slower_future", ["row_id"], "probability"),
            (
                "destination_prediction",
                "rerouted_future",
                ["row_id"],
                "predicted_destination",
            ),
            (
                "airport_demand_forecast",
                "rerouted_future",
                ["airport", "hour_start"],
                "forecast",
            ),
        ]
        for data in ("future", perturbed_data)
    ],
)
def test_predictions_have_no_target_leakage(
    result, running_plans, plan, key, prediction
):
    predicted = result.to_pandas().set_index(key)[prediction]
    expected = (
        running_plans[plan, "future"].result().to_pandas().set_index(key)[prediction]
    )
    assert predicted.nunique() > 10
    pd.testing.assert_series_equal(predicted, expected[predicted.index])


@pytest.mark.parametrize("data", ["awkward", "sf0.001"])
@pytest.mark.parametrize(
    ("plan", "column", "highest"),
    [
        ("flight_duration_model", "predicted_minutes", 1e6),
        ("slow_flight_classifier", "probability", 1),
        ("airport_demand_forecast", "forecast", 1e6),
        ("airport_profile_clusters", "distance", 2**0.5),
        ("route_flow_clusters", "distance_km", 1e6),
        ("unusual_trajectory_scores", "score", 1e6),
    ],
)
def test_outputs_stay_in_range_for_edge_case_and_small_inputs(result, column, highest):
    assert all(
        0 <= row[column] <= highest
        for row in result.to_pylist()
        if row.get("reason") not in UNSCORED_STATUSES
    )


@pytest.mark.parametrize(("plan", "data"), [("route_flow_clusters", "planted")])
def test_detects_synthetic_corridors_across_antimeridian(result):
    rows = result.to_pandas().set_index("row_id")
    inliers = rows[rows.index < 90]
    # The flights head east, so the northernmost corridor is the leftmost.
    assert (inliers.corridor == 2 - inliers.index % 3).all()
    assert rows.groupby("corridor").share.first().sum() == pytest.approx(1)
    assert rows.distance_km.idxmax() == DIVERTED


@pytest.mark.parametrize(("plan", "data"), [("unusual_trajectory_scores", "planted")])
def test_synthetic_anomalies_rank_first_with_expected_reasons(result):
    rows = result.to_pandas().set_index("row_id").sort_values("rank")
    assert rows["rank"].tolist() == list(range(1, 95))
    assert rows.score.is_monotonic_decreasing
    assert set(rows.index[:3]) == {DIVERTED, TOO_LOW, CIRCLING}
    assert rows.reason[[TOO_LOW, CIRCLING]].tolist() == ["altitude", "detour"]
    assert rows.path_score.idxmax() == DIVERTED


@pytest.mark.parametrize("data", ["awkward", "sf0.001"])
@pytest.mark.parametrize(
    ("plan", "column"),
    [("route_flow_clusters", "corridor"), ("unusual_trajectory_scores", "rank")],
)
def test_every_flight_has_result_or_unscored_status(result, column, data, data_dirs):
    assert sorted(result["row_id"].to_pylist()) == sorted(
        row["row_id"] for row in plain.flights(data_dirs[data])
    )
    for row in result.to_pylist():
        assert (row[column] is None) == (row["reason"] in UNSCORED_STATUSES)
