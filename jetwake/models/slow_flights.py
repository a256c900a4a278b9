"""Predict at departure whether a flight will be slower than usual for its route."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions.clock import HOUR
from jetwake.functions.numbers import clamp, double
from jetwake.models.features import with_departure_features, with_target_encoding
from jetwake.operators.delay import (
    ROUTE_KEY,
    compute_route_baselines,
    score_against_baselines,
)
from jetwake.operators.lookup import Lookup
from jetwake.operators.ordered import window_totals
from jetwake.settings import SLOWER_THAN_USUAL
from jetwake.sources.scratch import materialize, materialize_with_metrics

_TARGET_ENCODING_GROUPS = {
    "by_operator": "operator",
    "by_aircraft": "icao24",
    "by_service": "flown_as",
    "by_hour": "local_hour",
}
_FEATURES = [
    *_TARGET_ENCODING_GROUPS,
    "inbound",
    "route_variation",
    "route_novelty",
    "weekend",
]
_INBOUND_WINDOW_S = 8 * HOUR

# L2 regularization strength. It is divided by the training row count, so it only matters for small training sets.
_PRIOR_FLIGHTS = 10


def predict_slow_flights(
    flights: DataFrame, airports: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ``slow`` label and predicted ``probability`` for flights on or after ``cutoff``.

    Only routes with a training baseline are scored. The logistic regression uses target encodings of operator,
    aircraft, service and hour, the delays of the aircraft's recent inbound flights, and the route's variability.
    """
    labelled, slow_count, training_count = materialize_with_metrics(
        _label_flights(flights, airports, cutoff),
        "count_if(training AND slow)",
        "count_if(training)",
    )
    if slow_count in (0, training_count):
        base_rate = double((slow_count + 1) / (training_count + 2))
        return labelled.filter("NOT training").selectExpr(
            "row_id", "slow", f"{base_rate} AS probability"
        )

    features = materialize(
        with_target_encoding(
            _with_inbound_deviation(labelled), "deviation", _TARGET_ENCODING_GROUPS
        ).selectExpr("row_id", "training", "slow", "double(slow) AS label", *_FEATURES)
    )
    feature_vector = array_to_vector(expr(f"array({', '.join(_FEATURES)})"))
    estimator = LogisticRegression(regParam=_PRIOR_FLIGHTS / training_count, tol=1e-4)
    model = estimator.fit(
        features.filter("training").withColumn("features", feature_vector)
    )
    terms = (
        f"{double(weight)} * {name}"
        for weight, name in zip(model.coefficients.toArray(), _FEATURES)
    )
    log_odds = f"({' + '.join([double(model.intercept), *terms])})"
    return features.filter("NOT training").selectExpr(
        "row_id", "slow", f"1 / (1 + exp(-{log_odds})) AS probability"
    )


def _label_flights(flights: DataFrame, airports: DataFrame, cutoff: date) -> DataFrame:
    """Add the ``slow`` label and ``deviation``, the delay's route z-score clipped to limit the effect of bad records."""
    features = with_departure_features(flights, airports, cutoff)
    baselines = Lookup(compute_route_baselines(features.filter("training")), ROUTE_KEY)
    stddev_minutes = "sqrt(route_spread) / (60 * route_flights)"
    return score_against_baselines(features, baselines).selectExpr(
        "row_id",
        "training",
        "icao24",
        "firstseen",
        "lastseen",
        "operator",
        "flown_as",
        "local_hour",
        "weekend",
        f"regularity = '{SLOWER_THAN_USUAL}' AS slow",
        f"{clamp(f'coalesce(try_divide(delay_minutes, {stddev_minutes}), 0)', -2, 2)} AS deviation",
        f"ln({stddev_minutes} / route_minutes + 0.01) AS route_variation",
        "1 / sqrt(route_flights) AS route_novelty",
    )


def _with_inbound_deviation(labelled: DataFrame) -> DataFrame:
    """Add the smoothed mean deviation of the aircraft's arrivals in the lookback window before each departure."""
    arrivals = labelled.selectExpr(
        "icao24", "lastseen AS second", "bigint(round(1000 * deviation)) AS weight"
    )
    departures = labelled.selectExpr("*", "bigint(firstseen) AS second")
    recent_totals = window_totals(
        arrivals, departures, ["icao24"], -_INBOUND_WINDOW_S, -1
    )
    inbound = recent_totals.selectExpr(
        "icao24", "second", "weight / (1000 * (events + 1)) AS inbound"
    )
    return departures.join(inbound, ["icao24", "second"], "left")
