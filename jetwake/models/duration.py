"""Predict flight duration, providing a delay baseline even for routes with little or no history."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from jetwake.functions.geo import bearing, haversine_km
from jetwake.functions.labels import OTHER_OPERATOR
from jetwake.functions.numbers import clamp, double
from jetwake.models.features import with_departure_features, with_target_encoding
from jetwake.operators.register import with_airport_position
from jetwake.sources.scratch import materialize

# Heuristic prior: 15 minutes plus the time to cover the distance at 780 km/h.
_LOG_DURATION_PRIOR = "ln(15 + km / 13)"
_ENDPOINT_COORDINATES = [
    f"{endpoint}_position.{axis}"
    for endpoint in ("origin", "destination")
    for axis in ("latitude", "longitude")
]

_PHYSICAL_FEATURES = {
    "log_km": "ln(km + 50)",
    "log_km_squared": "pow(ln(km + 50), 2)",
    "eastward": f"sin(radians({bearing(*_ENDPOINT_COORDINATES)}))",
    "private": f"int(operator <=> '{OTHER_OPERATOR}')",
    "private_log_km": f"int(operator <=> '{OTHER_OPERATOR}') * ln(km + 50)",
}
_TARGET_ENCODING_GROUPS = {
    "by_operator": "operator",
    "by_aircraft": "icao24",
    "by_route": "origin, destination",
    "by_service": "flown_as, origin",
    "by_hour": "local_hour",
}
# Log-scale residual limits: flights beyond the first are downweighted; target encoding inputs are clipped to the second.
_USUAL_RESIDUAL, _LARGEST_HABIT = 0.1, 0.5

# L2 penalty equal to a tenth of one flight's weight. With no training data, predictions fall back to the prior.
_RIDGE_PENALTY = 1.0


def predict_durations(
    flights: DataFrame, airports: DataFrame, cutoff: date
) -> DataFrame:
    """Return actual and predicted minutes for flights on or after ``cutoff`` between two registered airports.

    Two ridge regressions on log duration are stacked on a heuristic prior. The first uses distance, direction and
    operator type. The second fits the residuals of the first, using target encodings of operator, aircraft, route,
    service and hour.
    """
    features = materialize(_build_features(flights, airports, cutoff))
    prior_residual = f"ln(minutes) - {_LOG_DURATION_PRIOR}"
    initial_fit = _fit_ridge_regression(
        features, list(_PHYSICAL_FEATURES), prior_residual, "0"
    )
    physical_fit = f"({_LOG_DURATION_PRIOR} + {_fit_ridge_regression(features, list(_PHYSICAL_FEATURES), prior_residual, f'{prior_residual} - {initial_fit}')})"
    residuals = features.selectExpr(
        "*", f"{physical_fit} AS physical", f"ln(minutes) - {physical_fit} AS residual"
    )
    clipped_residual = clamp("residual", -_LARGEST_HABIT, _LARGEST_HABIT)
    encoded = materialize(
        with_target_encoding(residuals, clipped_residual, _TARGET_ENCODING_GROUPS)
    )
    residual_fit = _fit_ridge_regression(
        encoded, [*_TARGET_ENCODING_GROUPS, "weekend"], "residual", "residual"
    )
    return encoded.filter("NOT training").selectExpr(
        "row_id",
        "minutes AS actual_minutes",
        f"exp({clamp(f'physical + {residual_fit}', -5, 20)}) AS predicted_minutes",
    )


def _build_features(flights: DataFrame, airports: DataFrame, cutoff: date) -> DataFrame:
    flights = flights.filter("estdepartureairport <> estarrivalairport")
    for endpoint in ("origin", "destination"):
        flights = with_airport_position(flights, airports, endpoint)
    return (
        with_departure_features(flights, airports, cutoff)
        .selectExpr("*", f"{haversine_km(*_ENDPOINT_COORDINATES)} AS km")
        .selectExpr(
            "row_id",
            "training",
            "icao24",
            "operator",
            "flown_as",
            "origin",
            "destination",
            "local_hour",
            "weekend",
            "km",
            "seconds / 60 AS minutes",
            *(f"{feature} AS {name}" for name, feature in _PHYSICAL_FEATURES.items()),
        )
    )


def _fit_ridge_regression(
    flights: DataFrame, feature_columns: Sequence[str], label: str, residual: str
) -> str:
    """Fit a weighted ridge regression on the training flights and return its prediction as a SQL expression.

    The normal equations are computed in a single aggregation. Flights with a large ``residual`` from the previous fit
    are downweighted so that bad records do not distort the coefficients.
    """
    terms = ["1", *feature_columns]
    weight = f"1 / greatest(abs({residual}), {double(_USUAL_RESIDUAL)})"
    cross_products = (
        f"nvl(sum(weight * {term} * {other}), 0)"
        for term in terms
        for other in [*terms, "label"]
    )
    training = flights.filter("training").selectExpr(
        *feature_columns, f"{label} AS label", f"{weight} AS weight"
    )
    normal_equations = np.reshape(
        training.selectExpr(*cross_products).first(), (len(terms), -1)
    )
    coefficients = np.linalg.solve(
        normal_equations[:, :-1] + _RIDGE_PENALTY * np.eye(len(terms)),
        normal_equations[:, -1],
    )
    return f"({' + '.join(f'{double(coefficient)} * {term}' for coefficient, term in zip(coefficients, terms))})"
