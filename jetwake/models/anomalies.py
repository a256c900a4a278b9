"""Rank flights by trajectory anomaly score to flag diversions and detours for review."""

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.functions.labels import OTHER_OPERATOR, all_airports_known, operator_code
from jetwake.functions.numbers import array_mean, double
from jetwake.models.trajectory_profiles import (
    NUM_TIME_BINS,
    UNUSABLE_TRACK,
    trajectory_profiles,
)
from jetwake.operators.cleaning import clean_flights
from jetwake.operators.lookup import Lookup
from jetwake.operators.ordered import with_preceding_aggregates
from jetwake.sources.scratch import materialize

# Group -> (array expression, length, minimum stddev). The minimum stops low-variance peer groups from inflating scores.
_FEATURE_GROUPS = {
    "path": ("offsets", NUM_TIME_BINS, 3),
    "altitude": ("altitudes", NUM_TIME_BINS, 500),
    "detour": ("array(detour)", 1, 0.05),
}
_IQR_PER_STDDEV = 1.349


def score_trajectories(raw_flights: DataFrame, min_peers: int = 10) -> DataFrame:
    """Return each flight's anomaly ``score`` and ``rank``, its feature group scores, and the top group as ``reason``.

    The baseline is each feature's median and interquartile range within the flight's peer group, both of which are
    robust to outliers. The peer group is the route if it has at least ``min_peers`` flights. Otherwise it is all
    flights of similar length with the same operator type (airline or not) and the same endpoints known. A feature
    group's score is the root mean square of its robust z-scores, with unobserved time bins counted as zero.

    All flights are returned. Those without a plausible leg have null scores and rank, and reason ``unusable_track``.
    """
    category_keys = f"{operator_code()} = '{OTHER_OPERATOR}', {all_airports_known('origin')}, {all_airports_known('destination')}"
    profiles = materialize(
        trajectory_profiles(raw_flights).selectExpr(
            "row_id",
            "detour",
            _mask_unobserved("offsets"),
            _mask_unobserved("altitudes"),
            f"if({all_airports_known('origin', 'destination')}, xxhash64(origin, destination), NULL) AS route",
            f"xxhash64(floor(2 * log2(length_km)), {category_keys}) AS length_band",
        )
    )
    baselines = Lookup(_compute_peer_baselines(profiles, min_peers), ["peers"])
    for peer_key in ("route", "length_band"):
        joined = baselines.join(
            profiles.withColumnRenamed(peer_key, "peers"), ["row_id"], "left"
        )
        profiles = joined.selectExpr(
            "* EXCEPT (peers, normal)", f"normal AS {peer_key}_normal"
        )

    score_columns = [f"{group}_score" for group in _FEATURE_GROUPS]
    score_structs = ", ".join(
        f"struct({group}_score AS score, '{group}' AS aspect)"
        for group in _FEATURE_GROUPS
    )
    scored = (
        profiles.selectExpr("*", "coalesce(route_normal, length_band_normal) AS normal")
        .selectExpr(
            "row_id",
            "if(route_normal IS NULL, 'similar_length', 'route') AS peer_group",
            *(
                f"{_feature_group_score(group)} AS {group}_score"
                for group in _FEATURE_GROUPS
            ),
        )
        .selectExpr(
            "*",
            f"greatest({score_structs}).aspect AS reason",
            f"sqrt({' + '.join(f'pow({column}, 2)' for column in score_columns)}) AS score",
        )
    )
    score_bucket = "floor(-1e4 * log1p(score))"
    ranked = with_preceding_aggregates(
        scored, [], "score DESC, row_id", score_bucket, totals={"ahead": ("sum", "1")}
    )
    ranked = ranked.selectExpr("* EXCEPT (ahead)", "ahead + 1 AS rank")
    flights = clean_flights(raw_flights).select("row_id", "origin", "destination")
    return flights.join(ranked, "row_id", "left").fillna({"reason": UNUSABLE_TRACK})


def _mask_unobserved(column: str) -> str:
    return f"zip_with({column}, observed, (value, seen) -> if(seen, value, NULL)) AS {column}"


def _compute_peer_baselines(profiles: DataFrame, min_peers: int) -> DataFrame:
    """Compute the quartiles of every feature per peer group, as a ``normal`` struct keyed by ``peers``."""
    fields = []
    for group, (values, length, _) in _FEATURE_GROUPS.items():
        quartiles = (
            f"approx_percentile({values}[{i}], array(0.25, 0.5, 0.75), 200)"
            for i in range(length)
        )
        fields.append(f"array({', '.join(quartiles)}) AS {group}")
    return (
        profiles.selectExpr("*", "explode(array(route, length_band)) AS peers")
        .filter("peers IS NOT NULL")
        .groupBy("peers")
        .agg(
            *exprs(
                f"count(*) >= {min_peers} OR bool_or(peers = length_band) AS usable",
                f"struct({', '.join(fields)}) AS normal",
            )
        )
        .filter("usable")
        .drop("usable")
    )


def _feature_group_score(group: str) -> str:
    values, _, min_stddev = _FEATURE_GROUPS[group]
    robust_stddev = f"greatest((quartile[2] - quartile[0]) / {_IQR_PER_STDDEV}, {double(min_stddev)})"
    squared_z_score = f"coalesce(pow((value - quartile[1]) / {robust_stddev}, 2), 0)"
    squared_z_scores = (
        f"zip_with({values}, normal.{group}, (value, quartile) -> {squared_z_score})"
    )
    return f"sqrt({array_mean(squared_z_scores)})"
