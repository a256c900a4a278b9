"""Route efficiency and regularity metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.clock import WEEK
from jetwake.functions.labels import all_airports_known, operator_code
from jetwake.operators.cleaning import filter_known_routes, join_clean_flights
from jetwake.operators.delay import ROUTE_KEY, with_delay
from jetwake.operators.distribution import exact_quantiles
from jetwake.operators.ordered import window_totals
from jetwake.operators.trajectory import compute_track_metrics
from jetwake.settings import MIN_ROUTE_FLIGHTS, SLOWER_THAN_USUAL
from jetwake.sources.scratch import materialize

_RATIO_BUCKET = 1e-4
_SKETCH_ACCURACY = 1000


def compute_route_efficiency(
    raw: DataFrame, min_direct_km: float = 50, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Compare travelled and direct distance per route, using only raw tracks whose positions are all valid."""
    metrics = compute_track_metrics(
        raw.filter("estdepartureairport <> estarrivalairport")
    )
    valid_tracks = metrics.filter(
        f"all_on_globe AND distancia_directa_km >= {min_direct_km}"
    )
    distances = materialize(
        filter_known_routes(
            join_clean_flights(valid_tracks, raw, *ROUTE_KEY)
        ).selectExpr(
            *ROUTE_KEY,
            "distancia_directa_km AS direct",
            "distancia_recorrida_km AS travelled",
        )
    )
    totals = distances.groupBy(*ROUTE_KEY).agg(
        *exprs(
            "count(*) AS flights",
            "sum(direct) AS direct_km",
            "sum(travelled) AS travelled_km",
        )
    )
    quantiles = {"median_ratio": 0.5, "p90_ratio": 0.9}
    ratios = exact_quantiles(
        distances, ROUTE_KEY, "travelled / direct", quantiles, _RATIO_BUCKET
    )
    return totals.filter(f"flights >= {min_flights}").join(ratios, list(ROUTE_KEY))


def compute_trailing_route_delay(
    flights: DataFrame, lookback_s: int = WEEK, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Compare each flight's duration with the mean for same-route arrivals in the ``lookback_s`` before departure."""
    known_routes = flights.filter(all_airports_known(*ROUTE_KEY))
    arrivals = known_routes.selectExpr(
        *ROUTE_KEY, "lastseen AS second", "seconds AS weight"
    )
    departures = known_routes.selectExpr(
        "row_id",
        *ROUTE_KEY,
        "CAST(firstseen AS BIGINT) AS second",
        "seconds / 60 AS minutes",
    )
    baseline = f"if(events >= {min_flights}, weight / (60 * events), NULL)"
    return departures.join(
        window_totals(arrivals, departures, ROUTE_KEY, -lookback_s, -1),
        [*ROUTE_KEY, "second"],
    ).selectExpr(
        "row_id",
        *ROUTE_KEY,
        "minutes",
        "events AS history_flights",
        f"{baseline} AS baseline_minutes",
        f"minutes / {baseline} AS ratio",
    )


def estimate_duration_quantiles(
    flights: DataFrame, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Estimate p50, p90 and p99 durations per route, using mergeable sketches with a rank error of about 0.1%."""
    quantiles_expr = (
        f"approx_percentile(seconds, array(0.5, 0.9, 0.99), {_SKETCH_ACCURACY})"
    )
    return (
        flights.filter(all_airports_known(*ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(*exprs("count(*) AS flights", f"{quantiles_expr} AS quantiles"))
        .filter(f"flights >= {min_flights}")
        .selectExpr(
            *ROUTE_KEY,
            "flights",
            "quantiles[0] / 60 AS p50_minutes",
            "quantiles[1] / 60 AS p90_minutes",
            "quantiles[2] / 60 AS p99_minutes",
        )
    )


def compute_operator_regularity(flights: DataFrame) -> DataFrame:
    """Aggregate delays relative to the route mean for each operator, identified by callsign prefix."""
    return (
        with_delay(flights)
        .groupBy(expr(f"{operator_code()} AS operator_code"))
        .agg(
            *exprs(
                "count(*) AS flights",
                "count(DISTINCT icao24) AS aircraft",
                "avg(delay_minutes) AS mean_delay_minutes",
                f"count_if(regularity = '{SLOWER_THAN_USUAL}') AS slow_flights",
            )
        )
    )
