"""Traffic, congestion, capacity and punctuality KPIs over a star schema. All rankings break ties deterministically."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from jetwake.functions import exprs
from jetwake.functions.clock import HOUR, hour_of_day, period_start
from jetwake.functions.labels import all_airports_known
from jetwake.functions.numbers import clamp, round_half_up, rounded_ratio
from jetwake.operators.cleaning import explode_flight_endpoints
from jetwake.operators.delay import ROUTE_KEY, with_delay
from jetwake.operators.demand import demand_and_capacity
from jetwake.operators.distribution import histogram
from jetwake.operators.lookup import Lookup
from jetwake.settings import CAPACITY_PERCENTILE, MIN_CAPACITY_HOURS, MIN_ROUTE_FLIGHTS
from jetwake.warehouse.star import Star


def warehouse_totals(star: Star) -> DataFrame:
    """Return the number of flights, airports and days in the warehouse."""
    return star.sizes()


def top_airports(star: Star, k: int = 25) -> DataFrame:
    """Return the top ``k`` known airports by total departures and arrivals."""
    return (
        explode_flight_endpoints(star.flights)
        .filter(all_airports_known("airport"))
        .groupBy(expr("airport AS codigo_icao"))
        .agg(
            *exprs(
                "count_if(departs) AS salidas",
                "count_if(NOT departs) AS llegadas",
                "count(*) AS total_operaciones",
            )
        )
        .orderBy(desc("total_operaciones"), "codigo_icao")
        .limit(k)
    )


def top_routes(star: Star, k: int = 25) -> DataFrame:
    """Return the ``k`` most flown routes between known airports, with mean duration and mean distance travelled."""
    mean_minutes = rounded_ratio("sum(seconds)", "60 * count(*)", 1)
    ranked_routes = Lookup(
        star.flights.filter(all_airports_known(*ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(
            *exprs("count(*) AS num_vuelos", f"{mean_minutes} AS duracion_promedio_min")
        )
        .orderBy(desc("num_vuelos"), *ROUTE_KEY)
        .limit(k),
        ROUTE_KEY,
    )
    mean_km = expr(
        f"{round_half_up('avg(distancia_recorrida_km)', 1)} AS distancia_promedio_km"
    )
    return (
        ranked_routes.join(
            star.travelled_on(ranked_routes).groupBy(*ROUTE_KEY).agg(mean_km)
        )
        .select(*ranked_routes.table.columns, "distancia_promedio_km")
        .withColumnsRenamed({"origin": "origen", "destination": "destino"})
        .orderBy(desc("num_vuelos"), "origen", "destino")
        .limit(k)
    )


def hourly_demand(star: Star) -> DataFrame:
    """Count departures by UTC hour of day across all dates and airports, including unknown airports."""
    return (
        star.flights.groupBy(expr(f"{hour_of_day('firstseen')} AS hora_del_dia"))
        .agg(expr("count(*) AS num_despegues"))
        .orderBy("hora_del_dia")
    )


def airport_hour_peaks(star: Star, k: int = 25) -> DataFrame:
    """Return the top ``k`` (known airport, UTC hour of day) pairs by departure count."""
    return (
        star.flights.filter(all_airports_known("origin"))
        .groupBy(
            *exprs(
                "origin AS aeropuerto", f"{hour_of_day('firstseen')} AS hora_del_dia"
            )
        )
        .agg(expr("count(*) AS num_despegues"))
        .orderBy(desc("num_despegues"), "aeropuerto", "hora_del_dia")
        .limit(k)
    )


def weekday_demand(star: Star) -> DataFrame:
    """Count flights by day of week, starting on Monday and including unknown airports."""
    return (
        star.flights.groupBy("nombre_dia", "dia_semana", "es_fin_de_semana")
        .agg(expr("count(*) AS num_vuelos"))
        .orderBy("dia_semana")
    )


def capacity_saturation(
    star: Star,
    k: int = 50,
    percentile: int = CAPACITY_PERCENTILE,
    min_hours: int = MIN_CAPACITY_HOURS,
) -> DataFrame:
    """Return the top ``k`` hourly airport slots by ratio of departures to estimated capacity."""
    saturation_index = rounded_ratio(
        "100 * demand", "CAST(round(100 * capacity) AS BIGINT)", 2
    )
    return (
        demand_and_capacity(star.flights, percentile, min_hours)
        .selectExpr(
            "airport AS aeropuerto",
            f"{period_start('hour', HOUR)} AS franja_horaria",
            "demand AS demanda",
            "capacity AS capacidad_estimada",
            f"{saturation_index} AS indice_saturacion",
            "demand > capacity AS saturado",
        )
        .orderBy(desc("indice_saturacion"), "aeropuerto", "franja_horaria")
        .limit(k)
    )


def saturated_slots(star: Star, k: int = 50) -> DataFrame:
    """Filter the top ``k`` slots from ``capacity_saturation`` to those where demand exceeded capacity."""
    return capacity_saturation(star, k).filter("saturado")


def relative_delay(
    star: Star, min_flights: int = MIN_ROUTE_FLIGHTS, ordered: bool = True
) -> DataFrame:
    """Compare each flight's duration with its route mean. If ``ordered``, sort by descending absolute deviation."""
    delays = with_delay(star.flights, min_flights).selectExpr(
        "origin AS origen",
        "destination AS destino",
        "icao24",
        "callsign",
        "hora_salida",
        "hora_llegada",
        "duracion_minutos",
        "route_minutes AS duracion_promedio_ruta",
        "delay_minutes AS retraso_relativo_minutos",
        "regularity AS clasificacion",
    )
    if not ordered:
        return delays
    return delays.orderBy(
        expr("-abs(retraso_relativo_minutos)"), "icao24", "hora_salida", "hora_llegada"
    )


def top_delays(
    star: Star, k: int = 50, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Return the ``k`` flights whose duration deviates most from their route mean, in either direction."""
    return relative_delay(star, min_flights).limit(k)


def delay_class_counts(star: Star, min_flights: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    """Count flights by delay class: slower than, faster than or typical for their route."""
    delays = relative_delay(star, min_flights, ordered=False)
    return delays.groupBy("clasificacion").agg(expr("count(*) AS num_vuelos"))


def delay_histogram(star: Star, bins: int = 50, clip_minutes: int = 120) -> DataFrame:
    """Return a histogram of relative delays, clipped to +/- ``clip_minutes``."""
    return histogram(
        with_delay(star.flights),
        clamp("delay_minutes", -clip_minutes, clip_minutes),
        bins,
    )


KPIS: dict[str, Callable[..., DataFrame]] = {
    kpi.__name__: kpi
    for kpi in (
        warehouse_totals,
        top_airports,
        top_routes,
        hourly_demand,
        airport_hour_peaks,
        weekday_demand,
        capacity_saturation,
        saturated_slots,
        relative_delay,
        top_delays,
        delay_class_counts,
        delay_histogram,
    )
}


def run_kpi(name: str, star: Star, **parameters: object) -> DataFrame:
    """Compute the named KPI on a stored or derived star schema."""
    if name not in KPIS:
        raise ValueError(
            f"There is no KPI called {name!r}; choose from {', '.join(KPIS)}"
        )
    return KPIS[name](star, **parameters)
