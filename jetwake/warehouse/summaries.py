"""Star schema aggregates: post-load control totals and a cube for ad hoc analysis."""

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.warehouse.star import Star


def compute_totals_by_origin(star: Star) -> DataFrame:
    """Compute control totals by date and origin airport."""
    return star.flights.groupBy(*exprs("fecha", "origin AS origen")).agg(
        *exprs(
            "count(*) AS vuelos",
            "count(DISTINCT destination) AS destinos",
            "sum(seconds) / 60 AS minutos",
            "sum(num_puntos_track) AS puntos",
            "coalesce(sum(distancia_recorrida_km), 0) AS km",
        )
    )


def compute_totals_by_file(star: Star) -> DataFrame:
    """Compute control totals by date and source file."""
    return star.flights.groupBy("fecha", "archivo_origen").agg(
        *exprs(
            "count(*) AS vuelos",
            "count(DISTINCT origin) AS origenes",
            "sum(seconds) / 60 AS minutos",
            "sum(num_puntos_track) AS puntos",
        )
    )


def traffic_cube(star: Star) -> DataFrame:
    """Build a traffic cube over date, origin and origin confidence, where null marks a rolled-up dimension.

    Flights are pre-aggregated to one row per aircraft and cell, so the cube expands fewer rows. The star schema
    tables are also registered as temporary views, which remain available for ad hoc SQL.
    """
    star.register_views()
    return (
        star.flights.groupBy(
            *exprs("fecha", "origin AS origen", "calidad_origen", "icao24")
        )
        .agg(*exprs("count(*) AS flown", "sum(duracion_minutos) AS minutes"))
        .cube("fecha", "origen", "calidad_origen")
        .agg(
            *exprs(
                "sum(flown) AS flights",
                "count(DISTINCT icao24) AS aircraft",
                "sum(minutes) / sum(flown) AS mean_minutes",
            )
        )
    )
