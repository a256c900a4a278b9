"""Plan lookup by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from jetwake.plans import kpis, loads, models, quality, tracks, traffic


def get_all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans in this package, keyed by name."""
    return {
        name: plan
        for module in (loads, kpis, quality, traffic, tracks, models)
        for name, plan in getmembers(module, isfunction)
        if plan.__module__ == module.__name__
    }
