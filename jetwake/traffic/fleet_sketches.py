"""Approximate distinct aircraft per airport over a date range, using daily sketches to avoid rescanning flights."""

from pyspark.sql import DataFrame, SparkSession

from jetwake.functions import exprs
from jetwake.functions.clock import utc_date
from jetwake.functions.labels import all_airports_known
from jetwake.sources.store import Store, Table, read_table

SKETCHES = Table(
    "aircraft_sketches",
    {
        "airport": "string",
        "traffic_date": "date",
        "departures": "bigint",
        "sketch": "binary",
    },
    key=("airport", "traffic_date"),
    partition_by="traffic_date",
)

# HyperLogLog with 2**14 registers has a standard error of 0.8% and uses at most about 16 KB.
_REGISTER_BITS = 14


def store_sketches(flights: DataFrame, store_dir: str) -> None:
    """Write one HyperLogLog sketch of departing aircraft per known airport and day."""
    # Hash the address first, because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64(icao24), {_REGISTER_BITS})"
    store = Store(flights.sparkSession, store_dir)
    store.replace(
        SKETCHES,
        flights.filter(all_airports_known("origin"))
        .groupBy(
            *exprs("origin AS airport", f"{utc_date('firstseen')} AS traffic_date")
        )
        .agg(*exprs("count(*) AS departures", f"{sketch} AS sketch")),
    )
    store.commit()


def estimate_distinct_aircraft(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct aircraft per airport, using only the stored sketches."""
    return (
        read_table(spark, store_dir, SKETCHES)
        .selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(*exprs("airport", "date_add(traffic_date, age) AS traffic_date"))
        .agg(
            *exprs(
                "max(if(age = 0, departures, NULL)) AS departures",
                "max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS aircraft_day",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS aircraft_week",
            )
        )
        .filter("departures IS NOT NULL")
    )
