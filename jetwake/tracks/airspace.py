"""Traffic aggregations by grid cell and airspace sector."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs, track
from jetwake.functions.clock import (
    DAY,
    HOUR,
    epoch_day_to_date,
    period_index,
    period_start,
    utc_timestamp,
)
from jetwake.functions.geo import km_between
from jetwake.functions.numbers import is_finite
from jetwake.operators.cleaning import (
    clean_raw_rows,
    join_clean_flights,
    filter_valid_rows,
)
from jetwake.operators.demand import estimate_capacity
from jetwake.operators.spatial import SectorIndex
from jetwake.operators.trajectory import explode_track_legs
from jetwake.settings import COVERAGE_GAP_S, JUMP_KMH
from jetwake.sources.scratch import materialize, materialize_with_metrics

_MAP_CELL = (
    "int(floor(point.latitude)) AS lat_cell",
    "int(floor(point.longitude)) AS lon_cell",
)
_LEG_DURATION_S = "(bigint(next.time) - point.time)"


def density_grid(
    raw: DataFrame, band_m: int = 3000, ceiling_m: int = 21000, max_gap_s: int = 600
) -> DataFrame:
    """Aggregate airborne point count, flight count and flight time by one-degree cell and altitude band."""
    flight_cell_stats = (
        explode_track_legs(raw, "altitude", "onground")
        .filter(
            f"point.altitude >= 0 AND point.altitude < {ceiling_m} AND point.onground IS NOT TRUE"
        )
        .groupBy(
            "row_id",
            *exprs(*_MAP_CELL, f"int(floor(point.altitude / {band_m})) AS band"),
        )
        .agg(
            *exprs(
                "count(*) AS points",
                f"sum(if({_LEG_DURATION_S} <= {max_gap_s}, {_LEG_DURATION_S}, 0)) AS flight_s",
            )
        )
    )
    return (
        join_clean_flights(flight_cell_stats, raw)
        .groupBy("lat_cell", "lon_cell", "band")
        .agg(
            *exprs(
                "sum(points) AS points",
                "count(*) AS flights",
                "sum(flight_s) AS flight_s",
            )
        )
    )


def find_busy_corridors(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the directed transitions between one-degree cells that make up at least ``min_share`` of the total.

    The counts are exact. The grid bounds the number of cell pairs, so partial aggregation shuffles as little data
    as a frequent-items sketch would, without needing a final single-task merge.
    """
    endpoint_columns = {
        "from_lat": "point.latitude",
        "from_lon": "point.longitude",
        "to_lat": "next.latitude",
        "to_lon": "next.longitude",
    }
    transitions = (
        explode_track_legs(clean_raw_rows(raw))
        .selectExpr(
            *(
                f"CAST(floor({degrees}) AS INT) AS {name}"
                for name, degrees in endpoint_columns.items()
            )
        )
        .filter("from_lat <> to_lat OR from_lon <> to_lon")
    )
    pair_counts = transitions.groupBy(*endpoint_columns).agg(expr("count(*) AS moves"))
    counts, total = materialize_with_metrics(pair_counts, "coalesce(sum(moves), 0)")
    return counts.selectExpr("*", f"{total}L AS total_moves").filter(
        f"moves >= {min_share} * total_moves"
    )


def find_coverage_gaps(raw: DataFrame, gap_s: int = COVERAGE_GAP_S) -> DataFrame:
    """Return the one-degree cells with airborne coverage gaps, where an additional receiver would help most."""
    leg_stats = (
        explode_track_legs(raw, "onground")
        .filter("next IS NOT NULL AND point.onground IS NOT TRUE")
        .groupBy("row_id", *exprs(*_MAP_CELL))
        .agg(
            *exprs(
                "count(*) AS legs",
                f"count_if({_LEG_DURATION_S} > {gap_s}) AS gaps",
                f"sum(if({_LEG_DURATION_S} > {gap_s}, {_LEG_DURATION_S}, 0)) AS unheard_s",
            )
        )
    )
    return (
        join_clean_flights(leg_stats, raw)
        .groupBy("lat_cell", "lon_cell")
        .agg(
            *exprs(
                "count(*) AS flights",
                "count_if(gaps > 0) AS flights_lost",
                "sum(gaps) / sum(legs) AS gap_share",
                "sum(unheard_s) AS unheard_s",
            )
        )
        .filter("flights_lost > 0")
    )


def sector_crossings(raw: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each run of a flight's consecutive points within one sector, with its entry and exit time."""
    return _find_sector_runs(raw, sectors).select(
        "row_id", "sector_id", "entry_time", "exit_time", "points"
    )


def count_sector_handovers(
    raw: DataFrame, sectors: DataFrame, max_gap_s: int = COVERAGE_GAP_S
) -> DataFrame:
    """Count total and peak-hour handovers, where a flight exits one sector and its next point is in another.

    Legs that span a coverage gap or an implausible position jump are excluded, since other sectors may lie between.
    """
    runs = materialize(_find_sector_runs(raw, sectors))
    sector_exits = runs.filter(
        f"onward_s <= {max_gap_s} AND onward_km * 3600 <= {JUMP_KMH} * onward_s"
    ).selectExpr(
        "row_id", "first_place + points AS place", "sector_id AS from_sector_id"
    )
    sector_entries = runs.selectExpr(
        "row_id", "first_place AS place", "sector_id AS to_sector_id", "entry_time"
    )
    return (
        sector_exits.join(sector_entries, ["row_id", "place"])
        .groupBy(
            *exprs("from_sector_id", "to_sector_id", period_index("entry_time", HOUR))
        )
        .agg(expr("count(*) AS in_hour"))
        .groupBy("from_sector_id", "to_sector_id")
        .agg(*exprs("sum(in_hour) AS handovers", "max(in_hour) AS peak_hour_handovers"))
    )


def compute_sector_peak_occupancy(crossings: DataFrame) -> DataFrame:
    """Compute each sector's daily peak of concurrent flights and its first occurrence from ``sector_crossings``.

    This tracks controller workload more closely than the hourly count. Crossings are split at midnight and entries
    and exits are aggregated per second, so the running total can be partitioned by sector and day.
    """
    days = (
        f"sequence({period_index('entry_time', DAY)}, {period_index('exit_time', DAY)})"
    )
    start_s = f"greatest(entry_time, day * {DAY})"
    end_exclusive_s = f"least(exit_time + 1L, (day + 1) * {DAY})"
    return (
        crossings.selectExpr("*", f"explode({days}) AS day")
        .selectExpr(
            "sector_id",
            "day",
            f"stack(2, {start_s}, 1, {end_exclusive_s}, -1) AS (second, change)",
        )
        .groupBy("sector_id", "day", "second")
        .agg(expr("sum(change) AS change"))
        .selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY sector_id, day ORDER BY second) AS inside",
        )
        .groupBy("sector_id", "day")
        .agg(
            expr("max(struct(inside, -second AS earliness)) AS peak"),
            expr(f"sum(change * (day * {DAY} - second)) AS flight_s"),
        )
        .selectExpr(
            "sector_id",
            f"{epoch_day_to_date('day')} AS traffic_date",
            "peak.inside AS peak_flights",
            f"{utc_timestamp('-peak.earliness')} AS peak_time",
            "flight_s",
        )
    )


def compute_sector_saturation(raw: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compare distinct flights per sector and clock hour with capacity, estimated the same way as for airports."""
    entries = (
        filter_valid_rows(raw)
        .selectExpr(
            "row_id",
            f"inline({track.track_entries('time', 'latitude', 'longitude', 'altitude')})",
        )
        .filter("time IS NOT NULL")
    )
    located_entries = SectorIndex(sectors).locate(entries, ["row_id"])
    hourly_flights = located_entries.selectExpr(
        "row_id", "sector_id", f"{period_index('time', HOUR)} AS hour"
    ).distinct()
    demand = materialize(
        join_clean_flights(hourly_flights, raw)
        .groupBy("sector_id", "hour")
        .agg(expr("count(*) AS demand"))
    )
    return demand.join(
        estimate_capacity(demand, "sector_id"), "sector_id", "left"
    ).selectExpr(
        "sector_id",
        f"{period_start('hour', HOUR)} AS hour_start",
        "demand",
        "capacity",
        "demand / capacity AS saturation",
        "demand > capacity AS saturated",
    )


def _find_sector_runs(raw: DataFrame, sectors: DataFrame) -> DataFrame:
    """Find runs of consecutive points within a sector, shuffling only the first and last point of each run."""
    index = SectorIndex(sectors)
    with_neighbours = (
        f"arrays_zip(array_prepend(points, NULL), points, {track.array_tail('points')})"
    )
    positions = (
        filter_valid_rows(raw)
        .selectExpr(
            "row_id",
            f"filter({track.valid_track_points('altitude')}, point -> {is_finite('point.altitude')}) AS points",
        )
        .selectExpr("row_id", f"posexplode({with_neighbours}) AS (place, three)")
        .selectExpr(
            "row_id",
            "place",
            "three.`0` AS previous",
            "three.points AS point",
            "three.`2` AS next",
        )
    )
    neighbours = (
        index.locate(positions.selectExpr("*", "point.*"), ["row_id"])
        .selectExpr(
            "* EXCEPT (sector_id)",
            "sector_id AS crossed",
            "explode(array(false, true)) AS leaves",
        )
        .selectExpr(
            "row_id",
            "crossed",
            "place",
            "point",
            "leaves",
            "if(leaves, next, previous) AS neighbour",
        )
    )
    window = "OVER (PARTITION BY row_id ORDER BY crossed, place, leaves)"
    runs = (
        index.outside(neighbours.selectExpr("*", "neighbour.*"), "crossed", ["row_id"])
        .selectExpr(
            "row_id",
            "crossed",
            "place",
            "leaves",
            "point.time AS exit_time",
            "bigint(neighbour.time) - point.time AS onward_s",
            f"{km_between('point', 'neighbour')} AS onward_km",
        )
        .selectExpr(
            "*",
            f"lag(exit_time) {window} AS entry_time",
            f"lag(place) {window} AS first_place",
        )
        .filter("leaves")
        .selectExpr(
            "* EXCEPT (crossed, place, leaves)",
            "crossed AS sector_id",
            "place - first_place + 1 AS points",
        )
    )
    return join_clean_flights(runs, raw)
