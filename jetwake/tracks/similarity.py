"""Approximate nearest-neighbour search over track shapes, implemented as a chain of joins.

Flights are sorted by a Z-order key over their shape coordinates, so that similar ones lie close together. Consecutive
flights are grouped into blocks and those into parent blocks, each with a bounding box, as in a packed R-tree. A busy
route simply gets more blocks, so the fan-out is bounded at every level.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from jetwake.functions import exprs, track
from jetwake.functions.geo import cartesian, is_valid_position
from jetwake.functions.numbers import double
from jetwake.operators.cleaning import clean_with_track_summaries
from jetwake.operators.lookup import Lookup
from jetwake.operators.ordered import with_running_total
from jetwake.settings import EARTH_RADIUS_KM
from jetwake.sources.scratch import materialize

SHAPE_POINTS = 5
FLIGHTS_PER_BLOCK = 16
SLACK_KM, SLACK_FACTOR = 1, 1.25

_AXES = [
    f"{axis}{point_index}" for point_index in range(SHAPE_POINTS) for axis in "xyz"
]
_QUERY_COLUMNS = ("query_row_id", "icao24", "shape")
_MATCH_COLUMNS = ("query_row_id", "match_row_id", "distance_km")
_MATCH_RANK_WINDOW = "PARTITION BY query_row_id ORDER BY distance_km, match_row_id"
_WITHIN_SEARCH_BOUND = (
    f"{double(SLACK_KM)} + {double(SLACK_FACTOR)} * least_km < limit_km"
)


def find_similar_flights(
    queries_raw: DataFrame, history_raw: DataFrame, k: int = 3
) -> DataFrame:
    """For each flight in ``queries_raw``, find the ``k`` most similar flights by other aircraft in ``history_raw``.

    A shape is five evenly spaced track entries, and shape distance is the mean distance between corresponding entries.
    Every match is within 1 km plus 1.25 times the true distance at its rank.

    Each query gets an initial distance bound from its neighbours in the sort order. It then traverses the index top
    down, one join per level, pruning blocks whose bounding box cannot improve the bound by more than that tolerance.
    Each visited block contributes a representative flight as a candidate, which tightens the bound.
    """
    shapes = _extract_shapes(history_raw, searched=True).union(
        _extract_shapes(queries_raw, searched=False)
    )
    ranked_shapes = materialize(
        with_running_total(
            shapes, [], ["grid_key", "searched", "row_id"], "int(searched)"
        )
    )
    levels = _build_index_levels(ranked_shapes.filter("searched"))
    queries = ranked_shapes.filter("NOT searched").withColumnRenamed(
        "row_id", "query_row_id"
    )

    nearest_boundary = f"(before + {FLIGHTS_PER_BLOCK // 2}) DIV {FLIGHTS_PER_BLOCK}"
    seed_blocks = (
        f"explode(array({nearest_boundary} - 1, {nearest_boundary})) AS parent"
    )
    level_results = [
        _search_index_level(
            queries.selectExpr(
                *_QUERY_COLUMNS, seed_blocks, "double('inf') AS limit_km"
            ),
            levels[0],
            k,
        )
    ]
    initial_bounds = (
        level_results[0].filter("rank = 1").select("query_row_id", "limit_km")
    )
    frontier = queries.join(initial_bounds, "query_row_id", "left").selectExpr(
        *_QUERY_COLUMNS, "0L AS parent", "nvl(limit_km, double('inf')) AS limit_km"
    )
    for level in reversed(levels):
        level_results.append(_search_index_level(frontier, level, k))
        frontier = (
            level_results[-1]
            .filter(_WITHIN_SEARCH_BOUND)
            .selectExpr(*_QUERY_COLUMNS, "block AS parent", "limit_km")
        )

    return (
        reduce(DataFrame.union, level_results)
        .filter(f"rank <= {k}")
        .select(*_MATCH_COLUMNS)
        .distinct()
        .selectExpr(
            "query_row_id",
            f"row_number() OVER ({_MATCH_RANK_WINDOW}) AS match_rank",
            "match_row_id",
            "distance_km",
        )
        .filter(f"match_rank <= {k}")
    )


def _extract_shapes(raw: DataFrame, searched: bool) -> DataFrame:
    """Extract the ``shape`` and Z-order key of each flight that has enough valid track entries."""
    valid_entries = f"filter({track.track_entries('latitude', 'longitude')}, it -> {is_valid_position('it.latitude', 'it.longitude')})"
    indexes = range(SHAPE_POINTS)
    sampled_entries = ", ".join(
        f"get(usable, int({index} * (array_size(usable) - 1) div {indexes[-1]}))"
        for index in indexes
    )
    flights = clean_with_track_summaries(
        raw.selectExpr("*", f"{valid_entries} AS usable"),
        f"if(array_size(usable) >= {SHAPE_POINTS}, array({sampled_entries}), NULL) AS picked",
    )
    points = (
        cartesian(f"picked[{index}].latitude", f"picked[{index}].longitude")
        for index in indexes
    )
    shape = _axis_struct(value for point in points for value in point.values())
    return (
        flights.filter("picked IS NOT NULL")
        .selectExpr("row_id", "icao24", f"{shape} AS shape", f"{searched} AS searched")
        .selectExpr("*", f"{_z_order_key()} AS grid_key")
    )


def _axis_struct(values: Iterable[str]) -> str:
    return f"struct({', '.join(f'{value} AS {axis}' for value, axis in zip(values, _AXES))})"


def _z_order_key() -> str:
    """Interleave the 16-bit indexes of 200 m cells on all axes, high bits first, four per axis in each array element."""
    multiplier, mask = (
        sum(1 << bit * stride for bit in range(4))
        for stride in (len(_AXES) - 1, len(_AXES))
    )
    cells = (
        f"bigint((shape.{axis} + {double(EARTH_RADIUS_KM)}) * 5)" for axis in _AXES
    )
    spread_bits = (
        f"((shiftright({cell}, finer) & 15) * {multiplier}L & {mask}L)"
        for cell in cells
    )
    interleaved = " | ".join(
        f"shiftleft({bits}, {axis})" for axis, bits in enumerate(spread_bits)
    )
    return f"transform(array(12, 8, 4, 0), finer -> {interleaved})"


def _build_index_levels(history: DataFrame) -> list[Lookup]:
    """Build the index bottom up from individual flights, with one lookup table per level keyed by ``parent``.

    Each block stores its ``first`` and ``last`` flight by ICAO address, so it can supply a candidate from an aircraft
    other than the query's if it contains one.
    """
    flight = "struct(icao24, row_id, shape)"
    blocks = history.selectExpr(
        "before AS block",
        "shape AS low",
        "shape AS high",
        f"{flight} AS first",
        f"{flight} AS last",
    )
    low, high = (
        _axis_struct(map(template.format, _AXES))
        for template in ("min(low.{})", "max(high.{})")
    )
    aggregations = exprs(
        f"{low} AS low", f"{high} AS high", "min(first) AS first", "max(last) AS last"
    )
    levels = []
    while not levels or levels[-1].size.rows > FLIGHTS_PER_BLOCK:
        levels.append(
            Lookup(
                blocks.selectExpr("*", f"block DIV {FLIGHTS_PER_BLOCK} AS parent"),
                ["parent"],
            )
        )
        blocks = levels[-1].table.groupBy(*exprs("parent AS block")).agg(*aggregations)
    return levels


def _search_index_level(frontier: DataFrame, level: Lookup, k: int) -> DataFrame:
    """Return the children of the frontier blocks that supply a top-``k`` candidate or may contain a better one."""
    children = level.join(frontier, ["query_row_id"]).selectExpr(
        "*", "if(first.icao24 <> icao24, first, last) AS offer"
    )
    with_lower_bounds = _with_mean_distance_km(
        children, "greatest(low.{0} - shape.{0}, shape.{0} - high.{0}, 0D)", "least_km"
    )
    candidates = with_lower_bounds.filter(
        f"offer.icao24 <> icao24 AND {_WITHIN_SEARCH_BOUND}"
    )
    kth_km = f"nth_value(distance_km, {k}) OVER ({_MATCH_RANK_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND {k} FOLLOWING)"
    return materialize(
        _with_mean_distance_km(candidates, "shape.{0} - offer.shape.{0}", "distance_km")
        .selectExpr(
            *_QUERY_COLUMNS,
            "block",
            "least_km",
            "limit_km",
            "offer.row_id AS match_row_id",
            "distance_km",
        )
        .selectExpr(
            "* EXCEPT (limit_km)",
            f"least(limit_km, {kth_km}) AS limit_km",
            f"row_number() OVER ({_MATCH_RANK_WINDOW}) AS rank",
        )
        .filter(f"rank <= {k} OR {_WITHIN_SEARCH_BOUND}")
    )


def _with_mean_distance_km(rows: DataFrame, gap: str, name: str) -> DataFrame:
    """Add the mean great-circle distance over a shape's points, from the difference along each earth-centred axis."""
    diameter = double(2 * EARTH_RADIUS_KM)
    squares = [f"{axis} * {axis}" for axis in _AXES]
    chords = (
        f"sqrt({' + '.join(squares[offset : offset + 3])})"
        for offset in range(0, len(_AXES), 3)
    )
    mean_km = f"({' + '.join(f'asin(least({chord} / {diameter}, 1))' for chord in chords)}) * {diameter} / {SHAPE_POINTS}"
    with_deltas = rows.selectExpr(
        "*", *(f"{gap.format(axis)} AS {axis}" for axis in _AXES)
    )
    # Use explode because a plain column would be inlined into every filter on it, generating code too large to compile.
    return with_deltas.selectExpr(*rows.columns, f"explode(array({mean_km})) AS {name}")
