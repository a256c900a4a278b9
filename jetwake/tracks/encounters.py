"""Detection of close encounters between aircraft using a spatiotemporal self-join."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs, track
from jetwake.functions.geo import cartesian, is_valid_position
from jetwake.functions.numbers import double, is_finite
from jetwake.operators.cleaning import clean_raw_rows
from jetwake.operators.lookup import Lookup
from jetwake.operators.spatial import explode_nearby_cells
from jetwake.settings import EARTH_RADIUS_KM
from jetwake.sources.scratch import materialize

# Proximity thresholds: 5 nautical miles horizontally, about 1,000 feet vertically and 30 seconds.
CLOSE_KM, CLOSE_M, CLOSE_S = 9.26, 300, 30
CROWDED_ENTRIES = 4096

_CHORD_KM = 2 * EARTH_RADIUS_KM * math.sin(CLOSE_KM / (2 * EARTH_RADIUS_KM))
_PROXIMITY_THRESHOLDS = {
    "time": CLOSE_S,
    "altitude": CLOSE_M,
    **dict.fromkeys("xyz", _CHORD_KM),
}

# Bin sizes for three grids. Sub-blocks (the "room" columns) divide blocks evenly. Cells are small enough that any two
# entries in one are within the thresholds: 1.75 is slightly more than the diagonal of a unit cube.
_BLOCK_SIZES = {"time": 360, **dict.fromkeys("xyz", 120)}
_SUBBLOCK_SIZES = {"time": 120, "altitude": 1500, **dict.fromkeys("xyz", 60)}
_CELL_SIZES = {
    "time": CLOSE_S + 1,
    "altitude": CLOSE_M,
    **dict.fromkeys("xyz", _CHORD_KM / 1.75),
}
_ENTRY_COLUMNS = ("row_id", "icao24", "time")


def close_encounters(raw: DataFrame, floor_m: float = 3000) -> DataFrame:
    """Return the flights that came close to another aircraft at or above ``floor_m``, with the encounter times.

    Entries are binned into space-time blocks, and the probe side is replicated to the few blocks within range. Sparse
    blocks use a semi join that stops at the first match. Dense blocks are processed per cell to avoid an all-pairs
    comparison. Both paths are exact.
    """
    entries = _get_entries_above_altitude(raw, floor_m)
    candidates = entries.selectExpr(
        "*", f"{_hash_grid_key(_grid_indexes(_BLOCK_SIZES))} AS block"
    )
    probes = _replicate_to_nearby_cells(entries, "block", _BLOCK_SIZES)
    dense_blocks = Lookup(
        candidates.groupBy("block")
        .count()
        .filter(f"count > {CROWDED_ENTRIES}")
        .drop("count"),
        ["block"],
    )
    if dense_blocks.size.rows:
        sparse_inputs = (
            dense_blocks.join(df, _ENTRY_COLUMNS, "left_anti")
            for df in (probes, candidates)
        )
        dense_inputs = (
            dense_blocks.join(df, _ENTRY_COLUMNS, "left_semi")
            for df in (probes, candidates)
        )
        matches = _proximity_semi_join(*sparse_inputs, ["block"]).union(
            _find_encounters_in_dense_blocks(*dense_inputs)
        )
    else:
        matches = _proximity_semi_join(probes, candidates, ["block"])
    return matches.groupBy("row_id", "icao24").agg(
        *exprs(
            "int(count(DISTINCT time)) AS exposed_times",
            "min(time) AS first_time",
            "max(time) AS last_time",
        )
    )


def _get_entries_above_altitude(raw: DataFrame, floor_m: float) -> DataFrame:
    positions = (
        clean_raw_rows(raw)
        .selectExpr(
            "row_id",
            "icao24",
            f"{track.track_entries('time', 'latitude', 'longitude', 'altitude')} AS entries",
        )
        .selectExpr("row_id", "icao24", "inline_outer(entries)")
        .filter(
            f"time IS NOT NULL AND {is_valid_position()} AND {is_finite('altitude')} AND altitude >= {floor_m}"
        )
    )
    return materialize(positions).selectExpr(
        *_ENTRY_COLUMNS,
        "altitude",
        *(f"{value} AS {axis}" for axis, value in cartesian().items()),
    )


def _proximity_semi_join(
    probes: DataFrame, candidates: DataFrame, join_keys: Iterable[str]
) -> DataFrame:
    is_close = _close(
        {
            axis: f"abs(double(own.{axis}) - other.{axis})"
            for axis in _PROXIMITY_THRESHOLDS
        }
    )
    join_conditions = exprs(
        *(f"own.{column} = other.{column}" for column in join_keys),
        is_close,
        "own.icao24 <> other.icao24",
    )
    return (
        probes.alias("own")
        .join(candidates.hint("merge").alias("other"), join_conditions, "left_semi")
        .selectExpr(*_ENTRY_COLUMNS)
    )


def _find_encounters_in_dense_blocks(
    probes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Find encounters per cell. Entries in a cell with multiple aircraft match without a distance check.

    The remaining probes are replicated to the sub-blocks within range and compared with the bounding box of each
    cell there (a bounded number). Individual entries are compared only in cells whose box is close enough.
    """
    cell_keys = [f"cell_{axis}" for axis in _CELL_SIZES]
    cell_exprs = [
        f"{index} AS {name}"
        for index, name in zip(_grid_indexes(_CELL_SIZES), cell_keys)
    ]
    probes = probes.selectExpr("*", *cell_exprs)
    candidates = candidates.selectExpr("*", *cell_exprs)
    extents = (
        f"{bound}({axis}) AS {bound}_{axis}"
        for axis in ("icao24", *_CELL_SIZES)
        for bound in ("min", "max")
    )
    cell_bounds = materialize(
        candidates.groupBy(
            expr(f"{_hash_grid_key(_grid_indexes(_SUBBLOCK_SIZES))} AS room"),
            *cell_keys,
        ).agg(*exprs(*extents))
    )
    shared_cells = Lookup(
        cell_bounds.filter("min_icao24 <> max_icao24").selectExpr(*cell_keys), cell_keys
    )

    same_block_conditions = (
        f"floor(room_{axis} / {size // _SUBBLOCK_SIZES[axis]}) = block_{axis}"
        for axis, size in _BLOCK_SIZES.items()
    )
    subblock_probes = _replicate_to_nearby_cells(
        shared_cells.join(probes, _ENTRY_COLUMNS, "left_anti").drop(*cell_keys),
        "room",
        _SUBBLOCK_SIZES,
    )
    subblock_probes = subblock_probes.filter(" AND ".join(same_block_conditions))
    bbox_distance = "greatest(min_{0} - double({0}), double({0}) - max_{0}, 0)"
    is_close = _close({axis: bbox_distance.format(axis) for axis in _CELL_SIZES})
    probe_cell_pairs = subblock_probes.join(cell_bounds.hint("merge"), "room").filter(
        f"{is_close} AND (icao24 <> min_icao24 OR icao24 <> max_icao24)"
    )
    same_cell_matches = shared_cells.join(
        probes, _ENTRY_COLUMNS, "left_semi"
    ).selectExpr(*_ENTRY_COLUMNS)
    return same_cell_matches.union(
        _proximity_semi_join(
            probe_cell_pairs, candidates.drop("row_id").distinct(), cell_keys
        )
    )


def _replicate_to_nearby_cells(
    entries: DataFrame, name: str, grid: Mapping[str, float]
) -> DataFrame:
    """Replicate each entry to every grid cell within the proximity thresholds, adding the cell's key and indexes."""
    for axis, size in grid.items():
        entries = explode_nearby_cells(
            entries, f"{name}_{axis}", axis, _PROXIMITY_THRESHOLDS[axis], size
        )
    return entries.selectExpr(
        "*", f"{_hash_grid_key(f'{name}_{axis}' for axis in grid)} AS {name}"
    )


def _grid_indexes(grid: Mapping[str, float]) -> list[str]:
    return [f"floor({axis} / {double(size)})" for axis, size in grid.items()]


def _hash_grid_key(indexes: Iterable[str]) -> str:
    """Hash the indexes into one join key, which sorts faster than a composite key. Collisions only add comparisons."""
    return f"xxhash64({', '.join(indexes)})"


def _close(gap: Mapping[str, str]) -> str:
    chord_squared = " + ".join(f"pow({gap[axis]}, 2)" for axis in "xyz")
    return f"{gap['altitude']} < {CLOSE_M} AND {gap['time']} <= {CLOSE_S} AND {chord_squared} < {double(_CHORD_KM**2)}"
