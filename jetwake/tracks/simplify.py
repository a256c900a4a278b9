"""Track simplification for storage and map rendering.

Uses top-down simplification by time-synchronised distance (Meratnia and de By, 2004). Splitting until an error bound
is met cannot be written as a SQL expression, so it runs on Arrow batches in the tasks that read the tracks.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from jetwake.functions import track
from jetwake.operators.cleaning import clean_raw_rows
from jetwake.settings import EARTH_RADIUS_KM

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplify_tracks(raw: DataFrame, tolerance_km: float = 2) -> DataFrame:
    """Return a subset of each track's points from which the rest can be interpolated to within ``tolerance_km``."""
    tracks = clean_raw_rows(raw).selectExpr(
        "row_id", f"{track.valid_track_points()} AS points"
    )
    return tracks.mapInArrow(
        partial(_simplify_batches, tolerance_km),
        "row_id bigint, epoch_s int, latitude double, longitude double",
    )


def _simplify_batches(
    tolerance_km: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        track_ids, points = (
            batch["points"].value_parent_indices(),
            batch["points"].flatten(),
        )
        point_batch = pa.record_batch(
            [
                batch["row_id"].take(track_ids),
                *(points.field(name) for name in ("time", "latitude", "longitude")),
            ],
            names=["row_id", "epoch_s", "latitude", "longitude"],
        )
        time, lat, lon = (
            column.to_numpy().astype(np.float64) for column in point_batch.columns[1:]
        )
        yield point_batch.filter(
            pa.array(
                _douglas_peucker_mask(
                    track_ids.to_numpy(), time, lat, lon, tolerance_km
                )
            )
        )


def _douglas_peucker_mask(
    track_ids: np.ndarray,
    time: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    tolerance_km: float,
) -> np.ndarray:
    """Return a mask of points to keep in concatenated tracks. Each pass splits all segments that exceed the tolerance."""
    keep = (np.diff(track_ids, prepend=-1) != 0) | (np.diff(track_ids, append=-1) != 0)
    pending = np.flatnonzero(~keep)
    endpoints = np.flatnonzero(keep)
    next_endpoint_idx = np.searchsorted(endpoints, pending)
    left = endpoints[next_endpoint_idx - 1]
    right = endpoints[next_endpoint_idx]
    while pending.size:
        fraction = (time[pending] - time[left]) / (time[right] - time[left])
        delta_lon = lon[right] - lon[left]
        delta_lon -= 360 * np.sign(delta_lon) * (np.abs(delta_lon) > 180)
        interpolated = (
            lat[left] + (lat[right] - lat[left]) * fraction,
            lon[left] + delta_lon * fraction,
        )
        error = _haversine_km(lat[pending], lon[pending], *interpolated)

        is_segment_start = np.diff(left, prepend=-1) != 0
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_error = np.maximum.reduceat(error, segment_starts)[segment_ids]
        split_idx = np.minimum.reduceat(
            np.where(error == max_error, pending, len(track_ids)), segment_starts
        )[segment_ids]
        needs_split = max_error > tolerance_km
        keep[split_idx[needs_split]] = True

        left = np.where(pending > split_idx, split_idx, left)
        right = np.where(pending < split_idx, split_idx, right)
        still_pending = needs_split & (pending != split_idx)
        pending = pending[still_pending]
        left = left[still_pending]
        right = right[still_pending]
    return keep


def _haversine_km(
    from_lat: np.ndarray, from_lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray
) -> np.ndarray:
    lat_term = np.sin(np.radians(to_lat - from_lat) / 2) ** 2
    lon_term = np.sin(np.radians(to_lon - from_lon) / 2) ** 2
    half_chord = np.sqrt(
        np.abs(
            lat_term
            + np.cos(np.radians(from_lat)) * np.cos(np.radians(to_lat)) * lon_term
        )
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chord, 1))
