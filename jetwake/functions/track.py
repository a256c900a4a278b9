"""Expressions over a flight's ``track`` array.

They reference individual fields such as ``track.latitude`` to enable nested column pruning in Parquet.
"""

from collections.abc import Sequence

from jetwake.functions.geo import is_valid_position
from jetwake.functions.numbers import finite_or_null


def length(field: str = "onground") -> str:
    """Count the track entries (0 for a null track). Any field works; prefer the smallest or one already being read."""
    return f"coalesce(array_size(track.{field}), 0)"


def first_track_value(field: str) -> str:
    """Return a field of the first track entry, or null if it is missing or non-finite or the track is empty."""
    return finite_or_null(f"try_element_at(track.{field}, 1)")


def last_track_value(field: str) -> str:
    """Return a field of the last track entry, or null if it is missing or non-finite or the track is empty."""
    return finite_or_null(f"try_element_at(track.{field}, -1)")


def track_entries(*fields: str) -> str:
    """Select the given fields from each track entry, preserving array order."""
    return "arrays_zip(" + ", ".join(f"track.{field}" for field in fields) + ")"


def array_tail(array: str) -> str:
    """Drop the array's first element. Zipping the result with the original gives consecutive pairs."""
    return f"slice({array}, 2, array_size({array}))"


def sorted_track_entries(fields: Sequence[str], predicate: str) -> str:
    """Filter track entries, then sort and deduplicate them by time, keeping the first occurrence of each time.

    ``predicate`` is a SQL condition on ``entry``. Null times are dropped. Elements have ``time`` and the given fields.
    """
    field_refs = ", ".join(f"track.{field}" for field in fields)
    indexed_entries = (
        f"arrays_zip(track.time, sequence(1, array_size(track.time)), {field_refs})"
    )
    sorted_entries = f"sort_array(filter({indexed_entries}, entry -> entry.time IS NOT NULL AND {predicate}))"
    deduplicated = "filter(ordered, (entry, place) -> place = 0 OR entry.time <> ordered[place - 1].time)"
    # The one-element array binds the sorted entries to a lambda variable, so the sort runs once instead of per entry.
    return f"transform(array({sorted_entries}), ordered -> {deduplicated})[0]"


def valid_track_points(*extra_fields: str) -> str:
    """Return the track entries with valid coordinates, sorted and deduplicated by time."""
    return sorted_track_entries(
        ("latitude", "longitude", *extra_fields),
        is_valid_position("entry.latitude", "entry.longitude"),
    )
