"""Geospatial expressions on a spherical Earth model. Angles are in degrees and distances in kilometres."""

from jetwake.functions.numbers import double, is_finite
from jetwake.settings import EARTH_RADIUS_KM

_RADIUS = double(EARTH_RADIUS_KM)


def is_valid_position(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Check that both coordinates are non-null and within range."""
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180)"


def haversine_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    """Return the great-circle distance, or null if any coordinate is null or non-finite. Never returns NaN."""
    lat_term = f"pow(sin(radians({to_lat} - ({from_lat})) / 2), 2)"
    lon_term = f"pow(sin(radians({to_lon} - ({from_lon})) / 2), 2)"
    half_chord = f"sqrt(abs({lat_term} + cos(radians({from_lat})) * cos(radians({to_lat})) * {lon_term}))"
    all_finite = is_finite(f"{from_lat} + {from_lon} + {to_lat} + {to_lon}")
    return f"if({all_finite}, 2 * {_RADIUS} * asin(least({half_chord}, 1)), NULL)"


def km_between(start: str, end: str) -> str:
    """Return the great-circle distance between two structs with ``latitude`` and ``longitude`` fields."""
    return haversine_km(
        f"{start}.latitude", f"{start}.longitude", f"{end}.latitude", f"{end}.longitude"
    )


def bearing(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    """Return the initial great-circle bearing, measured clockwise from north."""
    lat1 = f"radians({from_lat})"
    lat2 = f"radians({to_lat})"
    delta_lon = f"radians({to_lon} - ({from_lon}))"
    north_component = (
        f"cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_lon})"
    )
    return f"degrees(atan2(sin({delta_lon}) * cos({lat2}), {north_component}))"


def wrap_degrees(angle: str) -> str:
    """Normalise an angle at most 360 degrees out of range to [-180, 180). In-range angles lose no precision."""
    return f"({angle} + CASE WHEN {angle} >= 180 THEN -360 WHEN {angle} < -180 THEN 360 ELSE 0 END)"


def longitude_delta(from_lon: str, to_lon: str) -> str:
    """Return the signed longitude difference, crossing the antimeridian when that is shorter."""
    delta = f"({to_lon} - ({from_lon}))"
    return f"if(abs({delta}) > 180, {delta} - 360 * signum({delta}), {delta})"


def cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, str]:
    """Return Earth-centred ``x``, ``y`` and ``z``, which avoid grid discontinuities at the antimeridian and poles."""
    parallel_radius = f"{_RADIUS} * cos(radians({latitude}))"
    return {
        "x": f"({parallel_radius} * cos(radians({longitude})))",
        "y": f"({parallel_radius} * sin(radians({longitude})))",
        "z": f"({_RADIUS} * sin(radians({latitude})))",
    }
