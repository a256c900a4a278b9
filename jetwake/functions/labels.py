"""Codes and labels derived from the export's columns."""

from string import ascii_lowercase, ascii_uppercase

from jetwake import settings

OTHER_OPERATOR = "OTHER"


def airport_or_unknown(code: str) -> str:
    """Replace a null estimated airport with the unknown placeholder, so the flight still counts as traffic."""
    return f"coalesce({code}, '{settings.UNKNOWN_AIRPORT}')"


def all_airports_known(*airports: str) -> str:
    """Check that none of the airports is the unknown placeholder."""
    return (
        "("
        + " AND ".join(
            f"{airport} <> '{settings.UNKNOWN_AIRPORT}'" for airport in airports
        )
        + ")"
    )


def airport_confidence(
    distance_metres: str,
    candidate_count: str,
    high_metres: int = settings.HIGH_CONFIDENCE_METRES,
    medium_metres: int = settings.MEDIUM_CONFIDENCE_METRES,
) -> str:
    """Classify confidence in an estimated airport by distance to the track endpoint and number of other candidates."""
    return f"""
        CASE WHEN {distance_metres} <= {high_metres} AND {candidate_count} <= {settings.HIGH_CONFIDENCE_CANDIDATES}
                 THEN '{settings.HIGH_CONFIDENCE}'
             WHEN {distance_metres} <= {medium_metres} THEN '{settings.MEDIUM_CONFIDENCE}'
             WHEN {distance_metres} > {medium_metres} THEN '{settings.LOW_CONFIDENCE}'
             ELSE '{settings.NO_CONFIDENCE_DATA}' END"""


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters only. Unlike ``upper``, this never maps non-ASCII characters to ASCII."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def trimmed_callsign(callsign: str = "callsign") -> str:
    """Trim the callsign, returning null if the result is empty."""
    return f"nullif(trim({callsign}), '')"


def operator_code(callsign: str = "callsign") -> str:
    """Return the callsign's three-letter airline prefix, or ``OTHER_OPERATOR`` for registrations and invalid values."""
    prefix = f"regexp_extract({callsign}, r'\\A *([A-Za-z]{{3}})[0-9][A-Za-z0-9]{{0,4}} *\\z', 1)"
    return f"coalesce(nullif({ascii_upper(prefix)}, ''), '{OTHER_OPERATOR}')"
