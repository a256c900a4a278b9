"""UTC date and time expressions for epoch seconds, independent of the session time zone and host locale."""

from jetwake.settings import DAY_NAMES

HOUR = 3_600
DAY = 86_400
WEEK = 604_800

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_timestamp(seconds: str) -> str:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` representing UTC."""
    return f"({_EPOCH} + CAST({seconds} AS INTERVAL SECOND))"


def epoch_seconds(timestamp: str, data_type: str = "BIGINT") -> str:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch seconds. A decimal ``data_type`` preserves fractional seconds."""
    return f"CAST({timestamp} - {_EPOCH} AS {data_type})"


def period_index(seconds: str, period_seconds: int) -> str:
    """Return the number of whole periods since the epoch, e.g. calendar hours for ``HOUR`` or UTC days for ``DAY``."""
    return f"floor(({seconds}) / {period_seconds})"


def period_start(index: str, period_seconds: int) -> str:
    """Return the start timestamp of the period with the given index."""
    return utc_timestamp(f"({index}) * {period_seconds}")


def epoch_day_to_date(epoch_day: str) -> str:
    """Convert days since the epoch to a date."""
    return f"date_from_unix_date(CAST({epoch_day} AS INT))"


def utc_date(seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return epoch_day_to_date(period_index(seconds, DAY))


def hour_of_day(seconds: str) -> str:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return f"CAST(pmod({seconds}, {DAY}) div {HOUR} AS INT)"


def is_weekend(date: str) -> str:
    """Check whether the date is a Saturday or Sunday."""
    return f"(weekday({date}) >= 5)"


def day_name(date: str, language: str = "es") -> str:
    """Return the date's weekday name in ``language``, which must be a key of ``DAY_NAMES``."""
    names = ", ".join(f"'{name}'" for name in DAY_NAMES[language])
    return f"array({names})[weekday({date})]"
