"""Numeric expressions for null and NaN handling, clamping and rounding."""


def is_finite(value: str) -> str:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null. Spark would otherwise propagate NaN through ``max`` and ``sum``."""
    return f"if({is_finite(value)}, {value}, NULL)"


def clamp(value: str, low: object, high: object) -> str:
    """Clamp a non-null value to the range [``low``, ``high``]."""
    return f"least(greatest({value}, {low}), {high})"


def double(number: float) -> str:
    """Format a Python number as a double literal. Spark parses an unsuffixed fractional literal as a decimal."""
    return f"({float(number)!r}D)"


def array_mean(values: str) -> str:
    """Return the mean of a non-empty array of doubles."""
    return (
        f"(aggregate({values}, 0D, (total, value) -> total + value) / size({values}))"
    )


def round_half_up(value: str, scale: int) -> str:
    """Round a non-negative double half up by its binary value, whereas ``round()`` uses its decimal representation."""
    return f"(floor(({value}) * {10**scale} + 0.5D) / {10**scale})"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide two positive integers and round half up, using integer arithmetic to detect ties exactly."""
    return f"(((({numerator}) * {2 * 10**scale} + ({denominator})) div (2 * ({denominator}))) / {10**scale})"
