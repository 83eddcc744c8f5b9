"""Durations between ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000


def micros_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in microseconds."""
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in whole seconds, rounded towards negative infinity."""
    return floor_divide(micros_between(start, end), MICROS_PER_SECOND)


def epoch_micros(timestamp: str) -> str:
    """Return microseconds since the Unix epoch."""
    return micros_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp)


def floor_divide(dividend: str, divisor: int) -> str:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return f"(({dividend} - pmod({dividend}, {divisor}L)) DIV {divisor}L)"
