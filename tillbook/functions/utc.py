"""UTC calendar arithmetic that does not depend on the session's time zone."""

# Durations in microseconds, the resolution of timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def interval_index(micros: str, interval_micros: int) -> str:
    """Return the index of the epoch-aligned interval containing ``micros``; negative before the Unix epoch."""
    return f"(({micros} - pmod({micros}, {interval_micros})) DIV {interval_micros})"


def micros_to_date(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a UTC date."""
    return f"date_from_unix_date(int({interval_index(micros, MICROS_PER_DAY)}))"


def utc_epoch_day(timestamp: str) -> str:
    """Convert a timestamp to the number of UTC days since the Unix epoch."""
    return interval_index(f"unix_micros({timestamp})", MICROS_PER_DAY)


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to a UTC date."""
    return micros_to_date(f"unix_micros({timestamp})")
