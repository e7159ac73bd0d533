"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_HOURS_PER_DAY = 24
_MICROS_PER_SECOND = 1_000_000


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def epoch_hour_to_date(hour: Column) -> Column:
    """Return the UTC date of an ``epoch_hour``."""
    return F.date_from_unix_date(F.floor(hour / _HOURS_PER_DAY).cast("int"))


def hour_of_day(hour: Column) -> Column:
    """Return the UTC hour of day (0 to 23) of an ``epoch_hour``."""
    return F.pmod(hour, F.lit(_HOURS_PER_DAY)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return epoch_hour_to_date(epoch_hour(timestamp))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end``, truncated to whole seconds."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros, F.lit(_MICROS_PER_SECOND))
