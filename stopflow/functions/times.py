"""Date and interval helpers for the feed's UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The time zone the buses operate in. Dates in folders and reports are local dates.
FLEET_TIME_ZONE = "America/Los_Angeles"

SECONDS_PER_HOUR = 3600


def local_date(utc_time: Column, time_zone: str = FLEET_TIME_ZONE) -> Column:
    """Convert a UTC timestamp to a date in `time_zone`, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time).cast("date")


def interval_start(utc_time: Column, window_seconds: int) -> Column:
    """Return the start of the tumbling window that contains `utc_time`, aligned to the Unix epoch."""
    return F.window(utc_time, f"{window_seconds} seconds")["start"]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` is before `start`."""
    return (end - start).cast("decimal(20,6)").cast("double")


def service_hour(seconds_after_midnight: Column) -> Column:
    """Return the whole hours since the start of the service day: 24 or more for trips past midnight."""
    return F.call_function("div", seconds_after_midnight, F.lit(SECONDS_PER_HOUR))
