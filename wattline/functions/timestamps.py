"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.columns import ColumnOrName
from wattline.functions.numbers import floor_div
from wattline.periods import DAY, HOUR, MICROSECOND, SECOND


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // MICROSECOND


def bucket_number(width: timedelta, ts: ColumnOrName) -> Column:
    """Return the index of the bucket containing the timestamp, counted from the epoch."""
    return floor_div(F.unix_micros(ts), to_micros(width))


def bucket_start(width: timedelta, bucket_index: Column) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.timestamp_micros(bucket_index.cast("bigint") * to_micros(width))


def time_bucket(width: timedelta, ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its half-open, epoch-aligned bucket."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def add_duration(ts: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds, which are negative if `end` is before `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional hours."""
    return micros_between(start, end) / to_micros(HOUR)


def hour_of_day(ts: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the local hour of the day (0 to 23)."""
    return F.pmod(bucket_number(HOUR, _apply_zone_offset(ts, zone)), F.lit(24)).cast(
        "int"
    )


def local_date(ts: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the local calendar date."""
    return F.date_from_unix_date(
        bucket_number(DAY, _apply_zone_offset(ts, zone)).cast("int")
    )


def start_of_date(day: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the timestamp at which a local date starts."""
    utc_midnight = bucket_start(DAY, F.unix_date(day))
    return utc_midnight if zone == "UTC" else F.to_utc_timestamp(utc_midnight, zone)


def start_of_month(ts: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the timestamp at which the local calendar month starts."""
    return start_of_date(F.trunc(local_date(ts, zone), "month"), zone)


def is_weekend(ts: ColumnOrName, zone: str = "UTC") -> Column:
    """Return whether the local date is a Saturday or Sunday."""
    return F.weekday(local_date(ts, zone)) >= 5


def to_local_timestamp(ts: ColumnOrName, zone: str) -> Column:
    """Convert a timestamp to local wall-clock time as a TIMESTAMP_NTZ."""
    since_epoch = F.unix_micros(_apply_zone_offset(ts, zone)) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def iso_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with six fractional digits unless they are all zero."""
    text = to_local_timestamp(ts, "UTC").cast("string")
    is_whole_second = F.unix_micros(ts) % to_micros(SECOND) == 0
    padded = F.when(is_whole_second, text).otherwise(
        F.rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    )
    return F.concat(F.replace(padded, F.lit(" "), F.lit("T")), F.lit("+00:00"))


def _apply_zone_offset(ts: ColumnOrName, zone: str) -> ColumnOrName:
    """Shift a timestamp by the time zone offset so that its UTC fields represent local time."""
    return ts if zone == "UTC" else F.from_utc_timestamp(ts, zone)
