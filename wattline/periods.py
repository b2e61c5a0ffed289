"""Time ranges relative to an as-of timestamp. Bounds are literals to allow predicate pushdown."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """A half-open time range [`start`, `end`). A bound of None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None


def floor_to(ts: datetime, width: timedelta) -> datetime:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    return EPOCH + (ts - EPOCH) // width * width


def ceil_to(ts: datetime, width: timedelta) -> datetime:
    """Return the first epoch-aligned bucket boundary at or after the timestamp."""
    return EPOCH - (EPOCH - ts) // width * width


def local_date(ts: datetime, zone: str) -> date:
    """Return the calendar date of a timestamp in the given time zone."""
    return ts.astimezone(ZoneInfo(zone)).date()


def midnight(day: date, zone: str) -> datetime:
    """Return the start of a local date as a UTC timestamp."""
    return datetime.combine(day, time(), ZoneInfo(zone)).astimezone(UTC)


def trailing_period(as_of: datetime, lookback: timedelta) -> Period:
    """Return the period from `as_of - lookback`, open-ended to include meters with fast clocks."""
    return Period(as_of.astimezone(UTC) - lookback)


def since_midnight(as_of: datetime, zone: str) -> Period:
    """Return an open-ended period from the start of the local day."""
    return Period(local_day(as_of, zone).start)


def local_day(as_of: datetime, zone: str, days_back: int = 0) -> Period:
    """Return the full local day containing `as_of`, or the one `days_back` days earlier."""
    day = local_date(as_of, zone) - days_back * DAY
    return Period(midnight(day, zone), midnight(day + DAY, zone))


def local_month(as_of: datetime, zone: str) -> Period:
    """Return the full local calendar month containing `as_of`."""
    month_start = local_date(as_of, zone).replace(day=1)
    next_month_start = (month_start + 31 * DAY).replace(day=1)
    return Period(midnight(month_start, zone), midnight(next_month_start, zone))


def whole_days_before(as_of: datetime, days: int) -> Period:
    """Return the last `days` complete UTC days before `as_of`."""
    end = floor_to(as_of, DAY)
    return Period(end - days * DAY, end)
