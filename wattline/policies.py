"""Installation settings: time zone, table layouts, rollups, compaction and retention."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from wattline.periods import DAY, HOUR, QUARTER_HOUR, WEEK, Period, ceil_to, floor_to

LOCAL_ZONE = "Africa/Kigali"

COMPACT_AFTER = 24 * HOUR
RETENTION_PERIOD = 30 * DAY

# Default reporting interval in seconds, used when a meter's interval is unknown.
DEFAULT_INTERVAL_S = 300


@dataclass(frozen=True)
class Layout:
    """A chunk width for the readings table, with the names used for it in files and reports."""

    name: str
    label: str
    table_name: str
    chunk_width: timedelta


LAYOUTS = (
    Layout("3h", "3-hour chunks", "energy_readings_3h", 3 * HOUR),
    Layout("1day", "1-day chunks", "energy_readings", DAY),
    Layout("1week", "1-week chunks", "energy_readings_week", WEEK),
)

# Timing file name prefixes before and after compression. The layout name follows the prefix.
TIMING_FILE_PREFIXES = {"before": "readings_", "after": "compressed_"}


@dataclass(frozen=True)
class RefreshWindow:
    """The start and end of a rollup refresh, as lookback offsets from the as-of time."""

    start_offset: timedelta
    end_offset: timedelta = timedelta(0)

    def whole_buckets(self, as_of: datetime, width: timedelta) -> Period:
        """Return the period covered by the buckets fully contained in the window."""
        return Period(
            ceil_to(as_of - self.start_offset, width),
            floor_to(as_of - self.end_offset, width),
        )


@dataclass(frozen=True)
class Resolution:
    """A rollup's bucket width and its storage, refresh and chart settings."""

    name: str
    width: timedelta
    refresh: RefreshWindow
    chunk_width: timedelta
    chart_span: timedelta


QUARTER_HOURLY = Resolution(
    "15min", QUARTER_HOUR, RefreshWindow(3 * DAY), chunk_width=DAY, chart_span=DAY
)
HOURLY = Resolution(
    "hourly", HOUR, RefreshWindow(7 * DAY), chunk_width=WEEK, chart_span=WEEK
)
DAILY = Resolution(
    "daily",
    DAY,
    RefreshWindow(30 * DAY, DAY),
    chunk_width=4 * WEEK,
    chart_span=30 * DAY,
)

RESOLUTIONS = (QUARTER_HOURLY, HOURLY, DAILY)
