"""Default timestamps and meter ID for the built-in queries."""

from datetime import UTC, datetime

AS_OF = datetime(2024, 1, 30, 12, 20, tzinfo=UTC)

RESTART_AT = datetime(2024, 1, 30, 13, 0, tzinfo=UTC)

DEFAULT_METER_ID = "10000000500"
