"""Column expressions for regions, status labels and query numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.columns import ColumnOrName, column

# Exclusive upper bounds on lag, in hours, for the 'ok' and 'warn' statuses.
LAG_OK_HOURS, LAG_WARN_HOURS = 2, 6

# Minimum rollup speedups for the 'ok' and 'warn' statuses.
SPEEDUP_OK, SPEEDUP_WARN = 5, 2


def meter_region(meter_id: ColumnOrName = "meter_id") -> Column:
    """Derive `region` from the first character of the meter id, without validating it."""
    return F.substring(meter_id, 1, 1).alias("region")


def region_label(region: ColumnOrName) -> Column:
    """Return a region's display name."""
    return F.concat(F.lit("Region "), region)


def lag_status(lag_hours: ColumnOrName) -> Column:
    """Classify data lag as 'ok', 'warn' or 'danger'. A null lag is 'danger'."""
    lag = column(lag_hours)
    return (
        F.when(lag < LAG_OK_HOURS, "ok")
        .when(lag < LAG_WARN_HOURS, "warn")
        .otherwise("danger")
    )


def speedup_status(speedup: ColumnOrName) -> Column:
    """Classify a rollup's query speedup as 'ok', 'warn' or 'danger'."""
    ratio = column(speedup)
    return (
        F.when(ratio >= SPEEDUP_OK, "ok")
        .when(ratio >= SPEEDUP_WARN, "warn")
        .otherwise("danger")
    )


def query_number(query_name: ColumnOrName) -> Column:
    """Extract the first number following 'Query', or null if it is missing or overflows a bigint."""
    return F.regexp_extract(query_name, r"Query\s+([0-9]+)", 1).try_cast("bigint")


def query_label(query_name: ColumnOrName) -> Column:
    """Return 'Q<n>' if the second word is digits with optional trailing colons, otherwise null."""
    digits = F.regexp_extract(query_name, r"\A\s*+\S++\s++([0-9]++):*+(?:\s|\z)", 1)
    return F.when(digits != "", F.concat(F.lit("Q"), digits))
