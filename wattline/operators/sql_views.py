"""Ad-hoc SQL over the readings and their rollups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

READINGS_VIEW = "meter_readings"

_TIME_BUCKET_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(width INTERVAL DAY TO SECOND, ts TIMESTAMP)
RETURNS TIMESTAMP
RETURN timestamp_micros(
  unix_micros(ts) - pmod(unix_micros(ts), width DIV INTERVAL '0.000001' SECOND)
)
"""


def register_views(
    readings: DataFrame, rollups: Mapping[str, DataFrame], name: str = READINGS_VIEW
) -> None:
    """Register the readings as temp view `<name>` and each rollup as `<name>_<width>`.

    Also registers a SQL UDF that floors a timestamp to any fixed width, for example
    `time_bucket(INTERVAL 15 MINUTES, ts)`. Spark inlines it into the query plan, so it adds no
    overhead over the equivalent expression.
    """
    readings.createOrReplaceTempView(name)
    for width, rollup_df in rollups.items():
        rollup_df.createOrReplaceTempView(f"{name}_{width}")
    readings.sparkSession.sql(_TIME_BUCKET_DDL)


def run_sql(
    statement: str,
    readings: DataFrame,
    rollups: Mapping[str, DataFrame],
    name: str = READINGS_VIEW,
) -> DataFrame:
    """Run a SQL statement against the views created by `register_views`."""
    register_views(readings, rollups, name)
    return readings.sparkSession.sql(statement)
