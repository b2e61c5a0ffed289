"""Data quality checks: implausible values, stuck meters, backfill conflicts and dropped messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.payloads import STATUS_OK
from wattline.functions.timestamps import time_bucket
from wattline.functions.topics import topic_matches
from wattline.operators.filters import having
from wattline.operators.grid_events import NORMAL_FREQUENCY_RANGE, NORMAL_VOLTAGE_RANGE
from wattline.operators.messages import decode_messages
from wattline.periods import HOUR
from wattline.plans.keys import union_by_name, semi_join_keys
from wattline.plans.parallel import repartition_by_row_count
from wattline.plans.runs import find_runs
from wattline.plans.series import SlicedSeries
from wattline.schemas import MEASURES, READING_COLUMNS, READING_KEY
from wattline.sources.workspace import materialize

# Maximum allowed difference between amperage and power / voltage, in amperes.
AMPERAGE_TOLERANCE = 0.01


def reading_quality_report(readings: DataFrame) -> DataFrame:
    """Count the incomplete, out-of-range and inconsistent readings for each meter."""
    null_count = sum(F.col(name).isNull().cast("int") for name in MEASURES)
    amperage_error = F.abs(F.col("amperage") - F.try_divide("power", "voltage"))
    return readings.groupBy("meter_id").agg(
        F.count("*").alias("reading_count"),
        F.count_if(null_count > 0).alias("incomplete_rows"),
        F.count_if(null_count == len(MEASURES)).alias("empty_rows"),
        F.count_if(F.col("power") < 0).alias("negative_power"),
        F.count_if(~F.col("voltage").between(*NORMAL_VOLTAGE_RANGE)).alias(
            "bad_voltage"
        ),
        F.count_if(~F.col("frequency").between(*NORMAL_FREQUENCY_RANGE)).alias(
            "bad_frequency"
        ),
        F.count_if(amperage_error > AMPERAGE_TOLERANCE).alias("bad_amperage"),
    )


def stuck_meters(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs in which a meter reported exactly the same power. Nulls do not break a run."""
    series = SlicedSeries.by_time(
        having(readings, "power").select("meter_id", "ts", "power")
    )
    return find_runs(series, "power", keep=F.col("row_count") >= min_readings).select(
        "meter_id",
        "run_start",
        "run_end",
        F.col("row_count").alias("reading_count"),
        "power",
    )


def backfill_conflicts(backfill: DataFrame, readings: DataFrame) -> DataFrame:
    """Find backfill keys whose rows conflict with each other or with the stored reading."""
    key = list(READING_KEY)
    valid_backfill = having(backfill, *key)
    incoming = valid_backfill.groupBy("batch_id", *READING_COLUMNS).count()
    stored = semi_join_keys(
        readings.select(*READING_COLUMNS), valid_backfill.select(*key)
    )
    # Size for 6x the rows: each may match a stored row (2x), and two distinct counts expand them 3x.
    combined = repartition_by_row_count(
        union_by_name([incoming, stored]), incoming.columns, 6 * valid_backfill.count()
    )
    return (
        combined.groupBy(*key)
        .agg(
            F.bool_or(F.col("batch_id").isNull()).alias("is_stored"),
            F.sum("count").alias("backfill_rows"),
            F.count_distinct("batch_id").alias("batch_count"),
            F.count_distinct(F.struct(*MEASURES)).alias("version_count"),
            F.min("power").alias("min_power"),
            F.max("power").alias("max_power"),
        )
        .filter(F.col("version_count") > 1)
    )


def message_outcome_audit(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Count messages by arrival hour and ingestion outcome: added, or the reason for skipping.

    The outcomes are 'off_topic', 'malformed', 'already_stored', 'repeated' and 'added'.
    """
    key = list(READING_KEY)
    reject_reason = F.when(~topic_matches("topic"), "off_topic").when(
        F.col("status") != STATUS_OK, "malformed"
    )
    decoded = materialize(
        decode_messages(messages).select(
            "message_id",
            time_bucket(HOUR, "received_at").alias("arrival_hour"),
            reject_reason.alias("outcome"),
            *key,
        ),
        "decoded-keys",
    )
    valid_messages = decoded.filter(F.col("outcome").isNull()).drop("outcome")
    stored = readings.select(*key, F.lit(True).alias("is_stored"))
    # Join these back on the unique message id, so duplicates of a reading need not be co-located.
    first_messages = valid_messages.groupBy(*key).agg(
        F.min("message_id").alias("message_id")
    )
    outcome = F.when(F.col("is_stored"), "already_stored").when(
        F.col("is_first"), "added"
    )
    classified = (
        valid_messages.join(stored, key, "left")
        .join(
            first_messages.select("message_id", F.lit(True).alias("is_first")),
            "message_id",
            "left",
        )
        .withColumn("outcome", outcome.otherwise("repeated"))
    )
    return (
        union_by_name([having(decoded, "outcome"), classified])
        .groupBy("arrival_hour", "outcome")
        .agg(
            F.count("*").alias("message_count"),
            F.min("message_id").alias("first_message_id"),
        )
    )
