"""Detect grid disturbances: voltage sags and swells, frequency excursions and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.timestamps import bucket_number, add_duration, time_bucket
from wattline.operators.filters import having
from wattline.operators.fleet import reading_gaps
from wattline.periods import HOUR, MINUTE
from wattline.plans.ranks import compute_exact_percentiles
from wattline.plans.runs import find_runs
from wattline.plans.series import SlicedSeries
from wattline.sources.workspace import materialize

# Normal ranges in volts and hertz. Both bounds are inclusive.
NORMAL_VOLTAGE_RANGE = (225.0, 235.0)
NORMAL_FREQUENCY_RANGE = (49.95, 50.05)

_MIN_MAX_AGGREGATES = {"lowest": F.min, "highest": F.max}


def voltage_events(readings: DataFrame, max_gap: timedelta = 2 * HOUR) -> DataFrame:
    """Find each meter's runs of consecutive undervoltage ('sag') or overvoltage ('swell')."""
    voltage = F.col("voltage")
    low, high = NORMAL_VOLTAGE_RANGE
    kind = (
        F.when(voltage < low, "sag").when(voltage > high, "swell").otherwise("normal")
    )
    series = SlicedSeries.by_time(
        having(readings, "voltage").select("meter_id", "ts", "voltage")
    )
    labelled = series.transform(
        lambda df: df.withColumns({"kind": kind, "lowest": voltage, "highest": voltage})
    )
    runs = find_runs(
        labelled, "kind", F.col("kind") != "normal", max_gap, _MIN_MAX_AGGREGATES
    )
    worst_voltage = F.when(F.col("kind") == "sag", F.col("lowest")).otherwise(
        F.col("highest")
    )
    return runs.select(
        "meter_id",
        F.col("run_start").alias("event_start"),
        F.col("run_end").alias("event_end"),
        "kind",
        F.col("row_count").alias("reading_count"),
        worst_voltage.alias("worst_voltage"),
    )


def frequency_events(
    readings: DataFrame, width: timedelta = 5 * MINUTE, min_values: int = 3
) -> DataFrame:
    """Find runs of adjacent buckets in which the fleet's median frequency is 'low' or 'high'.

    Using the median prevents a single faulty meter from triggering an event.
    """
    low, high = NORMAL_FREQUENCY_RANGE
    median = F.col("value")
    bucketed = readings.select(time_bucket(width, "ts").alias("bucket"), "frequency")
    # Map all normal values to a constant: fewer values to sort, and abnormal medians are unchanged.
    frequency = F.when(F.col("frequency").between(low, high), low).otherwise(
        F.col("frequency")
    )
    abnormal_buckets = (
        compute_exact_percentiles(bucketed, ["bucket"], frequency, range(50, 51))
        .filter((F.col("value_count") >= min_values) & ~median.between(low, high))
        .select(
            "bucket",
            "value_count",
            F.when(median < low, "low").otherwise("high").alias("kind"),
            median.alias("lowest"),
            median.alias("highest"),
            F.lit(True).alias("is_abnormal"),
        )
    )
    # No slicing is needed: there is at most one row per bucket, regardless of fleet size.
    series = SlicedSeries.unsliced(abnormal_buckets, ["kind"], "bucket")
    aggregates = {"value_count": F.sum, **_MIN_MAX_AGGREGATES}
    runs = find_runs(series, "is_abnormal", F.col("is_abnormal"), width, aggregates)
    worst_frequency = F.when(F.col("kind") == "low", F.col("lowest")).otherwise(
        F.col("highest")
    )
    return runs.select(
        F.col("run_start").alias("event_start"),
        add_duration("run_end", width).alias("event_end"),
        "kind",
        "value_count",
        worst_frequency.alias("worst_level"),
    )


def outage_periods(
    readings: DataFrame, meters: DataFrame, min_meters: int = 3, min_share: float = 0.25
) -> DataFrame:
    """Find periods in which enough of a substation's meters had concurrent reading gaps."""
    substation_meters = having(meters, "substation_id").select(
        "meter_id", "substation_id"
    )
    gaps = materialize(
        reading_gaps(readings, meters)
        .join(substation_meters, "meter_id")
        .select("substation_id", "meter_id", "gap_start", "gap_end"),
        "silences",
    )
    threshold = F.greatest(F.ceil(F.count("*") * min_share), F.lit(min_meters))
    outages = _find_concurrent_gaps(
        gaps, substation_meters.groupBy("substation_id").agg(threshold.alias("needed"))
    )

    # Bin the range join by hour so that each gap is compared only with nearby outages.
    overlaps = F.greatest("gap_start", "outage_start") < F.least(
        "gap_end", "outage_end"
    )
    return (
        _explode_by_hour(outages, "outage_start", "outage_end")
        .join(_explode_by_hour(gaps, "gap_start", "gap_end"), ["substation_id", "hour"])
        .filter(overlaps)
        .groupBy(*outages.columns)
        .agg(F.count_distinct("meter_id").alias("meter_count"))
    )


def _find_concurrent_gaps(gaps: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Find outages with a sweep line over gap endpoints, keeping a running count of open gaps."""
    endpoints = F.stack(F.lit(2), "gap_start", F.lit(1), "gap_end", F.lit(-1)).alias(
        "ts", "change"
    )
    changes = (
        gaps.select("substation_id", endpoints)
        .groupBy("substation_id", "ts")
        .agg(F.sum("change").alias("change"))
    )
    is_outage = F.col("silent") >= F.col("needed")
    was_outage = F.col("silent") - F.col("change") >= F.col("needed")
    outage_changes = (
        SlicedSeries.by_number(changes, ["substation_id"], "ts")
        .with_running(sums={"silent": F.col("change")}, lookup=thresholds)
        .transform(lambda df: df.filter(is_outage | was_outage))
        .with_running(sums={"outage_no": (~was_outage).cast("int")})
    )
    return (
        outage_changes.rows.groupBy("substation_id", "outage_no")
        .agg(
            F.min("ts").alias("outage_start"),
            F.max("ts").alias("outage_end"),
            F.max("silent").alias("peak_silent"),
        )
        .drop("outage_no")
    )


def _explode_by_hour(
    periods: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    hours = F.sequence(
        bucket_number(HOUR, start_column), bucket_number(HOUR, end_column)
    )
    return periods.withColumn("hour", F.explode(hours))
