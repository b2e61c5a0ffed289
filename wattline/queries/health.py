"""Queries for fleet health, data quality and grid events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs.summaries import store_meter_sketches
from wattline.operators import fleet, grid_events, quality, schedule
from wattline.periods import whole_days_before
from wattline.queries.snapshot import AS_OF
from wattline.sources.dataset import Dataset
from wattline.sources.workspace import Workspace

HISTORY_DAYS = 28


def known_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every meter ID and the tables it appears in, to find unregistered and unused meters."""
    dataset = Dataset(spark, data_dir)
    return fleet.known_meters(
        {
            "in_meters": dataset["meters"],
            "in_readings": dataset["meter_readings"],
            "in_backfill": dataset["backfill_readings"],
            "in_samples": dataset["power_samples"],
        }
    )


def reading_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate the fleet's expected readings for the four weeks ending yesterday."""
    period = whole_days_before(as_of, HISTORY_DAYS)
    return schedule.reading_grid(Dataset(spark, data_dir)["meters"], period)


def daily_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the share of expected readings received per registered meter and day.

    Covers the four weeks ending yesterday.
    """
    dataset = Dataset(spark, data_dir)
    period = whole_days_before(as_of, HISTORY_DAYS)
    return schedule.daily_completeness(
        dataset["meters"], dataset["meter_readings"], period
    )


def missing_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the readings missing from the four weeks ending yesterday, as a backfill request."""
    dataset = Dataset(spark, data_dir)
    period = whole_days_before(as_of, HISTORY_DAYS)
    return schedule.missing_readings(
        dataset["meters"], dataset["meter_readings"], period
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each meter's readings."""
    dataset = Dataset(spark, data_dir)
    return fleet.reading_gaps(dataset["meter_readings"], dataset["meters"])


def silent_meters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each in-service meter by the time since its last reading."""
    dataset = Dataset(spark, data_dir)
    return fleet.silent_meters(dataset["meters"], dataset["meter_readings"], as_of)


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's daily and weekly active meter counts from stored daily sketches."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    sketches = store_meter_sketches(readings, Workspace(spark, "sketches").path)
    return fleet.estimate_active_meters(sketches)


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, out-of-range and inconsistent measurements per meter."""
    return quality.reading_quality_report(Dataset(spark, data_dir)["meter_readings"])


def stuck_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a meter repeatedly reported exactly the same power."""
    return quality.stuck_meters(Dataset(spark, data_dir)["meter_readings"])


def backfill_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backfill readings with conflicting duplicates, which a load would resolve silently."""
    dataset = Dataset(spark, data_dir)
    return quality.backfill_conflicts(
        dataset["backfill_readings"], dataset["meter_readings"]
    )


def voltage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each meter's voltage sags and swells, with their time range and extreme value."""
    return grid_events.voltage_events(Dataset(spark, data_dir)["meter_readings"])


def frequency_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which the grid-wide frequency was outside its normal range."""
    return grid_events.frequency_events(Dataset(spark, data_dir)["meter_readings"])


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect substation outages from overlapping reading gaps in several of its meters."""
    dataset = Dataset(spark, data_dir)
    return grid_events.outage_periods(dataset["meter_readings"], dataset["meters"])
