"""Queries for energy registers, consumption and demand."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import consumption, demand, energy, load_bands, rolling
from wattline.periods import local_date
from wattline.policies import LOCAL_ZONE
from wattline.queries.snapshot import AS_OF
from wattline.sources.dataset import Dataset


def last_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register value from each meter's latest reading."""
    return energy.get_latest_energy(Dataset(spark, data_dir)["meter_readings"])


def cumulative_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each meter's register from its power readings and baseline."""
    dataset = Dataset(spark, data_dir)
    return energy.cumulative_energy(dataset["meter_readings"], dataset["meters"])


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual kWh consumed per meter and local day, accounting for register resets."""
    return consumption.daily_consumption(Dataset(spark, data_dir)["meter_readings"])


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each meter's register with the energy implied by its power readings."""
    return consumption.register_audit(Dataset(spark, data_dir)["meter_readings"])


def midnight_register(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each meter's last known register value at every local midnight, month to date."""
    today = local_date(as_of, LOCAL_ZONE)
    readings = Dataset(spark, data_dir)["meter_readings"]
    return consumption.midnight_register(readings, today.replace(day=1), today)


def load_band_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each reading with its load band and whether its power is in the expected range."""
    return load_bands.load_band_tags(Dataset(spark, data_dir)["meter_readings"])


def band_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each meter's monthly kWh by the five daily load bands."""
    return load_bands.band_consumption(Dataset(spark, data_dir)["meter_readings"])


def rolling_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's trailing one-hour power statistics at every reading."""
    return rolling.rolling_power(Dataset(spark, data_dir)["meter_readings"])


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly power series for each meter, interpolating missing hours."""
    return demand.hourly_gap_fill(Dataset(spark, data_dir)["meter_readings"])


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's daily peak demand with the sum of its meters' individual peaks."""
    return demand.coincident_peak(Dataset(spark, data_dir)["meter_readings"])


def top_meters_by_region(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each region's top ten consumers this month, with their share of its total."""
    return demand.top_meters_by_region(
        Dataset(spark, data_dir)["meter_readings"], as_of
    )


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per region, the exact power met or exceeded by each percentage of readings."""
    return demand.load_duration_curve(Dataset(spark, data_dir)["meter_readings"])


def approx_power_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of power for each region and day."""
    return demand.estimate_power_percentiles(Dataset(spark, data_dir)["meter_readings"])
