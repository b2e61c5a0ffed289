"""Queries for baselines, meter similarity, clustering, forecasts and fault scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs.summaries import store_load_clusters
from wattline.models import baselines, faults, forecast, profiles, regimes, voltage
from wattline.periods import DAY, local_date
from wattline.queries.snapshot import AS_OF
from wattline.sources.dataset import Dataset
from wattline.sources.workspace import Workspace


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's baseline power by hour of day, removing outliers by sigma clipping."""
    return baselines.compute_sigma_clipped_baseline(
        Dataset(spark, data_dir)["meter_readings"]
    )


def similar_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's five nearest neighbors by daily load profile."""
    return profiles.find_similar_meters(Dataset(spark, data_dir)["meter_readings"])


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the meters into five consumer segments by daily load profile."""
    readings = Dataset(spark, data_dir)["meter_readings"]
    return store_load_clusters(readings, Workspace(spark, "cluster-profiles").path)


def load_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the day-ahead forecast of yesterday's hourly power alongside the actuals."""
    yesterday = local_date(as_of, "UTC") - DAY
    return forecast.forecast_load(Dataset(spark, data_dir)["meter_readings"], yesterday)


def load_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each meter's typical load, with the size of each lasting shift."""
    return regimes.detect_load_regime_changes(
        Dataset(spark, data_dir)["meter_readings"]
    )


def meter_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each meter's fault probability with a model trained on inspection labels."""
    dataset = Dataset(spark, data_dir)
    return faults.score_meter_faults(dataset["meter_readings"], dataset["meters"])


def voltage_load_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress voltage on load for each meter to estimate its voltage drop under load."""
    return voltage.voltage_load_fit(Dataset(spark, data_dir)["meter_readings"])


def voltage_phase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each substation's meters by supply phase, inferred from voltage correlation."""
    dataset = Dataset(spark, data_dir)
    return voltage.voltage_phase_groups(dataset["meter_readings"], dataset["meters"])
