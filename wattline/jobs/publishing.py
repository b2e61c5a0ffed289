"""Publish readings as broker messages, or export them as a sorted CSV dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import schemas
from wattline.operators.energy import (
    round_energy,
    resume_readings,
    get_initial_registers,
)
from wattline.operators.messages import encode_messages
from wattline.plans.parallel import repartition_small_scan
from wattline.plans.ranks import sort_with_row_number
from wattline.sources.csv_files import read_csv, write_csv
from wattline.sources.workspace import freeing_intermediates, materialize
from wattline.sources.writing import append, build_fast_writer


def publish(readings: DataFrame, folder: str) -> None:
    """Append one message per reading to a folder. Subscribers treat duplicates as redeliveries."""
    append(build_fast_writer(encode_messages(readings)), folder)


def resume_publisher(
    samples: DataFrame,
    readings: DataFrame,
    meters: DataFrame,
    restart_at: datetime,
    folder: str,
) -> DataFrame:
    """Publish complete readings for the power samples around a restart.

    Energy registers resume from the stored readings, or from the baseline if a meter has none.
    Returns the readings with unrounded energy; the messages round it to meter display precision.
    """
    initial_registers = get_initial_registers(readings, meters)
    resumed_df = materialize(
        resume_readings(samples, initial_registers, restart_at), "resumed-readings"
    )
    rounded_df = resumed_df.withColumn("energy", round_energy("energy"))
    publish(repartition_small_scan(rounded_df, *schemas.READING_KEY), folder)
    return resumed_df


def export_readings(readings: DataFrame, folder: str) -> None:
    """Write numbered CSV records, globally sorted by meter and then by descending timestamp."""
    sort_order = [F.asc("meter_id"), F.desc("ts")]
    with freeing_intermediates():
        records = sort_with_row_number(
            readings.select(*schemas.READING_COLUMNS), sort_order, "line_no"
        )
        write_csv(records, folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export, restoring the original values."""
    records = read_csv(spark, folder, f"line_no bigint, {schemas.READINGS}")
    # Spark reads empty strings as null. A meter id is never null, so restore the empty string.
    return records.fillna({"meter_id": ""})
