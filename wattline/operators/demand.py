"""Load studies for network planning: hourly series, peaks and duration curves."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.labels import meter_region
from wattline.functions.numbers import percent_of
from wattline.functions.timestamps import bucket_number, bucket_start, local_date
from wattline.operators.filters import having, filter_by_period
from wattline.operators.rollups import aggregate_hourly_power
from wattline.periods import HOUR, local_month
from wattline.plans.ranks import compute_exact_percentiles
from wattline.policies import LOCAL_ZONE

# Hours whose demand is within this many watts of the maximum are treated as tied for the peak.
PEAK_TOLERANCE_W = 1e-6


def hourly_gap_fill(readings: DataFrame) -> DataFrame:
    """Return each meter's hourly power series with gaps filled by linear interpolation."""
    meter_window = Window.partitionBy("meter_id").orderBy("hour")
    hours_to_next = F.lead("hour").over(meter_window) - F.col("hour")
    power_delta = F.lead("avg_power").over(meter_window) - F.col("avg_power")
    hourly_power = (
        aggregate_hourly_power(readings)
        .withColumn("hour", bucket_number(HOUR, "bucket"))
        .withColumns(
            {"hours": F.coalesce(hours_to_next, F.lit(1)), "rise": power_delta}
        )
    )
    step = F.col("step")
    interpolated_power = F.col("avg_power") + F.col("rise") * step / F.col("hours")
    return hourly_power.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("hours") - 1))
    ).select(
        "meter_id",
        bucket_start(HOUR, F.col("hour") + step).alias("bucket"),
        F.when(step > 0, interpolated_power)
        .otherwise(F.col("avg_power"))
        .alias("avg_power"),
        (step > 0).alias("is_estimated"),
    )


def coincident_peak(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compare peak hourly demand with the sum of individual meter peaks, per region and local day."""
    group_keys = ["region", "local_date"]
    hourly_demand = aggregate_hourly_power(readings).select(
        meter_region(), local_date("bucket", zone).alias("local_date"), "*"
    )
    non_coincident_peaks = (
        hourly_demand.groupBy(*group_keys, "meter_id")
        .agg(F.max("avg_power").alias("own_peak"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("meter_count"),
            F.sum("own_peak").alias("separate_peaks_w"),
        )
    )
    is_peak = F.col("peak") - F.col("demand") <= PEAK_TOLERANCE_W
    coincident_peaks = (
        hourly_demand.groupBy(*group_keys, "bucket")
        .agg(F.sum("avg_power").alias("demand"))
        .withColumn("peak", F.max("demand").over(Window.partitionBy(*group_keys)))
        .groupBy(*group_keys)
        .agg(
            F.min(F.when(is_peak, F.col("bucket"))).alias("peak_hour"),
            F.max("demand").alias("peak_w"),
            F.avg("demand").alias("mean_w"),
        )
    )
    return coincident_peaks.join(non_coincident_peaks, group_keys).select(
        *group_keys,
        "meter_count",
        "peak_hour",
        "peak_w",
        "mean_w",
        "separate_peaks_w",
        F.try_divide("peak_w", "separate_peaks_w").alias("coincidence"),
    )


def top_meters_by_region(
    readings: DataFrame, as_of: datetime, count: int = 10, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each region's top consumers this month and their share of the regional total.

    Consumption is the sum of hourly mean power. Spark applies the rank limit within each
    partition before the shuffle, so no single task has to rank all of a large region's meters.
    """
    meter_totals = (
        aggregate_hourly_power(filter_by_period(readings, local_month(as_of, zone)))
        .groupBy(meter_region(), "meter_id")
        .agg((F.sum("avg_power") / 1000).alias("kwh"))
    )
    region_totals = meter_totals.groupBy("region").agg(F.sum("kwh").alias("region_kwh"))
    rank_window = Window.partitionBy("region").orderBy(F.desc("kwh"), "meter_id")
    return (
        meter_totals.withColumn("region_rank", F.row_number().over(rank_window))
        .filter(F.col("region_rank") <= count)
        .join(region_totals, "region")
        .select(
            "region",
            "meter_id",
            "region_rank",
            "kwh",
            percent_of("kwh", "region_kwh").alias("share_pct"),
        )
    )


def load_duration_curve(readings: DataFrame) -> DataFrame:
    """Compute each region's exact power at every integer exceedance percentage from 0 to 100."""
    region_power = readings.select(meter_region(), "power")
    return compute_exact_percentiles(
        region_power, ["region"], -F.col("power"), range(101)
    ).select(
        "region",
        F.col("percent").alias("exceed_pct"),
        (0.0 - F.col("value")).alias("power"),
        "value_count",
    )


def estimate_power_percentiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute the approximate p50, p95 and p99 of power per region and UTC day."""
    percentiles = F.percentile_approx("power", [0.5, 0.95, 0.99], round(1 / rank_error))
    return (
        having(readings, "power")
        .groupBy(meter_region(), local_date("ts").alias("utc_date"))
        .agg(
            F.count("*").alias("value_count"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p95"),
            percentiles[2].alias("p99"),
        )
    )
