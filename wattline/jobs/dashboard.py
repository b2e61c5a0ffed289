"""Dashboard queries over stored rollups. Each panel lists files only for the chunks it needs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.labels import meter_region
from wattline.functions.timestamps import local_date, hour_of_day, hours_between
from wattline.operators import analytics, panels
from wattline.operators.filters import filter_by_period
from wattline.operators.rollups import rollup_freshness
from wattline.periods import WEEK, Period, local_day, local_month, trailing_period
from wattline.plans.keys import union_with_label
from wattline.policies import DAILY, HOURLY, LOCAL_ZONE, Resolution
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.versioned import get_latest_versions


@dataclass(frozen=True)
class Dashboard:
    """Dashboard panels at `as_of`, read from the rollups a batch or streaming job maintains in `folder`.

    Panels do not refresh the rollups, so results may be stale. Use `freshness` to check the lag.
    """

    spark: SparkSession
    folder: str
    as_of: datetime
    zone: str = LOCAL_ZONE

    def today_vs_yesterday(self) -> DataFrame:
        """Return the hourly sums of energy values for today and yesterday."""
        return panels.today_vs_yesterday(self._two_days(), self.as_of, self.zone)

    def day_over_day(self) -> DataFrame:
        """Compare today's total so far with yesterday's full-day total."""
        return panels.day_over_day(self._two_days(), self.as_of, self.zone)

    def daily_energy(self, resolution: Resolution = HOURLY) -> DataFrame:
        """Return the sum of energy values per local day over the past week."""
        return analytics.daily_energy_rollup(
            self._week(resolution), self.as_of, self.zone
        )

    def weekly_trend(self) -> DataFrame:
        """Return energy, mean power and peak power for each day of the past week."""
        return panels.weekly_trend(self._week(DAILY), self.as_of, self.zone)

    def region_monthly(self) -> DataFrame:
        """Return the current month's metrics for each region."""
        return panels.region_monthly(self._month(), self.as_of, self.zone)

    def region_summary(self) -> DataFrame:
        """Return the current month's total and top region."""
        return panels.region_summary(self._month(), self.as_of, self.zone)

    def meter_series(self, meter_id: str, resolution: Resolution) -> DataFrame:
        """Return one meter's mean power time series over the resolution's chart span."""
        rollup_df = self._read(
            resolution, trailing_period(self.as_of, resolution.chart_span)
        )
        return analytics.get_meter_series_from_rollup(
            rollup_df, meter_id, resolution.chart_span, self.as_of
        )

    def freshness(self, *resolutions: Resolution) -> DataFrame:
        """Return how far the latest bucket of each given rollup lags behind `as_of`."""
        return rollup_freshness(
            {res.name: self._newest(res) for res in resolutions}, self.as_of
        )

    def overview(self) -> DataFrame:
        """Combine all panels into meter count, load metrics and `lag_hours` per `panel` and `item`."""

        def read_hourly_buckets(days_back: int) -> DataFrame:
            rollup_df = self._read(HOURLY, local_day(self.as_of, self.zone, days_back))
            return _with_item_column(
                rollup_df, F.format_string("%02d", hour_of_day("bucket", self.zone))
            )

        def read_latest_buckets(resolution: Resolution) -> DataFrame:
            chunk_df = self._newest(resolution)
            latest_bucket = chunk_df.agg(F.max("bucket")).scalar()
            return _with_item_column(
                chunk_df.filter(F.col("bucket") == latest_bucket),
                F.lit(resolution.name),
            )

        panel_dfs = {
            "today": read_hourly_buckets(days_back=0),
            "yesterday": read_hourly_buckets(days_back=1),
            "week": _with_item_column(
                self._week(DAILY), local_date("bucket", self.zone)
            ),
            "month": _with_item_column(self._month(), meter_region()),
            "freshness": read_latest_buckets(HOURLY).union(read_latest_buckets(DAILY)),
        }
        return (
            union_with_label(panel_dfs, "panel")
            .groupBy("panel", "item")
            .agg(
                F.count_distinct("meter_id").alias("meter_count"),
                *panels.load_aggregates(),
                hours_between(F.max("bucket"), F.lit(self.as_of)).alias("lag_hours"),
            )
        )

    def _two_days(self) -> DataFrame:
        yesterday, today = (
            local_day(self.as_of, self.zone, days_back) for days_back in (1, 0)
        )
        return self._read(HOURLY, Period(yesterday.start, today.end))

    def _week(self, resolution: Resolution) -> DataFrame:
        return self._read(resolution, trailing_period(self.as_of, WEEK))

    def _month(self) -> DataFrame:
        return self._read(DAILY, local_month(self.as_of, self.zone))

    def _read(self, resolution: Resolution, period: Period) -> DataFrame:
        table = self._open(resolution)
        return get_latest_versions(
            table, filter_by_period(table.read(period), period, "bucket")
        )

    def _newest(self, resolution: Resolution) -> DataFrame:
        table = self._open(resolution)
        return get_latest_versions(table, table.read_newest_chunk())

    def _open(self, resolution: Resolution) -> TimePartitionedTable:
        return TimePartitionedTable.open(self.spark, f"{self.folder}/{resolution.name}")


def _with_item_column(rollup_df: DataFrame, item: Column) -> DataFrame:
    return rollup_df.withColumn("item", item.cast("string"))
