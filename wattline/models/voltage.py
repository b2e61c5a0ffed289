"""Voltage analysis to detect weak connections and group meters by phase."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import floor_div
from wattline.functions.timestamps import bucket_number
from wattline.operators.filters import having
from wattline.periods import HOUR
from wattline.plans.components import connected_components
from wattline.plans.keys import materialize_group_aggregates
from wattline.plans.parallel import ship_library
from wattline.sources.workspace import materialize

_TILE_KEY = ("substation_id", "first_block", "second_block")

# A series is treated as constant if its variance is within floating-point error: either from
# the accumulated sums (relative) or from averaging equal voltages per hour (absolute, in V^2).
_RELATIVE_TOLERANCE = 1e-12
_ABSOLUTE_TOLERANCE = 1e-22


def voltage_load_fit(readings: DataFrame, min_points: int = 30) -> DataFrame:
    """Fit a least-squares regression of voltage on load (kW) for each meter.

    A steep negative slope indicates a weak connection.
    """
    kilowatts = F.col("power") / 1000
    voltage = F.col("voltage")
    slope = F.try_divide(F.covar_pop(kilowatts, voltage), F.var_pop(kilowatts))
    residual_variance = F.var_pop(voltage) - slope * F.covar_pop(kilowatts, voltage)
    both_vary = (F.min("power") < F.max("power")) & (F.min(voltage) < F.max(voltage))
    return (
        having(readings, "power")
        .where(voltage > 0)
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("point_count"),
            slope.alias("volts_per_kw"),
            (F.avg(voltage) - slope * F.avg(kilowatts)).alias("no_load_voltage"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("residual_rms"),
            both_vary.alias("both_vary"),
        )
        .where((F.col("point_count") >= min_points) & F.col("both_vary"))
        .drop("both_vary")
    )


def voltage_phase_groups(
    readings: DataFrame,
    meters: DataFrame,
    min_correlation: float = 0.9,
    min_hours: int = 24,
    block_size: int = 512,
    period_hours: int = 2048,
) -> DataFrame:
    """Group each substation's meters into connected components by hourly voltage correlation.

    Meters are hash-partitioned into blocks within each substation, and each tile (pair of blocks)
    is correlated using matrix multiplication. Sums are accumulated one period at a time, so task
    memory is independent of fleet size and history length. Each tile emits one row per linked
    meter with its link count and local component, so meter pairs are never materialized as rows.
    Local components are then merged across tiles.
    """
    ship_library(readings.sparkSession)
    meter_substations = having(meters, "substation_id").select(
        "meter_id", "substation_id"
    )
    tile_components = materialize(
        _replicate_to_tiles(
            _aggregate_hourly_voltage(readings, period_hours),
            meter_substations,
            block_size,
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "period")
        .mapInPandas(
            partial(
                _find_tile_components,
                min_correlation=min_correlation,
                min_hours=min_hours,
            ),
            "meter_id string, local_root string, links bigint",
        ),
        "voltage-links",
    )
    roots = connected_components(tile_components.select("meter_id", "local_root")).toDF(
        "meter_id", "root"
    )
    link_counts = tile_components.groupBy("meter_id").agg(
        F.sum("links").alias("link_count")
    )

    meter_groups = meter_substations.join(roots, "meter_id", "left").withColumn(
        "group_id", F.coalesce("root", "meter_id")
    )
    group_sizes = materialize_group_aggregates(
        meter_groups, "group_id", F.count("*").alias("group_size")
    )
    return (
        meter_groups.join(link_counts, "meter_id", "left")
        .fillna({"link_count": 0})
        .join(group_sizes, "group_id")
        .select("meter_id", "substation_id", "group_id", "group_size", "link_count")
    )


def _aggregate_hourly_voltage(readings: DataFrame, period_hours: int) -> DataFrame:
    """Collect hourly mean voltage into parallel `hours` and `volts` arrays per meter and `period`."""
    series = F.collect_list(F.struct("hour", "volts"))
    return (
        readings.where(F.col("voltage") > 0)
        .groupBy("meter_id", bucket_number(HOUR, "ts").alias("hour"))
        .agg(F.avg("voltage").alias("volts"))
        .groupBy("meter_id", floor_div(F.col("hour"), period_hours).alias("period"))
        .agg(series["hour"].alias("hours"), series["volts"].alias("volts"))
    )


def _replicate_to_tiles(
    series: DataFrame, meter_substations: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each meter's series once per block in its substation, keyed by tile."""
    block_counts = meter_substations.groupBy("substation_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    meter_blocks = meter_substations.join(block_counts, "substation_id").withColumn(
        "block", F.pmod(F.xxhash64("meter_id"), "blocks")
    )
    return (
        series.join(meter_blocks, "meter_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("second_block", F.greatest("block", "other"))
    )


def _find_tile_components(
    batches: Iterator[pd.DataFrame], min_correlation: float, min_hours: int
) -> Iterator[pd.DataFrame]:
    """Yield each tile's linked meters, with their link count and their component's smallest id."""
    rows = (row for batch in batches for row in batch.itertuples())
    for (_, *block_numbers), tile_rows in groupby(rows, attrgetter(*_TILE_KEY)):
        first, second = map(_MeterBlock, block_numbers)
        sums = np.zeros((6, 0, 0))
        for _, period_rows in groupby(tile_rows, attrgetter("period")):
            series = list(period_rows)
            hours = np.unique(np.concatenate([row.hours for row in series]))
            updated_sums = _compute_pairwise_sums(
                first.volts(series, hours), second.volts(series, hours)
            )
            updated_sums[:, : sums.shape[1], : sums.shape[2]] += sums
            sums = updated_sums

        meter_ids = np.array(sorted({*first.places, *second.places}), dtype=object)
        block_indices = (
            np.searchsorted(meter_ids, np.array([*b.places], dtype=object))
            for b in (first, second)
        )
        adjacency = np.zeros((len(meter_ids), len(meter_ids)), dtype=bool)
        adjacency[np.ix_(*block_indices)] = _is_correlated(
            sums, min_correlation, min_hours
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        if (degrees := adjacency.sum(axis=1)).any():
            result = {
                "meter_id": meter_ids,
                "local_root": meter_ids[_label_components(adjacency)],
                "links": degrees,
            }
            yield pd.DataFrame(result)[degrees > 0]


class _MeterBlock:
    """Maps one block's meters to matrix row indices, in the order first seen within a tile."""

    def __init__(self, number: int):
        self._number = number
        self._centres: dict[str, float] = {}
        self.places: dict[str, int] = {}

    def volts(self, series: Iterable, hours: np.ndarray) -> np.ndarray:
        """Build a meter-by-hour voltage matrix, with NaN for missing values.

        Each meter is centred on the mean of its first period to keep the sums of squares
        numerically stable.
        """
        block_rows = [row for row in series if row.block == self._number]
        row_indices = [
            self.places.setdefault(row.meter_id, len(self.places)) for row in block_rows
        ]
        matrix = np.full((len(self.places), len(hours)), np.nan)
        for row_index, row in zip(row_indices, block_rows, strict=True):
            centre = self._centres.setdefault(row.meter_id, row.volts.mean())
            matrix[row_index, np.searchsorted(hours, row.hours)] = row.volts - centre
        return matrix


def _compute_pairwise_sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the count and sums of x, y, x^2, y^2 and xy over each row pair's shared hours."""
    has_x = np.isfinite(x).astype(float)
    has_y = np.isfinite(y).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    factors = (
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x**2, has_y),
        (has_x, y**2),
        (x, y),
    )
    return np.stack([left @ right.T for left, right in factors])


def _is_correlated(
    sums: np.ndarray, min_correlation: float, min_hours: int
) -> np.ndarray:
    """Return a mask of the pairs that meet the Pearson correlation and overlap thresholds.

    `sums` is the output of `_compute_pairwise_sums`.
    """
    shared_hours = sums[0]
    mean_x, mean_y, mean_xx, mean_yy, mean_xy = sums[1:] / np.maximum(shared_hours, 1)

    def stddev(mean_square: np.ndarray, mean: np.ndarray) -> np.ndarray:
        variance = mean_square - mean**2
        exceeds_tolerance = (
            variance > _RELATIVE_TOLERANCE * mean_square + _ABSOLUTE_TOLERANCE
        )
        return np.sqrt(np.where(exceeds_tolerance, variance, 0))

    stddev_product = stddev(mean_xx, mean_x) * stddev(mean_yy, mean_y)
    covariance = mean_xy - mean_x * mean_y
    return (
        (shared_hours >= min_hours)
        & (stddev_product > 0)
        & (covariance >= min_correlation * stddev_product)
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
