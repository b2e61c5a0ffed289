"""Load baselines per meter and UTC hour of day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import bind_value
from wattline.functions.timestamps import hour_of_day
from wattline.operators.filters import having
from wattline.plans.crowds import find_skewed_groups
from wattline.plans.keys import broadcast_if_small
from wattline.sources.workspace import materialize

GROUP_KEY = ["meter_id", "hour_of_day"]

LOAD_BASELINE_SCHEMA = (
    "meter_id string, hour_of_day int, usual_power double, deviation double"
)


def compute_load_baseline(readings: DataFrame, min_values: int = 10) -> DataFrame:
    """Compute the mean and sample standard deviation of power per meter and hour of day.

    Groups with fewer than `min_values` values or with zero variance are dropped.
    """
    return (
        _select_power_by_hour(readings)
        .groupBy(*GROUP_KEY)
        .agg(
            F.avg("power").alias("usual_power"),
            F.stddev_samp("power").alias("deviation"),
            ((F.count("*") >= min_values) & (F.min("power") < F.max("power"))).alias(
                "is_sound"
            ),
        )
        .filter("is_sound")
        .drop("is_sound")
    )


def detect_anomalous_samples(
    samples: DataFrame, baseline: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return the power samples whose absolute z-score exceeds `threshold`.

    `baseline` is the output of `compute_load_baseline`.
    """
    z_score = F.try_divide(F.col("power") - F.col("usual_power"), "deviation")
    return (
        samples.withColumn("hour_of_day", hour_of_day("ts"))
        .join(baseline, GROUP_KEY)
        .select(
            "sample_id",
            "meter_id",
            "ts",
            "power",
            "usual_power",
            z_score.alias("z_score"),
        )
        .filter(F.abs("z_score") > threshold)
    )


def compute_sigma_clipped_baseline(
    readings: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute mean power per meter and hour of day after iterative sigma clipping.

    Each pass removes values more than `sigmas` standard deviations from the mean of the remaining
    values; `rounds` counts the passes that removed any. Groups known to be small run all passes on
    an array after a single shuffle. Skewed groups are re-aggregated on each pass.
    """
    power_df = _select_power_by_hour(readings)
    skewed_groups = find_skewed_groups(power_df, GROUP_KEY)
    if skewed_groups is None:
        return _clip_in_arrays(power_df, sigmas, max_passes)

    skewed_keys = broadcast_if_small(skewed_groups)
    non_skewed_df = power_df.join(skewed_keys, GROUP_KEY, "left_anti")
    skewed_df = materialize(
        power_df.join(skewed_keys, GROUP_KEY, "left_semi"), "crowded-values"
    )
    return _clip_in_arrays(non_skewed_df, sigmas, max_passes).unionByName(
        _clip_by_aggregation(skewed_df, skewed_groups, sigmas, max_passes)
    )


def _select_power_by_hour(readings: DataFrame) -> DataFrame:
    return having(readings, "power").select(
        "meter_id", hour_of_day("ts").alias("hour_of_day"), "power"
    )


def _clip_in_arrays(power_df: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    def clip_once(state: Column, pass_no: Column) -> Column:
        def next_state(inliers: Column) -> Column:
            has_outliers = F.size(inliers) < F.size(state["kept"])
            return F.when(
                has_outliers, F.struct(inliers.alias("kept"), pass_no.alias("rounds"))
            )

        values = state["kept"]
        should_continue = (state["rounds"] == pass_no - 1) & (
            F.array_min(values) < F.array_max(values)
        )
        return F.coalesce(
            F.when(
                should_continue, bind_value(_filter_inliers(values, sigmas), next_state)
            ),
            state,
        )

    initial_state = F.struct(F.col("powers").alias("kept"), F.lit(0).alias("rounds"))
    clipped = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_passes)), initial_state, clip_once
    )
    return (
        power_df.repartition(*GROUP_KEY)
        .groupBy(*GROUP_KEY)
        .agg(F.collect_list("power").alias("powers"))
        .select(*GROUP_KEY, "powers", F.inline(F.array(clipped)))
        .select(
            *GROUP_KEY,
            F.size("powers").cast("bigint").alias("value_count"),
            F.size("kept").cast("bigint").alias("kept_count"),
            "rounds",
            _array_mean(F.col("kept")).alias("base_power"),
            F.array_min("kept").alias("min_kept"),
            F.array_max("kept").alias("max_kept"),
        )
    )


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def _filter_inliers(values: Column, sigmas: float) -> Column:
    def filter_around_mean(mean: Column) -> Column:
        sum_squares = F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        max_distance = sigmas * F.sqrt(F.try_divide(sum_squares, F.size(values) - 1))
        return bind_value(
            max_distance,
            lambda limit: F.filter(values, lambda x: F.abs(x - mean) <= limit),
        )

    return bind_value(_array_mean(values), filter_around_mean)


def _clip_by_aggregation(
    power_df: DataFrame, skewed_groups: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Sigma-clip skewed groups with one aggregation per pass.

    A group's inliers always form a contiguous range, so each pass only has to narrow its bounds.
    """
    max_distance = sigmas * F.col("deviation")
    lower_bound = F.col("base_power") - max_distance
    upper_bound = F.col("base_power") + max_distance
    has_outliers = (F.col("min_kept") < F.col("max_kept")) & (
        (F.col("min_kept") < lower_bound) | (F.col("max_kept") > upper_bound)
    )

    bounds_df = skewed_groups.withColumnRenamed("row_count", "value_count").withColumns(
        {"rounds": F.lit(0), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    )
    for _ in range(max_passes + 1):
        stats_df = materialize(
            power_df.join(broadcast_if_small(bounds_df), GROUP_KEY)
            .filter(F.col("power").between(F.col("low"), F.col("high")))
            .groupBy(*GROUP_KEY, "value_count", "rounds")
            .agg(
                F.count("*").alias("kept_count"),
                F.stddev_samp("power").alias("deviation"),
                F.avg("power").alias("base_power"),
                F.min("power").alias("min_kept"),
                F.max("power").alias("max_kept"),
            ),
            "kept-figures",
        )
        if stats_df.filter(has_outliers).isEmpty():
            break
        bounds_df = stats_df.select(
            *GROUP_KEY,
            "value_count",
            (F.col("rounds") + has_outliers.cast("int")).alias("rounds"),
            F.greatest("min_kept", F.when(has_outliers, lower_bound)).alias("low"),
            F.least("max_kept", F.when(has_outliers, upper_bound)).alias("high"),
        )
    return stats_df.drop("deviation")
