"""Prioritize meters for inspection with a model trained on past inspection results."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.consumption import with_energy_deltas
from wattline.plans.series import SlicedSeries
from wattline.sources.workspace import materialize

NOMINAL_VOLTAGE = 230.0

# The value at which each feature saturates to 1 after scaling. Depending on the feature, the
# unit is a relative error, volts, or a fraction of the meter's readings.
SYMPTOM_SCALES = {
    "register_error": 0.2,
    "voltage_offset": 4.0,
    "repeated_power": 0.05,
    "negative_power": 0.05,
    "missing_power": 0.5,
}


def compute_fault_features(readings: DataFrame) -> DataFrame:
    """Compute the unscaled fault features for each meter."""
    series = SlicedSeries.by_time(
        readings.select("meter_id", "ts", "power", "voltage", "energy")
    )
    deltas = with_energy_deltas(series.with_previous("ts", "power", "energy").rows)
    power, voltage = F.col("power"), F.col("voltage")
    register_ratio = F.try_divide(F.sum("register_kwh"), F.sum("implied_kwh"))
    return deltas.groupBy("meter_id").agg(
        F.abs(register_ratio - 1).alias("register_error"),
        F.abs(F.avg(F.when(voltage > 0, voltage)) - NOMINAL_VOLTAGE).alias(
            "voltage_offset"
        ),
        _fraction_where(power == F.col("previous.power")).alias("repeated_power"),
        _fraction_where(power < 0).alias("negative_power"),
        _fraction_where(power.isNull()).alias("missing_power"),
    )


def score_meter_faults(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Estimate the fault probability of every meter in `meters` using logistic regression.

    Inspected meters whose id ends in 0, 1 or 2 are held out as the 'test' split and excluded
    from training. If the training split does not contain both classes, every meter scores 0.5.
    """
    data_split = (
        F.when(F.col("found_faulty").isNull(), "unlabelled")
        .when(F.substring("meter_id", -1, 1).isin("0", "1", "2"), "test")
        .otherwise("train")
    )
    scaled_features = [
        F.least(F.coalesce(name, F.lit(0.0)) / scale, F.lit(1.0)).alias(name)
        for name, scale in SYMPTOM_SCALES.items()
    ]
    meter_features = materialize(
        meters.join(compute_fault_features(readings), "meter_id", "left").select(
            "meter_id", data_split.alias("data_split"), "found_faulty", *scaled_features
        ),
        "symptoms",
    )
    return _with_fault_score(meter_features).select(
        "meter_id", "data_split", "found_faulty", "fault_score"
    )


def _with_fault_score(meter_features: DataFrame) -> DataFrame:
    # The row-wise maximum helps the model generalize to fault types absent from the training set.
    features = [*map(F.col, SYMPTOM_SCALES), F.greatest(*SYMPTOM_SCALES)]
    train_df = meter_features.filter(F.col("data_split") == "train").select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("found_faulty").cast("double").alias("label"),
    )
    if train_df.select("label").distinct().count() < 2:
        return meter_features.withColumn("fault_score", F.lit(0.5))

    model = LogisticRegression(regParam=0.02, standardization=False, tol=1e-4).fit(
        train_df
    )
    weights = model.coefficients.toArray().tolist()
    terms = [weight * x for weight, x in zip(weights, features, strict=True)]
    return meter_features.withColumn(
        "fault_score", 1 / (1 + F.exp(-sum(terms, model.intercept)))
    )


def _fraction_where(condition: Column) -> Column:
    return F.avg(condition.cast("int"))
