"""Compare measured query times and table sizes across layouts and compression phases.

Measurements come from files that are appended to as runs are repeated, and are ordered by `seq`.
Unless a function says otherwise, the latest record per key is used, even if its value is invalid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import evaluate_once, map_literal_values
from wattline.functions.labels import query_label, query_number, speedup_status
from wattline.functions.numbers import percent_change, rounded_integer_quotient, speedup
from wattline.functions.sizes import UNIT_BYTES, parse_size
from wattline.operators.filters import having
from wattline.plans.keys import union_by_name, union_with_label
from wattline.policies import LAYOUTS, RESOLUTIONS

# Suffixes that follow the rollup name in `query_description` and identify the source queried.
RAW_SUFFIX = " - raw"
ROLLUP_SUFFIX = " - continuous aggregate"

FULL_SCAN_QUERY = "Query 4"


def pivot_timings(timings: DataFrame) -> DataFrame:
    """Pivot query times by layout for each run, phase and query number. Times of 0 become null."""
    numbered = _filter_known_layouts(timings).withColumn(
        "query_no", query_number("query_name")
    )
    time_ms = F.nullif(F.col("execution_time_ms"), F.lit(0.0))
    key = ["run_id", "phase", "query_no"]
    return _pivot_by_layout(
        having(numbered, "query_no"), key, "ms", time_ms, "seq"
    ).orderBy(*key)


def missing_layouts(timings: DataFrame) -> DataFrame:
    """Find the layouts with no timings, for each run and phase that has at least one timing."""
    labels = F.lit([layout.label for layout in LAYOUTS])
    timed_layouts = F.collect_set(
        F.when(F.array_contains(labels, F.col("layout")), F.col("layout"))
    )
    return (
        timings.groupBy("run_id", "phase")
        .agg(F.array_except(labels, timed_layouts).alias("missing"))
        .select("run_id", "phase", F.explode("missing").alias("layout"))
    )


def pair_timings(timings: DataFrame) -> DataFrame:
    """Pair before and after times per run, layout and query name, flagging whether both exist."""
    before_seq = _seq_in_phase("before")
    after_seq = _seq_in_phase("after")
    return (
        having(_filter_known_layouts(timings), "query_name")
        .groupBy("run_id", "layout", "query_name")
        .agg(
            F.max_by("execution_time_ms", before_seq).alias("before_ms"),
            F.max_by("execution_time_ms", after_seq).alias("after_ms"),
            F.min(before_seq).alias("first_seq"),
            (F.min(before_seq).isNotNull() & F.min(after_seq).isNotNull()).alias(
                "is_paired"
            ),
        )
    )


def pair_sizes(sizes: DataFrame) -> DataFrame:
    """Pair before and after bytes per run and layout, flagging whether both parse and exceed 0."""
    labels = {layout.table_name: layout.label for layout in LAYOUTS}
    parsed_sizes = sizes.filter(F.col("table_name").isin(*labels)).select(
        "run_id",
        "phase",
        "seq",
        map_literal_values("table_name", labels).alias("layout"),
        evaluate_once(parse_size("total_size")).alias("size_bytes"),
    )
    is_valid = (F.col("uncompressed_bytes") > 0) & (F.col("compressed_bytes") > 0)
    return (
        parsed_sizes.groupBy("run_id", "layout")
        .agg(
            F.max_by("size_bytes", _seq_in_phase("before")).alias("uncompressed_bytes"),
            F.max_by("size_bytes", _seq_in_phase("after")).alias("compressed_bytes"),
        )
        .withColumn("is_paired", F.coalesce(is_valid, F.lit(False)))
    )


def pivot_timing_changes(timings: DataFrame) -> DataFrame:
    """Pivot the percent change in time after compression by layout, per run and query label.

    If several query names share a label, the one with the highest `first_seq` is used. Rows are
    sorted by run and query number.
    """
    changes = (
        pair_timings(timings)
        .filter("is_paired")
        .withColumn("query_label", query_label("query_name"))
        .withColumn("change", percent_change("before_ms", "after_ms", 1))
    )
    key = ["run_id", "query_label"]
    query_digits = F.regexp_replace("query_label", r"\AQ0*", "")
    pivoted = _pivot_by_layout(
        having(changes, "query_label"), key, "pct", F.col("change"), "first_seq"
    )
    return pivoted.orderBy(
        "run_id", F.length(query_digits), query_digits, "query_label"
    )


def compute_storage_efficiency(sizes: DataFrame) -> DataFrame:
    """Compute MB before and after compression, the ratio and the space saved per run and layout."""
    before = F.col("uncompressed_bytes")
    after = F.col("compressed_bytes")
    bytes_per_mb = F.lit(UNIT_BYTES["MB"])
    return (
        pair_sizes(sizes)
        .filter("is_paired")
        .select(
            "run_id",
            "layout",
            rounded_integer_quotient(before, bytes_per_mb, 0).alias("uncompressed_mb"),
            rounded_integer_quotient(after, bytes_per_mb, 0).alias("compressed_mb"),
            _compression_ratio(),
            rounded_integer_quotient(before - after, before, 1, factor=100).alias(
                "space_saved_pct"
            ),
        )
    )


def compression_impact(timings: DataFrame, sizes: DataFrame) -> DataFrame:
    """Report each query's change in time and each layout's compression ratio as two sections."""
    performance = (
        pair_timings(timings)
        .filter("is_paired")
        .withColumn("pct_change", percent_change("before_ms", "after_ms", 2))
    )
    ratios = (
        pair_sizes(sizes)
        .filter("is_paired")
        .select("*", F.lit("").alias("query_name"), _compression_ratio())
    )
    sections = {"performance": performance, "compression_ratio": ratios}
    return union_with_label(sections, "section").select(
        "run_id",
        "section",
        "layout",
        "query_name",
        "before_ms",
        "after_ms",
        "pct_change",
        "uncompressed_bytes",
        "compressed_bytes",
        "compression_ratio",
    )


def unpaired_measurements(timings: DataFrame, sizes: DataFrame) -> DataFrame:
    """List the measurements that `compression_impact` excludes, with the reason."""
    key = ["run_id", "layout"]
    timing_pairs = pair_timings(timings)
    size_pairs = pair_sizes(sizes)
    unpaired_timings = timing_pairs.filter(~F.col("is_paired")).select(
        *key, "query_name"
    )
    unpaired_sizes = (
        union_by_name(
            [timing_pairs.select(*key, F.lit(False).alias("is_paired")), size_pairs]
        )
        .groupBy(*key)
        .agg(F.bool_or("is_paired").alias("is_paired"))
        .filter(~F.col("is_paired"))
        .select(*key)
    )
    problems = {
        "timed in one phase only": unpaired_timings,
        "size missing or unusable": unpaired_sizes,
    }
    return union_with_label(problems, "problem")


def compute_rollup_speedup(rollup_timings: DataFrame) -> DataFrame:
    """Compute each rollup's speedup over the raw table per run, where both were timed."""
    resolution_by_description = {
        resolution.name + suffix: resolution.name
        for resolution in RESOLUTIONS
        for suffix in (RAW_SUFFIX, ROLLUP_SUFFIX)
    }
    is_raw = F.col("query_description").endswith(RAW_SUFFIX)
    return (
        rollup_timings.filter(
            F.col("query_description").isin(*resolution_by_description)
        )
        .groupBy(
            "run_id",
            map_literal_values("query_description", resolution_by_description).alias(
                "width"
            ),
        )
        .agg(
            F.max_by("execution_time_ms", F.when(is_raw, F.col("seq"))).alias("raw_ms"),
            F.max_by("execution_time_ms", F.when(~is_raw, F.col("seq"))).alias(
                "rollup_ms"
            ),
            (F.bool_or(is_raw) & F.bool_or(~is_raw)).alias("is_paired"),
        )
        .filter("is_paired")
        .drop("is_paired")
        .withColumn("speedup", speedup("raw_ms", "rollup_ms"))
        .withColumn("status", speedup_status("speedup"))
    )


def get_first_match_per_layout(
    timings: DataFrame, substring: str = FULL_SCAN_QUERY, phase: str = "after"
) -> DataFrame:
    """Return the first timing in `phase` whose query name contains `substring`, per run and layout."""
    return (
        _filter_known_layouts(timings)
        .filter((F.col("phase") == phase) & F.col("query_name").contains(substring))
        .groupBy("run_id", "layout")
        .agg(
            F.min_by("query_name", "seq").alias("query_name"),
            F.min_by("execution_time_ms", "seq").alias("execution_time_ms"),
        )
    )


def _filter_known_layouts(timings: DataFrame) -> DataFrame:
    return timings.filter(F.col("layout").isin([layout.label for layout in LAYOUTS]))


def _seq_in_phase(phase: str) -> Column:
    return F.when(F.col("phase") == phase, F.col("seq"))


def _pivot_by_layout(
    df: DataFrame, key: Sequence[str], prefix: str, value: Column, order_column: str
) -> DataFrame:
    """Pivot to one column per layout, holding its latest value, in a single aggregation."""
    return df.groupBy(*key).agg(
        *[
            F.max_by(
                value, F.when(F.col("layout") == layout.label, F.col(order_column))
            ).alias(f"{prefix}_{layout.name}")
            for layout in LAYOUTS
        ]
    )


def _compression_ratio() -> Column:
    ratio = rounded_integer_quotient("uncompressed_bytes", "compressed_bytes", 2)
    return ratio.alias("compression_ratio")
