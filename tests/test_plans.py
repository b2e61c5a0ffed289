"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import parse_utc, readings, collect_rows, settings
from wattline.jobs.loading import copy_readings
from wattline.jobs.rollups import build_rollups
from wattline.operators import analytics
from wattline.operators.messages import decode_messages, get_valid_readings
from wattline.periods import DAY, Period
from wattline.plans.crowds import ROWS_PER_GROUP_KEY, find_skewed_groups
from wattline.plans.series import SlicedSeries
from wattline.policies import DAILY, HOURLY
from wattline.queries.catalogue import discover_queries
from wattline.queries.snapshot import AS_OF
from wattline.sources.dataset import Dataset
from wattline.sources.tables import KeyedTable

QUERIES = discover_queries()

ROLLUP_PANELS = [
    "daily_energy_rollup",
    "day_over_day",
    "region_monthly",
    "region_summary",
    "rollup_freshness",
    "today_vs_yesterday",
    "weekly_trend",
]

ORDERED_BY_METER = [
    "band_consumption",
    "cumulative_energy",
    "daily_consumption",
    "reading_gaps",
    "register_audit",
    "stuck_meters",
    "voltage_events",
]


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_plan


def test_scan_prunes_chunks_outside_time_range(spark, tmp_path):
    start = parse_utc("2024-01-01")
    readings_df = readings(spark, [("a", start + n * DAY) for n in range(3)])
    table = copy_readings(readings_df, str(tmp_path))
    first, _, last = table.stored_chunks()
    for chunk in (first, last):
        (tmp_path / f"chunk={chunk}/made-up-damage.parquet").write_text("not Parquet")
    result_df = analytics.format_readings_in_period(
        table.read(), Period(start + DAY, start + 2 * DAY), "a"
    )
    assert collect_rows(result_df, "ts") == [(start + DAY,)]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("hourly_avg_today", "ts,power"),
        ("peak_periods", "ts,power"),
        ("meter_series_raw", "meter_id,ts,power"),
        ("daily_energy_raw", "ts,energy"),
    ],
)
def test_time_filters_and_projections_are_pushed_down(
    spark, odd_dir, explain, name, columns
):
    plan = explain(QUERIES[name](spark, odd_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts", plan)
    assert (
        re.sub(r":\w+", "", re.search(r"ReadSchema: struct<(.*)>", plan)[1]) == columns
    )


@pytest.mark.parametrize("name", ROLLUP_PANELS)
def test_rollup_panels_scan_stored_rollups_only(spark, tmp_path, name):
    build_rollups(readings(spark, [("a", AS_OF, 1.0)]), str(tmp_path), [HOURLY, DAILY])
    files = QUERIES[name](spark, "no such data set", rollups=str(tmp_path)).inputFiles()
    assert {str(tmp_path) in file for file in files} == {True}


def test_meter_series_raw_uses_single_scan(spark, odd_dir, explain):
    assert explain(QUERIES["meter_series_raw"](spark, odd_dir)).count("FileScan") == 1


def test_build_rollups_scans_readings_once(spark, odd_dir, tmp_path, monkeypatch):
    original_overwrite = KeyedTable.overwrite
    input_files = []

    def spy_overwrite(table, df):
        input_files.extend(df.inputFiles())
        return original_overwrite(table, df)

    monkeypatch.setattr(KeyedTable, "overwrite", spy_overwrite)
    build_rollups(Dataset(spark, odd_dir)["meter_readings"], str(tmp_path))
    assert sum("meter_readings" in file for file in input_files) == 1


def test_cumulative_energy_joins_registers_to_readings_once(spark, odd_dir, explain):
    plan = explain(QUERIES["cumulative_energy"](spark, odd_dir))
    assert len(re.findall("Join .*_block", plan)) == 1


def test_incoming_key_range_is_pushed_down_to_stored_key_scan(spark, tmp_path, explain):
    table = copy_readings(readings(spark, [("a", AS_OF)]), str(tmp_path))
    plan = explain(table.absent(readings(spark, [("b", AS_OF)])))
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert re.search(
        r"GreaterThanOrEqual\(ts,2024-01-30.*LessThanOrEqual\(ts,2024-01-30",
        pushed_filters,
    )
    assert "LessThanOrEqual(meter_id,b)" in pushed_filters


def test_skew_detection_has_no_group_count_limit(spark):
    with settings(spark, {ROWS_PER_GROUP_KEY: "1"}):
        skewed_groups_df = find_skewed_groups(
            spark.range(60_000), [(F.col("id") % 30_000).alias("key")]
        )
    assert skewed_groups_df.count() == 30_000


def test_rankings_apply_limit_before_shuffle(spark, odd_dir, explain):
    assert "TakeOrderedAndProject" in explain(QUERIES["peak_periods"](spark, odd_dir))
    top_meters_plan = explain(QUERIES["top_meters_by_region"](spark, odd_dir))
    assert re.search(r"WindowGroupLimit .*Partial", top_meters_plan)


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("name", ORDERED_BY_METER)
def test_ordered_queries_partition_windows_by_slice_without_python_udfs(
    spark, odd_dir, explain, name
):
    plan = explain(QUERIES[name](spark, odd_dir))
    partition_specs = re.findall(r"windowspecdefinition\((.*?), ts#\d+ ASC", plan)
    assert partition_specs
    assert all("_piece" in spec for spec in partition_specs)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_burst_of_readings_is_split_into_bounded_slices(spark):
    micros = F.when(F.col("id") < 100_000, F.col("id") * 500).otherwise(80_000_000_000)
    burst_df = spark.range(100_001).withColumns(
        {"meter_id": F.lit("hot"), "ts": F.timestamp_micros(micros)}
    )
    with settings(spark, {ROWS_PER_GROUP_KEY: "1000"}):
        series = SlicedSeries.by_time(burst_df)
    slice_sizes = collect_rows(series.rows.groupBy(*series.slice_key).count(), "count")
    assert max(slice_sizes) <= (1001,)

    counted_series = series.with_running(sums={"earlier": F.lit(1)}, own_row=False)
    result_df = counted_series.descending().with_previous("id").rows
    assert (
        result_df.where(
            "earlier = id AND coalesce(previous.id, 100001) = id + 1"
        ).count()
        == 100_001
    )


def test_status_filter_does_not_duplicate_json_parsing(spark, odd_dir, explain):
    decoded_df = decode_messages(Dataset(spark, odd_dir)["meter_messages"])
    assert explain(get_valid_readings(decoded_df)).count("from_json") == explain(
        decoded_df
    ).count("from_json")
