"""Tests against hand-calculated results for seven readings and a few benchmark measurements."""

from datetime import date

import pytest

from tests.builders import (
    parse_utc,
    create_df,
    readings,
    collect_rows,
    collect_sorted_rows,
)
from wattline import schemas
from wattline.operators import analytics, energy, measurements, panels
from wattline.operators.rollups import rollup, rollup_freshness
from wattline.operators.sql_views import run_sql
from wattline.periods import DAY, HOUR, QUARTER_HOUR
from wattline.policies import LAYOUTS

AS_OF = parse_utc("2024-02-01 10:20")
A, B = "10000000000", "20000000001"


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (A, "2024-01-31 08:00", 400, 230, 1000.0),
        (A, "2024-01-31 22:30", 200, 231, 1002.9),
        (A, "2024-02-01 09:30", 600, 229, 1009.5),
        (A, "2024-02-01 10:00", 800, None, 1009.9),
        (B, "2024-01-31 10:25", 100, 230, 2000.0),
        (B, "2024-02-01 09:25", 300, 232, 2006.9),
        (B, "2024-02-01 10:15", None, 233, None),
    ]
    return readings(
        spark, [(m, parse_utc(ts), w, v, None, None, kwh) for m, ts, w, v, kwh in rows]
    )


def round_rows(rows):
    return [
        tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in rows
    ]


def test_standard_queries(raw):
    assert collect_rows(analytics.hourly_avg_today(raw, AS_OF)) == [
        (parse_utc("2024-02-01 09:00"), 450),
        (parse_utc("2024-02-01 10:00"), 800),
    ]
    assert collect_rows(analytics.peak_periods(raw, AS_OF, count=2)) == [
        (parse_utc("2024-02-01 10:15"), None, 1),
        (parse_utc("2024-02-01 10:00"), 800, 2),
    ]
    monthly_totals = round_rows(
        collect_rows(
            analytics.sum_monthly_energy_per_meter(raw), "meter_id", "total_energy"
        )
    )
    assert monthly_totals == [(A, 2002.9), (B, 2000.0), (A, 2019.4), (B, 2006.9)]
    assert collect_rows(analytics.compute_global_stats(raw)) == [(7, 400, 800, 100)]


def test_rollup_series_matches_raw_except_for_partial_first_bucket(raw):
    from_raw = collect_rows(
        analytics.meter_series_raw(raw, B, QUARTER_HOUR, DAY, AS_OF)
    )
    from_rollup = collect_rows(
        analytics.get_meter_series_from_rollup(rollup(raw, QUARTER_HOUR), B, DAY, AS_OF)
    )
    assert from_raw == [(B, parse_utc("2024-01-31 10:15"), 100), *from_rollup]


def test_daily_buckets_differ_from_local_days_around_midnight(raw):
    def get_daily_totals(width):
        return round_rows(
            collect_rows(analytics.daily_energy_rollup(rollup(raw, width), AS_OF))
        )

    assert get_daily_totals(HOUR) == [
        (date(2024, 1, 31), 3000.0),
        (date(2024, 2, 1), 5029.2),
    ]
    assert get_daily_totals(DAY) == [
        (date(2024, 1, 31), 4002.9),
        (date(2024, 2, 1), 4026.3),
    ]


def test_live_panel(raw):
    assert collect_rows(panels.live_kpis(raw, AS_OF)) == [(2, 566.67, 800)]
    assert collect_sorted_rows(panels.live_snapshot(raw, AS_OF)) == [
        (A, parse_utc("2024-02-01 10:00"), 800, 229, 1009.9),
        (B, parse_utc("2024-02-01 10:15"), 300, 233, 2006.9),
    ]


def test_daily_panel(raw):
    hourly_df = panels.today_vs_yesterday(rollup(raw, HOUR), AS_OF)
    assert round_rows(collect_rows(hourly_df)) == [
        (0, 1002.9, 0),
        (10, 0, 1000),
        (11, 3016.4, 0),
        (12, 1009.9, 2000),
    ]
    summary_df = panels.day_over_day(rollup(raw, HOUR), AS_OF)
    assert round_rows(collect_rows(summary_df)) == [(5.0292, 3.0, 67.64)]


def test_regional_panel(raw):
    regions_df = panels.region_monthly(rollup(raw, DAY), AS_OF)
    assert round_rows(collect_rows(regions_df)) == [
        ("1", "Region 1", 1, 2.0194, 700, 800, 50.1552),
        ("2", "Region 2", 1, 2.0069, 300, 300, 49.8448),
    ]


def test_region_summary_breaks_ties_by_lowest_region(spark):
    totals = {"3": 5000, "2": 5000, "1": None}
    daily_df = create_df(
        spark, schemas.ROLLUP, [(id_, AS_OF, 1, 0, 0, totals[id_]) for id_ in totals]
    )
    assert collect_rows(panels.region_summary(daily_df, AS_OF)) == [
        (3, 0.01, "Region 2", 5)
    ]


def test_rollup_freshness(raw):
    report_df = rollup_freshness(
        {"hourly": rollup(raw, HOUR), "daily": rollup(raw, DAY)}, AS_OF
    )
    assert collect_sorted_rows(report_df, "lag_hours", "status") == [
        (0.3, "ok"),
        (10.3, "danger"),
    ]


def test_latest_and_cumulative_energy(spark, raw):
    assert collect_sorted_rows(energy.get_latest_energy(raw), "meter_id", "energy") == [
        (A, 1009.9),
        (B, None),
    ]
    meters_df = create_df(
        spark, "meter_id string, baseline_energy double", [(A, 1000), (B, 2000)]
    )
    cumulative_energy = [
        row[-1] for row in collect_sorted_rows(energy.cumulative_energy(raw, meters_df))
    ]
    assert cumulative_energy == [1000.0, 1002.9, 1009.5, 1009.9, 2000.0, 2006.9, 2006.9]


def test_sql_can_group_by_buckets_of_any_width(raw):
    statement = """
        SELECT time_bucket(INTERVAL 90 MINUTES, bucket) AS period, sum(reading_count)
        FROM example_15min WHERE bucket >= '2024-02-01' GROUP BY period ORDER BY period
    """
    result_df = run_sql(
        statement, raw, {"15min": rollup(raw, QUARTER_HOUR)}, name="example"
    )
    assert collect_rows(result_df) == [(parse_utc("2024-02-01 09:00"), 4)]


def test_query_timing_changes(spark):
    timings = {"before": [45.48, 15.20, 8.96], "after": [147.58, 20.69, 10.38]}
    rows = [
        (0, 1, phase, layout.label, "Query 1: today", ms)
        for phase in timings
        for layout, ms in zip(LAYOUTS, timings[phase], strict=True)
    ]
    report_df = measurements.pivot_timing_changes(
        create_df(spark, schemas.QUERY_TIMINGS, rows)
    )
    assert collect_rows(report_df) == [(1, "Q1", 224.5, 36.1, 15.8)]


def test_space_saved_by_compression(spark):
    sizes = {"before": [1255, 1224, 1320], "after": [413, 410, 541]}
    rows = [
        (0, 1, phase, layout.table_name, f"{size} MB")
        for phase in sizes
        for layout, size in zip(LAYOUTS, sizes[phase], strict=True)
    ]
    report_df = measurements.compute_storage_efficiency(
        create_df(spark, schemas.SIZE_REPORTS, rows)
    )
    assert collect_sorted_rows(
        report_df, "layout", "compression_ratio", "space_saved_pct"
    ) == [
        ("1-day chunks", 2.99, 66.5),
        ("1-week chunks", 2.44, 59.0),
        ("3-hour chunks", 3.04, 67.1),
    ]
