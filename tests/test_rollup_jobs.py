"""Tests for building, refreshing and repairing stored rollups, and for expiring raw chunks."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    parse_utc,
    list_data_files,
    create_df,
    readings,
    collect_rows,
    collect_sorted_rows,
)
from tests.interruptions import stop_during_overwrite
from wattline import schemas
from wattline.jobs.dashboard import Dashboard
from wattline.jobs.loading import load_backfill
from wattline.jobs.rollups import (
    build_rollups,
    expire_readings,
    open_rollups,
    refresh_rollup,
    get_refresh_window,
    repair_drift,
    store_with_rollups,
)
from wattline.periods import DAY, MINUTE
from wattline.policies import DAILY, HOURLY, RESOLUTIONS, RefreshWindow

AS_OF = parse_utc("2024-02-10 12:20")
BEFORE_WINDOW = parse_utc("2024-01-01 06:00")
PARTIALLY_IN_WINDOW = parse_utc("2024-02-03 12:00")
FIRST_IN_WINDOW = parse_utc("2024-02-03 13:00")
OPEN_BUCKET = parse_utc("2024-02-10 12:00")
HOURS = [BEFORE_WINDOW, PARTIALLY_IN_WINDOW, FIRST_IN_WINDOW, OPEN_BUCKET]


@pytest.fixture
def store(spark, tmp_path):
    """Return a raw table and its stale hourly rollup.

    Each rollup bucket has a mean power of 1; late-arriving readings raise the raw means to 2.
    """
    on_time_df = readings(spark, [("a", hour, 1.0) for hour in HOURS])
    raw, rollups = store_with_rollups(on_time_df, str(tmp_path), [HOURLY])
    raw.append_new(readings(spark, [("a", hour + 30 * MINUTE, 3.0) for hour in HOURS]))
    return raw, rollups[HOURLY.name]


def read_avg_power(table):
    return [
        avg_power
        for _, avg_power in collect_sorted_rows(table.read(), "bucket", "avg_power")
    ]


def test_rebuild_overwrites_old_rows_and_records_refresh_windows(spark, tmp_path):
    build_rollups(readings(spark, [("old", BEFORE_WINDOW, 1.0)]), str(tmp_path))
    build_rollups(readings(spark, [("new", AS_OF, 2.0)]), str(tmp_path))
    tables = open_rollups(spark, str(tmp_path))
    for resolution in RESOLUTIONS:
        assert collect_rows(tables[resolution.name].read(), "meter_id") == [("new",)]
        assert get_refresh_window(tables[resolution.name]) == resolution.refresh


def test_refresh_updates_only_complete_buckets_in_window(store):
    raw, hourly = store
    for _ in range(2):
        refresh_rollup(raw, hourly, AS_OF)
        assert read_avg_power(hourly) == [1, 1, 2, 1]


def test_refresh_is_noop_when_window_has_no_complete_bucket(store):
    raw, hourly = store
    files_before = list_data_files(hourly)
    refresh_rollup(raw, hourly, AS_OF, RefreshWindow(30 * MINUTE))
    assert list_data_files(hourly) == files_before


def test_interrupted_refresh_loses_no_buckets(store):
    raw, hourly = store
    with stop_during_overwrite():
        refresh_rollup(raw, hourly, AS_OF)
    refresh_rollup(raw, hourly, AS_OF)
    assert read_avg_power(hourly) == [1, 1, 2, 1]


def test_repair_updates_buckets_older_than_refresh_window(store):
    raw, hourly = store
    repairs_df = repair_drift(raw, hourly, AS_OF)
    assert collect_sorted_rows(repairs_df, "bucket", "late_rows") == [
        (BEFORE_WINDOW, 1),
        (PARTIALLY_IN_WINDOW, 1),
    ]
    assert read_avg_power(hourly) == [2, 2, 1, 1]

    files_before = list_data_files(hourly)
    assert repair_drift(raw, hourly, AS_OF).isEmpty()
    assert list_data_files(hourly) == files_before


def test_rollup_retains_aggregates_of_expired_readings(spark, store):
    raw, hourly = store
    assert expire_readings(raw, [hourly], AS_OF) == ["chunk=1704067200"]
    assert min(collect_rows(raw.read(), "ts")) == (PARTIALLY_IN_WINDOW,)
    assert read_avg_power(hourly) == [2, 1, 1, 1]

    raw.append_new(
        readings(spark, [("a", BEFORE_WINDOW + n * MINUTE, 50.0) for n in range(1, 5)])
    )
    expire_readings(raw, [hourly], AS_OF)
    refresh_rollup(raw, hourly, AS_OF, RefreshWindow(90 * DAY))
    assert read_avg_power(hourly) == [2, 2, 2, 1]


def test_expire_readings_requires_a_rollup(store):
    with pytest.raises(ValueError, match="rollup"):
        expire_readings(store[0], [], AS_OF)


def test_reading_older_than_retention_cutoff_is_quarantined_once(spark, store):
    raw, hourly = store
    expire_readings(raw, [hourly], AS_OF)
    rows = [
        (1, "b", BEFORE_WINDOW, 5.0),
        (1, "a", BEFORE_WINDOW, 6.0),
        (1, "b", AS_OF, 7.0),
    ]
    for _ in range(2):
        load_backfill(create_df(spark, schemas.BACKFILL, rows), raw)
    ((power, reason),) = collect_rows(raw.too_old.read(), "power", "reason")
    assert (power, "retention" in reason) == (5, True)
    assert collect_rows(raw.read().filter("meter_id = 'b'"), "power") == [(7,)]


def test_rebuild_preserves_buckets_of_expired_readings(store, tmp_path):
    raw, hourly = store
    expire_readings(raw, [hourly], AS_OF)
    tables = build_rollups(raw.read(), str(tmp_path / "rollups"), [HOURLY, DAILY])
    assert read_avg_power(hourly) == [2, 2, 2, 2]
    assert read_avg_power(tables[DAILY.name]) == [2, 2, 2]


def test_interrupted_rebuild_is_atomic(store, tmp_path):
    raw, hourly = store
    failing_df = raw.read().withColumn(
        "power", F.raise_error("lost input").cast("double")
    )
    with pytest.raises(Exception, match="lost input"):
        build_rollups(failing_df, str(tmp_path / "rollups"), [HOURLY])
    assert read_avg_power(hourly) == [1, 1, 1, 1]
    with stop_during_overwrite():
        build_rollups(
            raw.read().filter("power = 3"), str(tmp_path / "rollups"), [HOURLY]
        )
    assert read_avg_power(hourly) == [3, 3, 3, 3]


def test_coarser_rollups_weight_readings_equally(spark, tmp_path):
    power_by_minute = {0: 1.0, 1: 1.0, 2: 1.0, 3: None, 15: 5.0, 30: None}
    rows = [
        ("a", BEFORE_WINDOW + minute * MINUTE, power)
        for minute, power in power_by_minute.items()
    ]
    tables = build_rollups(readings(spark, rows), str(tmp_path))
    assert [read_avg_power(table) for table in tables.values()] == [
        [1, 5, None],
        [2],
        [2],
    ]


def test_dashboard_reports_stale_rollup_until_refreshed(spark, store, tmp_path):
    raw, hourly = store
    next_day = OPEN_BUCKET + DAY
    raw.append_new(readings(spark, [("a", next_day - MINUTE, 1.0)]))
    dashboard = Dashboard(spark, str(tmp_path / "rollups"), next_day)
    assert collect_rows(dashboard.freshness(HOURLY), "lag_hours", "status") == [
        (24, "danger")
    ]
    refresh_rollup(raw, hourly, next_day)
    assert collect_rows(dashboard.freshness(HOURLY), "lag_hours", "status") == [
        (1, "ok")
    ]

    latest_chunk_path = f"/rollups/hourly/chunk={hourly.stored_chunks()[-1]}/"
    for panel_df in (dashboard.freshness(HOURLY), dashboard.day_over_day()):
        assert {latest_chunk_path in file for file in panel_df.inputFiles()} == {True}
