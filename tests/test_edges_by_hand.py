"""Boundary-value tests for the queries, using small inputs and hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.builders import parse_utc, make_payload, collect_sorted_rows, write_parquet
from wattline.periods import DAY, HOUR, MICROSECOND, MINUTE, SECOND, WEEK
from wattline.queries.catalogue import discover_queries
from wattline.queries.snapshot import AS_OF
from wattline.sources.dataset import TABLE_SCHEMAS

TICK = MICROSECOND
START = parse_utc("2024-01-10")

# Start of 29 January in local time.
MIDNIGHT = parse_utc("2024-01-28 22:00")


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query and collects its sorted rows; omitted tables are empty."""

    def run_query(query_name, **tables):
        for table, schema in TABLE_SCHEMAS.items():
            write_parquet(tmp_path / f"{table}.parquet", schema, tables.get(table, []))
        rows = collect_sorted_rows(discover_queries()[query_name](spark, str(tmp_path)))
        return [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


def make_reading(
    ts,
    power=None,
    *,
    meter="a",
    voltage=None,
    amperage=None,
    frequency=None,
    energy=None,
):
    return meter, ts, power, voltage, amperage, frequency, energy


def test_daily_energy_includes_week_cutoff_and_splits_at_local_midnight(answer):
    energy_by_ts = {
        AS_OF - WEEK - TICK: 100,
        AS_OF - WEEK: 1,
        MIDNIGHT - TICK: 2,
        MIDNIGHT: None,
    }
    rows = [make_reading(ts, energy=energy) for ts, energy in energy_by_ts.items()]
    assert answer("daily_energy_raw", meter_readings=rows) == [
        (datetime(2024, 1, 23), 1),
        (datetime(2024, 1, 28), 2),
        (datetime(2024, 1, 29), None),
    ]


def test_live_traces_select_first_five_ids_in_code_point_order(answer):
    rows = [
        make_reading(AS_OF - HOUR, meter=id_)
        for id_ in ("b", "a", "Z", "9", "10", " z")
    ]
    rows.append(make_reading(AS_OF - HOUR - TICK, meter=""))
    traces = answer("live_traces", meter_readings=rows)
    assert [row[1] for row in traces] == [" z", "10", "9", "Z", "a"]


def test_weekly_mean_weights_meters_equally(answer):
    day = parse_utc("2024-01-24")
    rows = [
        make_reading(day + n * HOUR, power, energy=500)
        for n, power in enumerate([50, 100, 150])
    ]
    rows += [make_reading(day, 300, meter="b"), make_reading(day - TICK, 999)]
    assert answer("weekly_trend", meter_readings=rows) == [
        (date(2024, 1, 24), 1.5, 200, 300)
    ]


def test_chunk_is_aged_exactly_one_day_after_its_end(answer):
    cutoff = AS_OF - DAY
    chunks = [("on", cutoff, False), ("on", cutoff + TICK, False), ("on", cutoff, True)]
    chunks += [("off", cutoff, False), ("ON", cutoff, False)]
    aged_chunks = answer(
        "aged_chunk_list",
        table_catalog=[(1, "on", True), (1, "off", False)],
        chunk_catalog=[
            (n, 1, t, START, e, None, compressed)
            for n, (t, e, compressed) in enumerate(chunks)
        ],
    )
    assert [(row[0], row[-1]) for row in aged_chunks] == [
        (0, True),
        (2, False),
        (3, False),
        (4, False),
    ]


def test_speedup_status_thresholds_are_inclusive(answer):
    timings = [("15min", 1, 1), ("15min", 10, 2), ("hourly", 4, 2), ("daily", 9, 0)]
    rows = [
        (2 * n + kind_index, 1, f"{width} - {kind}", durations[kind_index])
        for n, (width, *durations) in enumerate(timings)
        for kind_index, kind in enumerate(["raw", "continuous aggregate"])
    ]
    assert answer(
        "rollup_speedup_report", rollup_timings=[*rows, (9, 2, "daily - raw", 1)]
    ) == [
        (1, "15min", 10, 2, 5, "ok"),
        (1, "daily", 9, 0, 0, "danger"),
        (1, "hourly", 4, 2, 2, "warn"),
    ]


def test_full_scan_uses_first_matching_row_even_with_null_duration(answer):
    timings = [
        ("before", "Query 4", 1),
        ("after", "query 4", 2),
        ("after", "Query 41", None),
    ]
    timings.append(("after", "Query 4", 3))
    rows = [
        (n, 1, phase, "1-day chunks", name, ms)
        for n, (phase, name, ms) in enumerate(timings)
    ]
    actual = answer("full_scan_by_layout", query_timings=rows)
    assert actual == [(1, "1-day chunks", "Query 41", None)]


def test_wildcards_match_parent_and_empty_levels_but_not_system_topics(answer):
    topics = [
        "energy/meters",
        "energy/meters/",
        "energy/meters/a/status",
        "$SYS/meters/a",
    ]
    rows = [(n, START, topic, b"x" * 10**n) for n, topic in enumerate(topics)]
    assert answer(
        "topic_filter_counts", meter_messages=[*rows, (9, START, topics[0])]
    ) == [
        ("#", 4, 3, 111),
        ("+/meters/#", 4, 3, 111),
        ("energy/+/+/status", 1, 1, 100),
        ("energy/meters/#", 4, 3, 111),
        ("energy/meters/+", 1, 1, 10),
    ]


def test_duplicate_detection_ignores_off_topic_messages(answer):
    new_payload = make_payload("b", START)
    stored_payload = make_payload("a", START)
    messages = [
        ("Energy/meters/b", new_payload),
        *[
            ("energy/meters", p)
            for p in (new_payload, new_payload, stored_payload, None)
        ],
    ]
    rows = [(n, START + n * MINUTE, *message) for n, message in enumerate(messages)]
    audit = answer(
        "message_outcome_audit",
        meter_messages=rows,
        meter_readings=[make_reading(START)],
    )
    outcomes = ["off_topic", "added", "repeated", "already_stored", "malformed"]
    assert audit == sorted((START, outcome, 1, n) for n, outcome in enumerate(outcomes))


def test_register_delta_is_dated_by_later_reading_and_reset_counts_from_zero(answer):
    energy_by_hour = {-2: 10, -1: 12, 0: 15, 1: None, 2: 1}
    rows = [
        make_reading(MIDNIGHT + n * HOUR, energy=energy)
        for n, energy in energy_by_hour.items()
    ]
    assert answer("daily_consumption", meter_readings=rows) == [
        ("a", date(2024, 1, 28), 2, 1, 0),
        ("a", date(2024, 1, 29), 4, 2, 1),
    ]


def test_readings_exactly_65_minutes_apart_are_audited(answer):
    energy_by_ts = {START: 0, START + 65 * MINUTE: 2.6, START + 130 * MINUTE + TICK: 99}
    rows = [
        make_reading(ts, 1200, energy=energy) for ts, energy in energy_by_ts.items()
    ]
    assert answer("register_audit", meter_readings=rows) == [
        ("a", 1, 2.6, 1.3, 2, True)
    ]


def test_midnight_register_includes_midnight_and_is_stale_at_two_hours(answer):
    evening = MIDNIGHT + 22 * HOUR
    rows = [
        make_reading(MIDNIGHT, energy=1),
        make_reading(evening, energy=2),
        make_reading(evening + HOUR),
    ]
    assert answer("midnight_register", meter_readings=rows) == [
        ("a", date(2024, 1, 29), MIDNIGHT, 1, False),
        ("a", date(2024, 1, 30), evening, 2, True),
    ]


def test_load_band_range_bounds_are_inclusive(answer):
    morning_start = START + 5 * HOUR
    power_by_ts = {
        START: 50,
        morning_start - TICK: 250.01,
        morning_start: 349.99,
        START + 22 * HOUR: 400,
    }
    rows = [make_reading(*item) for item in power_by_ts.items()] + [
        make_reading(START + 23 * HOUR)
    ]
    assert [row[2:] for row in answer("load_band_tags", meter_readings=rows)] == [
        ("night", 0.2, 0.4, "within"),
        ("night", 0.2, 0.4, "above"),
        ("morning", 0.8, 1.5, "below"),
        ("late", 0.4, 0.7, "within"),
        ("late", 0.4, 0.7, None),
    ]


def test_reading_interval_is_capped_at_one_hour_and_split_at_month_boundary(answer):
    february = parse_utc("2024-02-01")
    rows = [make_reading(START), make_reading(february + 15 * MINUTE, 2000)]
    assert answer("band_consumption", meter_readings=rows) == [
        ("a", parse_utc("2024-01-01"), "late", 0.75, 1.5),
        ("a", february, "night", 0.25, 0.5),
    ]


def test_rolling_window_includes_both_bounds(answer):
    first_ts = START - 30 * MINUTE
    rows = [
        make_reading(first_ts, 30),
        make_reading(first_ts + HOUR, 10),
        make_reading(first_ts + HOUR + TICK),
    ]
    aggregates = [row[2:] for row in answer("rolling_power", meter_readings=rows)]
    assert aggregates == [(1, 30, 30), (2, 20, 30), (1, 10, 10)]


def test_missing_hours_are_linearly_interpolated_between_bucket_starts(answer):
    rows = [
        make_reading(START + 59 * MINUTE, 10),
        make_reading(START + HOUR),
        make_reading(START + 3 * HOUR, 40),
    ]
    assert answer("hourly_gap_fill", meter_readings=rows) == [
        ("a", START + n * HOUR, 10 + 10 * n, n in (1, 2)) for n in range(4)
    ]


def test_coincident_peak_breaks_ties_by_earliest_time(answer):
    powers_by_meter = {"a1": [30, 10, 10], "a2": [10, 30, None]}
    rows = [
        make_reading(START + n * HOUR, power, meter=id_)
        for id_, powers in powers_by_meter.items()
        for n, power in enumerate(powers)
    ]
    peaks = answer("coincident_peak", meter_readings=rows)
    assert peaks == [("a", START.date(), 2, START, 40, 30, 60, 0.666667)]


def test_top_meters_break_tenth_place_tie_by_smaller_id(answer):
    rows = [make_reading(START, 1000, meter=f"a{n}") for n in range(9)]
    tied_ids = ["aa", "aa", "aZ"]
    rows += [
        make_reading(START + n * MINUTE, 500, meter=id_)
        for n, id_ in enumerate(tied_ids)
    ]
    top_meters = answer("top_meters_by_region", meter_readings=rows)
    assert top_meters == [
        *(("a", f"a{n}", n + 1, 1, 10) for n in range(9)),
        ("a", "aZ", 10, 0.5, 5),
    ]


def test_load_duration_curve_steps_just_after_quartile_boundaries(answer):
    rows = [
        make_reading(START + n * HOUR, power)
        for n, power in enumerate([5, -1, 9, None, 5])
    ]
    curve = answer("load_duration_curve", meter_readings=rows)
    assert curve == [
        ("a", n, power, 4) for n, power in enumerate([9] * 26 + [5] * 50 + [-1] * 25)
    ]


def test_meter_ids_are_compared_without_normalization(answer):
    assert answer(
        "known_meters",
        meters=[("1",), ("",)],
        meter_readings=[
            make_reading(START, meter="01"),
            make_reading(START, meter="1"),
        ],
        backfill_readings=[(1, "1 "), (1, "1 "), (1, None)],
        power_samples=[(1, "1", START)],
    ) == [
        ("", True, False, False, False),
        ("01", False, True, False, False),
        ("1", True, True, False, True),
        ("1 ", False, False, True, False),
    ]


def test_slots_include_installation_exclude_removal_and_require_non_null_power(answer):
    tables = {
        "meters": [("a", None, 0, START, START + 20 * MINUTE)],
        "meter_readings": [
            make_reading(START, 1),
            make_reading(START + 5 * MINUTE - TICK, 1),
            make_reading(START + 5 * MINUTE),
            make_reading(START + 20 * MINUTE, 1),
        ],
    }
    slots = [("a", START + 5 * n * MINUTE, 8 * 288 + n) for n in range(4)]
    assert answer("reading_grid", **tables) == slots
    assert answer("daily_completeness", **tables) == [("a", START.date(), 4, 1, 25)]
    assert answer("missing_readings", **tables) == slots[1:]


def test_exactly_one_and_a_half_intervals_is_not_a_gap(answer):
    timestamps = [START + seconds * SECOND for seconds in (0, 450, 900.5, 1650.5)]
    rows = [
        make_reading(ts, energy=energy)
        for ts, energy in zip(timestamps, [1, 2, 5, None], strict=True)
    ]
    assert answer("reading_gaps", meter_readings=rows) == [
        ("a", timestamps[1], timestamps[2], 450.5, 1, 3),
        ("a", timestamps[2], timestamps[3], 750, 2, None),
    ]


def test_staleness_status_escalates_at_exactly_two_and_six_hours(answer):
    lags = {"a": 2 * HOUR, "b": 6 * HOUR, "c": -TICK, "d": HOUR, "gone": HOUR}
    assert answer(
        "silent_meters",
        meters=[("a",), ("c",), ("gone", None, None, None, AS_OF)],
        meter_readings=[
            make_reading(AS_OF - lag, meter=id_) for id_, lag in lags.items()
        ],
    ) == [
        ("a", True, AS_OF - 2 * HOUR, 2, "warn"),
        ("b", False, AS_OF - 6 * HOUR, 6, "danger"),
        ("c", True, None, None, "never"),
        ("d", False, AS_OF - HOUR, 1, "ok"),
    ]


def test_quality_report_accepts_values_exactly_at_limits(answer):
    rows = [
        make_reading(START, 0, voltage=225, amperage=0.01, frequency=50.05, energy=1),
        make_reading(
            START + HOUR, -1, voltage=235.01, amperage=1, frequency=49.949, energy=1
        ),
        make_reading(START + 2 * HOUR, 5, voltage=0, amperage=9),
        make_reading(START + 3 * HOUR),
    ]
    assert answer("reading_quality_report", meter_readings=rows) == [
        ("a", 4, 2, 1, 1, 2, 1, 1)
    ]


def test_stuck_run_requires_six_equal_values_and_spans_nulls_and_days(answer):
    powers = [*[7] * 5, 0, 0, 0, None, 0, 0, 0]
    rows = [make_reading(START + n * DAY, power) for n, power in enumerate(powers)]
    stuck_runs = answer("stuck_meters", meter_readings=rows)
    assert stuck_runs == [("a", START + 5 * DAY, START + 11 * DAY, 6, 0)]


def test_null_conflicts_with_non_null_but_exact_duplicates_do_not(answer):
    backfill_rows = [
        (1, "a", START),
        (2, "a", START),
        (2, "a", START),
        *[(1, "b", START, 2)] * 2,
    ]
    stored_rows = [make_reading(START, 1), make_reading(START, 2, meter="b")]
    conflicts = answer(
        "backfill_conflicts",
        backfill_readings=backfill_rows,
        meter_readings=stored_rows,
    )
    assert conflicts == [("a", START, True, 3, 2, 2, 1, 1)]


def test_voltage_sag_continues_across_gap_of_exactly_two_hours(answer):
    timestamps = [
        START + offset
        for offset in (0 * HOUR, 2 * HOUR, 4 * HOUR + TICK, 5 * HOUR, 6 * HOUR)
    ]
    rows = [
        make_reading(ts, voltage=v)
        for ts, v in zip(timestamps, [224.99, 0, 220, 236, 235], strict=True)
    ]
    assert answer("voltage_events", meter_readings=rows) == [
        ("a", timestamps[0], timestamps[1], "sag", 2, 0),
        ("a", timestamps[2], timestamps[2], "sag", 1, 220),
        ("a", timestamps[3], timestamps[3], "swell", 1, 236),
    ]


def test_frequency_events_use_lower_median_and_end_at_sparse_bucket(answer):
    buckets = [
        [49.8, 49.9, 50.1, 50.2],
        [49.7] * 3,
        [49.0] * 2,
        [49.94] * 3,
        [49.95] * 3,
    ]
    rows = [
        make_reading(START + 5 * n * MINUTE, meter=str(meter), frequency=frequency)
        for n, values in enumerate(buckets)
        for meter, frequency in enumerate(values)
    ]
    assert answer("frequency_events", meter_readings=rows) == [
        (START, START + 10 * MINUTE, "low", 7, 49.7),
        (START + 15 * MINUTE, START + 20 * MINUTE, "low", 3, 49.94),
    ]


def test_outage_continues_when_one_meter_recovers_as_another_goes_offline(answer):
    gaps_by_meter = {"0": (0, 9), "1": (1, 9), "2": (2, 4), "3": (4, 6)}
    rows = [
        make_reading(START + n * HOUR, meter=id_)
        for id_, bounds in gaps_by_meter.items()
        for n in bounds
    ]

    def query_outages(meter_count):
        meters = [(str(n), 1) for n in range(meter_count)]
        return answer("outage_periods", meter_readings=rows, meters=meters)

    assert query_outages(meter_count=12) == [
        (1, START + 2 * HOUR, START + 6 * HOUR, 3, 4)
    ]
    assert query_outages(meter_count=13) == []


def test_regression_requires_thirty_points_and_excludes_zero_voltage(answer):
    points = [
        (kw * 1000, 230 - 2 * kw + error) for kw in range(15) for error in (0.5, -0.5)
    ]
    series = {"a": [*points, (1, 0)], "b": [*points[1:], (1, 0)]}
    rows = [
        make_reading(START + n * HOUR, power, meter=id_, voltage=voltage)
        for id_ in series
        for n, (power, voltage) in enumerate(series[id_])
    ]
    assert answer("voltage_load_fit", meter_readings=rows) == [("a", 30, -2, 230, 0.5)]
