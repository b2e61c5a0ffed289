import random
from datetime import date, datetime
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F

from tests.builders import parse_utc, create_df, collect_rows, settings
from wattline import periods
from wattline.functions import labels, numbers, sizes, timestamps, topics
from wattline.periods import DAY, HOUR, QUARTER_HOUR, WEEK, Period


def evaluate(spark, schema, rows, expression):
    return [
        value
        for (value,) in collect_rows(create_df(spark, schema, rows).select(expression))
    ]


def round_half_away_from_zero(value: Fraction, decimals: int) -> float:
    scaled = floor(abs(value) * 10**decimals + Fraction(1, 2))
    return (scaled if value >= 0 else -scaled) / 10**decimals


@pytest.fixture(scope="module")
def pairs():
    """Return two-decimal (dividend, divisor) pairs, many of whose quotients are rounding ties."""
    rng = random.Random(1)
    divisors = [200.0, 8.0, -16.0, 0.4, 1.6, 229.87, 0.01]
    return [
        (rng.randrange(-50_000, 50_000) / 100, rng.choice(divisors))
        for _ in range(3000)
    ]


def test_quotient_uses_decimal_rounding(spark, pairs):
    rounded = evaluate(
        spark, "a double, b double", pairs, numbers.rounded_quotient("a", "b", 2)
    )
    assert rounded == [
        round_half_away_from_zero(Fraction(str(a)) / Fraction(str(b)), 2)
        for a, b in pairs
    ]


def test_percent_change_uses_decimal_rounding(spark, pairs):
    rounded = evaluate(
        spark, "a double, b double", pairs, numbers.percent_change("b", "a", 1)
    )
    exact_changes = [100 * (Fraction(str(a)) / Fraction(str(b)) - 1) for a, b in pairs]
    assert rounded == [round_half_away_from_zero(change, 1) for change in exact_changes]


def test_quotient_handles_extreme_operands(spark):
    rows = [
        (1.0, 0.0),
        (None, 1.0),
        (1e30, 1e10),
        (1e-30, 4e-30),
        (-0.001, 1.0),
        (1e12, 1e-9),
    ]
    rounded = evaluate(
        spark, "a double, b double", rows, numbers.rounded_quotient("a", "b", 2)
    )
    assert rounded == pytest.approx([None, None, 1e20, 0.25, 0.0, 1e21])
    assert str(rounded[4]) == "0.0"


def test_integer_quotient_is_exact_beyond_double_precision(spark):
    rows = [(1005 * 10**15, 10**18), (1005 * 10**15 - 1, 10**18), (2**63 - 1, 1)]
    quotient = numbers.rounded_integer_quotient("a", "b", 2)
    assert evaluate(spark, "a bigint, b bigint", rows, quotient) == [
        1.01,
        1.0,
        float(2**63),
    ]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1.0, 1.01, None], 1.01),
        ([-2.67, -2.68], -2.68),
        ([1e30, 3e30], 2e30),
        ([None], None),
    ],
)
def test_mean_uses_decimal_rounding(spark, values, mean):
    assert evaluate(spark, "x double", zip(values), numbers.rounded_mean("x", 2)) == [
        mean
    ]


def test_format_size_uses_smallest_unit_that_fits(spark):
    cases = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10485247: "10239 kB",
        10485248: "10 MB",
        -10752: "-11 kB",
        2**63 - 1: "8192 PB",
        -(2**63): "-8192 PB",
        None: None,
    }
    assert evaluate(spark, "n bigint", zip(cases), sizes.format_size("n")) == list(
        cases.values()
    )


def test_parse_size_returns_exact_bytes_or_null(spark):
    cases = {
        "1224 MB": 1283457024,
        " 1.5 gb ": 1610612736,
        "4096": 4096,
        "0." + "9" * 60 + " PB": 2**50 - 1,
        "0" * 40 + "1 kB": 1024,
        "8192 PB": None,
        "7.5": None,
        "5MB": None,
        "5 MB\n": None,
        "": None,
    }
    assert evaluate(spark, "s string", zip(cases), sizes.parse_size("s")) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("topic_filter", "received"),
    [
        ("a/#", ["a", "a/", "a/b", "a/b/c", "a//c", "a/b\nc"]),
        ("a/+", ["a/", "a/b", "a/b\nc"]),
        ("a/+/c", ["a/b/c", "a//c"]),
        ("+/b", ["a/b", "/b", "ab/b"]),
        ("$SYS/#", ["$SYS/b"]),
        ("a.b", ["a.b"]),
    ],
)
def test_topic_filters(spark, topic_filter, received):
    names = ["a", "a/", "a/b", "a/b/c", "a//c", "a/b\nc", "/b", "ab/b", "$SYS/b", "a.b"]
    names += ["a\n", "A/c"]
    matched_df = create_df(spark, "t string", zip(names)).filter(
        topics.topic_matches("t", topic_filter)
    )
    assert [name for (name,) in collect_rows(matched_df)] == received


@pytest.mark.parametrize("topic_filter", ["a/#/b", "a#", "a/b+"])
def test_misplaced_wildcards_are_rejected(topic_filter):
    with pytest.raises(ValueError, match="wildcard"):
        topics.topic_matches("t", topic_filter)


def test_status_thresholds(spark):
    values = [(1.99,), (2.0,), (5.0,), (6.0,), (None,)]
    lag_statuses = evaluate(spark, "x double", values, labels.lag_status("x"))
    speedup_statuses = evaluate(spark, "x double", values, labels.speedup_status("x"))
    assert lag_statuses == ["ok", "warn", "warn", "danger", "danger"]
    assert speedup_statuses == ["danger", "warn", "ok", "ok", "danger"]


@pytest.mark.parametrize("session_zone", ["UTC", "America/St_Johns"])
def test_time_functions_ignore_session_time_zone(spark, session_zone):
    instants = [
        (parse_utc("2024-03-31 22:10:00.000120"),),
        (parse_utc("1969-12-31 23:59:59"),),
    ]
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        recent_row, pre_epoch_row = collect_rows(
            create_df(spark, "ts timestamp", instants).select(
                timestamps.time_bucket(QUARTER_HOUR, "ts"),
                timestamps.time_bucket(WEEK, "ts"),
                timestamps.hour_of_day("ts", "Africa/Kigali"),
                timestamps.local_date("ts"),
                timestamps.start_of_month("ts", "Africa/Kigali"),
                timestamps.to_local_timestamp("ts", "Africa/Kigali"),
                timestamps.iso_timestamp(F.col("ts")),
            )
        )
    assert recent_row == (
        parse_utc("2024-03-31 22:00"),
        parse_utc("2024-03-28"),
        0,
        date(2024, 3, 31),
        parse_utc("2024-03-31 22:00"),
        datetime(2024, 4, 1, 0, 10, 0, 120),
        "2024-03-31T22:10:00.000120+00:00",
    )
    assert pre_epoch_row[:4] == (
        parse_utc("1969-12-31 23:45"),
        parse_utc("1969-12-25"),
        1,
        date(1969, 12, 31),
    )
    assert pre_epoch_row[-1] == "1969-12-31T23:59:59+00:00"


def test_local_periods_follow_local_calendar():
    march = periods.local_month(parse_utc("2024-02-29 22:30"), "Africa/Kigali")
    assert march == Period(parse_utc("2024-02-29 22:00"), parse_utc("2024-03-31 22:00"))
    dst_start_day = periods.local_day(
        parse_utc("2024-04-01 12:00"), "Europe/Berlin", days_back=1
    )
    assert dst_start_day.end - dst_start_day.start == 23 * HOUR


def test_floor_and_ceil_leave_aligned_timestamp_unchanged():
    boundary = parse_utc("2024-01-30")
    assert periods.floor_to(boundary, DAY) == periods.ceil_to(boundary, DAY) == boundary
    assert periods.ceil_to(boundary + periods.MICROSECOND, DAY) == boundary + DAY
