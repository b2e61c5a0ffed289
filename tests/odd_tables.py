"""Edge-case rows for every input table. All data, including the malformed text, is synthetic."""

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

from tests.builders import parse_utc, make_payload, write_parquet
from wattline.periods import DAY, HOUR, MICROSECOND, MINUTE, WEEK
from wattline.plans.crowds import ROWS_PER_GROUP_KEY
from wattline.policies import LAYOUTS
from wattline.queries.snapshot import AS_OF, DEFAULT_METER_ID, RESTART_AT
from wattline.sources.dataset import TABLE_SCHEMAS

# Session config that lowers the rows-per-group threshold so even small groups count as oversized.
SMALL_GROUP_CONF = {ROWS_PER_GROUP_KEY: "7"}

EDGE_CASE_IDS = [
    "",
    " 1",
    "1 ",
    "01",
    "a",
    "A",
    '2, "spare"',
    "2\\n/+#",
    "#3\r\nline\rbreaks\n",
    "～",
    "\U0001f50c1",
    "é",
    "é",
    '\0"',
]
METER_IDS = [DEFAULT_METER_ID, *EDGE_CASE_IDS]

BOUNDARIES = [
    AS_OF,
    AS_OF - HOUR,
    AS_OF - DAY,
    AS_OF - 3 * DAY,
    AS_OF - WEEK,
    AS_OF - 30 * DAY,
    RESTART_AT,
    parse_utc("2023-12-31"),
    parse_utc("2023-12-31 22:00"),
    parse_utc("2024-01-01"),
    parse_utc("2024-01-20 10:00"),
    parse_utc("2024-01-28 22:00"),
    parse_utc("2024-01-29 22:00"),
    parse_utc("2024-01-30"),
    parse_utc("2024-01-31 22:00"),
    parse_utc("2024-02-01"),
]
BOUNDARY_TIMESTAMPS = [
    ts + shift * MICROSECOND for ts in BOUNDARIES for shift in (-1, 0, 1)
]

QUERY_NAMES = [
    None,
    "",
    "Query 1: a",
    "Query 01: b",
    "Query\t1",
    " Query 1:: c",
    "Query 4",
    'Query 41: ü, "x"',
    "Query x Query 2",
    "query 3",
    "Query 2:x",
    "Query 10",
    "Query 99999999999999999999",
    "Query ٣",
]
DURATIONS = [
    None,
    0.0,
    1.0,
    2.0,
    8.0,
    8.01,
    16.0,
    16.1,
    200.0,
    200.01,
    199.9,
    0.1,
    0.3,
    -4.0,
]
SIZE_STRINGS = [
    *(
        "1224 MB",
        "1.5 GB",
        " 16 kb ",
        "4096",
        "0524288",
        "1.9 bytes",
        "8191.99 PB",
        "2.5 MB",
        "3",
    ),
    *(
        None,
        "",
        "0 kB",
        "0.4 bytes",
        "8192 PB",
        "7.5",
        "-3 MB",
        "5MB",
        "5  MB",
        "5 MB\n",
        "junk",
    ),
]
CSV_LINES = [
    *(
        "a,1.5",
        ",",
        '"",""',
        '"a,""b""","2"',
        " a ,007",
        "#a,1",
        "a\\,2",
        "a\rb,3",
        '"a\\",4',
        "",
    ),
    *(
        "a",
        "a,1,2",
        "a, 1",
        "a,1.",
        "a,-1",
        "a,1e3",
        'a"b,1',
        '"a"b,1',
        '"open,1',
        " ",
        "a,٣",
    ),
    '"\0""",5',
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write every input table as Parquet, with its rows shuffled."""
    rng = random.Random(7)
    readings = list(_generate_readings(rng))
    tables = {
        "meter_readings": readings,
        "meters": _generate_meters(),
        "backfill_readings": _generate_backfill(rng, readings),
        "meter_messages": _add_row_ids(_generate_messages(rng, readings)),
        "power_samples": _add_row_ids(_generate_samples(rng)),
        "query_timings": _add_row_ids(_generate_query_timings(rng)),
        "timing_files": _add_row_ids(_generate_timing_files(rng)),
        "rollup_timings": _add_row_ids(_generate_rollup_timings(rng)),
        "size_reports": _add_row_ids(_generate_size_reports(rng)),
        "table_catalog": _generate_table_catalog(),
        "chunk_catalog": _add_row_ids(_generate_chunk_catalog(rng)),
    }
    for name, rows in tables.items():
        shuffled = list(rows)
        rng.shuffle(shuffled)
        write_parquet(output_dir / f"{name}.parquet", TABLE_SCHEMAS[name], shuffled)


def _add_row_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((3 * i - 50, *row) for i, row in enumerate(rows))


def _inject_nulls(rng: random.Random, *values: object) -> list:
    return [None if rng.random() < 0.07 else value for value in values]


def _generate_reading_times(rng: random.Random, meter_id: str) -> list[datetime]:
    """Return about two days of hourly timestamps, with gaps that overlap across meters.

    Every meter also gets boundary timestamps, and the default meter gets a high-frequency burst.
    """
    start = parse_utc("2024-01-28 10:00")
    gap_hours = {*range(20, 20 + rng.randrange(4)), *range(38 - rng.randrange(3), 39)}
    timestamps = {start + hour * HOUR for hour in range(52) if hour not in gap_hours}
    timestamps.update(rng.sample(BOUNDARY_TIMESTAMPS, 25))
    if meter_id == DEFAULT_METER_ID:
        burst_start = parse_utc("2024-01-29 22:30")
        timestamps.update(
            burst_start + rng.randrange(720) * 15_000_000 * MICROSECOND
            for _ in range(900)
        )
        timestamps.update(BOUNDARY_TIMESTAMPS)
    return sorted(timestamps)


def _generate_readings(rng: random.Random) -> Iterator[tuple]:
    for i, meter_id in enumerate(METER_IDS):
        power, energy = 100.0, 10.0
        for ts in _generate_reading_times(rng, meter_id):
            hour = ts.timestamp() // 3600
            if rng.random() < 0.5:
                edge_values = [0.0, -0.0, -12.5, 50.0, 250.0, 9000.0, 90000.0]
                power = rng.choice([round(rng.gauss(400, 90), 2)] * 40 + edge_values)
            energy = (
                0.5
                if rng.random() < 0.02
                else round(energy + rng.choice([0, 0.4, 0.9]), 4)
            )
            base_voltage = round(
                230 + 6 * math.sin(hour * (1 + i % 3)) + rng.gauss(0, 0.4), 2
            )
            voltage = rng.choice([base_voltage] * 80 + [0.0, 225.0, 235.0])
            frequency = round(
                50 + 0.09 * math.sin(hour) + rng.choice([0, 0.01, -0.03]), 2
            )
            amperage = rng.choice([round(power / base_voltage, 2), 9.99])
            yield meter_id, ts, *_inject_nulls(
                rng, power, voltage, amperage, frequency, energy
            )
    yield "empty", parse_utc("1969-12-31 23:59:59.999999")
    yield "empty", AS_OF + 3 * HOUR
    yield "unlisted", AS_OF - 2 * HOUR, 1.005, 230.0, 0.0, 50.0, 7.0
    yield "zero", AS_OF - 6 * HOUR, 0.0, 230.0, 0.0, 50.0, 0.0


def _generate_meters() -> Iterator[tuple]:
    intervals = [None, 3600, 3600, 7001, 0, 3600, -5, 200_000, 2400]
    service_periods = [
        (parse_utc("2024-01-28 11:00"), None),
        (parse_utc("2024-01-28 11:00") + MICROSECOND, AS_OF),
        (None, parse_utc("2024-01-04")),
        (parse_utc("2024-01-27"), parse_utc("2024-01-29 05:00")),
        (parse_utc("2024-01-29"), parse_utc("2024-01-28")),
        (AS_OF, AS_OF + MICROSECOND),
        (parse_utc("2024-01-26"), None),
        (None, None),
    ]
    for i, meter_id in enumerate([*METER_IDS, "never", "empty"]):
        substation = None if i == 4 else 1 if i < 13 else 2
        baseline = None if i % 4 == 1 else 1000.5 * i
        interval = intervals[i % len(intervals)]
        service_period = service_periods[i % len(service_periods)]
        yield meter_id, substation, interval, *service_period, baseline, [
            None,
            True,
            False,
        ][i % 3]


def _generate_backfill(rng: random.Random, readings: list[tuple]) -> Iterator[tuple]:
    for row in rng.sample(readings, 20):
        yield 1, *row
    timestamps = [None, *BOUNDARY_TIMESTAMPS, parse_utc("2024-01-10 03:00")]
    for _ in range(400):
        measures = _inject_nulls(rng, rng.choice([1.0, 2.0]), 230.0, 1.0, 50.0, 5.0)
        row = (
            rng.randrange(3),
            rng.choice([None, "new", *METER_IDS[:3]]),
            rng.choice(timestamps),
        )
        yield from [(*row, *measures)] * rng.choice([1, 1, 3])


def _generate_messages(rng: random.Random, readings: list[tuple]) -> Iterator[tuple]:
    edge_case_topics = [
        *(
            "energy/meters",
            "energy/meters/",
            "energy/meters/1/status",
            "energy/metersx",
            "",
        ),
        *(
            "Energy/meters/1",
            "/meters",
            "$SYS/meters/1",
            "energy///status",
            "energy/meters\n",
        ),
    ]
    malformed_payloads = [
        None,
        b"",
        b"\xff",
        b"{}",
        b"[]",
        make_payload(1, AS_OF),
        make_payload("a", AS_OF, "1"),
    ]
    delays = [
        -WEEK,
        -MICROSECOND,
        0 * DAY,
        5 * MINUTE,
        5 * MINUTE + MICROSECOND,
        3 * DAY,
        WEEK,
    ]
    received_at = parse_utc("2024-01-30")
    for _ in range(400):
        received_at += rng.choice(
            [0 * HOUR] * 30 + [HOUR, 2 * HOUR, -3 * HOUR, 3 * HOUR, MINUTE]
        )
        meter_id = rng.choice(METER_IDS[:8])
        ts = received_at - rng.choice([*delays, 30 * DAY, 31 * DAY])
        if rng.random() < 0.1:
            meter_id, ts = rng.choice(readings)[:2]
        local_ts = ts.astimezone(
            timezone(timedelta(minutes=rng.choice([0, 120, -210])))
        )
        valid_payload = make_payload(
            meter_id, local_ts, rng.choice([None, 1.0, 2.5, 1e-7, 3])
        )
        topic = rng.choice([f"energy/meters/{meter_id}"] * 30 + edge_case_topics)
        yield received_at, topic, rng.choice([valid_payload] * 40 + malformed_payloads)


def _generate_samples(rng: random.Random) -> Iterator[tuple]:
    for i in range(400):
        ts = RESTART_AT + (i // 8 + rng.randrange(-4, 3)) * 15 * MINUTE
        power = rng.choice([201.0, -201.0, 535.0, 1.0, 0.0, 123456.78, 420.42])
        measures = _inject_nulls(
            rng, power, rng.choice([200.0, 0.0, 229.87, -200.0]), 50.0
        )
        yield rng.choice(
            [DEFAULT_METER_ID] * 4 + ["", "never", "empty", "new"]
        ), ts, *measures


def _generate_query_timings(rng: random.Random) -> Iterator[tuple]:
    layouts = [layout.label for layout in LAYOUTS] + ["1-Day chunks"]
    for _ in range(700):
        group_key = (
            rng.randrange(4),
            rng.choice(["before", "after"]),
            rng.choice(layouts),
        )
        yield *group_key, rng.choice(QUERY_NAMES), rng.choice(DURATIONS)


def _generate_timing_files(rng: random.Random) -> Iterator[tuple]:
    file_names = [
        "readings_3h.csv",
        "compressed_1week.csv",
        "readings_1day.csv\n",
        "notes.txt",
    ]
    contents = [
        None,
        "",
        "header",
        "header\r\n",
        "\na,1",
        "h\na,1\r",
        "h\r\n\r\na,1\r\r\n",
    ]
    contents += [
        line_sep.join(rng.sample(CSV_LINES, len(CSV_LINES)))
        for line_sep in ("\n", "\r\n", "\n")
    ]
    for file_name, content in product(file_names, contents):
        yield rng.randrange(2), file_name, content


def _generate_rollup_timings(rng: random.Random) -> Iterator[tuple]:
    description_parts = product(
        ["15min", "hourly", "daily", "Daily"], [" - raw", " - continuous aggregate"]
    )
    descriptions = [None, *map("".join, description_parts)]
    for _ in range(200):
        yield rng.randrange(15), rng.choice(descriptions), rng.choice(
            [*DURATIONS, 5.0, 10.0]
        )


def _generate_size_reports(rng: random.Random) -> Iterator[tuple]:
    table_names = [layout.table_name for layout in LAYOUTS] + [None, "other"]
    for _ in range(900):
        group_key = (
            rng.randrange(50),
            rng.choice(["before", "after"]),
            rng.choice(table_names),
        )
        yield *group_key, rng.choice(SIZE_STRINGS)


_TABLE_NAMES = [
    "energy_readings",
    "energy_readings_ü",
    "energyXreadings",
    "Energy_readings",
    "",
]


def _generate_table_catalog() -> Iterator[tuple]:
    return (
        (site, name, site % 2 == 0) for site, name in product(range(8), _TABLE_NAMES)
    )


def _generate_chunk_catalog(rng: random.Random) -> Iterator[tuple]:
    sizes = [None, 0, 1, 10239, 10240, 10485247, 10485248, -10752, 2**40, 2**60]
    for _ in range(60):
        range_end = AS_OF - DAY + rng.randrange(-1, 2) * MICROSECOND
        table_key = rng.randrange(1, 9), rng.choice(_TABLE_NAMES)
        yield *table_key, range_end - DAY, range_end, rng.choice(
            sizes
        ), rng.random() < 0.5
