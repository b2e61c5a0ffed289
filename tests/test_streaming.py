"""Tests for streaming jobs across restarts, replayed batches and varying batch boundaries."""

import random
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    parse_utc,
    list_data_files,
    create_df,
    make_payload,
    readings,
    collect_rows,
    collect_sorted_rows,
    write_parquet,
)
from tests.interruptions import stop_after
from wattline import schemas
from wattline.jobs import full_flow
from wattline.jobs.loading import get_or_create_readings_table
from wattline.operators.energy import get_initial_registers
from wattline.periods import HOUR
from wattline.queries.snapshot import RESTART_AT
from wattline.queries.streams import approx_chatty_topics
from wattline.sources import tables
from wattline.sources.dataset import TABLE_SCHEMAS, Dataset
from wattline.sources.feeds import FeedReplay, read_feed
from wattline.sources.tables import KeyedTable
from wattline.sources.versioned import VersionedTable
from wattline.streaming.alerts import LoadAlertJob
from wattline.streaming.chatty_topics import FrequentTopicsJob
from wattline.streaming.ingest import IngestJob
from wattline.streaming.kpis import LiveKpiJob
from wattline.streaming.monitors import LatenessMonitorJob, LatestSnapshotJob
from wattline.streaming.registers import LiveRegisterJob
from wattline.streaming.rollups import LiveRollupJob
from wattline.streaming.sessions import MeterSessionJob

NOON = parse_utc("2024-01-30 12:00")
TOPIC = "energy/meters/a"


def make_job_factory(job_class):
    return lambda spark, data, folder: job_class(spark, folder)


def registers(spark, data, folder):
    state = get_initial_registers(data["meter_readings"], data["meters"])
    return LiveRegisterJob(state, folder, RESTART_AT)


def alerts(spark, data, folder):
    return LoadAlertJob(data["meter_readings"], folder)


# Query name -> (job factory, input table, arrival order expression).
JOBS = {
    "stream_rollup": (make_job_factory(LiveRollupJob), "meter_messages", "message_id"),
    "stream_meter_sessions": (
        make_job_factory(MeterSessionJob),
        "meter_messages",
        "hash(message_id)",
    ),
    "stream_lateness_monitor": (
        make_job_factory(LatenessMonitorJob),
        "meter_messages",
        "-message_id",
    ),
    "stream_latest_snapshot": (
        make_job_factory(LatestSnapshotJob),
        "meter_readings",
        "-unix_micros(ts)",
    ),
    "stream_live_kpis": (
        make_job_factory(LiveKpiJob),
        "meter_readings",
        "hash(meter_id, ts)",
    ),
    "stream_cumulative_energy": (registers, "power_samples", "sample_id"),
    "stream_load_alerts": (alerts, "power_samples", "sample_id"),
}


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"stream_lateness_monitor"}))
def test_single_row_batch_has_bounded_write_amplification(
    spark, odd_dir, tmp_path, name
):
    make_job, table_name, _ = JOBS[name]
    job = make_job(spark, Dataset(spark, odd_dir), str(tmp_path / "job"))

    def run_batch(ids, ts):
        rows = {
            "meter_messages": [
                (n, ts, f"{TOPIC}{n}", make_payload(str(n), ts)) for n in ids
            ],
            "meter_readings": [(str(n), ts, 1.0) for n in ids],
            "power_samples": [(n + ts.hour * 9999, str(n), ts, 1.0) for n in ids],
        }
        write_parquet(
            tmp_path / f"feed/{ts.hour}", TABLE_SCHEMAS[table_name], rows[table_name]
        )
        job.drain(read_feed(spark, str(tmp_path / "feed"), TABLE_SCHEMAS[table_name]))
        return set(tmp_path.glob("job/**/*.parquet"))

    files_before = run_batch(range(2000), NOON + 2 * HOUR)
    files_after = run_batch([7], NOON + 3 * HOUR)
    assert (
        1
        <= sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 9
    )


def test_upsert_merges_old_versions_and_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_LEAST_COST_TO_FOLD", tables._FILE_COST)
    schema = "name string, value int"
    table = VersionedTable(
        tables.ShardedTable(spark, str(tmp_path), schema, ["name"], shards=1)
    )
    for batch_id in range(7):
        table.upsert(
            create_df(spark, schema, [("a", batch_id), (str(batch_id % 2), None)]),
            batch_id,
        )
        assert len(list_data_files(table.stored)) <= 4
    assert collect_sorted_rows(table.read()) == [("0", None), ("1", None), ("a", 6)]
    with pytest.raises(ValueError, match="checkpoint"):
        table.upsert(table.read(), batch_id=0)


def test_ingest_writes_readings_and_quarantined_messages_exactly_once(spark, tmp_path):
    def write_messages(name, *messages):
        rows = [
            (message_id, NOON, topic, payload)
            for message_id, topic, payload in messages
        ]
        write_parquet(tmp_path / "feed" / name, schemas.MESSAGES, rows)

    write_messages(
        "first",
        (2, TOPIC, make_payload("a", NOON, 2.0)),
        (1, TOPIC, make_payload("a", NOON, 1.0)),
    )
    write_messages(
        "second",
        (3, TOPIC, b"made-up junk"),
        (4, "water/meters/b", make_payload("b", NOON)),
    )
    job = IngestJob(
        get_or_create_readings_table(spark, str(tmp_path / "readings")),
        str(tmp_path / "ingest"),
    )
    stream_df = read_feed(spark, str(tmp_path / "feed"), schemas.MESSAGES)
    with stop_after(job, "store"):
        job.drain(stream_df)

    duplicate_ts = "2024-01-30T14:00:00+02:00"
    late_ts = parse_utc("2000-01-01")
    write_messages(
        "third",
        (5, TOPIC, make_payload("a", duplicate_ts)),
        (6, TOPIC, make_payload("c", late_ts)),
    )
    job.drain(stream_df)
    stored_rows = collect_sorted_rows(job.result(), "meter_id", "ts", "power")
    assert stored_rows == [("a", NOON, 1), ("c", late_ts, 100)]
    assert collect_rows(job.quarantine.read(), "payload", "reason") == [
        (b"made-up junk", "bad_json")
    ]


def test_pending_messages_are_stored_on_shutdown(spark, tmp_path):
    def write_message(meter_id):
        row = (ord(meter_id), NOON, TOPIC, make_payload(meter_id, NOON))
        write_parquet(tmp_path / "feed" / meter_id, schemas.MESSAGES, [row])

    write_message("a")
    job = IngestJob(
        get_or_create_readings_table(spark, str(tmp_path / "readings")),
        str(tmp_path / "ingest"),
    )
    stream_df = read_feed(spark, str(tmp_path / "feed"), schemas.MESSAGES)
    shutdown = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run_until, stream_df, shutdown, every=1000 * HOUR)
        while not (
            future.done() or (tmp_path / "ingest/checkpoint/commits/0").exists()
        ):
            time.sleep(0.1)
        write_message("b")
        shutdown.set()
    assert collect_sorted_rows(future.result().result(), "meter_id") == [("a",), ("b",)]


def test_ingest_can_compact_old_chunks_between_batches(spark, tmp_path):
    timestamps = [NOON, datetime.now(UTC)]
    rows = [
        (message_id, NOON, TOPIC, make_payload("a", ts))
        for message_id, ts in enumerate(timestamps)
    ]
    write_parquet(tmp_path / "feed/messages", schemas.MESSAGES, rows)
    table = get_or_create_readings_table(spark, str(tmp_path / "readings"))
    job = IngestJob(table, str(tmp_path / "ingest"), compact_after=24 * HOUR)
    job.drain(read_feed(spark, str(tmp_path / "feed"), schemas.MESSAGES))
    assert [row[-1] for row in collect_sorted_rows(table.chunk_sizes())] == [
        True,
        False,
    ]
    assert collect_sorted_rows(job.result(), "ts") == list(zip(timestamps))


def test_sessions_span_midnight_and_merge_on_late_message(spark, tmp_path):
    start = parse_utc("2024-01-30 23:00")
    arrival_times = [start, start + 2 * HOUR, start + 6 * HOUR, start + 4 * HOUR]
    expected_counts = [[1], [2], [2, 1], [4]]
    job = MeterSessionJob(spark, str(tmp_path / "job"))
    for message_id, (received_at, counts) in enumerate(
        zip(arrival_times, expected_counts, strict=True)
    ):
        write_parquet(
            tmp_path / f"feed/{message_id}",
            schemas.MESSAGES,
            [(message_id, received_at, TOPIC)],
        )
        job.drain(read_feed(spark, str(tmp_path / "feed"), schemas.MESSAGES))
        assert [row[-1] for row in collect_sorted_rows(job.result())] == counts


def test_topic_summary_stays_within_size_and_error_bounds(spark, tmp_path):
    rng = random.Random(5)
    topics = [f"rare/{i}" for i in range(3000)] + ["steady"] * 450 + ["minor"] * 150
    rng.shuffle(topics)
    topics = ["early"] * 450 + topics + ["late"] * 450
    feed = FeedReplay(
        create_df(spark, "n int, topic string", enumerate(topics)), F.col("n"), parts=4
    )
    job = FrequentTopicsJob(spark, str(tmp_path), min_share=0.1, counters=40)
    with stop_after(job, "store"):
        job.drain(feed.deliver().stream)
    for _ in range(3):
        job.drain(feed.deliver().stream)
        assert job.summary.read().count() <= 40

    frequent_topics = collect_sorted_rows(job.result())
    assert [topic for topic, _, _ in frequent_topics] == ["early", "late", "steady"]
    assert all(
        450 - total / 40 <= count <= 450 and total == 4500
        for _, count, total in frequent_topics
    )


def test_frequent_topic_estimates_are_within_error_bounds_on_sample_data(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    messages_df = Dataset(spark, data_dir)["meter_messages"]
    counts = Counter(topic for (topic,) in collect_rows(messages_df, "topic"))
    total = counts.total()
    frequent_topics = collect_rows(approx_chatty_topics(spark, data_dir))
    assert {row[0] for row in frequent_topics} >= {
        topic for topic in counts if counts[topic] >= total / 100
    }
    for topic, estimate, reported_total in frequent_topics:
        assert counts[topic] >= total / 200
        assert abs(estimate - counts[topic]) <= total / 400
        assert reported_total == total


def test_pipeline_resumes_after_interruption_at_each_stage(spark, tmp_path):
    history_df = readings(spark, [("a", NOON, 1.0)])
    backfill_df = create_df(
        spark, schemas.BACKFILL, [(1, id_, NOON, 2.0) for id_ in ("a", "b", None)]
    )
    messages = [
        (n, NOON, TOPIC, make_payload(id_, NOON, 3.0)) for n, id_ in enumerate("abc")
    ]
    write_parquet(tmp_path / "feed/messages", schemas.MESSAGES, messages)

    def run_pipeline():
        stream_df = read_feed(spark, str(tmp_path / "feed"), schemas.MESSAGES)
        return full_flow.ingest_to_dashboard(
            history_df, backfill_df, stream_df, str(tmp_path / "store"), NOON
        )

    for stage in [
        (full_flow, "set_up_readings"),
        (full_flow, "load_backfill"),
        (IngestJob, "store"),
    ]:
        with stop_after(*stage):
            run_pipeline()
    for _ in range(2):
        regions = collect_sorted_rows(
            run_pipeline(), "region", "reading_count", "peak_power_w"
        )
        assert regions == [("a", 1, 1.0), ("b", 1, 2.0), ("c", 1, 3.0)]
