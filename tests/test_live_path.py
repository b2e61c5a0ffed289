"""Tests for end-to-end publishing and ingestion, concurrent writers and quarantine replay.

All malformed payloads in this module are synthetic.
"""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.builders import (
    parse_utc,
    make_payload,
    readings,
    collect_rows,
    settings,
    collect_sorted_rows,
    write_parquet,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.interruptions import stop_after
from wattline import schemas
from wattline.jobs.loading import copy_readings
from wattline.jobs.publishing import publish
from wattline.jobs.replay import replay_quarantine
from wattline.periods import DAY
from wattline.queries import streams
from wattline.queries.plain_sql import load_query_sql
from wattline.sources import lease
from wattline.sources.feeds import read_feed, read_messages
from wattline.sources.tables import KeyedTable
from wattline.streaming.ingest import IngestJob
from wattline.streaming.rollups import LiveRollupJob

NOON = parse_utc("2024-01-30 12:00")
TOPIC = "energy/meters/a"


@pytest.fixture
def table(spark, tmp_path):
    return copy_readings(
        readings(spark, [("stored", NOON, 1.0)]), str(tmp_path / "readings")
    )


def read_bare_messages(spark, folder):
    return read_feed(spark, folder, schemas.OUTGOING_MESSAGES)


@pytest.mark.parametrize("read", [read_messages, read_bare_messages])
def test_published_readings_are_stored_and_rolled_up_unchanged(
    spark, table, tmp_path, read
):
    future_ts = NOON + 99 * 365 * DAY
    published_df = readings(
        spark, [("a", future_ts, 5.0, 230.0, None, 50.0, 0.1), ("b", future_ts, 7.0)]
    )
    for _ in range(2):
        publish(published_df, str(tmp_path / "feed"))
    write_parquet(
        tmp_path / "feed/damaged", schemas.OUTGOING_MESSAGES, [(TOPIC, b"junk")]
    )
    feed = read(spark, str(tmp_path / "feed"))

    ingest_job = IngestJob(table, str(tmp_path / "ingest"))
    with stop_after(ingest_job, "store"):
        ingest_job.drain(feed)
    assert collect_sorted_rows(ingest_job.drain(feed).result())[
        :-1
    ] == collect_sorted_rows(published_df)
    assert collect_rows(ingest_job.quarantine.read(), "payload", "reason") == [
        (b"junk", "bad_json")
    ]
    rollups_df = (
        LiveRollupJob(spark, str(tmp_path / "live"), topic_filter="+/+/b")
        .drain(feed)
        .result()
    )
    assert (
        collect_rows(rollups_df, "meter_id", "reading_count", "avg_power")
        == [("b", 1, 7)] * 3
    )


def test_payloads_exceeding_spark_json_parser_limits_are_ingested(
    spark, table, tmp_path
):
    payloads = [
        make_payload("deep", NOON).replace(
            b"{", b'{"x":' + b"[" * 1100 + b"]" * 1100 + b","
        ),
        make_payload("digits", NOON).replace(b"100.0", b"100." + b"0" * 1100),
        make_payload("name", NOON, **{"x" * 60_000: 1}),
    ]
    write_parquet(
        tmp_path / "feed/0", schemas.OUTGOING_MESSAGES, [(TOPIC, p) for p in payloads]
    )
    ingest_job = IngestJob(table, str(tmp_path / "ingest")).drain(
        read_messages(spark, f"{tmp_path}/feed")
    )
    stored_rows = collect_sorted_rows(ingest_job.result(), "meter_id", "power")
    assert stored_rows == [("deep", 100), ("digits", 100), ("name", 100), ("stored", 1)]


def test_subscriber_stores_readings_from_resumed_publisher(spark, odd_dir):
    stored_df = streams.publish_to_store(spark, odd_dir).withColumnRenamed(
        "energy", "energy_rounded"
    )
    expected_sql = f"""
        SELECT * EXCLUDE (topic, energy), round(energy, 4) AS energy_rounded
        FROM ({load_query_sql("publisher_resume")}) ANTI JOIN meter_readings USING (meter_id, ts)
    """
    assert_matches_sql(stored_df.toArrow(), expected_sql, odd_dir)


def test_overlapping_writers_store_one_intact_record_per_key(spark, odd_dir):
    candidates_by_key = {}
    for writer, query_name in {
        "feed": "stream_ingest",
        "backfill": "backfill_load",
    }.items():
        for row in run_sql(load_query_sql(query_name), odd_dir).to_pylist():
            meter_id, ts, *measures = row.values()
            candidates_by_key.setdefault((meter_id, ts), {})[writer] = measures
    stored_rows = collect_sorted_rows(streams.backfill_during_ingest(spark, odd_dir))
    assert [row[:2] for row in stored_rows] == sorted(candidates_by_key)
    for meter_id, ts, offered_by, *measures in stored_rows:
        candidates = candidates_by_key[meter_id, ts]
        assert [offered_by] == (["both"] if len(candidates) == 2 else list(candidates))
        assert measures in candidates.values()


def test_source_attribution_does_not_reparse_delivered_messages(spark, tmp_path):
    # Synthetic messages: duplicate, null ID, malformed, null payload and off-topic.
    deliveries = [
        (1, "feed"),
        (1, "feed"),
        (2, "both"),
        (3, "stored"),
        (None, "unnumbered"),
    ]
    messages = [
        (message_id, NOON, TOPIC, make_payload(meter_id, NOON))
        for message_id, meter_id in deliveries
    ]
    messages += [(4, NOON, TOPIC, b"{")] * 2 + [(5, NOON, TOPIC, None)]
    messages += [(6, NOON, "other", make_payload("backfill", NOON))]
    backfill_rows = [
        (1, meter_id, NOON) for meter_id in ("both", "backfill", "unnumbered", None)
    ] * 2
    write_parquet(
        tmp_path / "meter_readings.parquet", schemas.READINGS, [("stored", NOON)]
    )
    write_parquet(tmp_path / "meter_messages.parquet", schemas.MESSAGES, messages)
    write_parquet(
        tmp_path / "backfill_readings.parquet", schemas.BACKFILL, backfill_rows
    )

    inserted_df = streams.backfill_during_ingest(spark, str(tmp_path))
    assert collect_sorted_rows(inserted_df, "meter_id", "offered_by") == [
        ("backfill", "backfill"),
        ("both", "both"),
        ("feed", "feed"),
        ("unnumbered", "both"),
    ]
    assert (
        "IsNull(message_id)"
        in inserted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_concurrent_writers_insert_each_key_once(spark, table):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(table.append_new, [readings(spark, [("new", NOON)])] * 4))
    assert collect_sorted_rows(table.read(), "meter_id") == [("new",), ("stored",)]


def test_active_holder_keeps_lease_and_rejected_writer_stores_nothing(spark, table):
    short_lease_conf = {
        lease.LEASE_DURATION_CONF_KEY: "2",
        lease.LEASE_WAIT_CONF_KEY: "3",
    }
    with settings(spark, short_lease_conf), table.as_sole_writer(), ThreadPoolExecutor(
        1
    ) as pool:
        error = pool.submit(
            table.append_new, readings(spark, [("new", NOON)])
        ).exception()
    assert isinstance(error, lease.TableBusyError)
    assert spark.sparkContext.applicationId in str(error)
    assert table.read().count() == 1


def test_lease_of_crashed_application_expires(spark, table):
    (lease_file,) = Path(table.path, "_lease").iterdir()
    expires_at = time.time() + 1.5
    lease_file.rename(lease_file.with_name(f"until-{expires_at}-another-application"))
    table.append_new(readings(spark, [("new", NOON)]))
    assert time.time() > expires_at
    assert table.read().count() == 2


def test_quarantine_replay_recovers_repairable_messages_idempotently(
    spark, table, tmp_path
):
    unrepairable = "unrepairable", None, None, None
    cases = [
        (make_payload("a", NOON, "-1.5e1"), "recovered", "a", NOON, -15),
        (make_payload("a", "2024-01-30T12:00:00", 2.0), "duplicate", "a", NOON, 2),
        (make_payload("stored", NOON, "3"), "duplicate", "stored", NOON, 3),
        (
            make_payload(10**30, "2024-01-30T12:00:00", math.nan),
            "recovered",
            str(10**30),
            NOON,
            None,
        ),
        *[
            (make_payload("b", NOON, power), *unrepairable)
            for power in (" 1", "NaN", "1e999", math.inf)
        ],
        *[
            (make_payload(meter_id, NOON), *unrepairable)
            for meter_id in (-1, 1.0, None)
        ],
        (make_payload("b", NOON, extra=math.nan), *unrepairable),
        (make_payload("b", "2024-01-30 12:00:00"), *unrepairable),
        *[(payload, *unrepairable) for payload in (None, b"", b"\xff")],
    ]
    messages = [
        (message_id, NOON, TOPIC, case[0]) for message_id, case in enumerate(cases)
    ]
    write_parquet(tmp_path / "feed/messages", schemas.MESSAGES, messages)
    ingest_job = IngestJob(table, str(tmp_path / "ingest")).drain(
        read_messages(spark, f"{tmp_path}/feed")
    )

    with stop_after(KeyedTable, "append_new"):
        replay_quarantine(ingest_job.quarantine, table)
    for _ in range(2):
        outcomes_df = replay_quarantine(ingest_job.quarantine, table).orderBy(
            "message_id"
        )
        assert (
            collect_rows(outcomes_df, "payload", "outcome", "meter_id", "ts", "power")
            == cases
        )
        stored_rows = collect_sorted_rows(table.read(), "meter_id", "power")
        assert stored_rows == [(str(10**30), None), ("a", -15), ("stored", 1)]
