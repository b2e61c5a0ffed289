"""Tests for message encoding and decoding. All malformed payloads are synthetic."""

import json
import math
import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from tests.builders import (
    parse_utc,
    create_df,
    make_payload,
    readings,
    collect_rows,
    collect_sorted_rows,
)
from tests.odd_tables import EDGE_CASE_IDS
from wattline import schemas
from wattline.functions.payloads import PAYLOAD_KEYS
from wattline.jobs.loading import decode_archive
from wattline.jobs.publishing import publish, resume_publisher
from wattline.operators.messages import decode_messages
from wattline.queries.messages import encode_messages
from wattline.sources.dataset import Dataset, read_parquet

TIMESTAMP = "2024-01-30T12:00:00+00:00"
VALID_PAYLOAD = make_payload("a", TIMESTAMP)

EXPECTED_STATUSES = {
    VALID_PAYLOAD: "ok",
    b" \n" + VALID_PAYLOAD + b"\r\n\t": "ok",
    make_payload("", "2024-01-30T14:00:00.5+02:00", None): "ok",
    make_payload('"\\é\U0001f50c', "2024-02-29T00:00:00Z", 1e308): "ok",
    make_payload("a", TIMESTAMP, extra={"power": "x", "seal": [1]}, seal=7): "ok",
    VALID_PAYLOAD.replace(b"{", b'{"power": "first", '): "ok",
    VALID_PAYLOAD.replace(b'"power"', b'"\\u0070ower"'): "ok",
    VALID_PAYLOAD.replace(b"100.0", b"1" + b"0" * 300): "ok",
    VALID_PAYLOAD.replace(
        b"{", b'{"deep": ' + b'[{"a":' * 550 + b"0" + b"}]" * 550 + b", "
    ): "ok",
    VALID_PAYLOAD.replace(b"100.0", b"1." + b"0" * 1100): "ok",
    make_payload("a", TIMESTAMP, **{"k" * 60_000: 1}): "ok",
    make_payload("a", TIMESTAMP, note="\ud800"): "ok",
    VALID_PAYLOAD.replace(b'"a"', b'"\xed\xa0\x80"'): "bad_encoding",
    b"\xff": "bad_encoding",
    None: "bad_json",
    b"": "bad_json",
    b"null": "bad_json",
    b'""': "bad_json",
    b"[" + VALID_PAYLOAD + b"]": "bad_json",
    b"\xef\xbb\xbf" + VALID_PAYLOAD: "bad_json",
    VALID_PAYLOAD[:-1]: "bad_json",
    VALID_PAYLOAD[:-1] + b",}": "bad_json",
    VALID_PAYLOAD + VALID_PAYLOAD: "bad_json",
    VALID_PAYLOAD + b"," + VALID_PAYLOAD: "bad_json",
    VALID_PAYLOAD + b" x": "bad_json",
    VALID_PAYLOAD + b',{"seal":0}]}': "bad_json",
    b'{}],"items":[{},' + VALID_PAYLOAD: "bad_json",
    VALID_PAYLOAD.replace(b'"a"', b"'a'"): "bad_json",
    VALID_PAYLOAD.replace(b'"a"', b'"a\tb"'): "bad_json",
    VALID_PAYLOAD.replace(b"100.0", b"NaN"): "bad_json",
    VALID_PAYLOAD.replace(b"100.0", b"0100"): "bad_json",
    b"[" * 100_000: "bad_json",
    b"{}": "missing_field",
    VALID_PAYLOAD.replace(b"power", b"Power"): "missing_field",
    make_payload(1, TIMESTAMP, "x"): "bad_key",
    make_payload("\ud800", TIMESTAMP): "bad_key",
    make_payload("\udc00\ud800", TIMESTAMP): "bad_key",
    make_payload(None, TIMESTAMP): "bad_key",
    make_payload("a", 1706616000): "bad_key",
    make_payload("a", TIMESTAMP + "\n"): "bad_key",
    make_payload("a", "2024-01-30T12:00:00"): "bad_key",
    make_payload("a", "2023-02-29T12:00:00Z"): "bad_key",
    make_payload("a", "2024-01-30T24:00:00Z"): "bad_key",
    make_payload("a", "2024-01-30T23:59:60Z"): "bad_key",
    make_payload("a", "2024-01-30T12:00:00+24:00"): "bad_key",
    make_payload("a", "2024-01-30T12:00:00.1234567Z"): "bad_key",
    make_payload("a", TIMESTAMP, "1.5"): "bad_measure",
    make_payload("a", TIMESTAMP, True): "bad_measure",
    make_payload("a", TIMESTAMP, [1]): "bad_measure",
    VALID_PAYLOAD.replace(b"100.0", b'{"x": 1, "x": 2}'): "bad_measure",
    VALID_PAYLOAD.replace(b"100.0", b"9" * 1100): "bad_measure",
    VALID_PAYLOAD.replace(b"100.0", b"1e999"): "bad_measure",
    VALID_PAYLOAD.replace(b"}", b', "power": "last"}'): "bad_measure",
}


def reference_decode(payload: bytes | None) -> tuple:
    """Return the expected status and reading, using Python's JSON parser in strict mode."""

    def make_error_row(status: str) -> tuple:
        return status, *[None] * len(PAYLOAD_KEYS)

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        fields = json.loads(
            (payload or b"").decode(), parse_int=float, parse_constant=reject_constant
        )
    except UnicodeDecodeError:
        return make_error_row("bad_encoding")
    except (ValueError, RecursionError):
        return make_error_row("bad_json")
    if not isinstance(fields, dict):
        return make_error_row("bad_json")
    if not fields.keys() >= set(PAYLOAD_KEYS.values()):
        return make_error_row("missing_field")
    meter_id, raw_ts, *measures = (fields[key] for key in PAYLOAD_KEYS.values())
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    if not isinstance(meter_id, str) or not re.fullmatch(
        pattern, str(raw_ts), re.ASCII
    ):
        return make_error_row("bad_key")
    try:
        ts = datetime.fromisoformat(raw_ts)
        meter_id.encode()
    except ValueError:
        return make_error_row("bad_key")
    if not all(
        m is None or (isinstance(m, float) and math.isfinite(m)) for m in measures
    ):
        return make_error_row("bad_measure")
    return "ok", meter_id, ts, *measures


def decode(spark, payloads):
    return collect_rows(
        decode_messages(create_df(spark, "payload binary", zip(payloads))).drop(
            "payload"
        )
    )


def test_decode_assigns_expected_status(spark):
    decoded = decode(spark, EXPECTED_STATUSES)
    assert (
        dict(zip(EXPECTED_STATUSES, (row[0] for row in decoded), strict=True))
        == EXPECTED_STATUSES
    )
    assert decoded == [reference_decode(payload) for payload in EXPECTED_STATUSES]


def test_fuzzed_payloads_match_reference_decoder(spark):
    rng = random.Random(3)
    valid_payloads = [
        payload
        for payload, status in EXPECTED_STATUSES.items()
        if status == "ok" and len(payload) < 9999
    ]
    fuzz_tokens = [
        b"",
        b"null",
        b"true",
        *(bytes([byte]) for byte in b'{}[]",:\\ \t\n-+.eE0129\xc3'),
    ]
    payloads = []
    for _ in range(6000):
        payload = rng.choice(valid_payloads)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(fuzz_tokens)
                + payload[offset + rng.randrange(2) :]
            )
        payloads.append(payload)
    for payload, row in zip(payloads, decode(spark, payloads), strict=True):
        assert row == reference_decode(payload), payload


def test_decode_has_no_nesting_depth_limit(spark):
    nested_payload = VALID_PAYLOAD.replace(
        b"{", b'{"deep":' + b"[" * 37_000 + b"]" * 37_000 + b","
    )
    assert decode(spark, [nested_payload]) == [reference_decode(VALID_PAYLOAD)]


def test_readings_round_trip_through_publish_and_decode(spark, tmp_path):
    measures = [0.1 + 0.2, -1e-300, None, 1.7976931348623157e308, 12345678.9]
    timestamps = [
        parse_utc("2024-01-30 12:00"),
        parse_utc("1969-12-31 23:59:59.000010"),
    ]
    original_df = readings(
        spark, [(id_, ts, *measures) for id_ in EDGE_CASE_IDS for ts in timestamps]
    )
    publish(original_df, str(tmp_path))
    decoded_df = decode_messages(
        read_parquet(spark, str(tmp_path), schemas.OUTGOING_MESSAGES)
    )
    assert collect_sorted_rows(decoded_df, *original_df.columns) == collect_sorted_rows(
        original_df
    )


def test_encode_writes_all_payload_keys_in_order(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    stored = collect_sorted_rows(Dataset(spark, data_dir)["meter_readings"])
    encoded = collect_sorted_rows(encode_messages(spark, data_dir))
    for (meter_id, ts, *measures), (*leading_values, encoded_ts, payload) in zip(
        stored, encoded, strict=True
    ):
        assert (*leading_values, encoded_ts) == (
            meter_id,
            ts,
            f"energy/meters/{meter_id}",
            ts.isoformat(),
        )
        expected_fields = zip(
            PAYLOAD_KEYS.values(), [meter_id, encoded_ts, *measures], strict=True
        )
        assert list(json.loads(payload).items()) == list(expected_fields)


def test_archive_preserves_rejected_messages(spark, tmp_path):
    received_at = parse_utc("2024-01-30")
    messages_df = create_df(
        spark,
        schemas.MESSAGES,
        [(1, received_at, "t", VALID_PAYLOAD), (2, received_at, "u", b"\xff")],
    )
    rejected_df = decode_archive(messages_df, str(tmp_path)).filter(
        F.col("status") != "ok"
    )
    assert collect_rows(rejected_df, "topic", "payload", "status") == [
        ("u", b"\xff", "bad_encoding")
    ]


def test_publisher_resumes_registers_and_rounds_published_values(spark, tmp_path):
    history_df = readings(
        spark,
        [
            ("a", parse_utc("2024-01-30 09:00"), *[None] * 4, 7.0),
            ("a", parse_utc("2024-01-30 10:00")),
        ],
    )
    meters_df = create_df(
        spark, schemas.METERS, [(id_, *[None] * 4, 99.0) for id_ in "ab"]
    )
    sample_ts = parse_utc("2024-01-30 13:20")
    samples = [(n, id_, sample_ts, 201.0, 200.0, 50.0) for n, id_ in enumerate("abc")]
    samples.append((9, "a", sample_ts, 5000.0))

    resumed_df = resume_publisher(
        create_df(spark, schemas.POWER_SAMPLES, samples),
        history_df,
        meters_df,
        parse_utc("2024-01-30 13:00:01"),
        str(tmp_path),
    )
    published_df = decode_messages(
        read_parquet(spark, str(tmp_path), schemas.OUTGOING_MESSAGES)
    )
    assert collect_sorted_rows(published_df, "topic", "amperage", "energy") == [
        ("energy/meters/a", 1.01, 7.0669),
        ("energy/meters/b", 1.01, 99.0669),
        ("energy/meters/c", 1.01, 0.0669),
    ]
    assert math.isclose(min(collect_rows(resumed_df, "energy"))[0], 0.201 * 1199 / 3600)
