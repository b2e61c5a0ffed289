"""Encoding and decoding of the wire format: one UTF-8 JSON object per reading."""

import math
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.columns import ColumnOrName, column, case_when, bind_value
from wattline.functions.json_scan import normalize_payload
from wattline.functions.timestamps import iso_timestamp
from wattline.schemas import MEASURES, READINGS

# Maps each reading column to its JSON key, in serialization order.
PAYLOAD_KEYS = {
    "meter_id": "meter_id",
    "ts": "timestamp",
    "power": "power",
    "voltage": "voltage",
    "amperage": "current",
    "frequency": "frequency",
    "energy": "energy",
}

STATUS_OK = "ok"

_MEASURE_KEYS = [PAYLOAD_KEYS[name] for name in MEASURES]
_READING_TYPE = f"struct<{READINGS}>"

_LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = f"({_LOCAL_TIME_PATTERN})(?:Z|({_UTC_OFFSET_PATTERN}))"

# Canonical publisher format: exactly the seven keys in order, no escapes, plain decimal numbers.
_SIMPLE_MEASURE_PATTERN = r"(?:null|-?(?:0|[1-9]\d{0,19}+)(?:\.\d{1,20}+)?)"
_CANONICAL_PAYLOAD_PATTERN = (
    rf'\A\{{"meter_id": ?"[^"\\\x00-\x1f]*+", ?"timestamp": ?"{_TIMESTAMP_PATTERN}"'
    + "".join(f', ?"{key}": ?{_SIMPLE_MEASURE_PATTERN}' for key in _MEASURE_KEYS)
    + r"\}\z"
)

# Spark's parser limits nesting depth, number length and key length. Payloads up to this size
# cannot exceed any of those limits.
_MAX_SAFE_PARSE_LENGTH = 1000

# Spark's parser also replaces an unpaired surrogate with "?", which could make meter ids collide.
_SURROGATE_ESCAPE_PATTERN = r"\\u[dD][89a-fA-F]"

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def encode_payload() -> Column:
    """Serialize a row's reading to JSON, writing null measures explicitly."""
    values = {name: F.col(name) for name in PAYLOAD_KEYS} | {"ts": iso_timestamp("ts")}
    members = [values[name].alias(key) for name, key in PAYLOAD_KEYS.items()]
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def decodable(payload: ColumnOrName) -> Column:
    """Return an equivalent payload that is within the parser limits of `decode_payload`.

    Only the few payloads that Spark's parser may mishandle are normalized by a Python UDF.
    """
    text = F.try_validate_utf8(column(payload).cast("string"))
    may_exceed_limits = (
        F.octet_length(payload) > _MAX_SAFE_PARSE_LENGTH
    ) & _parse_json_object(text).isNull()
    fallback_text = F.when(
        may_exceed_limits
        | (text.contains("\\u") & text.rlike(_SURROGATE_ESCAPE_PATTERN)),
        text,
    )
    return F.coalesce(_normalize_json(fallback_text, repair=False), payload)


def repaired(payload: ColumnOrName) -> Column:
    """Return a decodable payload with nonstandard values repaired, or null if it is still invalid JSON."""
    return _normalize_json(
        F.try_validate_utf8(column(payload).cast("string")), repair=True
    )


def decode_payload(payload: ColumnOrName) -> Column:
    """Decode a `decodable` payload into a struct of `status` and `reading`, without ever raising.

    `reading` is set only when the status is 'ok'. Otherwise the status is the first error found:
    'bad_encoding', 'bad_json', 'missing_field', 'bad_key' or 'bad_measure'.
    """
    text = column(payload).cast("string")
    bad_encoding = _build_decode_result(
        F.lit("bad_encoding"), F.lit(None).cast(_READING_TYPE)
    )
    decoded = F.coalesce(
        _decode_canonical(text),
        bind_value(_parse_json_object(text), _validate_and_decode),
    )
    return F.when(~F.is_valid_utf8(text), bad_encoding).otherwise(decoded)


def _normalize_json(text: Column, repair: bool) -> Column:
    @F.arrow_udf("binary")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        normalized = [
            raw and normalize_payload(raw, _MEASURE_KEYS, repair)
            for raw in texts.to_numpy(False)
        ]
        return pa.array(normalized, pa.binary())

    return normalize_batch(text)


def _decode_canonical(text: Column) -> Column:
    """Decode a valid canonical payload with plain `from_json` (the fast path), or return null."""

    def build_result(members: Column) -> Column:
        ts = members["timestamp"].try_cast("timestamp")
        reading = F.struct(
            members["meter_id"], ts, *[members[key] for key in _MEASURE_KEYS]
        )
        return bind_value(
            reading.cast(_READING_TYPE),
            lambda row: F.when(
                _has_key(row), _build_decode_result(F.lit(STATUS_OK), row)
            ),
        )

    members = F.from_json(
        text, _build_payload_schema(key_type="string", measure_type="double")
    )
    return F.when(
        text.rlike(_CANONICAL_PAYLOAD_PATTERN), bind_value(members, build_result)
    )


def _parse_json_object(text: Column) -> Column:
    """Parse the payload fields as variants, or return null if the text is not exactly one JSON object.

    Variants are slow, but distinguish null from missing and 1 from "1".

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text
    is parsed as an array element between two sentinels. The sentinels hold a hash of the text, which
    the text itself cannot contain, so they keep their positions only if it is exactly one value.
    """
    text_hash = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"seal":'), text_hash, F.lit("}"))
    envelope = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, text, sentinel), F.lit("]}")
    )
    payload_schema = _build_payload_schema(key_type="variant", measure_type="variant")
    envelope_schema = (
        f"items array<struct<{payload_schema}, seal string>>, unparsed string"
    )

    def extract_payload(parsed: Column) -> Column:
        items = parsed["items"]
        sentinels_match = (F.get(items, 0)["seal"] == text_hash) & (
            F.get(items, 2)["seal"] == text_hash
        )
        is_valid = (
            parsed["unparsed"].isNull() & (F.array_size(items) == 3) & sentinels_match
        )
        return F.when(is_valid, F.get(items, 1))

    return bind_value(
        F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS), extract_payload
    )


def _validate_and_decode(members: Column) -> Column:
    """Validate the output of `_parse_json_object` and build the decode result for any payload."""
    meter_id = members["meter_id"]
    measures = [members[key] for key in _MEASURE_KEYS]
    values = F.struct(
        F.when(F.schema_of_variant(meter_id) == "STRING", meter_id.try_cast("string")),
        _parse_timestamp(members["timestamp"].try_cast("string")),
        *[_parse_finite_number(measure) for measure in measures],
    )
    has_required_fields = reduce(
        and_, [members[key].isNotNull() for key in PAYLOAD_KEYS.values()]
    )

    def build_result(reading: Column) -> Column:
        measure_checks = [
            reading[name].isNotNull() | F.is_variant_null(measure)
            for name, measure in zip(MEASURES, measures, strict=True)
        ]
        status_expr = case_when(
            [
                (members.isNull(), "bad_json"),
                (~has_required_fields, "missing_field"),
                (~_has_key(reading), "bad_key"),
                (~reduce(and_, measure_checks), "bad_measure"),
            ]
        ).otherwise(STATUS_OK)
        return bind_value(
            status_expr,
            lambda status: _build_decode_result(
                status, F.when(status == STATUS_OK, reading)
            ),
        )

    return bind_value(values.cast(_READING_TYPE), build_result)


def _build_payload_schema(key_type: str, measure_type: str) -> str:
    field_types = {
        key: measure_type if key in _MEASURE_KEYS else key_type
        for key in PAYLOAD_KEYS.values()
    }
    return ", ".join(f"`{key}` {data_type}" for key, data_type in field_types.items())


def _parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, applying its UTC offset manually since a cast rejects offsets over 18 hours."""
    local_time, offset = (
        F.regexp_extract(text, rf"\A{_TIMESTAMP_PATTERN}\z", group) for group in (1, 2)
    )
    offset_interval = (
        F.when(offset != "", offset).otherwise("00:00").cast("interval hour to minute")
    )
    return F.when(
        local_time != "",
        F.concat(local_time, F.lit("Z")).try_cast("timestamp") - offset_interval,
    )


def _parse_finite_number(variant: Column) -> Column:
    number = variant.try_cast("double")
    is_number = ~F.schema_of_variant(variant).isin("STRING", "BOOLEAN")
    return F.when(is_number & (F.abs(number) < math.inf), number)


def _has_key(reading: Column) -> Column:
    return reading["meter_id"].isNotNull() & reading["ts"].isNotNull()


def _build_decode_result(status: Column, reading: Column) -> Column:
    return F.struct(status.alias("status"), reading.alias("reading"))
