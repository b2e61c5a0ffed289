"""Encode readings as broker messages, decode them, and compute subscription traffic statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import evaluate_once
from wattline.functions.payloads import (
    STATUS_OK,
    PAYLOAD_KEYS,
    decodable,
    decode_payload,
    encode_payload,
)
from wattline.functions.topics import (
    METER_SUBSCRIPTION,
    METER_TOPIC_PREFIX,
    meter_topic,
    topic_matches,
)
from wattline.plans.parallel import ship_library
from wattline.schemas import READING_COLUMNS


def encode_messages(readings: DataFrame) -> DataFrame:
    """Encode each reading as a message with its meter's `topic` and a binary JSON `payload`."""
    return readings.select(
        meter_topic("meter_id").alias("topic"),
        encode_payload().cast("binary").alias("payload"),
    )


def format_messages(encoded: DataFrame) -> DataFrame:
    """Format the output of `encode_messages` as text, extracting the meter id and timestamp."""
    payload_text = F.col("payload").cast("string")
    return encoded.withColumn(
        "wire_time", F.get_json_object(payload_text, f"$.{PAYLOAD_KEYS['ts']}")
    ).select(
        F.substr("topic", F.lit(len(METER_TOPIC_PREFIX) + 1)).alias("meter_id"),
        F.col("wire_time").cast("timestamp").alias("ts"),
        "topic",
        "wire_time",
        payload_text.alias("payload"),
    )


def filter_by_topic(
    messages: DataFrame, topic_filter: str = METER_SUBSCRIPTION
) -> DataFrame:
    """Return the messages whose topic matches the subscription's topic filter."""
    return messages.filter(topic_matches("topic", topic_filter))


def with_arrival_metadata(messages: DataFrame) -> DataFrame:
    """Add `message_id` and `received_at` to a stream of topics and payloads.

    Missing values default to a hash of the message and the batch timestamp, both stable on replay.
    """
    metadata = {
        "message_id": F.xxhash64("topic", "payload"),
        "received_at": F.current_timestamp(),
    }
    for name in metadata.keys() & messages.columns:
        metadata[name] = F.coalesce(name, metadata[name])
    return messages.withColumns(metadata)


def decode_messages(
    messages: DataFrame, preprocess: Callable[[str], Column] = decodable
) -> DataFrame:
    """Add each message's `status` and, if that is 'ok', its reading. Also works on a stream.

    Pass `payloads.repaired` as `preprocess` for lenient parsing of nonstandard payloads.
    """
    ship_library(messages.sparkSession)
    preprocessed = messages.withColumn(
        "_readable", evaluate_once(preprocess("payload"))
    )
    decoded = preprocessed.withColumn(
        "_decoded", evaluate_once(decode_payload("_readable"))
    )
    return decoded.select(*messages.columns, "_decoded.status", "_decoded.reading.*")


def clear_decoded_payloads(decoded: DataFrame) -> DataFrame:
    """Set `payload` to null for successfully decoded messages, keeping it for rejected ones."""
    return decoded.withColumn(
        "payload", F.when(F.col("status") != STATUS_OK, F.col("payload"))
    )


def get_valid_readings(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded readings with their message id and arrival time."""
    valid_messages = decoded.filter(F.col("status") == STATUS_OK)
    return valid_messages.select("message_id", "received_at", *READING_COLUMNS)


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the original messages that failed to decode, with their status as `reason`."""
    return decoded.filter(F.col("status") != STATUS_OK).select(
        "message_id", "received_at", "topic", "payload", F.col("status").alias("reason")
    )


def topic_filter_counts(messages: DataFrame, topic_filters: Sequence[str]) -> DataFrame:
    """Count the messages, distinct topics and payload bytes matched by each topic filter."""
    topic_stats = messages.groupBy("topic").agg(
        F.count("*").alias("messages"), F.sum(F.octet_length("payload")).alias("bytes")
    )

    def build_filter_stats(topic_filter: str) -> Column:
        matches = topic_matches("topic", topic_filter)

        def sum_matching(value: Column) -> Column:
            return F.coalesce(F.sum(F.when(matches, value)), F.lit(0))

        return F.struct(
            F.lit(topic_filter).alias("topic_filter"),
            sum_matching(F.col("messages")).alias("message_count"),
            sum_matching(F.lit(1)).alias("topic_count"),
            sum_matching(F.col("bytes")).alias("payload_bytes"),
        )

    filter_stats = F.array(
        *[build_filter_stats(topic_filter) for topic_filter in topic_filters]
    )
    return topic_stats.agg(filter_stats.alias("filters")).select(F.inline("filters"))
