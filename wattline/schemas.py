"""Explicit schemas for the input tables. The library never uses schema inference."""

READING_KEY = ("meter_id", "ts")

# Units, in order: watts, volts, amperes, hertz and cumulative kWh.
MEASURES = ("power", "voltage", "amperage", "frequency", "energy")

READING_COLUMNS = (*READING_KEY, *MEASURES)

READINGS = (
    "meter_id string, ts timestamp, "
    "power double, voltage double, amperage double, frequency double, energy double"
)

BACKFILL = f"batch_id bigint, {READINGS}"

MESSAGES = "message_id bigint, received_at timestamp, topic string, payload binary"

OUTGOING_MESSAGES = "topic string, payload binary"

POWER_SAMPLES = (
    "sample_id bigint, meter_id string, ts timestamp, "
    "power double, voltage double, frequency double"
)

METERS = (
    "meter_id string, substation_id bigint, interval_s int, installed_at timestamp, "
    "removed_at timestamp, baseline_energy double, found_faulty boolean"
)

ROLLUP = (
    "meter_id string, bucket timestamp, "
    "reading_count bigint, avg_power double, max_power double, total_energy double, "
    "power_count bigint"
)

QUERY_TIMINGS = (
    "seq bigint, run_id bigint, phase string, layout string, "
    "query_name string, execution_time_ms double"
)

TIMING_FILES = "file_id bigint, run_id bigint, file_name string, file_text string"

TIMING_LINE = "query_name string, execution_time_ms double"

ROLLUP_TIMINGS = (
    "seq bigint, run_id bigint, query_description string, execution_time_ms double"
)

SIZE_REPORTS = (
    "seq bigint, run_id bigint, phase string, table_name string, total_size string"
)

TABLE_CATALOG = "site_id bigint, table_name string, compression_enabled boolean"

CHUNK_CATALOG = (
    "chunk_id bigint, site_id bigint, table_name string, chunk_start timestamp, "
    "chunk_end timestamp, size_bytes bigint, is_compressed boolean"
)
