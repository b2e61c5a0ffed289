"""Load readings into a time-partitioned table: initial loads, copies and backfills."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import schemas
from wattline.operators.filters import having
from wattline.operators.messages import decode_messages, clear_decoded_payloads
from wattline.periods import DAY
from wattline.plans.keys import find_duplicate_key_hashes, get_min_row_per_key
from wattline.policies import LAYOUTS
from wattline.schemas import MEASURES, READING_KEY
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.workspace import freeing_intermediates
from wattline.sources.writing import overwrite_partitions, build_fast_writer, store

# Spark skips folders with a leading underscore, so rejected rows can be stored under the table path.
REJECTED_FOLDER = "_rejected/backfill"


def get_or_create_readings_table(
    spark: SparkSession, path: str, chunk_width: timedelta = DAY
) -> TimePartitionedTable:
    """Return the readings table at a path, creating it if it does not exist."""
    return TimePartitionedTable(
        spark, path, schemas.READINGS, READING_KEY, "ts", chunk_width
    ).create()


def set_up_readings(
    source: DataFrame, path: str, chunk_width: timedelta = DAY
) -> TimePartitionedTable:
    """Create a readings table from unvalidated rows. The load is idempotent.

    Rows that share a key are assumed to be exact duplicates, and a null key is an error. Use
    `load_backfill` for sources that may have conflicting duplicates or null keys.
    """
    key_columns = list(READING_KEY)
    table = get_or_create_readings_table(source.sparkSession, path, chunk_width)
    with freeing_intermediates():
        if (duplicate_hashes := find_duplicate_key_hashes(source, key_columns)) is None:
            table.append_new(
                source.dropDuplicates(key_columns), table.footprint(source)
            )
        else:
            hash_matches = F.xxhash64(*key_columns) == F.col("_digest")
            deduplicated_df = source.join(
                duplicate_hashes, hash_matches, "left_semi"
            ).dropDuplicates(key_columns)
            table.copy_in(
                source.join(duplicate_hashes, hash_matches, "left_anti").unionByName(
                    deduplicated_df
                )
            )
    return table


def copy_readings(
    readings: DataFrame, path: str, chunk_width: timedelta = DAY
) -> TimePartitionedTable:
    """Copy readings with unique keys into a table, skipping keys that already exist."""
    table = get_or_create_readings_table(readings.sparkSession, path, chunk_width)
    table.copy_in(readings)
    return table


def copy_to_layouts(
    readings: DataFrame, folder: str
) -> dict[str, TimePartitionedTable]:
    """Copy readings into one table per layout, and return the tables by layout name.

    Where possible, a new table is populated by splitting the wider chunks of the previous new
    table, which avoids a shuffle.
    """
    tables, wider_table = {}, None
    for layout in sorted(LAYOUTS, key=lambda layout: layout.chunk_width, reverse=True):
        path = f"{folder}/{layout.table_name}"
        table = get_or_create_readings_table(
            readings.sparkSession, path, layout.chunk_width
        )
        with table.as_sole_writer():
            table.recover()
            is_new = not (table.stored_chunks() or table.horizon())
            if is_new and wider_table:
                with wider_table.as_sole_writer():
                    for _, batch_df in wider_table.pieces(wider_table.stored_chunks()):
                        table.append(batch_df, gathered=True)
            else:
                table.copy_in(readings)
        tables[layout.name], wider_table = table, table if is_new else wider_table
    return {layout.name: tables[layout.name] for layout in LAYOUTS}


def load_backfill(backfill: DataFrame, table: TimePartitionedTable) -> None:
    """Append backfilled readings to a table, and quarantine those with a null key.

    Existing rows are never overwritten. New rows are deduplicated by key, keeping the earliest
    batch and then the smallest measures, so the result does not depend on row order. Readings
    older than the retention horizon go to `table.too_old`. The table's write lock blocks other
    writers, such as ingest, during the write.
    """
    valid_df = having(backfill, *READING_KEY)
    deduplicated_df = get_min_row_per_key(
        valid_df, READING_KEY, ["batch_id", *MEASURES]
    )
    footprint = table.footprint(valid_df)
    with table.as_sole_writer():
        table.append_new(deduplicated_df, footprint, offers=valid_df)
        _quarantine_rejected_rows(backfill, f"{table.path}/{REJECTED_FOLDER}")


def read_rejected_backfill(table: TimePartitionedTable) -> DataFrame:
    """Read the rows quarantined by `load_backfill`, each with its rejection `reason`."""
    reader = table.spark.read.schema(f"{schemas.BACKFILL}, reason string")
    return reader.parquet(f"{table.path}/{REJECTED_FOLDER}")


def decode_archive(messages: DataFrame, path: str) -> DataFrame:
    """Decode archived messages into a table partitioned by `status`, and return that table.

    Rejected messages keep their topic and payload so they can be inspected and replayed.
    """
    decoded_df = clear_decoded_payloads(decode_messages(messages))
    return store(decoded_df, path, partition_by=["status"])


def _quarantine_rejected_rows(backfill: DataFrame, path: str) -> None:
    """Write rows with a null key, overwriting only their batch partitions so reruns are idempotent."""
    reason = (
        F.when(F.col("meter_id").isNull(), "missing meter_id")
        .when(F.col("ts").isNull(), "missing ts")
        .alias("reason")
    )
    rejected_df = having(backfill.select("*", reason), "reason")
    overwrite_partitions(build_fast_writer(rejected_df).partitionBy("batch_id"), path)
