"""Merge-on-read tables for streaming jobs, where each batch writes only its changed rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.sources.tables import KeyFootprint, KeyedTable

_INITIAL_BATCH_ID = -1


class VersionedTable:
    """A table that appends changed rows with their `batch_id` and reads the latest row per key.

    Retries are idempotent: a replayed batch reads the same `earlier` rows and so appends the same
    versions. Superseded versions are dropped when `KeyedTable.fold` merges their chunk's files.
    """

    def __init__(self, table: KeyedTable, initial_df: DataFrame | None = None):
        """Open or create the table. `initial_df` is written only on creation."""
        self.columns = table.columns
        self.stored = replace(table, schema=f"{table.schema}, batch_id bigint")
        if initial_df is not None and not self.stored.exists():
            self.stored.overwrite(self._stamped(initial_df, _INITIAL_BATCH_ID))
        self.stored.create()

    def read(self) -> DataFrame:
        """Read the latest version of each row."""
        return get_latest_versions(self.stored, self.stored.read()).select(
            *self.columns
        )

    def earlier(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each given key's latest version before `batch_id`. Call once, before `put`."""
        versions_df = self.stored.matching(keys_df, self._begin(keys_df, batch_id))
        return get_latest_versions(
            self.stored, versions_df.filter(F.col("batch_id") < batch_id)
        )

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's new versions for the keys that were passed to `earlier`."""
        self.stored.append(self._stamped(df, batch_id))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Append new versions that do not depend on previous ones."""
        self._begin(df, batch_id)
        self.put(df, batch_id)

    def _begin(self, keys_df: DataFrame, batch_id: int) -> KeyFootprint:
        def drop_old_versions(versions_df: DataFrame) -> DataFrame:
            is_committed = F.col("batch_id") < batch_id
            latest_df = get_latest_versions(
                self.stored, versions_df.filter(is_committed)
            )
            return self._stamped(latest_df, batch_id - 1).union(
                versions_df.filter(~is_committed)
            )

        self.stored.note_batch(batch_id)
        footprint = self.stored.footprint(keys_df)
        self.stored.fold(footprint.chunks, drop_old_versions)
        return footprint

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(
            *self.columns, F.lit(batch_id).cast("bigint").alias("batch_id")
        )


def get_latest_versions(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Return the latest version of each key in `df`, or `df` itself if `table` is unversioned."""
    if "batch_id" not in table.columns:
        return df
    value_cols = [
        name for name in table.columns if name not in (*table.key, "batch_id")
    ]
    group_cols = [name for name in df.columns if name not in (*value_cols, "batch_id")]
    latest_values = [
        F.max_by(name, "batch_id").alias(name) for name in (*value_cols, "batch_id")
    ]
    return (
        df.groupBy(*group_cols).agg(*latest_values).select(*df.columns).drop("batch_id")
    )
