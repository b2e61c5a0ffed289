"""Recover readings from quarantined messages with repairable formatting errors."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline import schemas
from wattline.functions.payloads import STATUS_OK, repaired
from wattline.operators.messages import decode_messages, get_valid_readings
from wattline.plans.keys import get_first_row_per_key
from wattline.sources.time_table import TimePartitionedTable
from wattline.sources.workspace import freeing_intermediates, materialize

_OUTCOMES_FOLDER = "_outcomes"
_RECOVERED = "recovered"


def replay_quarantine(
    quarantine: TimePartitionedTable, readings: TimePartitionedTable
) -> DataFrame:
    """Repair the messages quarantined during ingest, and append their readings to the table.

    Returns every quarantined message with its repaired reading and its `outcome`: 'unrepairable',
    'duplicate' if the table or an earlier message has the key, or 'recovered'. Outcomes are
    persisted under the quarantine path before any reading is appended, so reruns do not change them.
    """
    outcomes_table = replace(
        quarantine,
        path=f"{quarantine.path}/{_OUTCOMES_FOLDER}",
        schema=f"{quarantine.schema}, outcome string, {schemas.READINGS}",
    ).create()
    with readings.as_sole_writer(), freeing_intermediates():
        decoded_df = materialize(
            decode_messages(quarantine.read(), repaired), "repaired"
        )
        deduplicated_df = get_first_row_per_key(
            get_valid_readings(decoded_df), schemas.READING_KEY, "message_id"
        )
        new_df = readings.absent(deduplicated_df).select(
            *quarantine.key, F.lit(_RECOVERED).alias("outcome")
        )
        fallback_outcome = F.when(F.col("status") == STATUS_OK, "duplicate").otherwise(
            "unrepairable"
        )
        joined_df = decoded_df.join(new_df, list(quarantine.key), "left")
        outcomes_table.append_new(
            joined_df.withColumn("outcome", F.coalesce("outcome", fallback_outcome))
        )
        recovered_df = outcomes_table.read().filter(F.col("outcome") == _RECOVERED)
        candidates_df = recovered_df.select("message_id", *schemas.READING_COLUMNS)
        readings.append_new(
            get_first_row_per_key(candidates_df, schemas.READING_KEY, "message_id")
        )
    return outcomes_table.read().select(*outcomes_table.columns)
