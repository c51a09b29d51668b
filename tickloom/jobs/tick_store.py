"""Tick store maintenance: backup, recovery from the topic and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickloom.defaults import RETENTION_HOURS
from tickloom.functions.clock import minutes_before
from tickloom.operators.cleaning import nullify_non_finite, require_columns
from tickloom.operators.latest import get_max_timestamp
from tickloom.operators.tally import count_rows_per_symbol
from tickloom.schemas import TICK_COLUMNS
from tickloom.session import concurrently, materialize
from tickloom.sources.layouts import partition_by_symbol
from tickloom.sources.messages import (
    decode_messages,
    extract_valid_ticks,
    filter_invalid_messages,
)
from tickloom.sources.table import Table
from tickloom.sources.tick_store import RECOVERED, TickStore


class TickBackup(Table):
    """A lossless backup of ticks as CSV files with headers and ISO timestamps."""

    file_format = "csv"
    options = {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
        "lineSep": "\n",
        # A quoted symbol may span lines. Multiline CSV files are not splittable, so keep them small.
        "multiLine": "true",
        "maxRecordsPerFile": "1000000",
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by_symbol("ts"))

    def back_up(self, ticks: DataFrame) -> None:
        """Replace the backup with ``ticks``. NaN and infinity are stored as null."""
        require_columns(ticks.columns, TICK_COLUMNS)
        self.replace(nullify_non_finite(ticks.select(*TICK_COLUMNS)))

    def restore(self) -> DataFrame:
        """Read the backup as typed ticks. Reading fails if a file's header or rows do not match the schema."""
        ticks = self.read()
        require_columns(ticks.columns, TICK_COLUMNS)
        return ticks.fillna({"symbol": ""})


def recover_ticks(
    store: TickStore, messages: DataFrame, dead_letters: Table
) -> DataFrame:
    """Backfill missing ticks from the topic into the store and return recovery counts per symbol.

    Recovered ticks are assigned ids above all existing ones, in message order.
    """
    decoded = materialize(decode_messages(messages))
    topic_ticks = extract_valid_ticks(decoded)
    existing_ticks = store.read()
    existing_keys = store.around(topic_ticks).select("symbol", "ts").distinct()
    missing_ticks = materialize(
        topic_ticks.join(existing_keys, ["symbol", "ts"], "left_anti")
    )
    concurrently(
        store.spark,
        lambda: store.add(missing_ticks, RECOVERED, "message_id"),
        lambda: dead_letters.append_missing(
            filter_invalid_messages(decoded), ["message_id"]
        ),
    )

    stats_after = (
        store.read()
        .groupBy("symbol")
        .agg(count("*").alias("stored_after"), F.max("ts").alias("last_ts"))
    )
    recovered_count = col("stored_after") - col("stored_before")
    return stats_after.join(
        count_rows_per_symbol(stored_before=existing_ticks, offered=topic_ticks),
        "symbol",
    ).select(
        "symbol",
        "stored_before",
        recovered_count.alias("recovered"),
        (col("offered") - recovered_count).alias("already_stored"),
        "stored_after",
        "last_ts",
    )


def expire_ticks(store: TickStore, retention_hours: int = RETENTION_HOURS) -> int:
    """Delete ticks more than ``retention_hours`` older than the latest tick and return the number deleted.

    Affected partitions are identified from the store's inventory; only those that span the cutoff are reread and
    rewritten. Storage written by this run is freed immediately; expired folders from earlier runs are left in the
    store's ``obsolete_folders``.
    """
    inventory = store.inventory()
    cutoff = minutes_before(
        get_max_timestamp(inventory, "last_ts"), retention_hours * 60
    )
    has_expired = (col("first_ts") < cutoff).alias("loses")
    has_retained = (col("last_ts") >= cutoff).alias("keeps")
    groups = inventory.select("partition", "ticks", has_expired, has_retained).collect()
    affected_partitions = {group.partition for group in groups if group.loses}
    if not affected_partitions:
        return 0
    boundary_partitions = affected_partitions & {
        group.partition for group in groups if group.keeps
    }
    store.replace(
        store.read(boundary_partitions).where(col("ts") >= cutoff),
        partitions=affected_partitions,
    )
    store.release(affected_partitions)
    return (
        sum(group.ticks for group in groups if group.partition in affected_partitions)
        - store.read(boundary_partitions).count()
    )
