"""Encode and decode the JSON messages of the tick topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, struct, to_json, when

from tickloom.functions.clock import format_iso_timestamp, parse_utc
from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.numeric import finite_or_null
from tickloom.functions.text import json_number, json_string, with_json_object
from tickloom.operators.latest import get_earliest_per_key
from tickloom.schemas import COLLECTOR_HEADER, COLLECTOR_COLUMN_NAMES, TICK_VALUES


def encode_ticks(ticks: DataFrame, id_column: str = "tick_id") -> DataFrame:
    """Encode each tick as a message with its ID, the symbol as key and a JSON payload that includes null fields."""
    fields = struct(
        format_iso_timestamp("ts").alias("timestamp"),
        "symbol",
        *(
            finite_or_null(column).alias(key)
            for column, key in COLLECTOR_COLUMN_NAMES.items()
        ),
    )
    return ticks.select(
        col(id_column).alias("message_id"),
        col("symbol").alias("message_key"),
        to_json(fields, {"ignoreNullFields": "false"}).alias("payload"),
    )


def extract_payload_timestamp(payload: Column | str) -> Column:
    """Extract the timestamp string from a payload written by :func:`encode_ticks`, where it is the first field."""
    return regexp_extract(payload, '"timestamp":"([^"]*)"', 1)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded tick columns and a rejection ``reason``, which is null for valid messages.

    Exact duplicates are dropped first. That shuffle also distributes the expensive decoding across the cluster.
    """
    fields = col("_fields")
    tick = struct(
        json_string(fields["symbol"]).alias("symbol"),
        parse_utc(fields["timestamp"].try_cast("string")).alias("ts"),
        *(
            json_number(fields[key]).alias(column)
            for column, key in COLLECTOR_COLUMN_NAMES.items()
        ),
    )
    symbol = col("_tick.symbol")
    price = col("_tick.current_price")
    reason = (
        when(fields.isNull(), "not_json_object")
        .when(symbol.isNull() | (symbol == ""), "bad_symbol")
        .when(col("_tick.ts").isNull(), "bad_timestamp")
        .when(price.isNull() | (price <= 0), "bad_price")
    )
    return (
        with_json_object(messages.distinct(), "_fields", "payload", COLLECTOR_HEADER)
        .withColumn("_tick", with_pushdown_barrier(tick))
        .select(*messages.columns, "_tick.*", reason.alias("reason"))
    )


def deduplicate_deliveries(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by symbol and timestamp, keeping the one with the lowest message ID."""
    return get_earliest_per_key(ticks, ["message_id"], key=["symbol", "ts"])


def extract_valid_ticks(decoded_df: DataFrame) -> DataFrame:
    """Return the deduplicated ticks from valid messages."""
    valid_df = decoded_df.where(col("reason").isNull())
    return deduplicate_deliveries(
        valid_df.select("symbol", "ts", "message_id", *TICK_VALUES)
    )


def filter_invalid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their original columns and rejection reason."""
    return decoded_df.where(col("reason").isNotNull()).drop(
        "symbol", "ts", *TICK_VALUES
    )
