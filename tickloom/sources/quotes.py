"""Parse raw quote service responses into ticks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickloom.functions.text import json_number, with_json_object

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# Maps tick columns to their JSON keys in the quote service response.
QUOTE_KEYS = {
    "current_price": "c",
    "open_price": "o",
    "high_price": "h",
    "low_price": "l",
    "volume": "v",
}


def decode_polls(polls: DataFrame) -> DataFrame:
    """Add the decoded quote values and a failure ``reason``, which is null for successful polls.

    Missing keys default to 0.0, as in an empty quote. Non-numeric values become null.
    """
    status = col("http_status")
    quote = col("_quote")
    reason = (
        when(status.isNull(), "no_response")
        .when(status != HTTP_OK, "http_error")
        .when(col("body").isNull() | (col("body") == ""), "empty_body")
        .when(quote.isNull(), "not_json_object")
    )
    values = {
        name: when(quote[key].isNotNull(), json_number(quote[key])).when(
            quote.isNotNull(), 0.0
        )
        for name, key in QUOTE_KEYS.items()
    }
    parsed_df = with_json_object(
        polls, "_quote", when(status == HTTP_OK, col("body")), QUOTE_KEYS.values()
    )
    return parsed_df.withColumns({"reason": reason, **values}).drop("_quote")


def extract_ticks(decoded_df: DataFrame) -> DataFrame:
    """Return one tick per successful poll, using the poll time as its timestamp."""
    return decoded_df.where(col("reason").isNull()).select(
        "poll_id", "symbol", col("polled_at").alias("ts"), *QUOTE_KEYS
    )


def extract_failed_polls(decoded_df: DataFrame) -> DataFrame:
    """Return the failed polls with their original columns and failure reason."""
    return decoded_df.where(col("reason").isNotNull()).drop(*QUOTE_KEYS)
