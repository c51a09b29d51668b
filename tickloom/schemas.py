"""Input dataset schemas, plus the column groups and sort keys shared across jobs."""

TICK_VALUES = ("current_price", "open_price", "high_price", "low_price", "volume")
TICK_COLUMNS = ("tick_id", "symbol", "ts", *TICK_VALUES)
BAR_INPUTS = ("prev_close_price", "open_price", "high_price", "low_price")
BAR_PRICES = (*BAR_INPUTS, "current_price")
BAR_VALUES = (*BAR_PRICES, "volume")

# IDs increase in arrival order, so they break ties between rows with the same timestamp.
TICK_ORDER = ("ts", "tick_id")
BAR_ORDER = ("ts", "bar_id")
FORECAST_ORDER = ("ts", "prediction_id")
METRIC_ORDER = ("ts", "metric_id")
RUN_ORDER = ("ts", "run_id")

# Short aliases that files and messages may use for the price columns.
SHORT_COLUMN_NAMES = {
    "current_price": "close",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
}

# Maps tick value columns to their names in the collector's files and messages.
COLLECTOR_COLUMN_NAMES = {
    "current_price": "current_price",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "volume": "volume",
}
COLLECTOR_HEADER = ("timestamp", "symbol", *COLLECTOR_COLUMN_NAMES.values())

RUN_METRICS = (
    "train_mse",
    "test_mse",
    "train_r2",
    "test_r2",
    "train_direction_accuracy",
    "test_direction_accuracy",
)


def double_columns_ddl(names: tuple[str, ...]) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


DATASETS = {
    "listings": "symbol string, company_name string",
    "ticks": f"tick_id bigint, symbol string, ts timestamp, {double_columns_ddl(TICK_VALUES)}",
    "tick_messages": "message_id bigint, appended_at timestamp, payload string",
    "quote_polls": "poll_id bigint, symbol string, polled_at timestamp, http_status int, body string",
    "daily_bars": f"bar_id bigint, symbol string, ts timestamp, {double_columns_ddl(BAR_VALUES)}",
    "bar_updates": f"update_id bigint, symbol string, delivered_at timestamp, ts timestamp, {double_columns_ddl(BAR_VALUES)}",
    "data_files": "path string, modified_at timestamp, size_bytes bigint, content string",
    "processed_files": "path string",
    "prediction_log": (
        "prediction_id bigint, symbol string, ts timestamp, actual_price double, predicted_price double, "
        "made_at timestamp"
    ),
    "metrics_log": (
        "metric_id bigint, symbol string, ts timestamp, mse double, r2 double, samples bigint, "
        "prediction_accuracy double"
    ),
    "training_log": (
        f"run_id bigint, symbol string, ts timestamp, model_type string, {double_columns_ddl(RUN_METRICS)}, "
        "samples bigint, features string, sequence_length int, epochs int"
    ),
}
